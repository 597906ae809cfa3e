"""Text expressions: cleaning, cutting, keys and the salary text of a posting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Job-board posting URLs are this prefix followed by the decimal job id.
POSTING_URL_PREFIX = "https://jobs.example/jobs/"

# Characters of a description kept when a posting is stored.
STORED_DESCRIPTION_CHARS = 5000
# Characters of a description within which a visa-sponsorship mention counts.
PROMPT_DESCRIPTION_CHARS = 3000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """NULL becomes '' and NUL characters are removed; nothing is trimmed."""
    return F.replace(F.coalesce(_col(c), F.lit("")), F.lit("\u0000"), F.lit(""))


def truncate_text(c: Column | str, n: int) -> Column:
    """The first ``n`` characters (code points) of a string."""
    return F.substring(_col(c), 1, n)


def company_key(c: Column | str) -> Column:
    """Employer match key: Unicode lower case, outer U+0020 spaces removed, NULL as ''.

    Only the plain space is trimmed, so no-break spaces, NUL characters and
    legal-form spellings (``Ltd`` / ``Limited``) still tell names apart.
    """
    return F.coalesce(F.btrim(F.lower(_col(c)), F.lit(" ")), F.lit(""))


def posting_url(job_id: Column | str, prefix: str = POSTING_URL_PREFIX) -> Column:
    """A posting's URL: the board prefix plus the job id in decimal."""
    return F.concat(F.lit(prefix), _col(job_id).cast("string"))


def decimal_text(c: Column | str) -> Column:
    """A salary bound as text: trailing fraction zeros dropped, one fraction digit kept.

    ``45000.0000`` gives ``45000.0``, ``45000.5000`` gives ``45000.5`` and
    ``45000`` gives ``45000.0``.  Text that is not a plain decimal number is
    kept as it is; NULL stays NULL.
    """
    s = _col(c)
    with_fraction = F.when(s.contains("."), s).otherwise(F.concat(s, F.lit(".0")))
    normal = F.regexp_replace(F.regexp_replace(with_fraction, r"0+$", ""), r"\.$", ".0")
    return F.when(s.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), normal).otherwise(s)


def salary_text(lo: Column | str, hi: Column | str) -> Column:
    """``"<min> - <max>"`` with ``None`` for a missing bound."""
    return F.concat(
        F.coalesce(decimal_text(lo), F.lit("None")),
        F.lit(" - "),
        F.coalesce(decimal_text(hi), F.lit("None")),
    )


def skills_preview(skills: Column | str, n: int = 3) -> Column:
    """The first ``n`` skills in stored order joined by ``", "``; NULL elements skipped."""
    return F.coalesce(F.array_join(F.slice(_col(skills), 1, n), ", "), F.lit(""))
