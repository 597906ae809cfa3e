"""A trigram index: which postings can contain a search term.

Every three characters in a row of a posting's title or company point to the
posting.  A term can only be in postings that all its trigrams point to, so
the exact match has few rows left to look at.  Case is folded as the
case-insensitive match does it.  Only ASCII trigrams are kept: of a term like
"Müller", "lle" and "ler" are looked up.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A term is looked up by the rarest of its trigrams, up to this many.
LOOKUP_GRAMS = 3
# Outside ASCII, only these four characters match an ASCII letter when case is ignored: İ, ı, ſ and the Kelvin sign.
_FROM, _TO = f"{ascii_uppercase}İıſK", f"{ascii_lowercase}iisk"
_GRAM = r"(?s)(?=([\x00-\x7F]{3}))"
_REGEX_SIGNS = re.compile(r"[\\^$.|?*+()\[\]{}]")


def trigrams(text: Column | str) -> Column:
    """Array of the ASCII trigrams of ``text``, without regard to case; empty for NULL."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, _FROM, _TO), F.lit(_GRAM), F.lit(1)), F.array().cast("array<string>"))


def term_trigrams(term: str, literal: bool = False) -> list[str]:
    """The trigrams that every text with ``term`` has; none if it is a regular expression with special signs."""
    if not literal and _REGEX_SIGNS.search(term):
        return []
    return sorted(set(re.findall(_GRAM, term.translate(str.maketrans(_FROM, _TO)))))


def index_entries(postings: DataFrame) -> DataFrame:
    """``(gram, id)`` in the order of trigrams, so that a scan for one skips all others; a common one is split by id."""
    grams = F.array_distinct(F.concat(trigrams("title"), trigrams("company")))
    return postings.select(F.explode(grams).alias("gram"), "id").repartitionByRange("gram", "id").sortWithinPartitions("gram", "id")


def ids_with_all(entries: DataFrame, grams: list[str]) -> DataFrame:
    """Ids that each of ``grams`` points to."""
    met = entries.where(F.col("gram").isin(grams)).groupBy("id").agg(F.count_distinct("gram").alias("n"))
    return met.where(F.col("n") == len(grams)).select("id")
