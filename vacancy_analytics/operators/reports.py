"""Dashboard queries: top-k lists, headline counts, sponsor listing and faceted search.

Search arguments become Column predicates inside one lazy plan; nothing is
built as SQL text from user input, and the caller decides whether to limit,
write or collect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.functions.ordering import sort_columns

from vacancy_analytics.functions import mean_rounded
from vacancy_analytics.operators import marts
from vacancy_analytics.operators.postings import distinct_postings, extraction_pairs


def top_skills(processed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most-mentioned skills; shares are of all mentions, not of the top ``n``."""
    return marts.skill_demand(processed).orderBy(*sort_columns(marts.SKILL_DEMAND_ORDER)).limit(n)


TOP_SKILLS_SQL = marts.SKILL_DEMAND_SQL.strip() + "\nLIMIT 20"


def top_salary_bands(raw: DataFrame, processed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` salary bands with the highest mean midpoint."""
    return marts.salary_bands(raw, processed).orderBy(*sort_columns(marts.SALARY_BANDS_ORDER)).limit(n)


TOP_SALARY_BANDS_SQL = marts.SALARY_BANDS_SQL.strip() + "\nLIMIT 20"


def salary_by_seniority(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Unweighted mean of the location bands' rounded ``avg_salary`` per seniority."""
    bands = marts.salary_bands(raw, processed)
    return bands.groupBy("seniority").agg(
        mean_rounded(F.sum("avg_salary"), F.count(F.lit(1))).alias("avg_salary")
    )


SALARY_BY_SENIORITY_ORDER = ("avg_salary desc", "seniority")

SALARY_BY_SENIORITY_SQL = f"""
WITH b AS ({marts.SALARY_BANDS_SQL.strip().rsplit('ORDER BY', 1)[0]}),
g AS (SELECT seniority, CAST(sum(avg_salary) AS BIGINT) AS s, count(*) AS n FROM b GROUP BY seniority)
SELECT seniority, CAST({marts._RND.format(s='s', n='n')} AS BIGINT) AS avg_salary
FROM g ORDER BY avg_salary DESC NULLS FIRST, seniority NULLS FIRST
"""

LISTING_COLUMNS = [
    "title", "company", "location", "salary_raw", "seniority", "work_mode", "contract_type",
    "sponsors_visa", "on_sponsor_register", "url",
]


def sponsor_listing(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """The sponsor-jobs rows in date order with the ten display columns; no limit."""
    return (
        marts.sponsor_jobs(raw, processed)
        .orderBy(*sort_columns(marts.SPONSOR_JOBS_ORDER))
        .select(*LISTING_COLUMNS)
    )


SPONSOR_LISTING_SQL = """
WITH p AS (SELECT DISTINCT id, title, company, location, salary_raw, url, date_posted, on_sponsor_register
           FROM raw_jobs WHERE id IS NOT NULL)
SELECT p.title, p.company, p.location, p.salary_raw, x.seniority, x.work_mode, x.contract_type,
       x.sponsors_visa, p.on_sponsor_register, p.url
FROM processed_jobs x JOIN p ON x.raw_job_id = p.id
WHERE coalesce(p.on_sponsor_register, false) OR coalesce(x.sponsors_visa, false)
ORDER BY p.date_posted DESC NULLS FIRST, p.url NULLS FIRST
"""


def headline_metrics(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Four headline counts from two one-pass aggregates, with no join between the tables.

    ``postings_on_register`` counts postings, not employers.
    """
    p = distinct_postings(raw, "on_sponsor_register").agg(
        F.count(F.lit(1)).alias("total_postings"),
        F.count_if(F.col("on_sponsor_register")).alias("postings_on_register"),
    )
    contract_roles = processed.agg(F.count_if(F.col("contract_type") == "contract")).scalar()
    visa_mentions = processed.agg(F.count_if(F.col("sponsors_visa"))).scalar()
    return p.select(
        "total_postings", "postings_on_register",
        F.coalesce(contract_roles, F.lit(0)).cast("long").alias("contract_roles"),
        F.coalesce(visa_mentions, F.lit(0)).cast("long").alias("visa_mentions"),
    )


HEADLINE_METRICS_SQL = """
SELECT (SELECT count(DISTINCT id) FROM raw_jobs) AS total_postings,
       (SELECT count(DISTINCT id) FROM raw_jobs WHERE on_sponsor_register) AS postings_on_register,
       (SELECT count(*) FROM processed_jobs WHERE contract_type = 'contract') AS contract_roles,
       (SELECT count(*) FROM processed_jobs WHERE sponsors_visa) AS visa_mentions
"""

SPONSORSHIP_MODES = ("all", "register", "visa", "either")

# The dashboard's default facet selections.
DASHBOARD_SENIORITY = ("junior", "unknown")
DASHBOARD_WORK_MODE = ("remote", "hybrid", "onsite", "unknown")
DASHBOARD_CONTRACT_TYPE = ("permanent", "contract", "unknown")


def quote_regex(term: str) -> str:
    """A Java regular expression that matches ``term`` literally."""
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def text_match(term: str, literal: bool = False, cols: Sequence[str] = ("title", "company")) -> Column:
    """Rows whose ``cols`` contain ``term`` ignoring Unicode case; NULL never matches."""
    pattern = "(?iu)" + (quote_regex(term) if literal else term)
    hit = F.lit(False)
    for c in cols:
        hit = hit | F.coalesce(F.col(c).rlike(pattern), F.lit(False))
    return hit


def sponsorship_filter(mode: str) -> Column | None:
    """Predicate for one sponsorship mode; ``all`` is no filter.

    Used in WHERE only, where NULL already drops a row, so the plain columns
    are used and Parquet can skip row groups on them.
    """
    reg = F.col("on_sponsor_register")
    visa = F.col("sponsors_visa")
    if mode == "all":
        return None
    if mode == "register":
        return reg
    if mode == "visa":
        return visa
    if mode == "either":
        return reg | visa
    raise ValueError(f"sponsorship must be one of {SPONSORSHIP_MODES}, got {mode!r}")


def facet_filter(
    seniority: Sequence[str] = (), work_mode: Sequence[str] = (), contract_type: Sequence[str] = ()
) -> Column | None:
    """AND of IN-lists; an empty list is no filter.  Only the seniority facet admits NULL."""
    preds = []
    if seniority:
        preds.append(F.col("seniority").isin(list(seniority)) | F.col("seniority").isNull())
    if work_mode:
        preds.append(F.col("work_mode").isin(list(work_mode)))
    if contract_type:
        preds.append(F.col("contract_type").isin(list(contract_type)))
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


SEARCH_ORDER = ("scraped_at desc", "url")


def search_pairs(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Extraction-posting pairs with the columns the search and its labels need."""
    return extraction_pairs(
        raw,
        processed,
        ["title", "company", "location", "salary_raw", "url", "scraped_at", "on_sponsor_register"],
        ["seniority", "work_mode", "contract_type", "sponsors_visa"],
    )


def find_jobs(
    raw: DataFrame,
    processed: DataFrame,
    term: str = "",
    literal: bool = False,
    sponsorship: str = "all",
    seniority: Sequence[str] = (),
    work_mode: Sequence[str] = (),
    contract_type: Sequence[str] = (),
) -> DataFrame:
    """Faceted search over extracted postings, newest scrape first.

    Rows that repeat a posting are identical, so what concerns postings alone is
    filtered before they are deduplicated and joined.
    """
    if sponsorship == "register":
        raw = raw.where(sponsorship_filter(sponsorship))
    if term:
        raw = raw.where(text_match(term, literal))
    pairs = search_pairs(raw, processed)
    for pred in (sponsorship_filter(sponsorship), facet_filter(seniority, work_mode, contract_type)):
        if pred is not None:
            pairs = pairs.where(pred)
    return pairs.orderBy(*sort_columns(SEARCH_ORDER)).select(*LISTING_COLUMNS)


FIND_JOBS_SQL = """
WITH p AS (SELECT DISTINCT id, title, company, location, salary_raw, url, scraped_at, on_sponsor_register
           FROM raw_jobs WHERE id IS NOT NULL)
SELECT p.title, p.company, p.location, p.salary_raw, x.seniority, x.work_mode, x.contract_type,
       x.sponsors_visa, p.on_sponsor_register, p.url
FROM processed_jobs x JOIN p ON x.raw_job_id = p.id
ORDER BY p.scraped_at DESC NULLS FIRST, p.url NULLS FIRST
"""


def find_jobs_dashboard_preset(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """The search with the dashboard's default facets (temporary roles and senior levels hidden)."""
    return find_jobs(
        raw,
        processed,
        seniority=DASHBOARD_SENIORITY,
        work_mode=DASHBOARD_WORK_MODE,
        contract_type=DASHBOARD_CONTRACT_TYPE,
    )


FIND_JOBS_DASHBOARD_PRESET_SQL = """
WITH p AS (SELECT DISTINCT id, title, company, location, salary_raw, url, scraped_at, on_sponsor_register
           FROM raw_jobs WHERE id IS NOT NULL)
SELECT p.title, p.company, p.location, p.salary_raw, x.seniority, x.work_mode, x.contract_type,
       x.sponsors_visa, p.on_sponsor_register, p.url
FROM processed_jobs x JOIN p ON x.raw_job_id = p.id
WHERE (x.seniority IN ('junior', 'unknown') OR x.seniority IS NULL)
  AND x.work_mode IN ('remote', 'hybrid', 'onsite', 'unknown')
  AND x.contract_type IN ('permanent', 'contract', 'unknown')
ORDER BY p.scraped_at DESC NULLS FIRST, p.url NULLS FIRST
"""

TICK = "✅"
CROSS = "❌"
VISA_BADGE = "🛂"
REGISTER_BADGE = "✅ HO Sponsor"


def label_results(pairs: DataFrame) -> DataFrame:
    """Display labels: ticks for both signals, a Markdown summary line and a safe link."""
    visa = F.coalesce(F.col("sponsors_visa"), F.lit(False))
    reg = F.coalesce(F.col("on_sponsor_register"), F.lit(False))

    def txt(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    summary = F.concat(
        F.lit("**"), txt("title"), F.lit("** at **"), txt("company"), F.lit("** · "),
        txt("location"), F.lit(" · "), txt("salary_raw"), F.lit(" "),
        F.when(visa, F.lit(VISA_BADGE)).otherwise(F.lit("")), F.lit(" "),
        F.when(reg, F.lit(REGISTER_BADGE)).otherwise(F.lit("")),
    )
    return pairs.select(
        "title", "company", "location", "salary_raw", "seniority", "work_mode", "contract_type",
        F.when(visa, F.lit(TICK)).otherwise(F.lit(CROSS)).alias("mentions_visa"),
        F.when(reg, F.lit(TICK)).otherwise(F.lit(CROSS)).alias("on_register"),
        summary.alias("summary"),
        F.when(F.col("url").startswith("http"), F.col("url")).alias("apply_link"),
    )


def labelled_job_results(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Every extraction-posting pair, labelled for display, newest scrape first."""
    return label_results(search_pairs(raw, processed).orderBy(*sort_columns(SEARCH_ORDER)))


LABELLED_JOB_RESULTS_SQL = """
WITH p AS (SELECT DISTINCT id, title, company, location, salary_raw, url, scraped_at, on_sponsor_register
           FROM raw_jobs WHERE id IS NOT NULL)
SELECT p.title, p.company, p.location, p.salary_raw, x.seniority, x.work_mode, x.contract_type,
       CASE WHEN x.sponsors_visa THEN '✅' ELSE '❌' END AS mentions_visa,
       CASE WHEN p.on_sponsor_register THEN '✅' ELSE '❌' END AS on_register,
       '**' || coalesce(p.title, '') || '** at **' || coalesce(p.company, '') || '** · '
         || coalesce(p.location, '') || ' · ' || coalesce(p.salary_raw, '') || ' '
         || CASE WHEN x.sponsors_visa THEN '🛂' ELSE '' END || ' '
         || CASE WHEN p.on_sponsor_register THEN '✅ HO Sponsor' ELSE '' END AS summary,
       CASE WHEN starts_with(p.url, 'http') THEN p.url END AS apply_link
FROM processed_jobs x JOIN p ON x.raw_job_id = p.id
ORDER BY p.scraped_at DESC NULLS FIRST, p.url NULLS FIRST
"""
