"""The four analytic marts: skill demand, salary bands, sponsor jobs, job volume.

Each is a pure function of the stored tables; ``plans.marts`` writes them.
The SQL constants state each mart's result over tables registered under their
own names and serve as executable specifications in the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.functions import mean_rounded, midpoint, percentage
from vacancy_analytics.operators.postings import distinct_postings, extraction_pairs


def skill_mentions(processed: DataFrame) -> DataFrame:
    """One row per element of every skills array (NULL elements kept, NULL arrays none)."""
    return processed.select(F.explode("skills").alias("skill"))


def with_share(counts: DataFrame, count_col: str, out_col: str = "percentage") -> DataFrame:
    """Adds each row's share of the column total, in percent to two places.

    The total is a scalar subquery over the (small, already aggregated) counts,
    instead of a window over the whole frame, which would pull every row into
    one task.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(out_col, percentage(F.col(count_col), total))


def skill_demand(processed: DataFrame) -> DataFrame:
    """Mentions per skill (exact text, repeats and re-extractions count) and share of all mentions."""
    counts = skill_mentions(processed).groupBy("skill").agg(F.count(F.lit(1)).alias("job_count"))
    return with_share(counts, "job_count").select("skill", "job_count", "percentage")


SKILL_DEMAND_ORDER = ("job_count desc", "skill")

SKILL_DEMAND_SQL = """
WITH m AS (SELECT unnest(skills) AS skill FROM processed_jobs),
c AS (SELECT skill, count(*) AS job_count FROM m GROUP BY skill),
t AS (SELECT CAST(sum(job_count) AS BIGINT) AS total FROM c)
SELECT skill, job_count,
       CAST((20000 * job_count + total) // (2 * total) AS DOUBLE) / 100 AS percentage
FROM c, t
ORDER BY job_count DESC, skill NULLS FIRST
"""


def salary_eligible() -> Column:
    """Whether an extraction counts for the salary bands."""
    return (
        F.col("salary_min").isNotNull()
        & F.col("salary_max").isNotNull()
        & F.col("seniority").isNotNull()
        & (F.col("seniority") != "unknown")
    )


def band_sums(pairs: DataFrame) -> DataFrame:
    """Sums and number of pairs per seniority and location; sums of separate pairs add up."""
    return pairs.groupBy("seniority", "location").agg(
        F.sum(F.col("salary_min").cast("long")).alias("sum_min"),
        F.sum(F.col("salary_max").cast("long")).alias("sum_max"),
        F.sum(midpoint("salary_min", "salary_max")).alias("sum_mid"),
        F.count(F.lit(1)).alias("job_count"),
    )


def band_means(sums: DataFrame) -> DataFrame:
    """The salary-bands mart from its sums."""
    return sums.select(
        "seniority",
        "location",
        mean_rounded("sum_min", "job_count").alias("avg_salary_min"),
        mean_rounded("sum_max", "job_count").alias("avg_salary_max"),
        mean_rounded("sum_mid", "job_count").alias("avg_salary"),
        "job_count",
    )


def salary_bands(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Mean salary bounds and integer midpoint per seniority and location.

    Only extractions with both bounds and a seniority other than NULL or
    ``unknown`` count; the midpoint of each pair is truncated before averaging.
    """
    pairs = extraction_pairs(raw, processed, ["location"], ["seniority", "salary_min", "salary_max"], salary_eligible())
    return band_means(band_sums(pairs))


SALARY_BANDS_ORDER = ("avg_salary desc", "seniority", "location")

_RND = "CASE WHEN {s} >= 0 THEN (2 * {s} + {n}) // (2 * {n}) ELSE -((-2 * {s} + {n}) // (2 * {n})) END"

SALARY_BANDS_SQL = f"""
WITH p AS (SELECT DISTINCT id, location FROM raw_jobs WHERE id IS NOT NULL),
pairs AS (
  SELECT x.seniority, p.location, CAST(x.salary_min AS BIGINT) AS lo, CAST(x.salary_max AS BIGINT) AS hi
  FROM processed_jobs x JOIN p ON x.raw_job_id = p.id
  WHERE x.salary_min IS NOT NULL AND x.salary_max IS NOT NULL
    AND x.seniority IS NOT NULL AND x.seniority <> 'unknown'),
g AS (
  SELECT seniority, location, CAST(sum(lo) AS BIGINT) AS s_lo, CAST(sum(hi) AS BIGINT) AS s_hi,
         CAST(sum((lo + hi) // 2) AS BIGINT) AS s_mid, count(*) AS n
  FROM pairs GROUP BY seniority, location)
SELECT seniority, location,
       CAST({_RND.format(s='s_lo', n='n')} AS BIGINT) AS avg_salary_min,
       CAST({_RND.format(s='s_hi', n='n')} AS BIGINT) AS avg_salary_max,
       CAST({_RND.format(s='s_mid', n='n')} AS BIGINT) AS avg_salary,
       n AS job_count
FROM g
ORDER BY avg_salary DESC NULLS FIRST, seniority NULLS FIRST, location NULLS FIRST
"""


def job_volume(raw: DataFrame) -> DataFrame:
    """Postings per scrape date, split by the stored register flag (NULL in neither bucket)."""
    flag = F.col("on_sponsor_register")
    return (
        distinct_postings(raw, "scraped_at", "on_sponsor_register")
        .groupBy(F.to_date("scraped_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("jobs_posted"),
            F.count_if(flag).alias("sponsoring_jobs"),
            F.count_if(~flag).alias("non_sponsoring_jobs"),
        )
    )


JOB_VOLUME_ORDER = ("date desc",)

JOB_VOLUME_SQL = """
WITH p AS (SELECT DISTINCT id, scraped_at, on_sponsor_register AS f FROM raw_jobs WHERE id IS NOT NULL)
SELECT CAST(scraped_at AS DATE) AS date, count(*) AS jobs_posted,
       count(*) FILTER (WHERE f) AS sponsoring_jobs,
       count(*) FILTER (WHERE NOT f) AS non_sponsoring_jobs
FROM p GROUP BY 1 ORDER BY 1 DESC NULLS FIRST
"""

SPONSOR_JOB_COLUMNS = [
    "title", "company", "location", "salary_raw", "url", "date_posted", "on_sponsor_register",
    "seniority", "work_mode", "contract_type", "sponsors_visa", "skills",
]


def sponsor_jobs(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Extracted postings whose employer is flagged or whose text mentions a visa.

    The OR spans both tables, so it is applied after the join; each side is
    still pruned to the columns the mart needs (never the description).
    """
    pairs = extraction_pairs(
        raw,
        processed,
        ["title", "company", "location", "salary_raw", "url", "date_posted", "on_sponsor_register"],
        ["seniority", "work_mode", "contract_type", "sponsors_visa", "skills"],
    )
    keep = F.coalesce(F.col("on_sponsor_register"), F.lit(False)) | F.coalesce(
        F.col("sponsors_visa"), F.lit(False)
    )
    return pairs.where(keep).select(*SPONSOR_JOB_COLUMNS)


SPONSOR_JOBS_ORDER = ("date_posted desc", "url")

SPONSOR_JOBS_SQL = """
WITH p AS (SELECT DISTINCT id, title, company, location, salary_raw, url, date_posted, on_sponsor_register
           FROM raw_jobs WHERE id IS NOT NULL)
SELECT p.title, p.company, p.location, p.salary_raw, p.url, p.date_posted, p.on_sponsor_register,
       x.seniority, x.work_mode, x.contract_type, x.sponsors_visa, x.skills
FROM processed_jobs x JOIN p ON x.raw_job_id = p.id
WHERE coalesce(p.on_sponsor_register, false) OR coalesce(x.sponsors_visa, false)
ORDER BY p.date_posted DESC NULLS FIRST, p.url NULLS FIRST
"""
