"""Data-quality checks standing in for the keys and constraints Parquet lacks.

Each check returns the violating rows (or counts), so it can be written,
alerted on or joined back to the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.operators.postings import array_length, extraction_pairs


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL values of ``key`` held by more than one row (exact repeats count)."""
    return (
        df.select(key)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(key).alias("key_column"), F.col(key).cast("string").alias("key_value"), "row_count")
    )


def duplicate_posting_keys(raw: DataFrame) -> DataFrame:
    """Uniqueness check on postings' ``id`` and ``url``."""
    return duplicate_keys(raw, "id").unionByName(duplicate_keys(raw, "url"))


DUPLICATE_POSTING_KEYS_SQL = """
SELECT 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count
FROM raw_jobs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'url', url, count(*) FROM raw_jobs WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1
"""

# Columns each stored table must always fill.
REQUIRED_COLUMNS = {
    "raw_jobs": ["id", "title", "url", "scraped_at"],
    "processed_jobs": ["id", "raw_job_id", "processed_at"],
    "sponsor_register": ["organisation"],
}


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One pass over ``df`` counting NULLs per column, unpivoted to one row per column."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.unpivot([], columns, "column_name", "violations").select(
        F.lit(table).alias("table_name"), "column_name", "violations"
    )


def missing_required_fields(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every required column, zero counts included."""
    parts = [null_counts(tables[t], t, cols) for t, cols in REQUIRED_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts)


MISSING_REQUIRED_FIELDS_SQL = """
SELECT 'raw_jobs' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM raw_jobs
UNION ALL SELECT 'raw_jobs', 'title', count(*) FILTER (WHERE title IS NULL) FROM raw_jobs
UNION ALL SELECT 'raw_jobs', 'url', count(*) FILTER (WHERE url IS NULL) FROM raw_jobs
UNION ALL SELECT 'raw_jobs', 'scraped_at', count(*) FILTER (WHERE scraped_at IS NULL) FROM raw_jobs
UNION ALL SELECT 'processed_jobs', 'id', count(*) FILTER (WHERE id IS NULL) FROM processed_jobs
UNION ALL SELECT 'processed_jobs', 'raw_job_id', count(*) FILTER (WHERE raw_job_id IS NULL) FROM processed_jobs
UNION ALL SELECT 'processed_jobs', 'processed_at', count(*) FILTER (WHERE processed_at IS NULL) FROM processed_jobs
UNION ALL SELECT 'sponsor_register', 'organisation', count(*) FILTER (WHERE organisation IS NULL) FROM sponsor_register
"""


def orphan_extractions(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Extractions whose non-NULL ``raw_job_id`` names no stored posting."""
    ids = raw.select(F.col("id").alias("_pid")).where(F.col("_pid").isNotNull())
    return (
        processed.select("id", "raw_job_id", "processed_at")
        .where(F.col("raw_job_id").isNotNull())
        .join(ids, F.col("raw_job_id") == F.col("_pid"), "left_anti")
    )


ORPHAN_EXTRACTIONS_SQL = """
SELECT id, raw_job_id, processed_at FROM processed_jobs x
WHERE raw_job_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_jobs r WHERE r.id = x.raw_job_id)
"""


def invalid_salary_ranges(processed: DataFrame) -> DataFrame:
    """Extractions with an inverted range, or a bound that is zero or negative."""
    lo, hi = F.col("salary_min"), F.col("salary_max")
    inverted = lo.isNotNull() & hi.isNotNull() & (lo > hi)
    non_positive = (lo.isNotNull() & (lo <= 0)) | (hi.isNotNull() & (hi <= 0))
    return processed.where(inverted | non_positive).select(
        "id", "raw_job_id", "salary_min", "salary_max",
        F.when(inverted, F.lit("inverted")).otherwise(F.lit("non_positive")).alias("reason"),
    )


INVALID_SALARY_RANGES_SQL = """
SELECT id, raw_job_id, salary_min, salary_max,
       CASE WHEN salary_min IS NOT NULL AND salary_max IS NOT NULL AND salary_min > salary_max
            THEN 'inverted' ELSE 'non_positive' END AS reason
FROM processed_jobs
WHERE (salary_min IS NOT NULL AND salary_max IS NOT NULL AND salary_min > salary_max)
   OR (salary_min IS NOT NULL AND salary_min <= 0) OR (salary_max IS NOT NULL AND salary_max <= 0)
"""

# ``<a> - <b>`` where ``a`` is a plain decimal number.
SALARY_TEXT_PATTERN = r"^([0-9]+(\.[0-9]+)?) - (.*)$"


def salary_text_mismatch(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Extractions whose minimum salary differs from the rounded lower bound of the salary text."""
    pairs = extraction_pairs(raw, processed, ["salary_raw"], ["id", "salary_min"], F.col("salary_min").isNotNull())
    lower = F.regexp_extract(F.col("salary_raw"), SALARY_TEXT_PATTERN, 1)
    text_min = F.round(lower.try_cast("decimal(38,6)"), 0)
    parsed = pairs.where(F.col("salary_raw").rlike(SALARY_TEXT_PATTERN)).select(
        "id", "extraction_id", "salary_raw", text_min.try_cast("long").alias("text_min"), "salary_min"
    )
    return parsed.where(F.col("text_min").isNotNull() & (F.col("text_min") != F.col("salary_min")))


SALARY_TEXT_MISMATCH_SQL = r"""
WITH p AS (SELECT DISTINCT id, salary_raw FROM raw_jobs WHERE id IS NOT NULL),
j AS (SELECT p.id, x.id AS extraction_id, p.salary_raw,
             CAST(round(CAST(regexp_extract(p.salary_raw, '^([0-9]+(\.[0-9]+)?) - (.*)$', 1) AS DECIMAL(38,6)), 0) AS BIGINT) AS text_min,
             x.salary_min
      FROM processed_jobs x JOIN p ON x.raw_job_id = p.id
      WHERE x.salary_min IS NOT NULL AND regexp_matches(p.salary_raw, '^([0-9]+(\.[0-9]+)?) - (.*)$'))
SELECT * FROM j WHERE text_min <> salary_min
"""


def row_counts(tables: dict[str, DataFrame], search_responses: DataFrame) -> DataFrame:
    """Rows of each stored and landed table as stored, plus all search hits whatever their status."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    hits = search_responses.agg(
        F.coalesce(F.sum(array_length("results")), F.lit(0)).cast("long").alias("row_count")
    ).select(F.lit("search_hits").alias("table_name"), "row_count")
    return reduce(DataFrame.unionByName, parts + [hits])


ROW_COUNTS_SQL = """
SELECT 'raw_jobs' AS table_name, count(*) AS row_count FROM raw_jobs
UNION ALL SELECT 'processed_jobs', count(*) FROM processed_jobs
UNION ALL SELECT 'sponsor_register', count(*) FROM sponsor_register
UNION ALL SELECT 'search_responses', count(*) FROM search_responses
UNION ALL SELECT 'job_details', count(*) FROM job_details
UNION ALL SELECT 'model_replies', count(*) FROM model_replies
UNION ALL SELECT 'search_hits', CAST(coalesce(sum(coalesce(len(results), 0)), 0) AS BIGINT) FROM search_responses
"""
