"""Store maintenance: compaction, incremental mart merge and CSV export.

Every rewrite goes to a new version folder that is published by a completion
marker, so readers see the old complete copy until the new one is whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics import schemas
from vacancy_analytics.operators import marts
from vacancy_analytics.operators.postings import distinct_postings
from vacancy_analytics.session import new_run_dir
from vacancy_analytics.sources.sinks import export_csv, publish, read_csv_text, read_published
from vacancy_analytics.sources.tables import read_table


def compact(postings: DataFrame) -> DataFrame:
    """One row per posting id with all columns (rows sharing an id are identical)."""
    return distinct_postings(postings, *[c for c in schemas.RAW_JOBS.fieldNames() if c != "id"])


def compact_store(spark: SparkSession, postings: DataFrame, root: str) -> DataFrame:
    """Publish a compacted copy of ``postings`` under ``root``; returns the published copy."""
    publish(spark, root, {"raw_jobs": compact(postings)})
    return read_published(spark, root, "raw_jobs", schemas.RAW_JOBS)


def compact_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a warehouse over a data folder's postings; returns the store as readers now see it."""
    from vacancy_analytics.plans.store import Warehouse

    wh = Warehouse(spark, new_run_dir(spark, "compact"), base=data_dir)
    return wh.compact_postings()


def merge_job_volume(stored: DataFrame, postings: DataFrame, batch: DataFrame) -> DataFrame:
    """The job-volume mart with the dates touched by ``batch`` recounted from ``postings``.

    ``postings`` is the postings store including the batch.  Dates the batch
    does not touch keep their stored counts; touched dates are replaced by a
    recount, so merging the same batch twice gives the same table.  Only
    postings between the batch's first and last date are read again.
    """
    first, last = batch.agg(F.min("scraped_at"), F.date_add(F.max("scraped_at"), 1)).first()
    if first is None:
        return stored
    postings = postings.where((F.col("scraped_at") >= F.lit(first.date())) & (F.col("scraped_at") < F.lit(last)))
    touched = batch.select(F.to_date("scraped_at").alias("date")).where(F.col("date").isNotNull()).distinct()
    fresh = postings.withColumn("_d", F.to_date("scraped_at")).join(
        touched.withColumnRenamed("date", "_d"), "_d", "left_semi"
    ).drop("_d")
    recount = marts.job_volume(fresh)
    kept = stored.join(touched, "date", "left_anti")
    return kept.unionByName(recount)


def upsert_job_volume_store(spark: SparkSession, root: str, postings: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the job-volume mart published under ``root`` and publish the result."""
    stored = read_published(spark, root, "job_volume")
    if stored is None:
        stored = marts.job_volume(postings.limit(0))
    merged = merge_job_volume(stored, postings, batch)
    publish(spark, root, {"job_volume": merged})
    return read_published(spark, root, "job_volume")


EXPORT_COLUMNS = marts.SPONSOR_JOB_COLUMNS


def export_sponsor_jobs(spark: SparkSession, raw: DataFrame, processed: DataFrame, path: str) -> DataFrame:
    """Write the sponsor-jobs mart as CSV with a header; returns it read back as text."""
    export_csv(marts.sponsor_jobs(raw, processed), path, header=True)
    return read_csv_text(spark, path, EXPORT_COLUMNS)


def export_sponsor_jobs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a data folder's sponsor-jobs mart as CSV and read it back."""
    path = f"{new_run_dir(spark, 'export')}/sponsor_jobs_csv"
    return export_sponsor_jobs(
        spark, read_table(spark, data_dir, "raw_jobs"), read_table(spark, data_dir, "processed_jobs"), path
    )


EXPORT_SPONSOR_JOBS_CSV_SQL = """
WITH p AS (SELECT DISTINCT id, title, company, location, salary_raw, url, date_posted, on_sponsor_register
           FROM raw_jobs WHERE id IS NOT NULL)
SELECT p.title, p.company, p.location, p.salary_raw, p.url, strftime(p.date_posted, '%Y-%m-%d') AS date_posted,
       CAST(p.on_sponsor_register AS VARCHAR) AS on_sponsor_register, x.seniority, x.work_mode, x.contract_type,
       CAST(x.sponsors_visa AS VARCHAR) AS sponsors_visa, CAST(to_json(x.skills) AS VARCHAR) AS skills
FROM processed_jobs x JOIN p ON x.raw_job_id = p.id
WHERE coalesce(p.on_sponsor_register, false) OR coalesce(x.sponsors_visa, false)
"""

COMPACT_POSTINGS_SQL = "SELECT DISTINCT * FROM raw_jobs"
