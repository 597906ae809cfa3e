"""Daily ingest job: landed search and detail responses -> new postings in the store.

The run's new postings are staged in the run folder first; the per-keyword
summary is counted from the staged batch, which is then appended to the
postings store.  Rerunning a day with the same
inputs stores nothing new, because every URL it would add is already stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vacancy_analytics.functions import POSTING_URL_PREFIX
from vacancy_analytics.functions.dates import timestamp_literal
from vacancy_analytics.operators import ingest as I
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.session import new_run_dir
from vacancy_analytics.sources.landed import read_job_details, read_search_responses
from vacancy_analytics.sources.tables import read_table, table_path

DEFAULT_RUN_TS = dt.datetime(2026, 12, 30, 14, 0, 0)


def run_ingest(
    wh: Warehouse,
    responses: DataFrame,
    details: DataFrame,
    run_ts: dt.datetime,
    run_dir: str,
    prefix: str = POSTING_URL_PREFIX,
) -> tuple[DataFrame, DataFrame]:
    """One ingest pass; returns (new postings as staged, per-keyword summary)."""
    spark = wh.spark
    staged_path = f"{run_dir}/staged_postings"
    I.ingest_postings(responses, details, wh.stored_postings(), run_ts, prefix).write.mode("errorifexists").parquet(
        staged_path
    )
    staged = spark.read.parquet(staged_path)
    summary_path = f"{run_dir}/ingest_summary"
    I.ingest_summary(responses, staged).write.mode("errorifexists").parquet(summary_path)
    wh.append_postings(staged)
    return staged.select(*I.NEW_POSTING_COLUMNS), spark.read.parquet(summary_path)


def insert_postings(wh: Warehouse, batch: DataFrame, run_ts: dt.datetime, run_dir: str) -> DataFrame:
    """Append the postings of ``batch``, from any source, whose URL is not stored yet; returns the new rows.

    Fields are stored as given, under new ids.  Inserting a batch again adds only its rows without a URL.
    """
    stored = wh.stored_postings()
    fresh = I.not_yet_stored(batch.select(*I.NEW_POSTING_COLUMNS), stored)
    rows = I.with_unused_ids(fresh, stored).withColumn("scraped_at", timestamp_literal(run_ts))
    rows.select(*I.NEW_POSTING_COLUMNS).write.parquet(f"{run_dir}/inserted")
    inserted = wh.spark.read.parquet(f"{run_dir}/inserted")
    wh.append_postings(inserted)
    return inserted


def _landed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_search_responses(spark, table_path(data_dir, "search_responses")),
        read_job_details(spark, table_path(data_dir, "job_details")),
    )


def ingest_postings(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Ingest a data folder's landed responses into a new store over its postings; returns the new rows."""
    run_dir = new_run_dir(spark, "ingest")
    wh = Warehouse(spark, f"{run_dir}/warehouse", base=data_dir)
    responses, details = _landed(spark, data_dir)
    new_rows, _ = run_ingest(wh, responses, details, run_ts, run_dir)
    return new_rows


def ingest_summary(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per keyword: hits found and new postings stored by the ingest run."""
    run_dir = new_run_dir(spark, "ingest")
    wh = Warehouse(spark, f"{run_dir}/warehouse", base=data_dir)
    responses, details = _landed(spark, data_dir)
    _, summary = run_ingest(wh, responses, details, run_ts, run_dir)
    return summary


def new_sponsor_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly listed jobs of licensed sponsors, or that mention sponsorship, from a data folder's landed responses."""
    responses, details = _landed(spark, data_dir)
    return I.new_sponsor_jobs(
        responses, details, read_table(spark, data_dir, "raw_jobs"), read_table(spark, data_dir, "sponsor_register")
    )
