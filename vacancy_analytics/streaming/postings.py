"""Streaming ingest: postings from search responses and job details as they land.

Each micro-batch applies the batch ingest rules against everything stored so
far (the base table and all earlier appends), so a URL stored before, or by
an earlier micro-batch, is never stored again, and a replayed batch finds its
URLs already stored.  Details are a stream of their own, which runs first: each
landed file is read once and its successful fetches are kept in the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics import schemas
from vacancy_analytics.functions import POSTING_URL_PREFIX
from vacancy_analytics.operators import ingest as I
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.session import new_run_dir
from vacancy_analytics.streaming.common import all_batches, file_stream, start_stream, write_batch


def stream_postings_into(
    wh: Warehouse,
    responses_path: str,
    details_path: str,
    checkpoint: str,
    prefix: str = POSTING_URL_PREFIX,
    max_files: int | None = None,
) -> None:
    """Run the ingest streams until they have caught up with the landed details and responses.

    A micro-batch takes its hits and details in the order they were fetched.  By
    default it covers all that has landed, in whatever order files came;
    ``max_files`` bounds it, and then older files go first.
    """
    spark = wh.spark
    details_root = wh.path("job_details")

    def keep_details(df: DataFrame, batch_id: int) -> None:
        write_batch(df.where("status = 200"), details_root, batch_id)

    def ingest(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        latest = df.agg(F.max("fetched_at").alias("t")).first()["t"]
        if latest is not None:
            details = all_batches(spark, details_root, schemas.JOB_DETAILS)
            new = I.ingest_postings(df, details, wh.stored_postings(), latest, prefix)
            wh.append_postings(new.select(*schemas.NEW_POSTING_COLUMNS))
        df.unpersist()

    start_stream(file_stream(spark, details_path, schemas.JOB_DETAILS, max_files), keep_details, f"{checkpoint}/details", details_root)
    start_stream(file_stream(spark, responses_path, schemas.SEARCH_RESPONSES, max_files), ingest, f"{checkpoint}/responses")


def stream_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's landed responses into a new store; returns the postings it stored."""
    run = new_run_dir(spark, "stream-postings")
    wh = Warehouse(spark, f"{run}/warehouse", base=data_dir)
    stream_postings_into(
        wh,
        f"{data_dir.rstrip('/')}/search_responses*.parquet",
        f"{data_dir.rstrip('/')}/job_details*.parquet",
        f"{run}/checkpoint",
    )
    return spark.read.schema(schemas.RAW_JOBS).parquet(wh.path("raw_jobs")).select(*schemas.NEW_POSTING_COLUMNS)
