"""Streaming extraction: parse model replies as they land and store accepted rows once per posting.

Replies may land in any order.  Each micro-batch keeps, with its attempt, the
lowest accepted reply it holds for a posting; readers take the lowest of all
batches, so the result is that of reading all replies at once.  A posting
stored before the stream started is never extracted again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancy_analytics import schemas
from vacancy_analytics.operators import extraction as X
from vacancy_analytics.operators.postings import pending_postings
from vacancy_analytics.session import new_run_dir
from vacancy_analytics.sources.tables import read_table
from vacancy_analytics.streaming.common import BATCH_BYTES, all_batches, file_stream, start_stream, write_batch

#: Stored rows of a micro-batch: extractions with the attempt they come from.
CANDIDATES = T.StructType([*schemas.PROCESSED_JOBS.fields, T.StructField("attempt", T.IntegerType())])


def stream_extractions_into(
    spark: SparkSession,
    replies_path: str,
    postings: DataFrame,
    stored_extractions: DataFrame,
    root: str,
    checkpoint: str,
    max_files: int | None = 1,
) -> None:
    """Run the extraction stream; accepted rows go to ``root/extractions``, the rest to ``root/rejects``.

    A micro-batch looks up only the postings that its replies name.  Each one
    scans the stored postings for that, so a long history is read in
    micro-batches of many files (``max_files=None``), not file by file.
    """
    ex_root, rej_root = f"{root}/extractions", f"{root}/rejects"

    def batch(df: DataFrame, batch_id: int) -> None:
        named = df.select(F.col("raw_job_id").alias("id")).distinct()
        pending = pending_postings(postings.join(named, "id", "left_semi"), stored_extractions).select("id")
        relevant = df.join(pending, df["raw_job_id"] == pending["id"], "left_semi")
        parsed = X.parse_replies(relevant).persist()
        run_ts = df.agg(F.max("requested_at").alias("t")).first()["t"] or dt.datetime(1970, 1, 1)
        write_batch(X.chosen_extractions(pending, parsed, run_ts), ex_root, batch_id)
        write_batch(X.rejects_of(parsed), rej_root, batch_id)
        parsed.unpersist()

    start_stream(file_stream(spark, replies_path, schemas.MODEL_REPLIES, max_files, BATCH_BYTES), batch, checkpoint, ex_root)


def streamed_extractions(spark: SparkSession, root: str) -> DataFrame:
    """The extractions stored by the stream: each posting's lowest accepted attempt."""
    found = all_batches(spark, f"{root}/extractions", CANDIDATES)
    best = found.groupBy("raw_job_id").agg(F.min_by(F.struct(*schemas.PROCESSED_JOBS.fieldNames()), "attempt").alias("best"))
    return best.select("best.*")


def stream_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's model replies into new extractions; returns the rows stored."""
    run = new_run_dir(spark, "stream-extractions")
    stream_extractions_into(
        spark,
        f"{data_dir.rstrip('/')}/model_replies*.parquet",
        read_table(spark, data_dir, "raw_jobs"),
        read_table(spark, data_dir, "processed_jobs"),
        run,
        f"{run}/checkpoint",
        max_files=None,
    )
    return streamed_extractions(spark, run).select(
        "id", "raw_job_id", *schemas.EXTRACTION_FIELDS, "processed_at"
    )
