"""Streaming register flags: flag postings against the newest register as they arrive.

The register is read afresh in every micro-batch, so a newly published
snapshot is used without restarting.  Earlier flags are read only when the
register changed.  When the newest snapshot changed since
the previous batch, postings seen earlier and not yet flagged are matched
again; flags are only ever added, so a set flag is never cleared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancy_analytics import schemas
from vacancy_analytics.operators.sponsors import current_register, match_flags, register_keys
from vacancy_analytics.session import new_run_dir, stateful_session
from vacancy_analytics.sources.tables import read_table
from vacancy_analytics.streaming.common import BATCH_BYTES, all_batches, file_stream, start_stream, write_batch

FLAGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("on_sponsor_register", T.BooleanType()),
        T.StructField("register_date", T.DateType()),
    ]
)


def stream_register_flags_into(
    spark: SparkSession,
    postings_path: str,
    read_register: Callable[[], DataFrame],
    root: str,
    checkpoint: str,
    max_files: int | None = 1,
) -> None:
    """Run the flagging stream; ``read_register`` returns the register as currently published.

    Each micro-batch reads the register, so a long history is read in
    micro-batches of many files (``max_files=None``), not file by file.
    """

    def batch(fresh: DataFrame, batch_id: int) -> None:
        earlier = all_batches(spark, root, FLAGS).where(F.col("batch_id") < batch_id)
        register = current_register(read_register())
        newest = register.agg(F.max("snapshot_date").alias("d")).first()["d"]
        keys = register_keys(register)
        flagged = match_flags(fresh, keys).select(
            "id", "company",
            (F.coalesce(F.col("on_sponsor_register"), F.lit(False)) | F.col("_matched")).alias("on_sponsor_register"),
            F.lit(newest).cast("date").alias("register_date"),
        )
        prior = earlier.agg(F.max("register_date").alias("d")).first()["d"] if batch_id > 0 else None
        if prior is not None and newest is not None and newest > prior:
            state = earlier.groupBy("id").agg(F.first("company").alias("company"), F.max("on_sponsor_register").alias("f"))
            upgraded = match_flags(state.where(~F.col("f")), keys).where(F.col("_matched")).select(
                "id", "company", F.lit(True).alias("on_sponsor_register"), F.lit(newest).cast("date").alias("register_date")
            )
            flagged = flagged.unionByName(upgraded)
        write_batch(flagged, root, batch_id)

    # Streaming deduplication hands every posting id to exactly one micro-batch
    # (a replayed batch gets the same ids again), so no batch re-reads history.
    new_ids = (
        file_stream(stateful_session(spark), postings_path, schemas.RAW_JOBS, max_files, BATCH_BYTES)
        .select("id", "company", "on_sponsor_register")
        .where(F.col("id").isNotNull())
        .dropDuplicates(["id"])
    )
    start_stream(new_ids, batch, checkpoint, root)


def flags_of(spark: SparkSession, root: str) -> DataFrame:
    """One row per posting: true once any batch flagged it."""
    return all_batches(spark, root, FLAGS).groupBy("id").agg(F.max("on_sponsor_register").alias("on_sponsor_register"))


def stream_register_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's postings through register flagging; returns each posting's flag."""
    run = new_run_dir(spark, "stream-flags")
    stream_register_flags_into(
        spark,
        f"{data_dir.rstrip('/')}/raw_jobs*.parquet",
        lambda: read_table(spark, data_dir, "sponsor_register"),
        f"{run}/flags",
        f"{run}/checkpoint",
        max_files=None,
    )
    return flags_of(spark, f"{run}/flags")
