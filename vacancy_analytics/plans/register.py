"""Register jobs: load a published register CSV, and flag postings durably.

Loading writes the new register as a new version and publishes it only when
the file was read completely and gave at least one row; otherwise the
previous register keeps being served.  Flagging appends the ids of newly
matched postings to ``sponsor_matches``; the posting flag is the stored flag
OR a recorded match, so a set flag is never cleared and no file is rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics.functions.dates import timestamp_literal
from vacancy_analytics.operators.postings import distinct_postings
from vacancy_analytics.operators.sponsors import current_register, match_flags, register_keys
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.session import new_run_dir
from vacancy_analytics.sources.register_csv import normalize_register, read_register_csv
from vacancy_analytics.sources.sinks import (
    COMPLETE_MARKER,
    touch_marker,
    new_version_name,
    path_exists,
)

REGISTER_COLUMNS = ["organisation", "town", "county", "type_rating", "route", "updated_at"]


def load_register(wh: Warehouse, csv_path: str, loaded_at: dt.datetime) -> bool:
    """Load a register CSV into the warehouse; True when a new register was published."""
    spark = wh.spark
    if not path_exists(spark, csv_path):
        return False
    rows = normalize_register(read_register_csv(spark, csv_path), loaded_at).withColumn(
        "snapshot_date", F.to_date(timestamp_literal(loaded_at))
    )
    version = f"{wh.path('register')}/{new_version_name()}"
    target = f"{version}/sponsor_register"
    rows.write.mode("errorifexists").parquet(target)
    written = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if written == 0:
        return False
    touch_marker(spark, f"{version}/{COMPLETE_MARKER}")
    return True


def register_of(wh: Warehouse) -> DataFrame:
    """The register currently served by the warehouse, in register columns."""
    return wh.register().select(*REGISTER_COLUMNS)


def flag_postings(wh: Warehouse, run_ts: dt.datetime) -> int:
    """Record matches of not-yet-flagged postings against the current register; returns new matches."""
    spark = wh.spark
    postings = wh.postings().where(~F.coalesce(F.col("on_sponsor_register"), F.lit(False)))
    keys = register_keys(current_register(wh.register()))
    matched = match_flags(distinct_postings(postings, "company"), keys).where(F.col("_matched"))
    new = matched.select(F.col("id").alias("raw_job_id"), timestamp_literal(run_ts).alias("matched_at"))
    staged = f"{new_run_dir(spark, 'flag')}/matches"
    new.write.mode("errorifexists").parquet(staged)
    staged_df = spark.read.parquet(staged)
    n = staged_df.count()
    if n:
        wh.append_matches(staged_df)
    return n


def flag_register_matches(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Flag a data folder's postings against its newest register; returns each posting's flag."""
    run_ts = run_ts or dt.datetime(2026, 12, 30, 15, 0, 0)
    run_dir = new_run_dir(spark, "flag")
    wh = Warehouse(spark, f"{run_dir}/warehouse", base=data_dir)
    flag_postings(wh, run_ts)
    return distinct_postings(wh.postings(), "company", "on_sponsor_register").select(
        "id", "company", F.coalesce(F.col("on_sponsor_register"), F.lit(False)).alias("on_sponsor_register")
    )
