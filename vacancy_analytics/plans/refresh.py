"""The daily refresh: ingest, extract, reload the register, flag employers, rebuild marts.

One call runs the whole day in order against one warehouse.  Each step reads
what the previous steps stored, every write is an append or a published
version, and rerunning a day with the same inputs adds nothing, so a failed
run can simply be started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vacancy_analytics.functions.dates import timestamp_literal
from vacancy_analytics.functions import POSTING_URL_PREFIX
from vacancy_analytics.operators.sponsors import current_register
from vacancy_analytics.plans.extraction import run_extraction
from vacancy_analytics.plans.ingest import run_ingest
from vacancy_analytics.plans.marts import publish_marts, read_marts
from vacancy_analytics.plans.register import flag_postings, load_register
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.session import new_run_dir
from vacancy_analytics.sources.sinks import publish
from vacancy_analytics.sources.tables import read_table

DEFAULT_RUN_TS = dt.datetime(2026, 12, 30, 13, 0, 0)


def publish_register(wh: Warehouse, register: DataFrame) -> None:
    """Publish already-loaded register rows (newest snapshot) as the warehouse's register."""
    publish(wh.spark, wh.path("register"), {"sponsor_register": current_register(register)})


def run_daily_refresh(
    wh: Warehouse,
    responses: DataFrame,
    details: DataFrame,
    replies: DataFrame,
    run_ts: dt.datetime,
    run_dir: str,
    register_csv: str | None = None,
    register_rows: DataFrame | None = None,
    prefix: str = POSTING_URL_PREFIX,
) -> dict[str, int]:
    """Run one day; returns the day's counters."""
    spark = wh.spark
    new_postings, _ = run_ingest(wh, responses, details, run_ts, f"{run_dir}/ingest", prefix)
    counters = {"postings_ingested": new_postings.count()}
    outcome = run_extraction(wh, replies, run_ts, f"{run_dir}/extract")
    counters.update({f"extraction_{k}": v for k, v in outcome.items()})
    if register_csv is not None:
        counters["register_published"] = int(load_register(wh, register_csv, run_ts))
    elif register_rows is not None:
        publish_register(wh, register_rows)
        counters["register_published"] = 1
    counters["postings_flagged"] = flag_postings(wh, run_ts)
    store = wh.path("marts")
    publish_marts(spark, wh.postings(), wh.extractions(), store)
    for name, df in read_marts(spark, store).items():
        counters[f"mart_{name}_rows"] = df.count()
    return counters


def daily_refresh(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Run the daily refresh over a data folder's stored tables and landed inputs; returns its counters."""
    run = new_run_dir(spark, "refresh")
    wh = Warehouse(spark, f"{run}/warehouse", base=data_dir)
    counters = run_daily_refresh(
        wh,
        read_table(spark, data_dir, "search_responses"),
        read_table(spark, data_dir, "job_details"),
        read_table(spark, data_dir, "model_replies"),
        run_ts,
        run,
        register_rows=read_table(spark, data_dir, "sponsor_register"),
    )
    rows = [(k, int(v)) for k, v in counters.items()]
    return spark.createDataFrame(rows, "step string, value bigint").withColumn("run_ts", timestamp_literal(run_ts))
