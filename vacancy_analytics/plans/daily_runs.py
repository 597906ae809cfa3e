"""Daily runs that survive a failed step: each step is tried again, and finished ones are never repeated.

A run has four steps: ``ingest``, ``extract``, ``sponsors`` and ``models``.  A
ledger on shared storage keeps a row for every step that finished.  A run that
is started again, by the same job or by a later one, goes on behind the last
finished step.  Steps may have stored part of their work when they fail: the
first two add only what the store lacks, and the other two replace tables that
become visible when they are complete.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancy_analytics.functions.dates import timestamp_literal
from vacancy_analytics.operators.postings import pending_postings
from vacancy_analytics.operators.rules import extract_with_rules
from vacancy_analytics.plans.ingest import run_ingest
from vacancy_analytics.plans.marts import publish_marts
from vacancy_analytics.plans.refresh import publish_register
from vacancy_analytics.plans.register import flag_postings
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.session import new_run_dir
from vacancy_analytics.sources.sinks import has_data_files

LEDGER = T.StructType().add("run_date", "date").add("step", "string").add("attempts", "integer").add("rows_stored", "long")


@dataclass
class Step:
    """What to do, and the stored table that it adds to, if any, to count its rows."""

    work: Callable[[], None]
    adds_to: Callable[[], DataFrame] | None = None


def extract_pending(wh: Warehouse, run_ts: dt.datetime) -> None:
    """Append an extraction by rules for every posting with a description that has none."""
    pending = pending_postings(wh.stored_postings(), wh.extractions(), "title", "description", "salary_raw")
    rows = extract_with_rules(pending).withColumn("id", F.xxhash64(F.lit("rules"), "raw_job_id"))
    wh.append_extractions(rows.withColumn("processed_at", timestamp_literal(run_ts)))


def daily_steps(wh: Warehouse, responses: DataFrame, details: DataFrame, register: DataFrame, run_ts: dt.datetime) -> dict[str, Step]:
    """The steps of one day, in order, over that day's ``responses``."""

    def sponsors() -> None:
        publish_register(wh, register)
        flag_postings(wh, run_ts)

    return {
        "ingest": Step(lambda: run_ingest(wh, responses, details, run_ts, new_run_dir(wh.spark, "daily-ingest")) and None, wh.stored_postings),
        "extract": Step(lambda: extract_pending(wh, run_ts), wh.extractions),
        "sponsors": Step(sponsors),
        "models": Step(lambda: publish_marts(wh.spark, wh.postings(), wh.extractions(), wh.path("marts")) and None),
    }


def finished_steps(spark: SparkSession, ledger: str) -> DataFrame:
    """Every finished step with the tries it took and the rows it added over all of them."""
    return spark.read.schema(LEDGER).parquet(ledger) if has_data_files(spark, ledger) else spark.createDataFrame([], LEDGER)


def run_steps(spark: SparkSession, ledger: str, run_date: dt.date, steps: dict[str, Step], tries: int = 2) -> None:
    """Do the steps of ``run_date`` that are not in the ledger yet; the last error ends the run when a step has failed ``tries`` times."""
    done = {r["step"] for r in finished_steps(spark, ledger).where(F.col("run_date") == run_date).collect()}
    for name, step in steps.items():
        if name in done:
            continue
        before = step.adds_to().count() if step.adds_to else None
        for attempt in range(1, tries + 1):
            try:
                step.work()
                break
            except Exception as error:
                if attempt == tries:
                    raise
                logging.getLogger(__name__).warning("%s of %s failed and is tried again: %s", name, run_date, error)
        added = step.adds_to().count() - before if step.adds_to else None
        spark.createDataFrame([(run_date, name, attempt, added)], LEDGER).coalesce(1).write.mode("append").parquet(ledger)
