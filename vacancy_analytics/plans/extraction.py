"""Extraction jobs: parse landed model replies, store accepted rows, keep the rest for retry.

The reply set is parsed once and written to the run folder before anything is
counted or appended, so later steps read files instead of recomputing (and,
with a live model, no call is ever repeated by a second action).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics import schemas
from vacancy_analytics.operators import extraction as X
from vacancy_analytics.operators.model import call_model, recorded_answers
from vacancy_analytics.operators.postings import pending_postings as pending_ids
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.session import new_run_dir
from vacancy_analytics.sources.tables import conform_extractions as conform, read_table

DEFAULT_RUN_TS = dt.datetime(2026, 12, 30, 15, 0, 0)


def run_extraction(wh: Warehouse, replies: DataFrame, run_ts: dt.datetime, run_dir: str) -> dict[str, int]:
    """One extraction pass over ``replies`` against the warehouse's pending postings.

    Appends accepted rows to the extractions store and failed or rejected
    replies to the rejects store.  Only replies of postings pending at the
    start of the run are used; a posting extracted by an earlier run is never
    extracted twice.  Returns the run's counters.
    """
    spark = wh.spark
    pending = pending_ids(wh.stored_postings(), wh.extractions()).select("id")
    relevant = replies.join(pending, replies["raw_job_id"] == pending["id"], "left_semi")
    X.parse_replies(relevant).write.mode("errorifexists").parquet(f"{run_dir}/parsed")
    parsed = spark.read.parquet(f"{run_dir}/parsed")
    new_rows = X.new_extractions(pending, parsed, run_ts)
    new_rows.write.mode("errorifexists").parquet(f"{run_dir}/accepted")
    accepted = spark.read.parquet(f"{run_dir}/accepted")
    wh.append_extractions(accepted)
    wh.append_rejects(X.rejects_of(parsed))
    counts = parsed.groupBy("raw_job_id").agg(F.max(F.col("outcome") == "accepted").alias("ok")).agg(
        F.count(F.lit(1)).alias("attempted"), F.count_if("ok").alias("succeeded")
    ).first()
    return {
        "attempted": counts["attempted"],
        "succeeded": counts["succeeded"],
        "failed": counts["attempted"] - counts["succeeded"],
    }


def extract_postings(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Extraction job over a data folder's landed replies; returns the rows it stored."""
    run_dir = new_run_dir(spark, "extract")
    wh = Warehouse(spark, f"{run_dir}/warehouse", base=data_dir)
    run_extraction(wh, read_table(spark, data_dir, "model_replies"), run_ts, run_dir)
    return spark.read.parquet(wh.path("processed_jobs")).select(
        "id", "raw_job_id", "skills", "salary_min", "salary_max", "seniority", "work_mode",
        "experience_years", "sponsors_visa", "contract_type", "processed_at",
    )


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed model reply classified and parsed."""
    return X.parse_model_replies(read_table(spark, data_dir, "model_replies"))


def extraction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed reply that failed at the client or in parsing."""
    return X.extraction_rejects(read_table(spark, data_dir, "model_replies"))


def reply_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed replies per outcome."""
    return X.reply_failure_breakdown(read_table(spark, data_dir, "model_replies"))


def extraction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending postings attempted, succeeded and failed by the landed replies."""
    return X.extraction_outcomes(
        read_table(spark, data_dir, "raw_jobs"),
        read_table(spark, data_dir, "processed_jobs"),
        read_table(spark, data_dir, "model_replies"),
    )


def pending_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings that still need extraction."""
    return X.pending_postings(read_table(spark, data_dir, "raw_jobs"), read_table(spark, data_dir, "processed_jobs"))


def pending_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending postings per scrape date."""
    return X.pending_backlog_by_day(
        read_table(spark, data_dir, "raw_jobs"), read_table(spark, data_dir, "processed_jobs")
    )


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sponsoring, not sponsoring, contract and permanent counts over stored extractions."""
    return X.extraction_summary(read_table(spark, data_dir, "processed_jobs"))


def skills_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three skills of each stored extraction."""
    return X.skills_preview(read_table(spark, data_dir, "processed_jobs"))


def conform_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored extractions under the full schema, late columns defaulted."""
    return conform(read_table(spark, data_dir, "processed_jobs"))


def extract_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based extraction of every posting with a description (no model needed)."""
    from vacancy_analytics.operators.rules import extract_with_rules as rules

    return rules(read_table(spark, data_dir, "raw_jobs"))


def run_model_extraction(
    wh: Warehouse,
    client_factory,
    run_ts: dt.datetime,
    run_dir: str,
    attempt: int = 1,
    partitions: int | None = None,
) -> dict[str, int]:
    """Send every pending posting to the model once, land the replies, then extract from them.

    The replies are written before anything reads them, so each pending
    posting is sent once per run whatever happens downstream.
    """
    spark = wh.spark
    pending = X.pending_postings(wh.stored_postings(), wh.extractions())
    call_model(pending, client_factory, attempt, partitions).write.mode("errorifexists").parquet(
        f"{run_dir}/replies"
    )
    replies = spark.read.schema(schemas.MODEL_REPLIES).parquet(f"{run_dir}/replies")
    return run_extraction(wh, replies, run_ts, run_dir)


def run_in_rounds(
    wh: Warehouse, ask: Callable[[DataFrame, int], DataFrame], run_ts: dt.datetime, run_dir: str, runs: int
) -> DataFrame:
    """Send every pending posting to the model once in each of ``runs`` runs; returns every call made.

    ``ask`` turns pending postings and the number of the run into replies, such
    as ``call_model`` with a client.  Each run's replies are landed before they
    are parsed, so reading them again repeats no call; accepted ones are stored,
    and only postings without one are sent again.
    """
    for attempt in range(1, runs + 1):
        pending = X.pending_postings(wh.stored_postings(), wh.extractions())
        ask(pending, attempt).write.parquet(f"{run_dir}/replies/{attempt}")
        replies = wh.spark.read.schema(schemas.MODEL_REPLIES).parquet(f"{run_dir}/replies/{attempt}")
        run_extraction(wh, replies, run_ts, f"{run_dir}/runs/{attempt}")
    parsed = wh.spark.read.parquet(*(f"{run_dir}/runs/{n}/parsed" for n in range(1, runs + 1)))
    return parsed.select("raw_job_id", "attempt", "reply", "error", (F.col("outcome") == "accepted").alias("accepted"))


def model_extraction_run(
    spark: SparkSession, data_dir: str, runs: int = 3, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Extract pending postings with the recorded answers of a model client, trying failures again in later runs."""
    run_dir = new_run_dir(spark, "model-extraction")
    wh = Warehouse(spark, f"{run_dir}/warehouse", base=data_dir)
    recorded = read_table(spark, data_dir, "recorded_replies")
    return run_in_rounds(wh, lambda pending, attempt: recorded_answers(pending, recorded, attempt), run_ts, run_dir, runs)
