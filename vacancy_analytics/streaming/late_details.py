"""Streaming ingest for job boards whose details come days after the search hit.

Hits and details are one stream of events, folded into state for each URL: its
first hit and its first usable detail.  A posting is stored once, as soon as it
has both, or without a description when details have come in beyond its wait.
Until then it waits.  Every micro-batch lists the postings that it settled and
those that still wait, which are no more than the hits of one wait.

A micro-batch that runs again starts from the list that the one before it left,
and the store takes no URL twice, so a restart neither loses nor repeats postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancy_analytics import schemas
from vacancy_analytics.functions import POSTING_URL_PREFIX, clean_text, posting_url
from vacancy_analytics.operators import ingest as I
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.session import staged, stateful_session
from vacancy_analytics.sources.sinks import list_dirs
from vacancy_analytics.streaming.common import file_stream, start_stream, write_batch

MAX_WAIT = "3 days"
_HIT = T.StructType([
    *(schemas.SEARCH_RESPONSES[c] for c in ("fetched_at", "response_id")), T.StructField("position", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
    *(schemas.SEARCH_HIT[c] for c in ("jobTitle", "employerName", "locationName", "minimumSalary", "maximumSalary")),
])
_DETAIL = T.StructType().add("fetched_at", "timestamp_ntz").add("text", "string")
#: A posting: first hit, first usable detail, when the newest detail was fetched that the stream had seen, and whether the wait is over.
_POSTING = T.StructType().add("url", "string").add("hit", _HIT).add("detail", _DETAIL).add("details_until", "timestamp_ntz").add("settled", "boolean")


def _events(hits: DataFrame, details: DataFrame, prefix: str) -> DataFrame:
    text = F.substring(clean_text("jobDescription"), 1, I.STORED_DESCRIPTION_CHARS)
    found = I.candidate_hits(hits, prefix).select("url", F.struct(*_HIT.fieldNames()).alias("hit"), F.lit(None).cast(_DETAIL).alias("detail"))
    told = details.where("status = 200 AND jobId IS NOT NULL").select(
        posting_url("jobId", prefix).alias("url"), F.lit(None).cast(_HIT).alias("hit"), F.struct("fetched_at", text.alias("text")).alias("detail")
    )
    return found.unionByName(told.where("detail.text <> ''"))


def _store(wh: Warehouse, postings: DataFrame, in_time: Column) -> None:
    """Append the postings whose URL is not stored yet."""
    new = postings.join(I.stored_urls_among(wh.stored_postings(), postings), "url", "left_anti")
    rows = new.select("url", "hit.*", F.when(in_time, F.col("detail.text")).alias("text"))
    wh.append_postings(I.posting_rows(rows, "text", F.col("fetched_at")).select(*schemas.NEW_POSTING_COLUMNS))


def _waiting(spark: SparkSession, root: str, batch: int) -> DataFrame:
    """Postings that still waited after a micro-batch."""
    if batch < 0:
        return spark.createDataFrame([], _POSTING).drop("settled")
    return spark.read.schema(_POSTING).parquet(f"{root}/batch_id={batch}").where("NOT settled").drop("settled")


def _in_time(max_wait: str) -> Column:
    return F.coalesce(F.col("detail.fetched_at") <= F.col("hit.fetched_at") + F.expr(f"INTERVAL {max_wait}"), F.lit(False))


def stream_late_details_into(
    wh: Warehouse, responses_path: str, details_path: str, root: str, checkpoint: str, max_wait: str = MAX_WAIT,
    prefix: str = POSTING_URL_PREFIX, max_files: int | None = None, every: str | None = None,
):
    """Store postings from search responses and details as they land; waiting ones are listed under ``root``.

    Both are taken in the order they land, which is that of ``fetched_at``.  The first hit of a URL counts, and of its
    details with a text the first (of several at once the smallest text), if it came no later
    than ``max_wait`` after the hit.
    """
    session = stateful_session(wh.spark)
    responses = file_stream(session, responses_path, schemas.SEARCH_RESPONSES, max_files)
    details = file_stream(session, details_path, schemas.JOB_DETAILS, max_files)
    state = _events(responses, details, prefix).groupBy("url").agg(
        F.min("hit").alias("hit"), F.min("detail").alias("detail"), F.max("detail.fetched_at").alias("details_until")
    )

    def settle(changed: DataFrame, batch: int) -> None:
        changed = staged(changed, "late-details")
        before = _waiting(changed.sparkSession, root, batch - 1)
        open_ = changed.where("hit IS NOT NULL").unionByName(before.join(changed, "url", "left_anti"))
        until = changed.unionByName(before).agg(F.max("details_until")).first()[0]
        over = F.lit(until).cast("timestamp_ntz") > F.col("hit.fetched_at") + F.expr(f"INTERVAL {max_wait}")
        settled = F.col("detail").isNotNull() | F.coalesce(over, F.lit(False))
        listed = open_.withColumn("details_until", F.lit(until).cast("timestamp_ntz")).withColumn("settled", settled)
        write_batch(listed, root, batch)
        _store(wh, wh.spark.read.schema(_POSTING).parquet(f"{root}/batch_id={batch}").where("settled"), _in_time(max_wait))

    return start_stream(state, settle, checkpoint, root, every, "update")


def store_waiting(wh: Warehouse, root: str, max_wait: str = MAX_WAIT) -> None:
    """Store what still waits without a description, once no more details will land."""
    last = max((int(name.removeprefix("batch_id=")) for name in list_dirs(wh.spark, root)), default=-1)
    _store(wh, _waiting(wh.spark, root, last), _in_time(max_wait))
