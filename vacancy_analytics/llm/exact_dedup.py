"""Exact deduplication of documents by streaming them into keyed state.

The state keeps one entry for each distinct text, for good: its digest, how
many documents had it, and which of them stays (its id and a locator, by which
the text can be read again).  It lives in RocksDB on the executors' disks
and is saved to the work folder after every micro-batch.  Digests that were met more than once are
then checked against the full texts, so that two texts which only share a digest are never merged.

Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics.llm.texts import COMMON_SHARE, ROW, chosen, join_groups, numbered
from vacancy_analytics.session import new_run_dir, staged, stateful_session

#: Texts of groups with more rows than this are compared in ``FOLDS`` parts before they meet.
LARGE_GROUP, FOLDS = 100, 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column | str) -> Column:
    """``text`` with A-Z lower-cased and all other characters as they are; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster than translate() and does the same to texts of ASCII characters only.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def _fold_into_state(entries: DataFrame, folder: str) -> DataFrame:
    """``(digest, size, last)`` as each micro-batch left them, with all ``entries`` folded into RocksDB state as a stream.

    ``last`` is the greatest ``(doc_id, row)``.  State never expires, and a
    stream that is started again on the same ``folder`` goes on from there.
    """
    spark = entries.sparkSession
    arriving, totals = f"{folder}/arriving", f"{folder}/totals"
    entries.write.mode("append").parquet(arriving)
    stream = stateful_session(spark).readStream.schema(entries.schema).parquet(arriving)
    state = stream.groupBy("digest").agg(F.count(F.lit(1)).alias("size"), F.max(F.struct("doc_id", ROW)).alias("last"))

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{totals}/batch={batch}")

    query = state.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", f"{folder}/state")
    query.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(state.schema).parquet(totals)


def _clashing_digests(texts: DataFrame) -> DataFrame:
    """The digests in ``texts`` (``digest``, ``size`` of its group, ``full`` text) that stand for more than one text.

    Each task folds a digest's texts to the least and the greatest.  Those of a
    large group meet in ``FOLDS`` parts first, so that no task gathers one from every other.
    """
    large = F.col("size") > LARGE_GROUP
    part = F.when(large, F.pmod(F.spark_partition_id(), F.lit(FOLDS))).otherwise(0)
    parts = (
        texts.withColumn("part", part)
        .groupBy("digest", "part")
        .agg(F.max("size").alias("size"), F.min("full").alias("least"), F.max("full").alias("greatest"))
    )
    ends = parts.select(
        "digest",
        (F.col("least") != F.col("greatest")).alias("differ"),
        F.when(large, F.col("least")).alias("least"),
        F.when(large, F.col("greatest")).alias("greatest"),
    )
    whole = ends.groupBy("digest").agg(F.max("differ").alias("differ"), F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    return whole.where("differ OR least <> greatest").select("digest")


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256_hex, common_share: int = COMMON_SHARE) -> DataFrame:
    """Which document of each group of equal texts stays, for every row of ``docs``.

    ``docs`` has a locator for each row: a unique value that is the same in every
    scan, such as the number that ``numbered`` documents have.
    Returns the locator, ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``digest``.  Texts are equal when they are identical after lower-casing
    A-Z; null counts as empty.  The greatest ``doc_id`` stays (null ids come
    last), and of rows that repeat it the one with the greatest locator, so
    exactly one row of each group stays.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "exact-dedup")
    entries = docs.select(ROW, "doc_id", digest(normalised("text")).alias("digest"))
    saved = _fold_into_state(entries, folder)
    arrived = spark.read.schema(entries.schema).parquet(f"{folder}/arriving")
    newest = saved.groupBy("digest").agg(F.max("size").alias("size"), F.max("last").alias("last"))
    seen = join_groups(arrived, newest, "digest", "size", common_share).select(ROW, "doc_id", "digest", "size", "last")

    # Every text is read again, and those behind digests that were met more than once are found
    # by locator, which no group of copies shares.
    texts = docs.select(ROW, normalised("text").alias("full"))
    again = texts.join(seen.where("size > 1").select(ROW, "digest", "size"), ROW)
    clashes = staged(_clashing_digests(again), "digest-clashes")
    if not clashes.isEmpty():
        apart = staged(seen.join(clashes, "digest").select(ROW, "doc_id", "digest").join(texts, ROW), "digest-clashes")
        groups = apart.groupBy("digest", "full").agg(F.count(F.lit(1)).alias("size"), F.max(F.struct("doc_id", ROW)).alias("last"))
        parted = apart.join(groups, ["digest", "full"]).select(ROW, "doc_id", "digest", "size", "last")
        seen = seen.join(clashes, "digest", "left_anti").unionByName(parted)
    return seen.select(
        ROW,
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col(ROW) == F.col(f"last.{ROW}")).alias("kept"),
        "digest",
    )


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts (see ``find_copies``)."""
    rows = numbered(docs)
    return chosen(rows, find_copies(rows).where("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored document, which copy of its text stays."""
    # A file and the row's place in it stay the same however a later scan is split over executors.
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias(ROW)
    found = find_copies(spark.read.parquet(f"{data_dir}/documents.parquet").select(place, "doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
