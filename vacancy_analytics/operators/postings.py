"""Building blocks over stored postings and extractions.

Stored postings may hold exact repeated rows (replayed appends); rows with
the same id are identical, so one row per id is the posting.  Deduplication
is an aggregate on ``id``: it pre-aggregates map-side and leaves the data
hash-partitioned by ``id``, which the extraction join then reuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_postings(raw: DataFrame, *cols: str) -> DataFrame:
    """One row per posting id, carrying only ``cols`` (column pruning reaches the scan)."""
    keep = ["id"] + [c for c in cols if c != "id"]
    return raw.select(*keep).where(F.col("id").isNotNull()).dropDuplicates(["id"])


def array_length(c: str) -> Column:
    """Number of elements of an array column; a NULL array has 0."""
    return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(c)).cast("long")


def has_description(c: str = "description") -> Column:
    """Description neither NULL nor ''; blank-only text counts as present."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def extraction_pairs(
    raw: DataFrame,
    processed: DataFrame,
    posting_cols: list[str],
    extraction_cols: list[str],
    extraction_filter: Column | None = None,
) -> DataFrame:
    """Inner join of each extraction to the posting its ``raw_job_id`` names.

    Re-extractions give several pairs and orphans none.  The extraction id, if
    asked for, comes out as ``extraction_id``; the posting id as ``id``.
    """
    ex = processed
    if extraction_filter is not None:
        ex = ex.where(extraction_filter)
    ex_cols = [F.col("raw_job_id")] + [
        F.col("id").alias("extraction_id") if c == "id" else F.col(c) for c in extraction_cols
    ]
    ex = ex.select(*ex_cols).where(F.col("raw_job_id").isNotNull())
    postings = distinct_postings(raw, *posting_cols)
    return ex.join(postings, ex["raw_job_id"] == postings["id"], "inner")


def pending_postings(raw: DataFrame, processed: DataFrame, *cols: str) -> DataFrame:
    """Postings with a description and no stored extraction (anti-join on the id)."""
    postings = distinct_postings(raw.where(has_description()), *cols)
    done = processed.select(F.col("raw_job_id")).where(F.col("raw_job_id").isNotNull())
    return postings.join(done, postings["id"] == done["raw_job_id"], "left_anti")


def first_extraction(processed: DataFrame, *cols: str) -> DataFrame:
    """Each posting's first extraction by ``processed_at``, then extraction id."""
    keep = [c for c in cols if c not in ("raw_job_id",)]
    order = F.struct(F.col("processed_at"), F.col("id"))
    packed = F.struct(*[F.col(c) for c in keep])
    return (
        processed.where(F.col("raw_job_id").isNotNull())
        .groupBy("raw_job_id")
        .agg(F.min_by(packed, order).alias("_first"))
        .select("raw_job_id", *[F.col(f"_first.{c}").alias(c) for c in keep])
    )
