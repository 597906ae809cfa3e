"""Shared pieces of the streaming jobs.

Each micro-batch writes its rows to a folder of its own below the stream's
output, so a batch that runs again replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vacancy_analytics.sources.sinks import COMPLETE_MARKER, has_data_files, list_dirs, path_exists, touch_marker


#: Bytes of files that one micro-batch takes when a stream works through a history of many files.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """A stream over Parquet files landing at ``path`` (a folder or a glob).

    A micro-batch takes at most ``max_files`` files or, without that, files of about ``max_bytes``.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(path)


def start_stream(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    output: str | None = None,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery | None:
    """Run ``batch_fn`` over the stream's micro-batches, resumable from ``checkpoint``.

    With ``every`` unset, everything available now is processed and the call
    returns when done (a scheduled catch-up run).  With ``every`` (such as
    ``"1 minute"``) the query keeps running on that trigger and is returned.

    ``output`` is the folder whose batches this stream numbers.  A new checkpoint
    would number them from zero again and mix with those already there, so that
    is refused.
    """
    spark = stream.sparkSession
    if output and has_data_files(spark, output) and not has_data_files(spark, f"{checkpoint}/offsets"):
        raise ValueError(
            f"{output} holds batches of a stream, but {checkpoint} has no progress to resume; "
            "use the checkpoint they were written with, or a new output folder"
        )
    writer = (
        stream.writeStream.outputMode(output_mode).foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    )
    if every is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime=every).start()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch_id=N``, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def all_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of all micro-batches with their ``batch_id`` (empty when there are none)."""
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(root) if has_data_files(spark, root) else spark.createDataFrame([], schema)


def newest(rows: DataFrame, schema: T.StructType, key: str) -> DataFrame:
    """Each ``key`` with its columns as the last micro-batch that changed it wrote them."""
    newest = F.max_by(F.struct(*schema.fieldNames()), "batch_id").alias("newest")
    return rows.groupBy(F.col(key).alias("_key")).agg(newest).select("newest.*")


def added_up(rows: DataFrame, schema: T.StructType, key: str) -> DataFrame:
    """Each ``key`` with the sums of its other columns, for micro-batches that write what they add."""
    return rows.groupBy(key).agg(*(F.sum(c).alias(c) for c in schema.fieldNames() if c != key))


def write_changes(
    changed: DataFrame, root: str, batch_id: int, schema: T.StructType, key: str, merge_every: int, merged: Callable = newest
) -> None:
    """Write the groups that one micro-batch changed; every ``merge_every``-th one writes all groups.

    ``merged`` makes one row of what several micro-batches wrote for a group.

    Batches lie in spans of ``merge_every``, each with a folder of its own that
    begins with all groups so far.  Readers therefore need the last span only,
    however long the stream has run, and earlier ones may be expired.
    """
    span = batch_id - batch_id % merge_every
    if batch_id == span > 0:
        earlier = all_batches(changed.sparkSession, _span_folder(root, span - merge_every), schema)
        changed = merged(earlier.unionByName(changed.withColumn("batch_id", F.lit(batch_id).cast("long"))), schema, key)
    write_batch(changed, _span_folder(root, span), batch_id)
    if batch_id == span:
        touch_marker(changed.sparkSession, f"{_span_folder(root, span)}/batch_id={span}/{COMPLETE_MARKER}")


def _span_folder(root: str, first: int) -> str:
    return f"{root}/from-{first:012d}"


def latest_groups(spark: SparkSession, root: str, schema: T.StructType, key: str, merged: Callable = newest) -> DataFrame:
    """All groups that ``write_changes`` wrote below ``root``, as they are now."""
    firsts = (int(name.removeprefix("from-")) for name in reversed(list_dirs(spark, root)))
    whole = (n for n in firsts if path_exists(spark, f"{_span_folder(root, n)}/batch_id={n}/{COMPLETE_MARKER}"))
    return merged(all_batches(spark, _span_folder(root, next(whole, 0)), schema), schema, key)
