"""Writers: appends, atomically published snapshots and CSV export.

Parquet has no transactions, so a table that is replaced as a whole is
written as a new version folder and becomes visible only once a completion
marker exists in it.  Readers pick the newest complete version; a failed or
partial write is never seen and the previous version keeps being served.
File-system calls go through Hadoop's FileSystem API, so the same code works
on local disk, HDFS or object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPLETE_MARKER = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one Parquet data file (at any depth)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def touch_marker(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def new_version_name() -> str:
    """A version folder name that sorts by creation time."""
    return f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write several tables as one new version under ``root`` and publish them together.

    Returns the version folder.  The completion marker is written last, so
    readers see either all tables of the version or none of them.
    """
    version = f"{root.rstrip('/')}/{new_version_name()}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{version}/{name}")
    touch_marker(spark, f"{version}/{COMPLETE_MARKER}")
    return version


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder under ``root``, or None."""
    for name in reversed(list_dirs(spark, root)):
        candidate = f"{root.rstrip('/')}/{name}"
        if name.startswith("v=") and path_exists(spark, f"{candidate}/{COMPLETE_MARKER}"):
            return candidate
    return None


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """All complete version folders under ``root``, oldest first, for tables that are published in parts."""
    versions = [f"{root.rstrip('/')}/{name}" for name in list_dirs(spark, root) if name.startswith("v=")]
    return [v for v in versions if path_exists(spark, f"{v}/{COMPLETE_MARKER}")]


def read_published(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame | None:
    """Table ``name`` of the newest complete version under ``root``, or None."""
    version = latest_version(spark, root)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{version}/{name}")


def append(df: DataFrame, path: str, looked_up_by: tuple[str, ...] = ()) -> None:
    """Append rows to an append-only Parquet store.

    The columns ``looked_up_by`` get Bloom filters, sized by the values that each row group has.
    """
    writer = df.write.mode("append").option("parquet.bloom.filter.adaptive.enabled", "true")
    for column in looked_up_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)


def export_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a result as CSV files; arrays become compact JSON text.

    Quotes are doubled and fields with commas, quotes or line breaks are
    quoted, so text survives a round trip.  NULL is written as an empty field
    and '' as a quoted empty string, so the two stay apart.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("array", "map", "struct"):
            c = F.to_json(c)
        elif f.dataType.typeName() == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        elif f.dataType.typeName() != "string":
            c = c.cast("string")
        cols.append(c.alias(f.name))
    (
        df.select(*cols)
        .write.mode("errorifexists")
        .option("header", header)
        .option("escape", '"')
        .option("quote", '"')
        .option("quoteAll", False)
        .option("escapeQuotes", True)
        .option("nullValue", None)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Stands in, while reading, for a quoted empty field so it is not folded into NULL.
_EMPTY_MARK = "\u0001empty\u0001"


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV written by :func:`export_csv` back with every column as text.

    An unquoted empty field reads as NULL and a quoted empty one as ''.
    """
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.select(
        *[F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in columns]
    )
