"""Reader for the published sponsor-register CSV.

The file is UTF-8 with a byte-order mark and a header row; fields are quoted
with doubled inner quotes and may hold commas and line breaks.  Columns are
picked by header name, so reordered or extra columns do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancy_analytics.functions.dates import timestamp_literal

# Header names of the published register and the register column each fills.
REGISTER_HEADERS = {
    "Organisation Name": "organisation",
    "Town/City": "town",
    "County": "county",
    "Type & Rating": "type_rating",
    "Route": "route",
}


def read_register_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw register records, one string column per header, NULL where absent.

    ``multiLine`` is needed for quoted line breaks; it makes each file one
    task, which suits a register of a few hundred thousand rows.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    present = {c.lstrip("\ufeff"): c for c in raw.columns}
    cols = []
    for header, name in REGISTER_HEADERS.items():
        if header in present:
            cols.append(F.col(f"`{present[header]}`").cast(T.StringType()).alias(name))
        else:
            cols.append(F.lit(None).cast(T.StringType()).alias(name))
    return raw.select(*cols)


def normalize_register(records: DataFrame, loaded_at) -> DataFrame:
    """Register rows: NULL fields become '', empty names are dropped, nothing trimmed.

    Blank-only names are kept (they are not ''), and repeated records stay.
    """
    out = records.select(*[F.coalesce(F.col(n), F.lit("")).alias(n) for n in REGISTER_HEADERS.values()])
    return out.where(F.col("organisation") != "").withColumn(
        "updated_at", timestamp_literal(loaded_at)
    )
