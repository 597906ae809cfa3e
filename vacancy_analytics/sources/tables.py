"""Typed scans of stored tables.

Tables are read with their declared schema, so files written before a late
column existed read it as NULL (the schema is conformed on read), and the
optimizer prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics import schemas


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in a data folder: ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``data_dir`` under its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_paths(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """Scan several Parquet locations of one table as one DataFrame."""
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def conform_extractions(processed: DataFrame) -> DataFrame:
    """Stored extractions under the full current schema.

    ``sponsors_visa`` did not exist in early files; those rows read NULL and
    take the column's default, false.  ``contract_type`` stays NULL.
    """
    cols = [
        "id", "raw_job_id", "skills", "salary_min", "salary_max", "seniority", "work_mode",
        "experience_years", "sponsors_visa", "contract_type", "processed_at",
    ]
    return processed.select(
        *[
            F.coalesce(F.col(c), F.lit(False)).alias(c) if c == "sponsors_visa" else F.col(c)
            for c in cols
        ]
    )
