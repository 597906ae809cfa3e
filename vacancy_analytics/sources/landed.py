"""Readers for landed inputs: job-board search and detail responses, model replies.

Each reader takes the landing path and its format and applies the declared
(nested) schema, so no inference pass runs and a missing field reads NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancy_analytics import schemas


def _read(spark: SparkSession, path: str | list[str], schema, fmt: str) -> DataFrame:
    """One DataFrame over one or several landing paths (e.g. one folder per keyword or day)."""
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(paths)
    return reader.format(fmt).load(paths)


def read_search_responses(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Landed search responses: envelope plus the ``results`` array of hits."""
    return _read(spark, path, schemas.SEARCH_RESPONSES, fmt)


def read_job_details(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Landed job-detail responses: one fetch of one job's full description."""
    return _read(spark, path, schemas.JOB_DETAILS, fmt)


def read_model_replies(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Landed language-model replies (or client errors) per posting and attempt."""
    return _read(spark, path, schemas.MODEL_REPLIES, fmt)
