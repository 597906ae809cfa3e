"""Mart jobs: compute the analytic marts and replace the stored copies in full.

Each mart is written as a new version folder and published by a completion
marker, so a reader sees the previous complete mart until the new one is
whole.  ``rebuild_marts`` publishes all four under one marker, so they are
replaced together.  ``store`` is a folder on shared storage; by default it is
below the session's checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics.functions.ordering import sort_columns

from vacancy_analytics.operators import marts
from vacancy_analytics.session import work_dir
from vacancy_analytics.sources.sinks import latest_version, publish, read_published
from vacancy_analytics.sources.tables import read_table

MART_ORDERS = {
    "skill_demand": marts.SKILL_DEMAND_ORDER,
    "salary_bands": marts.SALARY_BANDS_ORDER,
    "sponsor_jobs": marts.SPONSOR_JOBS_ORDER,
    "job_volume": marts.JOB_VOLUME_ORDER,
}


def default_store(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/marts"


def compute_marts(raw: DataFrame, processed: DataFrame) -> dict[str, DataFrame]:
    """The four marts as lazy DataFrames."""
    return {
        "skill_demand": marts.skill_demand(processed),
        "salary_bands": marts.salary_bands(raw, processed),
        "sponsor_jobs": marts.sponsor_jobs(raw, processed),
        "job_volume": marts.job_volume(raw),
    }


def _replace_one(spark: SparkSession, data_dir: str, name: str, store: str | None) -> DataFrame:
    raw = read_table(spark, data_dir, "raw_jobs")
    processed = read_table(spark, data_dir, "processed_jobs")
    root = f"{store or default_store(spark)}/{name}"
    publish(spark, root, {name: compute_marts(raw, processed)[name]})
    return read_published(spark, root, name).orderBy(*sort_columns(MART_ORDERS[name]))


def skill_demand(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Replace the skill-demand mart and return it, most-mentioned first."""
    return _replace_one(spark, data_dir, "skill_demand", store)


def salary_bands(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Replace the salary-bands mart and return it, highest mean midpoint first."""
    return _replace_one(spark, data_dir, "salary_bands", store)


def sponsor_jobs(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Replace the sponsor-jobs mart and return it, newest posting date first."""
    return _replace_one(spark, data_dir, "sponsor_jobs", store)


def job_volume(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Replace the job-volume mart and return it, newest date first."""
    return _replace_one(spark, data_dir, "job_volume", store)


def publish_marts(spark: SparkSession, raw: DataFrame, processed: DataFrame, store: str) -> str:
    """Write all four marts as one version and publish them together; returns the version."""
    return publish(spark, f"{store}/all", compute_marts(raw, processed))


def read_marts(spark: SparkSession, store: str) -> dict[str, DataFrame] | None:
    """The newest complete set of marts under ``store``."""
    out = {}
    for name in MART_ORDERS:
        df = read_published(spark, f"{store}/all", name)
        if df is None:
            return None
        out[name] = df
    return out


def rebuild_marts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Rebuild all four marts in full, replace them together, and report their row counts."""
    store = store or default_store(spark)
    raw = read_table(spark, data_dir, "raw_jobs")
    processed = read_table(spark, data_dir, "processed_jobs")
    publish_marts(spark, raw, processed, store)
    published = read_marts(spark, store)
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart"), "row_count")
        for name, df in published.items()
    ]
    return reduce(DataFrame.unionByName, counts)


#: What identifies a row of each named model.
MODEL_KEYS = {
    "skill_demand": ["skill"],
    "job_volume": ["date"],
    "salary_bands": ["seniority", "location"],
    "sponsor_jobs": ["url"],
    "salary_by_seniority": ["seniority"],
}

SALARY_BY_SENIORITY_VIEW = """
CREATE OR REPLACE VIEW {database}.salary_by_seniority AS
SELECT seniority, CAST(round(avg(avg_salary)) AS BIGINT) AS avg_salary FROM {database}.salary_bands GROUP BY seniority
"""


def name_marts(spark: SparkSession, store: str, database: str) -> None:
    """Let the catalog's mart tables point at the newest complete marts under ``store``.

    A table that exists is pointed at the new files in one step, so every session
    with this catalog reads either the old mart or the new one.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    version = latest_version(spark, f"{store}/all")
    for name in MART_ORDERS:
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{version}/{name}'")
            spark.catalog.refreshTable(f"{database}.{name}")
        else:
            spark.catalog.createTable(f"{database}.{name}", f"{version}/{name}", "parquet")


def key_faults(model: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Rows of a model, those with a null in ``keys``, and the keys that several rows share."""
    missing = reduce(Column.__or__, (F.col(k).isNull() for k in keys))
    groups = model.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    totals = groups.agg(F.sum("n"), F.sum(F.when(missing, F.col("n"))), F.count_if(~missing & (F.col("n") > 1)))
    counts = totals.toDF("row_count", "null_keys", "repeated_keys")
    return counts.select(F.lit(name).alias("model"), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns))


def build_and_test_models(spark: SparkSession, data_dir: str, store: str | None = None, database: str = "analytics") -> DataFrame:
    """Rebuild the marts as tables of ``database``, build the view on top of them, and report every model's key faults."""
    store = store or default_store(spark)
    publish_marts(spark, read_table(spark, data_dir, "raw_jobs"), read_table(spark, data_dir, "processed_jobs"), store)
    name_marts(spark, store, database)
    spark.sql(SALARY_BY_SENIORITY_VIEW.format(database=database))
    models = ((name, spark.table(f"{database}.{name}"), keys) for name, keys in MODEL_KEYS.items())
    return reduce(DataFrame.unionByName, (key_faults(model, name, keys) for name, model, keys in models))
