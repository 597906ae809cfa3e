"""Read-only dashboard and mart queries over a data folder's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancy_analytics.functions.ordering import sort_columns

from vacancy_analytics.operators import marts, reports
from vacancy_analytics.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_jobs")


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "processed_jobs")


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most-mentioned skills with counts and shares of all mentions."""
    return reports.top_skills(_processed(spark, data_dir))


def top_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 seniority-location bands with the highest mean midpoint salary."""
    return reports.top_salary_bands(_raw(spark, data_dir), _processed(spark, data_dir))


def salary_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean band salary per seniority."""
    return reports.salary_by_seniority(_raw(spark, data_dir), _processed(spark, data_dir)).orderBy(
        *sort_columns(reports.SALARY_BY_SENIORITY_ORDER)
    )


def sponsor_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sponsoring jobs for display, newest posting date first."""
    return reports.sponsor_listing(_raw(spark, data_dir), _processed(spark, data_dir))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total postings, postings on the register, contract roles and visa mentions."""
    return reports.headline_metrics(_raw(spark, data_dir), _processed(spark, data_dir))


def find_jobs(
    spark: SparkSession,
    data_dir: str,
    term: str = "",
    literal: bool = False,
    sponsorship: str = "all",
    seniority=(),
    work_mode=(),
    contract_type=(),
) -> DataFrame:
    """Faceted job search; with no arguments every extracted posting, newest first."""
    return reports.find_jobs(
        _raw(spark, data_dir), _processed(spark, data_dir), term, literal, sponsorship,
        seniority, work_mode, contract_type,
    )


def find_jobs_dashboard_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job search with the dashboard's default facets."""
    return reports.find_jobs_dashboard_preset(_raw(spark, data_dir), _processed(spark, data_dir))


def labelled_job_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search results with tick/cross labels, a summary line and a safe apply link."""
    return reports.labelled_job_results(_raw(spark, data_dir), _processed(spark, data_dir))


def skill_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The skill-demand mart as a lazy query, most-mentioned first."""
    return marts.skill_demand(_processed(spark, data_dir)).orderBy(*sort_columns(marts.SKILL_DEMAND_ORDER))
