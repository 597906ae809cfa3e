"""The SQL-stated queries on the odd tables: nulls, repeated rows and repeated keys."""

import pytest

from tests.conftest import assert_same, duck_for
from tests.test_analytics import CASES

from vacancy_analytics.operators import extraction, marts, reports
from vacancy_analytics.plans import analytics, dashboard
from vacancy_analytics.plans import extraction as extraction_jobs
from vacancy_analytics.sources.tables import read_table

MORE = [
    (dashboard.skill_demand_report, marts.SKILL_DEMAND_SQL),
    (lambda s, d: marts.salary_bands(read_table(s, d, "raw_jobs"), read_table(s, d, "processed_jobs")), marts.SALARY_BANDS_SQL),
    (dashboard.top_salary_bands, reports.TOP_SALARY_BANDS_SQL),
    (dashboard.salary_by_seniority, reports.SALARY_BY_SENIORITY_SQL),
    (dashboard.headline_metrics, reports.HEADLINE_METRICS_SQL),
    (dashboard.sponsor_listing, reports.SPONSOR_LISTING_SQL),
    (dashboard.find_jobs, reports.FIND_JOBS_SQL),
    (dashboard.find_jobs_dashboard_preset, reports.FIND_JOBS_DASHBOARD_PRESET_SQL),
    (dashboard.labelled_job_results, reports.LABELLED_JOB_RESULTS_SQL),
    (extraction_jobs.pending_backlog_by_day, extraction.PENDING_BACKLOG_BY_DAY_SQL),
    (extraction_jobs.extraction_summary, extraction.EXTRACTION_SUMMARY_SQL),
    (extraction_jobs.conform_extractions, extraction.CONFORM_EXTRACTIONS_SQL),
]


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_analytics_on_odd_tables(spark, odd_dir, odd_duck, name, sql):
    assert_same(getattr(analytics, name)(spark, odd_dir), odd_duck, sql)


@pytest.mark.parametrize("i", range(len(MORE)))
def test_dashboard_on_odd_tables(spark, odd_dir, odd_duck, i):
    fn, sql = MORE[i]
    assert_same(fn(spark, odd_dir), odd_duck, sql)
