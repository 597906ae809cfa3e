from tests.conftest import assert_same

from vacancy_analytics.operators import marts, reports
from vacancy_analytics.plans import dashboard
from vacancy_analytics.plans import marts as mart_jobs


def test_top_skills_matches_sql(spark, data_dir, duck):
    df = dashboard.top_skills(spark, data_dir)
    assert df.columns == ["skill", "job_count", "percentage"]
    assert_same(df, duck, reports.TOP_SKILLS_SQL, ordered=True)


def test_skill_demand_mart_replaced(spark, data_dir, duck, tmp_path):
    df = mart_jobs.skill_demand(spark, data_dir, store=str(tmp_path))
    assert_same(df, duck, marts.SKILL_DEMAND_SQL, ordered=True)
    again = mart_jobs.skill_demand(spark, data_dir, store=str(tmp_path))
    assert again.count() == df.count()


def test_skill_counts_sum_to_array_lengths(spark, data_dir, duck):
    df = dashboard.skill_demand_report(spark, data_dir)
    total = sum(r.job_count for r in df.collect())
    want = duck.execute("SELECT sum(len(skills)) FROM processed_jobs").fetchone()[0]
    assert total == want


def test_salary_bands(spark, data_dir, duck, tmp_path):
    df = mart_jobs.salary_bands(spark, data_dir, store=str(tmp_path))
    assert_same(df, duck, marts.SALARY_BANDS_SQL, ordered=True)


def test_job_volume(spark, data_dir, duck, tmp_path):
    df = mart_jobs.job_volume(spark, data_dir, store=str(tmp_path))
    assert_same(df, duck, marts.JOB_VOLUME_SQL, ordered=True)


def test_sponsor_jobs(spark, data_dir, duck, tmp_path):
    df = mart_jobs.sponsor_jobs(spark, data_dir, store=str(tmp_path))
    assert df.columns == marts.SPONSOR_JOB_COLUMNS
    assert_same(df, duck, marts.SPONSOR_JOBS_SQL)


def test_rebuild_marts_publishes_all(spark, data_dir, tmp_path):
    counts = {r.mart: r.row_count for r in mart_jobs.rebuild_marts(spark, data_dir, store=str(tmp_path)).collect()}
    assert set(counts) == {"skill_demand", "salary_bands", "sponsor_jobs", "job_volume"}
    assert all(v > 0 for v in counts.values())


def test_dashboard_queries(spark, data_dir, duck):
    assert_same(dashboard.top_salary_bands(spark, data_dir), duck, reports.TOP_SALARY_BANDS_SQL, ordered=True)
    assert_same(dashboard.salary_by_seniority(spark, data_dir), duck, reports.SALARY_BY_SENIORITY_SQL, ordered=True)
    assert_same(dashboard.headline_metrics(spark, data_dir), duck, reports.HEADLINE_METRICS_SQL)
    assert_same(dashboard.sponsor_listing(spark, data_dir), duck, reports.SPONSOR_LISTING_SQL)
    assert_same(dashboard.find_jobs(spark, data_dir), duck, reports.FIND_JOBS_SQL)
    assert_same(
        dashboard.find_jobs_dashboard_preset(spark, data_dir), duck, reports.FIND_JOBS_DASHBOARD_PRESET_SQL
    )
    assert_same(dashboard.labelled_job_results(spark, data_dir), duck, reports.LABELLED_JOB_RESULTS_SQL)
