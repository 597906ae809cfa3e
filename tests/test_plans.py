"""Physical-plan checks: column pruning, join strategy and where Python runs."""

import re

import pytest

from vacancy_analytics.plans import analytics, dashboard, extraction
from vacancy_analytics.operators import marts
from vacancy_analytics.sources.tables import read_table


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df) -> list[str]:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return re.findall(r"ReadSchema: (struct<.*)", df._jdf.queryExecution().explainString(mode))


JVM_ONLY = [
    dashboard.top_skills, dashboard.sponsor_listing, dashboard.find_jobs, dashboard.headline_metrics,
    dashboard.top_salary_bands,
    analytics.search_run_stats, analytics.employer_volume, analytics.extraction_latency,
    extraction.parse_model_replies, extraction.extract_with_rules,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_in_jvm_jobs(spark, data_dir, job):
    plan = plan_of(job(spark, data_dir))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["skill_demand", "salary_bands", "sponsor_jobs", "job_volume"])
def test_marts_never_read_description(spark, data_dir, name):
    raw, processed = read_table(spark, data_dir, "raw_jobs"), read_table(spark, data_dir, "processed_jobs")
    df = {
        "skill_demand": lambda: marts.skill_demand(processed),
        "salary_bands": lambda: marts.salary_bands(raw, processed),
        "sponsor_jobs": lambda: marts.sponsor_jobs(raw, processed),
        "job_volume": lambda: marts.job_volume(raw),
    }[name]()
    schemas = read_schemas(df)
    assert schemas and all("description" not in s for s in schemas)


def test_register_keys_are_broadcast(spark, data_dir):
    plan = plan_of(analytics.flag_register_matches(spark, data_dir))
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan


def test_filters_reach_the_scan(spark, data_dir):
    df = dashboard.find_jobs(spark, data_dir, sponsorship="visa", contract_type=["contract"])
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    pushed = re.findall(r"PushedFilters: \[(.*)\]", text)
    assert any("contract_type" in p for p in pushed)


def test_near_duplicates_run_python_only_in_udfs(spark, data_dir):
    plan = plan_of(analytics.near_duplicate_descriptions(spark, data_dir))
    assert "BatchEvalPython" not in plan


def test_first_hit_per_url_is_an_aggregate(spark, data_dir):
    from vacancy_analytics.operators import ingest as I

    responses = read_table(spark, data_dir, "search_responses")
    plan = plan_of(I.first_hits(I.candidate_hits(responses)))
    assert "Window" not in plan
    assert any(a in plan for a in ("HashAggregate", "ObjectHashAggregate", "SortAggregate"))


def test_repost_window_is_split_by_time_bucket(spark, data_dir):
    from vacancy_analytics.operators import similarity

    plan = plan_of(similarity.repost_candidates(read_table(spark, data_dir, "raw_jobs")))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all("b#" in w for w in windows), windows
