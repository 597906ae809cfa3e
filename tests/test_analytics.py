import pytest

from tests.conftest import assert_same

from vacancy_analytics.operators import insights, quality, search, sponsors
from vacancy_analytics.plans import analytics

CASES = [
    ("skill_demand_by_seniority", insights.SKILL_DEMAND_BY_SENIORITY_SQL),
    ("skill_share_levels", insights.SKILL_SHARE_LEVELS_SQL),
    ("monthly_skill_trend", insights.MONTHLY_SKILL_TREND_SQL),
    ("salary_by_skill", insights.SALARY_BY_SKILL_SQL),
    ("top_skills_by_location", insights.TOP_SKILLS_BY_LOCATION_SQL),
    ("skill_cooccurrence", insights.SKILL_COOCCURRENCE_SQL),
    ("location_summary", insights.LOCATION_SUMMARY_SQL),
    ("work_mode_trend", insights.WORK_MODE_TREND_SQL),
    ("contract_mix_by_seniority", insights.CONTRACT_MIX_BY_SENIORITY_SQL),
    ("experience_by_seniority", insights.EXPERIENCE_BY_SENIORITY_SQL),
    ("visa_vs_register", insights.VISA_VS_REGISTER_SQL),
    ("rolling_job_volume", insights.ROLLING_JOB_VOLUME_SQL),
    ("extraction_latency", insights.EXTRACTION_LATENCY_SQL),
    ("salary_band_drift", insights.SALARY_BAND_DRIFT_SQL),
    ("duplicate_posting_keys", quality.DUPLICATE_POSTING_KEYS_SQL),
    ("missing_required_fields", quality.MISSING_REQUIRED_FIELDS_SQL),
    ("orphan_extractions", quality.ORPHAN_EXTRACTIONS_SQL),
    ("invalid_salary_ranges", quality.INVALID_SALARY_RANGES_SQL),
    ("salary_text_mismatch", quality.SALARY_TEXT_MISMATCH_SQL),
    ("row_counts", quality.ROW_COUNTS_SQL),
    ("flag_register_matches", sponsors.FLAG_REGISTER_MATCHES_SQL),
    ("register_coverage", sponsors.REGISTER_COVERAGE_SQL),
    ("register_changes", sponsors.REGISTER_CHANGES_SQL),
    ("delisted_employer_postings", sponsors.DELISTED_EMPLOYER_POSTINGS_SQL),
    ("postings_by_sponsor_route", sponsors.POSTINGS_BY_SPONSOR_ROUTE_SQL),
    ("employer_volume", sponsors.EMPLOYER_VOLUME_SQL),
    ("top_hiring_employers", sponsors.TOP_HIRING_EMPLOYERS_SQL),
    ("search_hits", search.SEARCH_HITS_SQL),
    ("posting_visibility", search.POSTING_VISIBILITY_SQL),
    ("keyword_overlap", search.KEYWORD_OVERLAP_SQL),
    ("search_run_stats", search.SEARCH_RUN_STATS_SQL),
    ("detail_coverage", search.DETAIL_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, duck, name, sql):
    df = getattr(analytics, name)(spark, data_dir)
    assert_same(df, duck, sql)
