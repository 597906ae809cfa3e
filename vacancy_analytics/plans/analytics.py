"""Read-only analytic queries over a data folder: insights, checks, register and search views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancy_analytics.functions import POSTING_URL_PREFIX
from vacancy_analytics.operators import insights, quality, search, skills, sponsors
from vacancy_analytics.operators import similar_jobs as similar
from vacancy_analytics.operators.postings import pending_postings
from vacancy_analytics.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Skills, salaries and work terms.

def skill_demand_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill mentions and their share within each seniority label."""
    return insights.skill_demand_by_seniority(_t(spark, data_dir, "processed_jobs"))


def skill_share_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill mentions and shares by month and location, by each of them, and overall."""
    return insights.skill_share_levels(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "processed_jobs"))


def monthly_skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly skill mentions, share of the month and change since the month before."""
    return insights.monthly_skill_trend(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "processed_jobs"))


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean midpoint salary of extractions naming each skill."""
    return insights.salary_by_skill(_t(spark, data_dir, "processed_jobs"))


def top_skills_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most-mentioned skills per location."""
    return insights.top_skills_by_location(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "processed_jobs"))


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extractions asking for each pair of skills together."""
    return insights.skill_cooccurrence(_t(spark, data_dir, "processed_jobs"))


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: postings, register share and latest scrape."""
    return insights.location_summary(_t(spark, data_dir, "raw_jobs"))


def work_mode_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mix of work modes among extracted postings."""
    return insights.work_mode_trend(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "processed_jobs"))


def contract_mix_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seniority against contract type over stored extractions."""
    return insights.contract_mix_by_seniority(_t(spark, data_dir, "processed_jobs"))


def experience_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years of experience per seniority: count, mean, median and range."""
    return insights.experience_by_seniority(_t(spark, data_dir, "processed_jobs"))


def visa_vs_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of register membership and visa mention."""
    return insights.visa_vs_register(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "processed_jobs"))


def rolling_job_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily postings with trailing seven-day total and mean over every calendar day."""
    return insights.rolling_job_volume(_t(spark, data_dir, "raw_jobs")).orderBy("date")


def extraction_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape-to-extraction latency per scrape date: median, 95th percentile, maximum."""
    return insights.extraction_latency(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "processed_jobs"))


# Data-quality checks.

def duplicate_posting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting ids and urls held by more than one stored row."""
    return quality.duplicate_posting_keys(_t(spark, data_dir, "raw_jobs"))


def missing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every required column of the stored tables."""
    return quality.missing_required_fields(
        {name: _t(spark, data_dir, name) for name in quality.REQUIRED_COLUMNS}
    )


def orphan_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extractions naming no stored posting."""
    return quality.orphan_extractions(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "processed_jobs"))


def invalid_salary_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extractions with an inverted or non-positive salary range."""
    return quality.invalid_salary_ranges(_t(spark, data_dir, "processed_jobs"))


def salary_text_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extractions whose minimum salary disagrees with the posting's salary text."""
    return quality.salary_text_mismatch(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "processed_jobs"))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every stored and landed table, and of search hits."""
    names = ["raw_jobs", "processed_jobs", "sponsor_register", "search_responses", "job_details", "model_replies"]
    tables = {n: _t(spark, data_dir, n) for n in names}
    return quality.row_counts(tables, tables["search_responses"])


# Sponsor register.

def flag_register_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting: the register flag after matching against the current register."""
    return sponsors.flag_register_matches(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "sponsor_register"))


def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings on and off the register after flagging."""
    return sponsors.register_coverage(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "sponsor_register"))


def sponsor_status_when_scraped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting: was its employer a licensed sponsor when it was scraped, and is it one now?"""
    return sponsors.sponsor_status_when_scraped(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "sponsor_register"))


def register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers added to or removed from the register between its two newest snapshots."""
    return sponsors.register_changes(_t(spark, data_dir, "sponsor_register"))


def delisted_employer_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged postings whose employer is no longer on the register."""
    return sponsors.delisted_employer_postings(
        _t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "sponsor_register")
    )


def postings_by_sponsor_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per register route: matching postings and employers."""
    return sponsors.postings_by_sponsor_route(
        _t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "sponsor_register")
    )


def employer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer key: postings, active period, locations and register membership."""
    return sponsors.employer_volume(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "sponsor_register"))


def top_hiring_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest employers of the latest 90 days with their share."""
    return sponsors.top_hiring_employers(_t(spark, data_dir, "raw_jobs"))


# Landed search and detail responses.

def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per hit of each successful search response."""
    return search.search_hits(_t(spark, data_dir, "search_responses"))


def posting_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long and how prominently each job stayed listed."""
    return search.posting_visibility(_t(spark, data_dir, "search_responses"))


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of search keywords' result sets, per keyword pair."""
    return search.keyword_overlap(_t(spark, data_dir, "search_responses"))


def search_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date and keyword: responses, failures, hits, jobs and already-stored jobs."""
    return search.search_run_stats(
        _t(spark, data_dir, "search_responses"), _t(spark, data_dir, "raw_jobs"), POSTING_URL_PREFIX
    )


def detail_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: listed jobs with a detail, a not-found answer or none."""
    return search.detail_coverage(_t(spark, data_dir, "search_responses"), _t(spark, data_dir, "job_details"))


# Approximate aggregates.

def approx_distinct_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct employers and exact postings per month."""
    from vacancy_analytics.operators import approx

    return approx.approx_distinct_employers(_t(spark, data_dir, "raw_jobs"))


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of midpoint salary per seniority."""
    from vacancy_analytics.operators import approx

    return approx.approx_salary_percentiles(_t(spark, data_dir, "processed_jobs"))


def approx_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills holding at least about 2% of all mentions, with estimated counts."""
    from vacancy_analytics.operators import approx

    return approx.approx_top_skills(_t(spark, data_dir, "processed_jobs"))


# Text similarity.

def near_duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of postings whose descriptions are near copies (Jaccard of 5-word shingles >= 0.8)."""
    from vacancy_analytics.operators import similarity

    return similarity.near_duplicate_descriptions(_t(spark, data_dir, "raw_jobs"))


def employer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employer name variants grouped by shared identical descriptions."""
    from vacancy_analytics.operators import similarity

    return similarity.employer_clusters(_t(spark, data_dir, "raw_jobs"))


def repost_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings repeating an earlier posting of the same employer, title and location within two weeks."""
    from vacancy_analytics.operators import similarity

    return similarity.repost_candidates(_t(spark, data_dir, "raw_jobs"))


# Learned models.

def seniority_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted seniority of postings not yet extracted, learned from past extractions."""
    from vacancy_analytics.operators import models

    return models.seniority_model(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "processed_jobs"))


def visa_mention_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visa-sponsorship probability of postings not yet extracted."""
    from vacancy_analytics.operators import models

    return models.visa_mention_model(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "processed_jobs"))


def skill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills that postings not yet extracted ask for, learned from past extractions."""
    raw, processed = _t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "processed_jobs")
    phrases = skills.learn_skill_phrases(skills.labelled_postings(raw, processed))
    return skills.name_skills(pending_postings(raw, processed, "title", "description"), phrases)


def salary_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated salary of extracted postings that state none."""
    from vacancy_analytics.operators import models

    return models.salary_estimate_model(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "processed_jobs"))


def legal_form_register_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings that miss the register only through legal-form spelling, spacing or invisible characters."""
    return sponsors.legal_form_register_matches(
        _t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "sponsor_register")
    )


def salary_band_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean midpoint per seniority-location band and its change since the month before."""
    return insights.salary_band_drift(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "processed_jobs"))


def unusual_posting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with far more or far fewer postings than their weekday usually brings."""
    return insights.unusual_posting_days(_t(spark, data_dir, "raw_jobs"))


def similar_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each extracted posting, the five others whose skills are most like its own."""
    return similar.similar_jobs(_t(spark, data_dir, "raw_jobs"), _t(spark, data_dir, "processed_jobs"))
