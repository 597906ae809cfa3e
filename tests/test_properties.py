"""Results do not depend on how many shuffle partitions a session uses."""

import pytest

from vacancy_analytics.plans import analytics, dashboard, ingest


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize(
    "job",
    [
        dashboard.top_skills,
        dashboard.top_salary_bands,
        analytics.employer_volume,
        analytics.repost_candidates,
        analytics.keyword_overlap,
        analytics.extraction_latency,
        analytics.rolling_job_volume,
        analytics.flag_register_matches,
    ],
    ids=lambda j: j.__name__,
)
def test_partition_count_does_not_change_results(spark, data_dir, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(job(spark, data_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = _rows(job(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


def test_ingest_independent_of_partitions(spark, data_dir):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(ingest.ingest_postings(spark, data_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = _rows(ingest.ingest_postings(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many
