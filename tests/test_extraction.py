import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck_for
from tests.reply_rules import parse as py_parse

from vacancy_analytics import schemas
from vacancy_analytics.operators import extraction as X
from vacancy_analytics.plans import extraction as jobs
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.sources.tables import read_table

TS = dt.datetime(2026, 12, 30, 12, 0)
FIELDS = schemas.EXTRACTION_FIELDS

# Replies below are made up for the tests.
CASES = [
    (1, '```json\n{"skills": ["Python", null, "SQL"], "salary_min": 50000, "salary_max": 60000}\n```', None),
    (2, '{}', None),
    (3, '{"salary_min": 0, "salary_max": "50", "experience_years": 5.5}', None),
    (4, '{"salary_min": "50k"}', None),
    (5, '{"seniority": "null", "skills": null, "work_mode": ""}', None),
    (6, '{"skills": "SQL"}', None),
    (7, 'Here you go: {"skills": []}', None),
    (8, '[{"skills": []}]', None),
    (9, '{"skills": []} and more', None),
    (10, '{"skills": ["a"]', None),
    (11, None, "APITimeoutError: request timed out"),
    (12, '{"a": 1} {"b": 2}', None),
    (13, '  \n{"sponsors_visa": true, "contract_type": "Contract"}  ', None),
    (14, '{"sponsors_visa": "maybe"}', None),
    (15, '{"salary_min": 1e12}', None),
    (16, '{"experience_years": -2.5}', None),
    (17, '{"a": 1}] x {"b": 2}', None),
    (18, '{"a": 1}],[{"b": 2}', None),
]


@pytest.fixture(scope="module")
def replies(spark):
    rows = [(k, 1, TS, r, e) for k, r, e in CASES]
    return spark.createDataFrame(rows, schemas.MODEL_REPLIES)


def _by_id(df):
    return {r["raw_job_id"]: r for r in df.collect()}


def test_reply_edge_cases(replies):
    got = _by_id(X.parse_replies(replies))
    assert got[1]["outcome"] == "accepted" and got[1]["skills"] == ["Python", "SQL"]
    assert got[1]["salary_min"] == 50000 and got[1]["seniority"] == "unknown" and got[1]["sponsors_visa"] is False
    r = got[2]
    assert (r["outcome"], r["skills"], r["salary_min"], r["seniority"], r["sponsors_visa"]) == (
        "accepted", [], None, "unknown", False)
    assert (got[3]["salary_min"], got[3]["salary_max"], got[3]["experience_years"]) == (None, 50, 6)
    assert got[4]["outcome"] == "bad_field" and got[4]["salary_min"] is None
    assert (got[5]["seniority"], got[5]["skills"], got[5]["work_mode"]) == ("null", [], "unknown")
    assert got[6]["outcome"] == "bad_field"
    for k in (7, 8, 9, 10, 12, 17, 18):
        assert got[k]["outcome"] == "not_json", k
    assert got[11]["outcome"] == "client_error"
    assert got[13]["sponsors_visa"] is True and got[13]["contract_type"] == "Contract"
    assert (got[14]["outcome"], got[14]["sponsors_visa"]) == ("accepted", False)
    assert (got[15]["outcome"], got[15]["salary_min"]) == ("accepted", None)  # a number, but more than an int holds
    assert got[16]["experience_years"] == -3


def test_rejects_carry_reason(replies):
    rej = _by_id(X.extraction_rejects(replies))
    assert set(rej) == {4, 6, 7, 8, 9, 10, 11, 12, 17, 18}
    assert rej[11]["error"].startswith("APITimeoutError")
    assert all(r["error"] for r in rej.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_matches_python_rules(spark, folder):
    root = os.environ["TEST_DATA_DIR"]
    df = read_table(spark, os.path.join(root, folder), "model_replies")
    got = {(r["raw_job_id"], r["attempt"]): r for r in X.parse_replies(df).collect()}
    for (key, r) in got.items():
        outcome, fields = py_parse(r["reply"], r["error"])
        assert r["outcome"] == outcome, (key, r["reply"])
        if fields is not None:
            assert tuple(r[f] for f in FIELDS) == fields, (key, r["reply"])


def test_breakdown_sums_to_replies(spark, data_dir):
    n = read_table(spark, data_dir, "model_replies").count()
    b = jobs.reply_failure_breakdown(spark, data_dir).collect()
    assert sum(r["replies"] for r in b) == n
    assert {r["outcome"] for r in b} <= {"client_error", "not_json", "bad_field", "accepted"}


def test_extraction_job_stores_once(spark, data_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), base=data_dir)
    replies = read_table(spark, data_dir, "model_replies")
    first = jobs.run_extraction(wh, replies, TS, str(tmp_path / "run1"))
    stored = wh.extractions()
    added = spark.read.parquet(wh.path("processed_jobs"))
    assert added.count() == first["succeeded"]
    assert added.select("raw_job_id").distinct().count() == added.count()
    again = jobs.run_extraction(wh, replies, TS, str(tmp_path / "run2"))
    assert again["succeeded"] == 0
    assert spark.read.parquet(wh.path("processed_jobs")).count() == first["succeeded"]
    assert stored.count() == read_table(spark, data_dir, "processed_jobs").count() + first["succeeded"]
    outcomes = jobs.extraction_outcomes(spark, data_dir).first()
    assert (outcomes["attempted"], outcomes["succeeded"]) == (first["attempted"], first["succeeded"])


def test_extract_postings_picks_lowest_accepted_attempt(spark, data_dir):
    out = jobs.extract_postings(spark, data_dir)
    assert out.columns == ["id", "raw_job_id", *FIELDS, "processed_at"]
    parsed = X.parse_replies(read_table(spark, data_dir, "model_replies"))
    lowest = parsed.where(F.col("outcome") == "accepted").groupBy("raw_job_id").agg(F.min("attempt").alias("a"))
    pend = X.pending_postings(read_table(spark, data_dir, "raw_jobs"), read_table(spark, data_dir, "processed_jobs"))
    want = lowest.join(pend, lowest.raw_job_id == pend.id, "left_semi").count()
    assert out.count() == want
    assert out.select("id").distinct().count() == want


def test_pending_and_summary_sql(spark, data_dir, duck):
    assert_same(jobs.pending_postings(spark, data_dir), duck, X.PENDING_POSTINGS_SQL)
    assert_same(jobs.pending_backlog_by_day(spark, data_dir), duck, X.PENDING_BACKLOG_BY_DAY_SQL)
    assert_same(jobs.extraction_summary(spark, data_dir), duck, X.EXTRACTION_SUMMARY_SQL)
    assert_same(jobs.skills_preview(spark, data_dir), duck, X.SKILLS_PREVIEW_SQL)
    assert_same(jobs.conform_extractions(spark, data_dir), duck, X.CONFORM_EXTRACTIONS_SQL)


def test_odd_tables(spark, odd_dir):
    duck = duck_for(odd_dir)
    assert_same(jobs.pending_postings(spark, odd_dir), duck, X.PENDING_POSTINGS_SQL)
    assert_same(jobs.skills_preview(spark, odd_dir), duck, X.SKILLS_PREVIEW_SQL)
