"""Jobs that append to the store: model runs, inserts, merges and replies that land in any order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck_for
from vacancy_analytics import schemas
from vacancy_analytics.operators import marts, sponsors
from vacancy_analytics.operators.components import connected_components
from vacancy_analytics.plans import extraction, ingest
from vacancy_analytics.plans import marts as mart_jobs
from vacancy_analytics.plans.maintenance import upsert_job_volume_store
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.sources.sinks import publish
from vacancy_analytics.sources.tables import read_table
from vacancy_analytics.streaming import extractions

RUN = dt.datetime(2026, 12, 30, 15)


def test_long_chains_are_one_component(spark):
    links = [(f"k{i:05}", f"k{i + 1:05}") for i in range(3000)] + [("x", "y"), ("z", "z"), (None, "a"), ("y", "x")]
    found = connected_components(spark.createDataFrame(links, "src string, dst string")).collect()
    assert {(r["node"], r["component"]) for r in found} == {(f"k{i:05}", "k00000") for i in range(3001)} | {("x", "x"), ("y", "x"), ("z", "z")}


def test_model_runs_send_what_is_pending_and_only_that(spark, small_dir):
    calls = {(r["raw_job_id"], r["attempt"]): r for r in extraction.model_extraction_run(spark, small_dir).collect()}
    pending = extraction.pending_postings(spark, small_dir).select("id").collect()
    recorded = {(r["raw_job_id"], r["attempt"]): r for r in read_table(spark, small_dir, "recorded_replies").collect()}
    made = 0
    for (posting,) in pending:
        for attempt in (1, 2, 3):
            call, known = calls[posting, attempt], recorded.get((posting, attempt))
            assert (call["reply"], call["error"]) == ((known["reply"], known["error"]) if known else (None, "no recorded reply"))
            made += 1
            if call["accepted"]:
                break
    assert made == len(calls) > 0


def test_a_batch_inserted_again_adds_only_rows_without_url(spark, odd_dir, tmp_path):
    postings = read_table(spark, odd_dir, "raw_jobs")
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    wh.append_postings(postings.where("source = 'reed'"))
    stored = {r["url"] for r in postings.where("source = 'reed'").collect()} - {None}
    first = ingest.insert_postings(wh, postings, RUN, str(tmp_path / "1")).collect()
    without = postings.where("url IS NULL").count()
    offered = {r["url"] for r in postings.collect()} - {None}
    assert sorted(r["url"] for r in first if r["url"]) == sorted(offered - stored)
    assert sum(r["url"] is None for r in first) == without
    again = ingest.insert_postings(wh, postings, RUN, str(tmp_path / "2")).collect()
    assert len(again) == without and all(r["url"] is None for r in again)
    ids = [r["id"] for r in first + again]
    assert len(set(ids)) == len(ids) and not set(ids) & {r["id"] for r in postings.collect()}


def test_merging_a_batch_twice_changes_nothing(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "raw_jobs")
    batch = raw.where("scraped_at >= '2026-06-01'")
    publish(spark, str(tmp_path), {"job_volume": marts.job_volume(raw.where("scraped_at < '2026-06-01'"))})
    once = sorted(map(tuple, upsert_job_volume_store(spark, str(tmp_path), raw, batch).collect()))
    twice = sorted(map(tuple, upsert_job_volume_store(spark, str(tmp_path), raw, batch).collect()))
    assert once == twice == sorted(map(tuple, marts.job_volume(raw).collect()))


def test_streamed_extractions_do_not_depend_on_landing_order(spark, small_dir, tmp_path):
    """Second attempts land in an earlier file than first ones; answers are made up."""
    raw, processed = read_table(spark, small_dir, "raw_jobs"), read_table(spark, small_dir, "processed_jobs")
    ids = [r["id"] for r in extraction.pending_postings(spark, small_dir).select("id").collect()]
    for attempt, level in ((2, "lead"), (1, "junior")):
        rows = [(i, attempt, RUN, '{"seniority": "%s"}' % level, None) for i in ids[: 3 * attempt]]
        spark.createDataFrame(rows, schemas.MODEL_REPLIES).coalesce(1).write.mode("append").parquet(str(tmp_path / "replies"))
    extractions.stream_extractions_into(spark, str(tmp_path / "replies"), raw, processed, str(tmp_path), str(tmp_path / "checkpoint"))
    got = {r["raw_job_id"]: r["seniority"] for r in extractions.streamed_extractions(spark, str(tmp_path)).collect()}
    assert got == {i: "junior" if n < 3 else "lead" for n, i in enumerate(ids[:6])}


def test_sponsor_status_equals_sql(spark, odd_dir, data_dir):
    for folder in (odd_dir, data_dir):
        found = sponsors.sponsor_status_when_scraped(read_table(spark, folder, "raw_jobs"), read_table(spark, folder, "sponsor_register"))
        assert_same(found, duck_for(folder), sponsors.SPONSOR_STATUS_WHEN_SCRAPED_SQL)


def test_new_sponsor_jobs_are_new_and_flagged(spark, data_dir):
    found = ingest.new_sponsor_jobs(spark, data_dir)
    assert found.count() == found.select("url").distinct().count() > 0
    assert found.where("NOT (on_sponsor_register OR mentions_visa)").isEmpty()
    fresh = ingest.ingest_postings(spark, data_dir).select("url", F.col("title").alias("same"))
    assert found.join(fresh, "url").where("title = same").count() == found.count()


def test_models_can_be_read_by_name(spark, small_dir, tmp_path):
    report = {r["model"]: r for r in mart_jobs.build_and_test_models(spark, small_dir, str(tmp_path)).collect()}
    assert list(report) == list(mart_jobs.MODEL_KEYS)
    other = spark.newSession()
    assert report["salary_by_seniority"]["row_count"] == other.sql("SELECT DISTINCT seniority FROM analytics.salary_bands").count()
    assert report["job_volume"]["repeated_keys"] == 0


def test_a_failed_rebuild_leaves_the_named_marts(spark, small_dir, odd_dir, tmp_path, monkeypatch):
    mart_jobs.build_and_test_models(spark, small_dir, str(tmp_path), "kept")
    before = sorted(map(str, spark.table("kept.job_volume").collect()))
    with monkeypatch.context() as broken:
        broken.setattr(mart_jobs.marts, "job_volume", lambda raw: raw.select(F.raise_error(F.lit("made up")).alias("date")))
        with pytest.raises(Exception, match="made up"):
            mart_jobs.build_and_test_models(spark, odd_dir, str(tmp_path), "kept")
    assert before == sorted(map(str, spark.newSession().table("kept.job_volume").collect()))
    mart_jobs.build_and_test_models(spark, odd_dir, str(tmp_path), "kept")
    after = sorted(map(str, spark.newSession().table("kept.job_volume").collect()))
    assert after == sorted(map(str, marts.job_volume(read_table(spark, odd_dir, "raw_jobs")).collect())) != before
