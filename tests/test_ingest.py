import datetime as dt

from tests.conftest import assert_same

from vacancy_analytics import schemas
from vacancy_analytics.operators import ingest as I
from vacancy_analytics.plans import ingest as jobs
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.sources.tables import read_table

RUN = dt.datetime(2026, 12, 30, 14, 0)


def test_ingest_matches_sql(spark, data_dir, duck):
    out = jobs.ingest_postings(spark, data_dir)
    assert out.columns == schemas.NEW_POSTING_COLUMNS
    assert out.select("url").distinct().count() == out.count()
    assert out.select("id").distinct().count() == out.count()
    assert_same(out.drop("id"), duck, I.INGEST_POSTINGS_SQL)


def test_rerun_adds_nothing_and_summary_laws(spark, data_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), base=data_dir)
    responses = read_table(spark, data_dir, "search_responses")
    details = read_table(spark, data_dir, "job_details")
    first, summary = jobs.run_ingest(wh, responses, details, RUN, str(tmp_path / "r1"))
    n = first.count()
    assert n > 0
    rows = summary.collect()
    assert sum(r["jobs_saved"] for r in rows) == n
    assert all(r["jobs_saved"] <= r["jobs_found"] for r in rows)
    assert {r["keyword"] for r in rows} == {r["keyword"] for r in responses.select("keyword").distinct().collect()}
    second, summary2 = jobs.run_ingest(wh, responses, details, RUN, str(tmp_path / "r2"))
    assert second.count() == 0
    assert sum(r["jobs_saved"] for r in summary2.collect()) == 0
    stored = wh.stored_postings()
    assert stored.count() == read_table(spark, data_dir, "raw_jobs").count() + n


# Hits and details below are made up for the tests.
def test_first_hit_wins_and_text_rules(spark, tmp_path):
    t0 = dt.datetime(2026, 4, 3, 13, 0)
    def hit(jid, title, emp, lo, hi):
        return (jid, title, emp, "London", lo, hi, "03/04/2026")

    responses = spark.createDataFrame(
        [
            (1, "data engineer", "United Kingdom", 200, t0, [hit(7, "Data Eng", " Acme\x00 Ltd ", "50000.0000", None)]),
            (2, "AI engineer", "United Kingdom", 200, t0, [hit(7, "Other", "Acme", None, None), hit(None, "x", "y", None, None)]),
            (3, "data engineer", "United Kingdom", 500, t0, None),
            (4, "data engineer", "United Kingdom", 200, t0 + dt.timedelta(days=1), [hit(8, None, None, "45000.5000", "52500")]),
        ],
        schemas.SEARCH_RESPONSES,
    )
    details = spark.createDataFrame(
        [(7, 200, t0, "a" * 6000), (7, 200, t0 + dt.timedelta(hours=1), "later"), (8, 404, t0, None)],
        schemas.JOB_DETAILS,
    )
    stored = spark.createDataFrame([], schemas.RAW_JOBS)
    out = {r["url"]: r for r in I.ingest_postings(responses, details, stored, RUN).collect()}
    a = out["https://jobs.example/jobs/7"]
    assert (a["title"], a["company"], a["salary_raw"], a["keyword"]) == ("Data Eng", " Acme Ltd ", "50000.0 - None", "data engineer")
    assert len(a["description"]) == 5000
    b = out["https://jobs.example/jobs/8"]
    assert (b["title"], b["description"], b["salary_raw"]) == ("", "", "45000.5 - 52500.0")
    assert len(out) == 2
    summary = {r["keyword"]: (r["jobs_found"], r["jobs_saved"]) for r in I.ingest_summary(responses, I.ingest_postings(responses, details, stored, RUN)).collect()}
    assert summary == {"data engineer": (2, 2), "AI engineer": (2, 0)}


def test_landed_json_reads_like_parquet(spark, data_dir, tmp_path):
    from vacancy_analytics.sources.landed import read_job_details, read_search_responses
    from vacancy_analytics.sources.tables import table_path

    responses = read_search_responses(spark, table_path(data_dir, "search_responses"))
    details = read_job_details(spark, table_path(data_dir, "job_details"))
    responses.write.json(str(tmp_path / "search"))
    details.write.json(str(tmp_path / "details"))
    r_json = read_search_responses(spark, str(tmp_path / "search"), fmt="json")
    d_json = read_job_details(spark, [str(tmp_path / "details")], fmt="json")
    assert r_json.schema == responses.schema and d_json.schema == details.schema
    assert sorted(map(repr, r_json.collect())) == sorted(map(repr, responses.collect()))
    stored = read_table(spark, data_dir, "raw_jobs")
    a = I.ingest_postings(r_json, d_json, stored, RUN).drop("id")
    b = I.ingest_postings(responses, details, stored, RUN).drop("id")
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
