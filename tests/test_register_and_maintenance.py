import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_same, duck_for

from vacancy_analytics import schemas
from vacancy_analytics.plans import maintenance, register
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.sources.tables import read_table

LOAD = dt.datetime(2026, 4, 2, 9, 0)

# Register lines below are made up for the tests.
CSV_TEXT = (
    "\ufeffOrganisation Name,Town/City,County,Type & Rating,Route\r\n"
    '"A ""B"", C",Leeds,,Worker (A rating),Skilled Worker\r\n'
    '"Multi\nLine Ltd",York,Yorks,Worker (A rating),Skilled Worker\r\n'
    "Short Row Ltd,Hull\r\n"
    ",Nowhere,,x,y\r\n"
    "   ,Blank,,x,Skilled Worker\r\n"
    "Acme Ltd,London,,Worker (A rating),Skilled Worker\r\n"
    "Acme Ltd,London,,Worker (A rating),Global Business Mobility\r\n"
)


def test_register_csv_edge_cases(spark, tmp_path):
    path = tmp_path / "register.csv"
    path.write_text(CSV_TEXT, encoding="utf-8")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert register.load_register(wh, str(path), LOAD)
    rows = sorted(tuple(r) for r in register.register_of(wh).drop("updated_at").collect())
    assert ("A \"B\", C", "Leeds", "", "Worker (A rating)", "Skilled Worker") in rows
    assert ("Multi\nLine Ltd", "York", "Yorks", "Worker (A rating)", "Skilled Worker") in rows
    assert ("Short Row Ltd", "Hull", "", "", "") in rows
    assert ("   ", "Blank", "", "x", "Skilled Worker") in rows
    assert len(rows) == 6


def test_missing_or_empty_file_keeps_previous(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text(CSV_TEXT, encoding="utf-8")
    empty = tmp_path / "empty.csv"
    empty.write_text("\ufeffOrganisation Name,Town/City,County,Type & Rating,Route\r\n", encoding="utf-8")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert register.load_register(wh, str(good), LOAD)
    assert not register.load_register(wh, str(tmp_path / "missing.csv"), LOAD)
    assert not register.load_register(wh, str(empty), LOAD)
    assert register.register_of(wh).count() == 6


def test_flags_are_durable_and_never_cleared(spark, data_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), base=data_dir)
    before = wh.postings().where(F.col("on_sponsor_register")).select("id").distinct().count()
    n = register.flag_postings(wh, LOAD)
    after = wh.postings().where(F.col("on_sponsor_register")).select("id").distinct().count()
    assert after == before + n
    assert register.flag_postings(wh, LOAD) == 0
    raw = read_table(spark, data_dir, "raw_jobs")
    assert wh.postings().count() == raw.count()


def test_flag_job_matches_sql(spark, data_dir, duck):
    from vacancy_analytics.operators import sponsors

    assert_same(register.flag_register_matches(spark, data_dir), duck, sponsors.FLAG_REGISTER_MATCHES_SQL)


def test_export_round_trip(spark, data_dir, duck, tmp_path):
    out = maintenance.export_sponsor_jobs(
        spark, read_table(spark, data_dir, "raw_jobs"), read_table(spark, data_dir, "processed_jobs"),
        str(tmp_path / "csv"),
    )
    assert out.columns == maintenance.EXPORT_COLUMNS
    assert_same(out, duck, maintenance.EXPORT_SPONSOR_JOBS_CSV_SQL)


def test_export_keeps_null_apart_from_empty(spark, tmp_path):
    # Rows made up for the test.
    rows = [(1, "a,b", "", None, 'say "hi"', "x\ny", dt.date(2026, 1, 2), "https://jobs.example/jobs/1",
             dt.datetime(2026, 1, 2, 13, 0), True)]
    raw = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], "reed", r[7], r[8], r[9]) for r in rows], schemas.RAW_JOBS
    )
    processed = spark.createDataFrame(
        [(10, 1, ["Python", None], None, None, None, "remote", None, dt.datetime(2026, 1, 2), None, None)],
        schemas.PROCESSED_JOBS,
    )
    got = maintenance.export_sponsor_jobs(spark, raw, processed, str(tmp_path / "csv")).first()
    assert (got["title"], got["company"], got["location"], got["salary_raw"], got["url"]) == (
        "a,b", "", None, 'say "hi"', "https://jobs.example/jobs/1")
    assert got["date_posted"] == "2026-01-02" and got["on_sponsor_register"] == "true"
    assert got["skills"] == '["Python",null]' and got["sponsors_visa"] is None


def test_compaction(spark, data_dir, duck, tmp_path):
    out = maintenance.compact_store(spark, read_table(spark, data_dir, "raw_jobs"), str(tmp_path / "c"))
    assert_same(out, duck, maintenance.COMPACT_POSTINGS_SQL)
    again = maintenance.compact_store(spark, out, str(tmp_path / "c"))
    assert again.count() == out.count()


def test_odd_compaction_and_flags(spark, odd_dir, tmp_path):
    duck = duck_for(odd_dir)
    out = maintenance.compact_store(spark, read_table(spark, odd_dir, "raw_jobs"), str(tmp_path / "c"))
    assert_same(out, duck, maintenance.COMPACT_POSTINGS_SQL)


def test_warehouse_compaction_replaces_the_store(spark, data_dir, tmp_path):
    from vacancy_analytics.plans.store import Warehouse

    raw = read_table(spark, data_dir, "raw_jobs")
    wh = Warehouse(spark, str(tmp_path / "wh"), base=data_dir)
    replay = raw.limit(50)
    wh.append_postings(replay)
    assert wh.stored_postings().count() == raw.count() + 50
    compacted = wh.compact_postings()
    ids = raw.select("id").distinct().count()
    assert compacted.count() == ids and compacted.select("id").distinct().count() == ids
    late = spark.createDataFrame(
        [(10**12, "t", "c", "l", "None - None", "d", None, "reed", "https://jobs.example/jobs/late", raw.first()["scraped_at"], False)],
        schemas.RAW_JOBS,
    )
    wh.append_postings(late)
    assert wh.stored_postings().count() == ids + 1
    again = wh.compact_postings()
    assert again.count() == ids + 1
