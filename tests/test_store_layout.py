"""How postings lie in the store: few files, found by URL without reading them all."""

import datetime as dt

from vacancy_analytics import schemas
from vacancy_analytics.operators import ingest
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.sources.sinks import _fs


def made_up_postings(spark, first, n, days=1):
    start = dt.datetime(2026, 1, 1, 13)
    rows = [(i, f"job {i}", "", "", "", "text", None, "reed", f"https://jobs.example/jobs/{i * 7919 % 1_000_003}", start + dt.timedelta(days=i % days), None) for i in range(first, first + n)]
    return spark.createDataFrame(rows, schemas.RAW_JOBS)


def data_files(spark, path):
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        found.append(files.next().getPath().toString())
    return [f for f in found if f.endswith(".parquet")]


def rows_scanned(df):
    """Runs ``df``, a scan with filters, and tells how many rows its scans gave out."""
    df.collect()
    leaves, total = df._jdf.queryExecution().executedPlan().collectLeaves(), 0
    for i in range(leaves.size()):
        total += leaves.apply(i).metrics().apply("numOutputRows").value()
    return total


def test_an_append_of_a_year_makes_few_files(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.append_postings(made_up_postings(spark, 0, 3000, days=365).repartition(20))
    files = data_files(spark, wh.path("raw_jobs"))
    assert len(files) <= 4 and len({f.rsplit("/", 1)[0] for f in files}) == 1
    assert wh.stored_postings().count() == 3000


def test_small_batches_read_few_of_many_files(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for batch in range(12):
        wh.append_postings(made_up_postings(spark, batch * 400, 400))
    stored = wh.stored_postings()
    wanted = [r["url"] for r in made_up_postings(spark, 805, 5).collect()] + [f"https://jobs.example/jobs/new-{i}" for i in range(5)] + [None]
    batch = spark.createDataFrame([(u,) for u in wanted], "url string")
    assert {r["url"] for r in ingest.stored_urls_among(stored, batch).collect()} == set(wanted[:5])
    assert rows_scanned(stored.select("url")) == 4800
    assert rows_scanned(stored.select("url").where(ingest.is_one_of("url", wanted[:10]))) <= 800


def test_small_and_large_batches_find_the_same_urls(spark, small_dir, monkeypatch):
    from vacancy_analytics.sources.tables import read_table

    stored = read_table(spark, small_dir, "raw_jobs")
    batch = stored.select("url").limit(60).unionByName(spark.createDataFrame([("new",), (None,)], "url string"))
    small = sorted(r["url"] for r in ingest.stored_urls_among(stored, batch).collect())
    monkeypatch.setattr(ingest, "LOOKUP_URLS", 0)
    assert small == sorted(r["url"] for r in ingest.stored_urls_among(stored, batch).collect())
    assert ingest.stored_urls_among(stored, batch.limit(0)).isEmpty()


def test_compaction_leaves_unfinished_appends_for_later(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.append_postings(made_up_postings(spark, 0, 10))
    slow = Warehouse(spark, str(tmp_path / "elsewhere"))
    slow.append_postings(made_up_postings(spark, 10, 10))
    (batch,) = slow.all_batches()
    unfinished = tmp_path / "raw_jobs" / batch
    unfinished.mkdir()
    wh.append_postings(made_up_postings(spark, 20, 10))
    assert wh.compact_postings().count() == 20
    for file in (tmp_path / "elsewhere" / "raw_jobs" / batch).iterdir():
        file.rename(unfinished / file.name)
    assert wh.stored_postings().count() == 30
    assert wh.compact_postings().count() == 30 and len(wh._compacted()[1]) == 3
