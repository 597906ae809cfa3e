"""Streams over landed files equal the batch results; restarts and replays change nothing."""

import datetime as dt
import os

import pytest

from tests.conftest import assert_same, duck_for

from vacancy_analytics import schemas
from vacancy_analytics.operators import extraction as X
from vacancy_analytics.operators import ingest as I
from vacancy_analytics.operators import marts, sponsors
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.session import work_dir
from vacancy_analytics.sources.tables import read_table
from vacancy_analytics.streaming import counters, extractions, late_details, postings, register_flags


def _replay_last_batch(checkpoint):
    """Forget that the last micro-batch committed, so a restart runs it again with the same id."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _split(spark, data_dir, name, folder, parts=3):
    """Land a table as several files, oldest rows first."""
    df = read_table(spark, data_dir, name)
    df.repartition(parts).write.parquet(folder)
    return folder


@pytest.mark.parametrize("max_files", [None, 1])
def test_stream_postings_equals_batch(spark, data_dir, duck, tmp_path, max_files):
    landing = _split(spark, data_dir, "search_responses", str(tmp_path / "landing"))
    details = _split(spark, data_dir, "job_details", str(tmp_path / "details"), parts=2)
    wh = Warehouse(spark, str(tmp_path / "wh"), base=data_dir)
    postings.stream_postings_into(wh, landing, details, str(tmp_path / "ck"), max_files=max_files)
    got = spark.read.parquet(wh.path("raw_jobs"))
    assert got.select("url").distinct().count() == got.count()
    want = duck.execute(f"SELECT count(*) FROM ({I.INGEST_POSTINGS_SQL})").fetchone()[0]
    assert got.count() == want
    if max_files is None:  # one micro-batch: the first hit by fetch time wins, whatever file it is in
        columns = "url, title, company, location, salary_raw, description, source"
        assert_same(got.select(*columns.split(", ")), duck, f"SELECT {columns} FROM ({I.INGEST_POSTINGS_SQL})")
    # A restart from the checkpoint with nothing new stores nothing.
    postings.stream_postings_into(wh, landing, details, str(tmp_path / "ck"), max_files=max_files)
    assert spark.read.parquet(wh.path("raw_jobs")).count() == want


def test_a_new_checkpoint_never_mixes_with_old_batches(spark, data_dir, tmp_path):
    landing = _split(spark, data_dir, "processed_jobs", str(tmp_path / "landing"), parts=1)
    root = str(tmp_path / "counts")
    counters.stream_skill_demand_into(spark, landing, root, str(tmp_path / "ck"))
    before = sorted(map(tuple, counters.live_skill_demand(spark, root).collect()), key=repr)
    with pytest.raises(ValueError, match="no progress to resume"):
        counters.stream_skill_demand_into(spark, landing, root, str(tmp_path / "another"))
    assert sorted(map(tuple, counters.live_skill_demand(spark, root).collect()), key=repr) == before


@pytest.mark.parametrize("merge_every", [counters.MERGE_EVERY, 2])
def test_stream_job_volume_equals_mart(spark, data_dir, duck, tmp_path, merge_every):
    landing = _split(spark, data_dir, "raw_jobs", str(tmp_path / "landing"), parts=4)
    root = str(tmp_path / "state")
    counters.stream_job_volume_into(spark, landing, root, str(tmp_path / "ck"), merge_every=merge_every)
    _replay_last_batch(str(tmp_path / "ck"))
    counters.stream_job_volume_into(spark, landing, root, str(tmp_path / "ck"), merge_every=merge_every)
    assert_same(counters.live_job_volume(spark, root), duck, marts.JOB_VOLUME_SQL)


@pytest.mark.parametrize("merge_every", [counters.MERGE_EVERY, 2])
def test_stream_skill_demand_equals_mart(spark, data_dir, duck, tmp_path, merge_every):
    landing = _split(spark, data_dir, "processed_jobs", str(tmp_path / "landing"), parts=3)
    root = str(tmp_path / "state")
    counters.stream_skill_demand_into(spark, landing, root, str(tmp_path / "ck"), merge_every=merge_every)
    _replay_last_batch(str(tmp_path / "ck"))
    counters.stream_skill_demand_into(spark, landing, root, str(tmp_path / "ck"), merge_every=merge_every)
    got = counters.live_skill_demand(spark, root)
    assert_same(got, duck, marts.SKILL_DEMAND_SQL)


def test_stream_extractions_store_once(spark, data_dir, tmp_path):
    landing = _split(spark, data_dir, "model_replies", str(tmp_path / "landing"), parts=1)
    raw = read_table(spark, data_dir, "raw_jobs")
    processed = read_table(spark, data_dir, "processed_jobs")
    root = str(tmp_path / "state")
    extractions.stream_extractions_into(spark, landing, raw, processed, root, str(tmp_path / "ck"))
    got = spark.read.parquet(f"{root}/extractions")
    n = got.count()
    batch = X.extract_postings(raw, processed, read_table(spark, data_dir, "model_replies"), None)
    assert n == batch.count()
    assert got.select("raw_job_id").distinct().count() == n
    _replay_last_batch(str(tmp_path / "ck"))
    extractions.stream_extractions_into(spark, landing, raw, processed, root, str(tmp_path / "ck"))
    again = spark.read.parquet(f"{root}/extractions")
    assert again.count() == n and again.select("raw_job_id").distinct().count() == n


def test_stream_register_flags_equal_batch(spark, data_dir, duck, tmp_path):
    landing = _split(spark, data_dir, "raw_jobs", str(tmp_path / "landing"), parts=3)
    root = str(tmp_path / "flags")
    register_flags.stream_register_flags_into(
        spark, landing, lambda: read_table(spark, data_dir, "sponsor_register"), root, str(tmp_path / "ck")
    )
    got = register_flags.flags_of(spark, root)
    want = f"SELECT id, on_sponsor_register FROM ({sponsors.FLAG_REGISTER_MATCHES_SQL})"
    assert_same(got, duck, want)
    assert schemas.RAW_JOBS  # schema module stays importable


def test_stream_flags_pick_up_new_register(spark, data_dir, duck, tmp_path):
    from pyspark.sql import functions as F

    raw = read_table(spark, data_dir, "raw_jobs")
    parts = raw.randomSplit([0.5, 0.5], seed=3)
    landing = str(tmp_path / "landing")
    parts[0].write.parquet(f"{landing}/part=0")
    register = read_table(spark, data_dir, "sponsor_register")
    dates = sorted(r[0] for r in register.select("snapshot_date").distinct().collect())
    reg_dir = str(tmp_path / "register")
    register.where(F.col("snapshot_date") == dates[0]).write.parquet(f"{reg_dir}/old")

    def read_register():
        return spark.read.schema(schemas.SPONSOR_REGISTER).parquet(f"{reg_dir}/*")

    root, ck = str(tmp_path / "flags"), str(tmp_path / "ck")
    register_flags.stream_register_flags_into(spark, f"{landing}/*", read_register, root, ck)
    early = {r["id"] for r in register_flags.flags_of(spark, root).where("on_sponsor_register").collect()}
    register.where(F.col("snapshot_date") == dates[-1]).write.parquet(f"{reg_dir}/new")
    parts[1].write.parquet(f"{landing}/part=1")
    register_flags.stream_register_flags_into(spark, f"{landing}/*", read_register, root, ck)
    final = {r["id"]: r["on_sponsor_register"] for r in register_flags.flags_of(spark, root).collect()}
    want = {r[0]: r[1] for r in duck.execute(f"SELECT id, on_sponsor_register FROM ({sponsors.FLAG_REGISTER_MATCHES_SQL})").fetchall()}
    assert set(final) == set(want)
    assert early <= {i for i, f in final.items() if f}
    assert {i for i, f in want.items() if f} <= {i for i, f in final.items() if f}
    assert {i for i, f in final.items() if f} - {i for i, f in want.items() if f} <= early


def test_continuous_trigger_runs_until_stopped(spark, data_dir, tmp_path):
    landing = _split(spark, data_dir, "processed_jobs", str(tmp_path / "landing"), parts=2)
    root = str(tmp_path / "state")
    query = counters.stream_skill_demand_into(spark, landing, root, str(tmp_path / "ck"), every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    total = counters.live_skill_demand(spark, root).groupBy().sum("job_count").first()[0]
    want = read_table(spark, data_dir, "processed_jobs").selectExpr("explode(skills)").count()
    assert total == want


def test_bands_do_not_depend_on_what_arrives_first(spark, odd_dir, tmp_path):
    """Extractions land before their postings, files land twice, and the stream starts again in between."""
    postings, extractions = str(tmp_path / "postings"), str(tmp_path / "extractions")
    raw, processed = read_table(spark, odd_dir, "raw_jobs"), read_table(spark, odd_dir, "processed_jobs")
    processed.coalesce(1).write.parquet(f"{extractions}/part=0")
    raw.where("id % 2 = 0").coalesce(1).write.parquet(f"{postings}/part=0")
    for part in (1, 2):
        counters.stream_salary_bands_into(spark, f"{postings}/*", f"{extractions}/*", str(tmp_path / "sums"), str(tmp_path / "ck"), merge_every=2)
        raw.where("id % 3 > 0 OR id % 2 = 1").coalesce(1).write.parquet(f"{postings}/part={part}")
        processed.where("id % 2 = 0").coalesce(1).write.parquet(f"{extractions}/part={part}")
    counters.stream_salary_bands_into(spark, f"{postings}/*", f"{extractions}/*", str(tmp_path / "sums"), str(tmp_path / "ck"), merge_every=2)
    assert_same(counters.live_salary_bands(spark, str(tmp_path / "sums")), duck_for(odd_dir), marts.SALARY_BANDS_SQL)


def test_late_details_reach_their_posting_once(spark, tmp_path):
    """Made-up hits and details, by the day on which they land; the stream starts again after each day."""
    day = lambda n, hour=12: dt.datetime(2026, 1, 1 + n, hour)
    hit = lambda job: (job, f"job {job}", "firm", None, None, None, None)
    hits = {0: [1, 2, 3, 4], 1: [2, 5], 5: [1, 6]}
    details = {0: [(4, "early", 1)], 2: [(1, "in time", 13), (1, "at once, but greater", 13), (9, "no hit", 13)], 4: [(2, "too late", 13), (5, "just in time", 12)], 6: [(3, "much too late", 1)]}
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    run = lambda: late_details.stream_late_details_into(wh, f"{tmp_path}/hits/*", f"{tmp_path}/details/*", str(tmp_path / "waiting"), str(tmp_path / "ck"))
    for n in range(7):
        rows = [(n, "k", "UK", 200, day(n), [hit(j) for j in hits.get(n, [])])]
        spark.createDataFrame(rows, schemas.SEARCH_RESPONSES).coalesce(1).write.parquet(f"{tmp_path}/hits/day={n}")
        told = [(job, 200, day(n, hour), text) for job, text, hour in details.get(n, [])] + [(3, 200, day(n), "\0"), (3, 404, day(n), None)]
        spark.createDataFrame(told, schemas.JOB_DETAILS).coalesce(1).write.parquet(f"{tmp_path}/details/day={n}")
        if n in (0, 2, 6):
            run()
    before = wh.stored_postings().count()
    late_details.store_waiting(wh, str(tmp_path / "waiting"))
    late_details.store_waiting(wh, str(tmp_path / "waiting"))
    got = sorted((int(r["url"].rsplit("/")[-1]), r["scraped_at"], r["description"]) for r in wh.stored_postings().collect())
    assert got == [(1, day(0), "at once, but greater"), (2, day(0), ""), (3, day(0), ""), (4, day(0), "early"), (5, day(1), "just in time"), (6, day(5), "")]
    assert before == 5


@pytest.mark.parametrize(
    "run, purpose",
    [
        (counters.stream_job_volume, "stream-job-volume"),
        (counters.stream_skill_demand, "stream-skill-demand"),
        (counters.stream_salary_bands, "stream-salary-bands"),
        (extractions.stream_extractions, "stream-extractions"),
        (register_flags.stream_register_flags, "stream-flags"),
    ],
)
def test_a_history_of_small_files_is_one_micro_batch(spark, data_dir, tmp_path, run, purpose):
    for name in ("raw_jobs", "processed_jobs", "model_replies", "sponsor_register"):
        _split(spark, data_dir, name, str(tmp_path / f"{name}.parquet"))
    runs = os.path.join(work_dir(spark).removeprefix("file:"), purpose)
    earlier = set(os.listdir(runs)) if os.path.exists(runs) else set()
    found = run(spark, str(tmp_path))
    assert found.count() == run(spark, data_dir).count() > 0
    first = min(set(os.listdir(runs)) - earlier, key=lambda name: os.path.getmtime(os.path.join(runs, name, "checkpoint", "metadata")))
    assert [f for f in os.listdir(os.path.join(runs, first, "checkpoint", "commits")) if f.isdigit()] == ["0"]
