import datetime as dt
import json

from pyspark.sql import functions as F

from vacancy_analytics import schemas
from vacancy_analytics.operators.rules import VISA_PHRASES, extract_with_rules
from vacancy_analytics.plans import extraction as jobs
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.sources.tables import read_table

LABELS = {
    "seniority": {"junior", "mid", "senior", "lead", "unknown"},
    "work_mode": {"remote", "hybrid", "onsite", "unknown"},
    "contract_type": {"permanent", "contract", "temporary", "unknown"},
}


def test_rules_are_bounded_and_visa_exact(spark, data_dir):
    raw = read_table(spark, data_dir, "raw_jobs")
    out = extract_with_rules(raw)
    rows = out.collect()
    want_ids = {r["id"] for r in raw.where(F.col("description").isNotNull() & (F.col("description") != "")).select("id").distinct().collect()}
    assert {r["raw_job_id"] for r in rows} == want_ids and len(rows) == len(want_ids)
    texts = {r["id"]: r["description"] for r in raw.select("id", "description").collect()}
    for r in rows:
        for field, allowed in LABELS.items():
            assert r[field] in allowed
        assert len(set(r["skills"])) == len(r["skills"]) and all(r["skills"])
        for n in ("salary_min", "salary_max", "experience_years"):
            assert r[n] is None or r[n] > 0
        head = texts[r["raw_job_id"]][:3000].lower()
        assert r["sponsors_visa"] == any(p in head for p in VISA_PHRASES)


def test_rules_golden_cases(spark):
    # Postings below are made up for the test.
    late = "x" * 3000 + " visa sponsorship available"
    rows = [
        (1, "Senior Data Engineer", "Acme", "London", "50000.0 - 60000.0", "No visa sponsorship. Python, SQL and C++ on AWS; 5+ years. Hybrid, permanent."),
        (2, "Graduate Analyst", "Beta", "Leeds", "None - None", late),
        (3, "Lead ML Engineer (Platform)", "Beta", "York", "Competitive", "Remote contract role using PyTorch and pandas."),
    ]
    raw = spark.createDataFrame(
        [(i, t, c, loc, s, d, None, "reed", f"https://jobs.example/jobs/{i}", dt.datetime(2026, 1, 1), False) for i, t, c, loc, s, d in rows],
        schemas.RAW_JOBS,
    )
    got = {r["raw_job_id"]: r for r in extract_with_rules(raw).collect()}
    a = got[1]
    assert (a["seniority"], a["work_mode"], a["contract_type"], a["sponsors_visa"]) == ("senior", "hybrid", "permanent", True)
    assert set(a["skills"]) == {"Python", "SQL", "C++", "AWS"}
    assert (a["salary_min"], a["salary_max"], a["experience_years"]) == (50000, 60000, 5)
    b = got[2]
    assert (b["seniority"], b["sponsors_visa"], b["salary_min"]) == ("junior", False, None)
    c = got[3]
    assert (c["seniority"], c["work_mode"], c["contract_type"]) == ("lead", "remote", "contract")
    assert set(c["skills"]) == {"PyTorch", "pandas"}


def fake_client():
    """A stand-in model: fenced or plain JSON, some prose, and failures, keyed on the prompt."""
    calls = []

    def reply(prompt: str) -> str:
        calls.append(prompt)
        n = len(prompt)
        if n % 37 == 0:
            raise TimeoutError("request timed out")
        body = json.dumps({"skills": ["Python", None], "salary_min": 50000, "salary_max": "60000.4",
                           "seniority": "mid", "work_mode": "remote", "experience_years": 0,
                           "sponsors_visa": n % 2 == 0, "contract_type": "permanent"})
        if n % 31 == 0:
            return "Sure! " + body
        return f"```json\n{body}\n```" if n % 2 == 0 else body

    return reply


def test_model_extraction_sends_each_posting_once(spark, data_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), base=data_dir)
    pending_before = jobs.X.pending_postings(wh.stored_postings(), wh.extractions()).count()
    counts = jobs.run_model_extraction(wh, fake_client, dt.datetime(2026, 12, 30), str(tmp_path / "run1"), partitions=4)
    replies = spark.read.parquet(str(tmp_path / "run1" / "replies"))
    assert replies.count() == pending_before
    assert replies.select("raw_job_id").distinct().count() == pending_before
    assert counts["attempted"] == pending_before
    stored = spark.read.parquet(wh.path("processed_jobs"))
    assert stored.count() == counts["succeeded"] > 0
    row = stored.first()
    assert row["skills"] == ["Python"] and row["salary_max"] == 60000 and row["experience_years"] is None
    rejects = spark.read.parquet(wh.path("extraction_rejects"))
    assert rejects.count() == counts["failed"]
    left = jobs.X.pending_postings(wh.stored_postings(), wh.extractions()).count()
    assert left == counts["failed"]
