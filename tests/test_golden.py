"""A hand-worked case: eight postings, a small register and six extractions.

All names and rows are made up for the test.  Register matching is applied
first, then every query is checked for exact values and, where it has one,
row order.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vacancy_analytics import schemas
from vacancy_analytics.operators import extraction, marts, reports, sponsors
from vacancy_analytics.operators.postings import pending_postings

D3, D4 = dt.date(2026, 4, 3), dt.date(2026, 4, 4)
POSTINGS = [
    (1, "Data Engineer", "Acme Ltd", "London", dt.datetime(2026, 4, 3, 13, 0, 1), False),
    (2, "Senior Data Engineer", "  ACME LTD ", "London", dt.datetime(2026, 4, 3, 13, 0, 2), False),
    (3, "C++ Developer", "Acme Limited", "Leeds", dt.datetime(2026, 4, 3, 13, 0, 3), False),
    (4, "AI Engineer", "O'Neill Data", "Leeds", dt.datetime(2026, 4, 4, 13, 0, 1), True),
    (5, "Analytics Engineer", "Beta", "London", dt.datetime(2026, 4, 4, 13, 0, 2), False),
    (6, "ML Engineer (Platform)", "Beta", "London", dt.datetime(2026, 4, 4, 13, 0, 3), False),
    (7, "Data Analyst", "Gamma", "York", dt.datetime(2026, 4, 4, 13, 0, 4), False),
    (8, "Data Architect", "Delta", "Leeds", dt.datetime(2026, 4, 4, 13, 0, 5), False),
]
EXTRACTIONS = [
    (1, ["Python", "SQL"], 50000, 60001, "senior", "hybrid", "permanent", False),
    (2, ["Python", "Python", "python"], 70001, 80000, "senior", "remote", "contract", False),
    (3, ["SQL"], 30000, 35000, "junior", "onsite", "temporary", True),
    (4, [], 40000, None, None, "remote", "permanent", False),
    (5, None, 45000, 55000, "unknown", "unknown", "unknown", False),
    (8, ["SQL"], 40000, 40000, "senior", "onsite", "permanent", False),
]
REGISTER = [
    ("Acme Ltd", "London", "", "Worker (A rating)", "Skilled Worker"),
    ("Acme Ltd", "London", "", "Worker (A rating)", "Global Business Mobility"),
    ("Gamma", "York", "", "Worker (A rating)", "Skilled Worker"),
    ("", "Nowhere", "", "", ""),
]


@pytest.fixture(scope="module")
def tables(spark):
    raw = spark.createDataFrame(
        [
            (i, t, c, loc, "None - None", "" if i == 7 else f"Posting {i} text", ts.date(), "reed",
             f"https://jobs.example/{i}", ts, flag)
            for i, t, c, loc, ts, flag in POSTINGS
        ],
        schemas.RAW_JOBS,
    )
    processed = spark.createDataFrame(
        [
            (100 + k, k, sk, lo, hi, sen, wm, None, dt.datetime(2026, 4, 5), visa, ct)
            for k, sk, lo, hi, sen, wm, ct, visa in EXTRACTIONS
        ],
        schemas.PROCESSED_JOBS,
    )
    register = spark.createDataFrame(
        [(*r, dt.date(2026, 4, 2), dt.datetime(2026, 4, 2)) for r in REGISTER], schemas.SPONSOR_REGISTER
    ).where(F.col("organisation") != "")
    flags = sponsors.flag_register_matches(raw, register).select("id", F.col("on_sponsor_register").alias("_f"))
    flagged = raw.join(flags, "id").withColumn("on_sponsor_register", F.col("_f")).drop("_f")
    return flagged, processed, register


def ids_of(df, col="url"):
    return [int(r[col].rsplit("/", 1)[1]) for r in df.collect()]


def test_flags(tables):
    raw, _, register = tables
    assert register.count() == 3
    assert sorted(r["id"] for r in raw.where("on_sponsor_register").collect()) == [1, 2, 4, 7]
    assert raw.count() == 8


def test_pending(tables):
    raw, processed, _ = tables
    assert [r["id"] for r in pending_postings(raw, processed).collect()] == [6]


def test_marts(tables):
    from vacancy_analytics.functions.ordering import sort_columns

    raw, processed, _ = tables
    skills = [tuple(r) for r in marts.skill_demand(processed).orderBy(*sort_columns(marts.SKILL_DEMAND_ORDER)).collect()]
    assert skills == [("Python", 3, 42.86), ("SQL", 3, 42.86), ("python", 1, 14.29)]
    bands = [tuple(r) for r in marts.salary_bands(raw, processed).orderBy(*sort_columns(marts.SALARY_BANDS_ORDER)).collect()]
    assert bands == [
        ("senior", "London", 60001, 70001, 65000, 2),
        ("senior", "Leeds", 40000, 40000, 40000, 1),
        ("junior", "Leeds", 30000, 35000, 32500, 1),
    ]
    volume = [tuple(r) for r in marts.job_volume(raw).orderBy(*sort_columns(marts.JOB_VOLUME_ORDER)).collect()]
    assert volume == [(D4, 5, 2, 3), (D3, 3, 2, 1)]
    sj = marts.sponsor_jobs(raw, processed).orderBy(*sort_columns(marts.SPONSOR_JOBS_ORDER))
    assert ids_of(sj) == [4, 1, 2, 3]


def test_reports(tables):
    from vacancy_analytics.functions.ordering import sort_columns

    raw, processed, register = tables
    by_sen = reports.salary_by_seniority(raw, processed).orderBy(*sort_columns(reports.SALARY_BY_SENIORITY_ORDER))
    assert [tuple(r) for r in by_sen.collect()] == [("senior", 52500), ("junior", 32500)]
    assert tuple(reports.headline_metrics(raw, processed).first()) == (8, 4, 1, 1)
    assert tuple(extraction.extraction_summary(processed).first()) == (1, 5, 1, 3)
    assert tuple(sponsors.register_coverage(raw, register).first()) == (4, 4)


@pytest.mark.parametrize(
    "kwargs,want",
    [
        ({"sponsorship": "register"}, [4, 2, 1]),
        ({"sponsorship": "visa"}, [3]),
        ({"sponsorship": "either"}, [4, 3, 2, 1]),
        ({"term": "acme"}, [3, 2, 1]),
        ({"term": "^data"}, [8, 1]),
        ({"term": "c++", "literal": True}, [3]),
    ],
)
def test_search(tables, kwargs, want):
    raw, processed, _ = tables
    assert ids_of(reports.find_jobs(raw, processed, **kwargs)) == want


def test_dashboard_preset(tables):
    raw, processed, _ = tables
    assert ids_of(reports.find_jobs_dashboard_preset(raw, processed)) == [5, 4]
