"""Column functions and data-quality checks on hand-made edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from vacancy_analytics import schemas
from vacancy_analytics.functions import (
    clean_text,
    company_key,
    decimal_text,
    mean_rounded,
    midpoint,
    percentage,
    posting_url,
    salary_text,
    skills_preview,
    truncate_text,
)
from vacancy_analytics.operators import quality, search


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_text_functions(spark):
    assert one(spark, clean_text("s"), "s string", ("a\x00b",)) == "ab"
    assert one(spark, clean_text("s"), "s string", (None,)) == ""
    text = "x" * 4999 + "'" + "y" * 1000
    cut = one(spark, truncate_text("s", 5000), "s string", (text,))
    assert len(cut) == 5000 and cut.endswith("'")
    assert one(spark, salary_text("a", "b"), "a string, b string", ("50000.0000", None)) == "50000.0 - None"
    assert one(spark, salary_text("a", "b"), "a string, b string", ("45000.5000", "52500")) == "45000.5 - 52500.0"
    assert one(spark, decimal_text("a"), "a string", ("Competitive",)) == "Competitive"
    assert one(spark, posting_url("j"), "j bigint", (42,)) == "https://jobs.example/jobs/42"
    # Only plain spaces are trimmed: a no-break space stays part of the key.
    assert one(spark, company_key("c"), "c string", ("Acme\u00a0Ltd",)) == "acme\u00a0ltd"
    assert one(spark, company_key("c"), "c string", ("  ACME Ltd ",)) == "acme ltd"
    assert one(spark, company_key("c"), "c string", (None,)) == ""
    assert one(spark, skills_preview("s"), "s array<string>", (["a", None, "b", "c"],)) == "a, b"
    assert one(spark, skills_preview("s"), "s array<string>", (None,)) == ""


def test_exact_rounding(spark):
    assert one(spark, percentage("p", "w"), "p bigint, w bigint", (1, 32)) == 3.13
    assert one(spark, percentage("p", "w"), "p bigint, w bigint", (3, 7)) == 42.86
    assert one(spark, mean_rounded("s", "n"), "s bigint, n bigint", (10000, 20001)) == 0
    assert one(spark, mean_rounded("s", "n"), "s bigint, n bigint", (5, 2)) == 3
    assert one(spark, mean_rounded("s", "n"), "s bigint, n bigint", (-5, 2)) == -3
    assert one(spark, midpoint("a", "b"), "a int, b int", (60001, 70000)) == 65000


def test_starter_checks(spark):
    # A two-row table, 1 and NULL, as a unique/not-null check input.
    df = spark.createDataFrame([(1,), (None,)], "id int")
    assert quality.duplicate_keys(df, "id").count() == 0
    assert quality.null_counts(df, "starter", ["id"]).first()["violations"] == 1


def test_reference_check(spark):
    raw = spark.createDataFrame([(1, "t", "c", "l", "s", "d", None, "reed", "u", dt.datetime(2026, 1, 1), False)], schemas.RAW_JOBS)
    processed = spark.createDataFrame(
        [(10, 1, [], None, None, None, "remote", None, dt.datetime(2026, 1, 2), False, None),
         (11, 99, [], None, None, None, "remote", None, dt.datetime(2026, 1, 2), False, None),
         (12, None, [], None, None, None, "remote", None, dt.datetime(2026, 1, 2), False, None)],
        schemas.PROCESSED_JOBS,
    )
    assert [r["id"] for r in quality.orphan_extractions(raw, processed).collect()] == [11]


def test_hit_limit(spark):
    t = dt.datetime(2026, 1, 1)
    hits = [(i, "x", "y", "z", None, None, None) for i in range(5)]
    responses = spark.createDataFrame([(1, "k", "UK", 200, t, hits)], schemas.SEARCH_RESPONSES)
    assert search.search_hits(responses, max_hits=3).agg(F.max("position")).first()[0] == 3
    assert search.search_hits(responses).count() == 5


def test_run_timestamps_ignore_the_session_zone(spark):
    from vacancy_analytics.functions.dates import timestamp_literal

    run = dt.datetime(2026, 12, 30, 14, 0)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = spark.range(1).select(timestamp_literal(run).alias("t")).first()["t"]
            assert got == run, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
