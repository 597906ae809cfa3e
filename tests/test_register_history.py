"""Licence periods, misspelt employers and unusual days against plain Python."""

import datetime as dt
import random

from tests.conftest import assert_same, duck_for
from vacancy_analytics.operators import insights, sponsors
from vacancy_analytics.plans import analytics


def test_periods_with_removals_and_returns(spark):
    rng = random.Random(4)
    dates = [dt.date(2026, 1, 1) + dt.timedelta(days=d) for d in sorted(rng.sample(range(300), 9))]
    listed = {f"firm {i}": [rng.random() < 0.6 for _ in dates] for i in range(40)} | {"always": [True] * 9}
    rows = [(rng.choice([name, name.upper() + " "]), d) for name, on in listed.items() for d, here in zip(dates, on) if here for _ in range(rng.randint(1, 2))]
    rows += [("  ", dates[0]), (None, dates[1])]
    want = []
    for name, on in listed.items():
        for i, here in enumerate(on):
            if here and (i == 0 or not on[i - 1]):
                end = next((j for j in range(i, 9) if not on[j]), 9)
                want.append((name, dates[i], dates[end] if end < 9 else None, end - i))
    found = sponsors.licence_periods(spark.createDataFrame(rows, "organisation string, snapshot_date date"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_pairs_within_two_errors(spark):
    rng = random.Random(5)
    stem = ["acme widgets ltd", "éclair services", "smith & sons", "aaaaaaaa", "short"]

    def altered(text):
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "a", "é", "😀", " x"]) + text[at + rng.randint(0, 1) :]
        return text.strip(" ")

    employers, organisations = {altered(rng.choice(stem)) for _ in range(150)}, {altered(rng.choice(stem)) for _ in range(150)}
    want = {(a, b, distance(a, b)) for a in employers - organisations for b in organisations if min(len(a), len(b)) >= 8 and distance(a, b) <= 2}
    found = sponsors.misspelt_matches(
        spark.createDataFrame([(e,) for e in [*employers, *employers]], "employer_key string"),
        spark.createDataFrame([(o.upper() if o.isascii() else o,) for o in organisations] + [(None,)], "organisation string"),
    )
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_no_side_of_many_rows_is_broadcast(spark):
    employers = spark.createDataFrame([("northern bakery ltd",)], "employer_key string")
    found = sponsors.misspelt_matches(employers, spark.createDataFrame([("Northern Bakeries Ltd",), ("Northern Bakeri Ltd",)], "organisation string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_left" in plan
    assert [tuple(r) for r in found.collect()] == [("northern bakery ltd", "northern bakeri ltd", 1)]


def test_unusual_days(spark, odd_dir, data_dir):
    for folder in (odd_dir, data_dir):
        assert_same(analytics.unusual_posting_days(spark, folder), duck_for(folder), insights.UNUSUAL_POSTING_DAYS_SQL)
    start = dt.datetime(2026, 1, 5, 13)
    usual = [40, 42, 40, 41, 30, 0, 3]
    counts = {d: usual[d % 7] for d in range(140)} | {100: 90, 121: 0}
    rows = [(d * 1000 + i, start + dt.timedelta(days=d)) for d, n in counts.items() for i in range(n)]
    found = insights.unusual_posting_days(spark.createDataFrame(rows, "id long, scraped_at timestamp_ntz")).collect()
    assert [((r["date"] - start.date()).days, r["kind"]) for r in sorted(found)] == [(100, "high"), (121, "low")]
