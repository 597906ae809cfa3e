import math

from tests.conftest import duck_for

from vacancy_analytics.operators import approx
from vacancy_analytics.sources.tables import read_table


def _check_distinct(spark, folder):
    got = {r["month"]: r for r in approx.approx_distinct_employers(read_table(spark, folder, "raw_jobs")).collect()}
    con = duck_for(folder)
    exact = con.execute(
        "SELECT CAST(date_trunc('month', scraped_at) AS DATE) AS m, "
        "count(DISTINCT trim(lower(company), ' ')) FILTER (WHERE coalesce(trim(lower(company), ' '), '') <> '') AS e, "
        "count(DISTINCT id) AS p FROM raw_jobs WHERE scraped_at IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for m, e, p in exact:
        assert got[m]["postings"] == p
        assert abs(got[m]["employers_estimate"] - e) <= 0.05 * e


def test_distinct_employers(spark, data_dir, odd_dir):
    _check_distinct(spark, data_dir)
    _check_distinct(spark, odd_dir)


def test_salary_percentiles_rank_bounds(spark, data_dir, duck):
    got = {r["seniority"]: r for r in approx.approx_salary_percentiles(read_table(spark, data_dir, "processed_jobs")).collect()}
    rows = duck.execute(
        "SELECT seniority, (CAST(salary_min AS BIGINT) + salary_max) // 2 FROM processed_jobs "
        "WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL AND seniority IN ('junior','mid','senior','lead')"
    ).fetchall()
    by = {}
    for s, m in rows:
        by.setdefault(s, []).append(m)
    assert set(got) == set(by)
    for s, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[s]["extractions"] == n
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p90", 0.9)):
            target = math.ceil(p * n)
            v = got[s][name]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (s, name)


def test_top_skills_bounds(spark, data_dir, duck):
    got = {r["skill"]: r["estimated_mentions"] for r in approx.approx_top_skills(read_table(spark, data_dir, "processed_jobs")).collect()}
    exact = dict(duck.execute("SELECT s, count(*) FROM (SELECT unnest(skills) AS s FROM processed_jobs) WHERE s IS NOT NULL GROUP BY s").fetchall())
    total = sum(exact.values())
    for skill, n in exact.items():
        if n >= 0.02 * total:
            assert skill in got
        if n < 0.015 * total:
            assert skill not in got
    for skill, est in got.items():
        assert abs(est - exact[skill]) <= 0.005 * total
