"""Analytic breakdowns of skills, salaries, work terms, volume and latency.

Shares within a group divide by a per-group total computed as a small
aggregate and joined back on the group key (NULL-safe), rather than by a
window over each group, so no group's rows have to meet in one task.
Percentiles are exact nearest-rank values taken from a value histogram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancy_analytics.functions import mean_rounded, midpoint, percentage, round_half_away
from vacancy_analytics.operators.postings import distinct_postings, extraction_pairs


def _share_within(counts: DataFrame, group: list[str], count_col: str, out: str) -> DataFrame:
    """Adds ``out``: each row's ``count_col`` as a percentage of its group's total."""
    totals = counts.groupBy(*group).agg(F.sum(count_col).alias("_total"))
    totals = totals.select(*[F.col(g).alias(f"_g_{g}") for g in group], "_total")
    cond = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group]
    joined = counts.join(totals, cond, "inner")
    return joined.select(
        *counts.columns, percentage(F.col(count_col), F.col("_total")).alias(out)
    )


def month_of(c: str | Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(col), "month")


def skill_demand_by_seniority(processed: DataFrame) -> DataFrame:
    """Mentions per seniority and skill, and their share of that seniority's mentions."""
    counts = (
        processed.select("seniority", F.explode("skills").alias("skill"))
        .groupBy("seniority", "skill")
        .agg(F.count(F.lit(1)).alias("job_count"))
    )
    return _share_within(counts, ["seniority"], "job_count", "percentage")


SKILL_DEMAND_BY_SENIORITY_SQL = """
WITH m AS (SELECT seniority, unnest(skills) AS skill FROM processed_jobs),
c AS (SELECT seniority, skill, count(*) AS job_count FROM m GROUP BY seniority, skill),
t AS (SELECT seniority, CAST(sum(job_count) AS BIGINT) AS total FROM c GROUP BY seniority)
SELECT c.seniority, c.skill, c.job_count,
       CAST((20000 * c.job_count + t.total) // (2 * t.total) AS DOUBLE) / 100 AS percentage
FROM c JOIN t ON c.seniority IS NOT DISTINCT FROM t.seniority
"""


def skill_share_levels(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Mentions of each skill, and its share, in each month and location, each month, each location, and overall.

    All levels come from one pass over the mentions.  ``level`` names what a
    row's share is within; columns that a level sums over are NULL, as is the
    location of postings without one, so ``level`` tells the two apart.
    """
    pairs = extraction_pairs(raw, processed, ["scraped_at", "location"], ["skills"])
    mentions = pairs.select(month_of("scraped_at").alias("month"), "location", F.explode("skills").alias("skill"))
    levels = [["month", "location", "skill"], ["month", "skill"], ["location", "skill"], ["skill"]]
    within = F.when(F.grouping("month") + F.grouping("location") == 2, "all")
    within = within.when(F.grouping("location") == 1, "month").when(F.grouping("month") == 1, "location").otherwise("month and location")
    counts = mentions.groupingSets(levels, "month", "location", "skill").agg(within.alias("level"), F.count(F.lit(1)).alias("mentions"))
    return _share_within(counts.select("level", "month", "location", "skill", "mentions"), ["level", "month", "location"], "mentions", "share")


SKILL_SHARE_LEVELS_SQL = """
WITH p AS (SELECT DISTINCT id, CAST(date_trunc('month', scraped_at) AS DATE) AS month, location FROM raw_jobs WHERE id IS NOT NULL),
m AS (SELECT p.month, p.location, unnest(x.skills) AS skill FROM processed_jobs x JOIN p ON x.raw_job_id = p.id),
c AS (
  SELECT 'month and location' AS level, month, location, skill, count(*) AS mentions FROM m GROUP BY month, location, skill
  UNION ALL SELECT 'month', month, NULL, skill, count(*) FROM m GROUP BY month, skill
  UNION ALL SELECT 'location', NULL, location, skill, count(*) FROM m GROUP BY location, skill
  UNION ALL SELECT 'all', NULL, NULL, skill, count(*) FROM m GROUP BY skill),
t AS (SELECT *, CAST(sum(mentions) OVER (PARTITION BY level, month, location) AS BIGINT) AS total FROM c)
SELECT level, month, location, skill, mentions, CAST((20000 * mentions + total) // (2 * total) AS DOUBLE) / 100 AS share
FROM t
"""


def monthly_skill_trend(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Monthly mentions per skill, share of the month, and change of share since the month before."""
    pairs = extraction_pairs(raw, processed, ["scraped_at"], ["skills"])
    counts = (
        pairs.select(month_of("scraped_at").alias("month"), F.explode("skills").alias("skill"))
        .where(F.col("skill").isNotNull() & F.col("month").isNotNull())
        .groupBy("month", "skill")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    shares = _share_within(counts, ["month"], "mentions", "share")
    prev = shares.select(
        F.add_months(F.col("month"), 1).alias("_next"), F.col("skill").alias("_skill"), F.col("share").alias("_prev")
    )
    joined = shares.join(
        prev, (shares["month"] == prev["_next"]) & (shares["skill"] == prev["_skill"]), "left"
    )
    return joined.select(
        "month", "skill", "mentions", "share", (F.col("share") - F.col("_prev")).alias("share_change")
    )


MONTHLY_SKILL_TREND_SQL = """
WITH p AS (SELECT DISTINCT id, scraped_at FROM raw_jobs WHERE id IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', p.scraped_at) AS DATE) AS month, unnest(x.skills) AS skill
      FROM processed_jobs x JOIN p ON x.raw_job_id = p.id),
c AS (SELECT month, skill, count(*) AS mentions FROM m WHERE skill IS NOT NULL AND month IS NOT NULL GROUP BY month, skill),
t AS (SELECT month, CAST(sum(mentions) AS BIGINT) AS total FROM c GROUP BY month),
s AS (SELECT c.month, c.skill, c.mentions,
             CAST((20000 * c.mentions + t.total) // (2 * t.total) AS DOUBLE) / 100 AS share
      FROM c JOIN t USING (month))
SELECT s.month, s.skill, s.mentions, s.share, s.share - q.share AS share_change
FROM s LEFT JOIN s q ON q.skill = s.skill AND CAST(q.month + INTERVAL 1 MONTH AS DATE) = s.month
"""


def salary_by_skill(processed: DataFrame) -> DataFrame:
    """Mean integer midpoint and top salary of extractions naming each skill (once per row)."""
    rows = processed.where(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()).select(
        F.explode(F.array_distinct(F.filter("skills", lambda s: s.isNotNull()))).alias("skill"),
        midpoint("salary_min", "salary_max").alias("_mid"),
        "salary_max",
    )
    g = rows.groupBy("skill").agg(
        F.count(F.lit(1)).alias("extractions"),
        F.sum("_mid").alias("_sum"),
        F.max("salary_max").alias("max_salary"),
    )
    return g.select("skill", "extractions", mean_rounded("_sum", "extractions").alias("avg_salary"), "max_salary")


_RND = "CASE WHEN {s} >= 0 THEN (2 * {s} + {n}) // (2 * {n}) ELSE -((-2 * {s} + {n}) // (2 * {n})) END"

SALARY_BY_SKILL_SQL = f"""
WITH r AS (SELECT list_distinct(list_filter(skills, lambda s: s IS NOT NULL)) AS sk,
                  (CAST(salary_min AS BIGINT) + salary_max) // 2 AS mid, salary_max
           FROM processed_jobs WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL),
m AS (SELECT unnest(sk) AS skill, mid, salary_max FROM r),
g AS (SELECT skill, count(*) AS n, CAST(sum(mid) AS BIGINT) AS s, max(salary_max) AS max_salary FROM m GROUP BY skill)
SELECT skill, n AS extractions, CAST({_RND.format(s='s', n='n')} AS BIGINT) AS avg_salary, max_salary FROM g
"""


def top_skills_by_location(raw: DataFrame, processed: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most-mentioned skills per posting location (NULL location is a group).

    Ranking runs over the per-location skill counts, which hold at most one
    row per distinct skill, so a busy location does not make a large group.
    """
    pairs = extraction_pairs(raw, processed, ["location"], ["skills"])
    counts = (
        pairs.select("location", F.explode("skills").alias("skill"))
        .where(F.col("skill").isNotNull())
        .groupBy("location", "skill")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    w = Window.partitionBy("location").orderBy(F.col("mentions").desc(), F.col("skill").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("location", F.col("rank").cast("int").alias("rank"), "skill", "mentions")
    )


TOP_SKILLS_BY_LOCATION_SQL = """
WITH p AS (SELECT DISTINCT id, location FROM raw_jobs WHERE id IS NOT NULL),
m AS (SELECT p.location, unnest(x.skills) AS skill FROM processed_jobs x JOIN p ON x.raw_job_id = p.id),
c AS (SELECT location, skill, count(*) AS mentions FROM m WHERE skill IS NOT NULL GROUP BY location, skill),
r AS (SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY mentions DESC, skill) AS INTEGER) AS rank,
             skill, mentions FROM c)
SELECT location, rank, skill, mentions FROM r WHERE rank <= 5
"""


def skill_cooccurrence(processed: DataFrame) -> DataFrame:
    """Extractions asking for each unordered pair of distinct skills together.

    Pairs are formed inside one extraction's skill set with higher-order array
    functions (JVM-side); identical skill sets are counted first, so each set
    is expanded into pairs once however many extractions share it.
    """
    sets = (
        processed.select(F.array_sort(F.array_distinct(F.filter("skills", lambda s: s.isNotNull()))).alias("s"))
        .where(F.size("s") >= 2)
        .groupBy("s")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    pairs = F.expr(
        "flatten(transform(sequence(1, size(s) - 1), i -> "
        "transform(sequence(i + 1, size(s)), j -> named_struct('a', s[i - 1], 'b', s[j - 1]))))"
    )
    return (
        sets.select(F.explode(pairs).alias("p"), "_n")
        .groupBy(F.col("p.a").alias("skill_a"), F.col("p.b").alias("skill_b"))
        .agg(F.sum("_n").alias("extractions"))
    )


SKILL_COOCCURRENCE_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, list_distinct(list_filter(skills, lambda s: s IS NOT NULL)) AS sk
           FROM processed_jobs),
e AS (SELECT rid, unnest(sk) AS skill FROM r)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS extractions
FROM e a JOIN e b ON a.rid = b.rid AND a.skill < b.skill
GROUP BY a.skill, b.skill
"""


def location_summary(raw: DataFrame) -> DataFrame:
    """Per location: postings, postings flagged on the register, their share, latest scrape."""
    g = distinct_postings(raw, "location", "on_sponsor_register", "scraped_at").groupBy("location").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("on_sponsor_register")).alias("on_register"),
        F.max("scraped_at").alias("latest"),
    )
    return g.select(
        "location", "postings", "on_register", percentage("on_register", "postings").alias("share_on_register"), "latest"
    )


LOCATION_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT id, location, on_sponsor_register AS f, scraped_at FROM raw_jobs WHERE id IS NOT NULL)
SELECT location, count(*) AS postings, count(*) FILTER (WHERE f) AS on_register,
       CAST((20000 * count(*) FILTER (WHERE f) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS share_on_register,
       max(scraped_at) AS latest
FROM p GROUP BY location
"""


def work_mode_trend(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Monthly extraction-posting pairs per work mode and their share of the month."""
    pairs = extraction_pairs(raw, processed, ["scraped_at"], ["work_mode"])
    counts = (
        pairs.select(month_of("scraped_at").alias("month"), "work_mode")
        .groupBy("month", "work_mode")
        .agg(F.count(F.lit(1)).alias("extractions"))
    )
    return _share_within(counts, ["month"], "extractions", "share")


WORK_MODE_TREND_SQL = """
WITH p AS (SELECT DISTINCT id, scraped_at FROM raw_jobs WHERE id IS NOT NULL),
c AS (SELECT CAST(date_trunc('month', p.scraped_at) AS DATE) AS month, x.work_mode, count(*) AS extractions
      FROM processed_jobs x JOIN p ON x.raw_job_id = p.id GROUP BY 1, 2),
t AS (SELECT month, CAST(sum(extractions) AS BIGINT) AS total FROM c GROUP BY month)
SELECT c.month, c.work_mode, c.extractions,
       CAST((20000 * c.extractions + t.total) // (2 * t.total) AS DOUBLE) / 100 AS share
FROM c JOIN t ON c.month IS NOT DISTINCT FROM t.month
"""


def contract_mix_by_seniority(processed: DataFrame) -> DataFrame:
    """Stored extractions per seniority and contract type (NULL is a value of either)."""
    return processed.groupBy("seniority", "contract_type").agg(F.count(F.lit(1)).alias("extractions"))


CONTRACT_MIX_BY_SENIORITY_SQL = """
SELECT seniority, contract_type, count(*) AS extractions FROM processed_jobs GROUP BY seniority, contract_type
"""


def _nearest_rank(hist: DataFrame, group: list[str], value: str, ranks: dict[str, Column]) -> DataFrame:
    """Nearest-rank percentiles from a histogram ``(group..., value, _cnt)``.

    ``ranks`` maps an output name to the 1-based rank wanted, as an expression
    of ``_n`` (the group's size).  The running count is over distinct values,
    so a group contributes one row per distinct value, not one per input row.
    """
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("_cnt").over(w))
    totals = hist.groupBy(*group).agg(F.sum("_cnt").alias("_n"))
    totals = totals.select(*[F.col(g).alias(f"_g_{g}") for g in group], "_n")
    cond = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group]
    j = cum.join(totals, cond).select(*group, value, "_cum", "_n")
    return j.groupBy(*group).agg(
        *[F.min(F.when(F.col("_cum") >= r, F.col(value))).alias(name) for name, r in ranks.items()]
    )


def experience_by_seniority(processed: DataFrame) -> DataFrame:
    """Years of experience asked for per seniority: count, mean, median and range."""
    rows = processed.where(F.col("experience_years").isNotNull())
    stats = rows.groupBy("seniority").agg(
        F.count(F.lit(1)).alias("extractions"),
        F.sum(F.col("experience_years").cast("long")).alias("_sum"),
        F.min("experience_years").alias("min_years"),
        F.max("experience_years").alias("max_years"),
    )
    hist = rows.groupBy("seniority", "experience_years").agg(F.count(F.lit(1)).alias("_cnt"))
    med = _nearest_rank(
        hist, ["seniority"], "experience_years", {"median_years": F.call_function("div", F.col("_n") + 1, F.lit(2))}
    )
    med = med.withColumnRenamed("seniority", "_s")
    j = stats.join(med, F.col("seniority").eqNullSafe(F.col("_s")))
    return j.select(
        "seniority",
        "extractions",
        round_half_away("_sum", "extractions", 2).alias("mean_years"),
        F.col("median_years").cast("int").alias("median_years"),
        "min_years",
        "max_years",
    )


EXPERIENCE_BY_SENIORITY_SQL = """
WITH r AS (SELECT seniority, experience_years AS y,
                  row_number() OVER (PARTITION BY seniority ORDER BY experience_years) AS rn,
                  count(*) OVER (PARTITION BY seniority) AS n
           FROM processed_jobs WHERE experience_years IS NOT NULL)
SELECT seniority, max(n) AS extractions,
       CAST(CASE WHEN sum(y) >= 0 THEN (200 * sum(y) + max(n)) // (2 * max(n))
                 ELSE -((-200 * sum(y) + max(n)) // (2 * max(n))) END AS DOUBLE) / 100 AS mean_years,
       CAST(max(y) FILTER (WHERE rn = (n + 1) // 2) AS INTEGER) AS median_years,
       min(y) AS min_years, max(y) AS max_years
FROM r GROUP BY seniority
"""


def visa_vs_register(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Pairs per combination of register flag and visa mention (NULL read as false)."""
    pairs = extraction_pairs(raw, processed, ["on_sponsor_register"], ["sponsors_visa"])
    return pairs.groupBy(
        F.coalesce(F.col("on_sponsor_register"), F.lit(False)).alias("on_register"),
        F.coalesce(F.col("sponsors_visa"), F.lit(False)).alias("mentions_visa"),
    ).agg(F.count(F.lit(1)).alias("pairs"))


VISA_VS_REGISTER_SQL = """
WITH p AS (SELECT DISTINCT id, on_sponsor_register FROM raw_jobs WHERE id IS NOT NULL)
SELECT coalesce(p.on_sponsor_register, false) AS on_register, coalesce(x.sponsors_visa, false) AS mentions_visa,
       count(*) AS pairs
FROM processed_jobs x JOIN p ON x.raw_job_id = p.id GROUP BY 1, 2
"""


def daily_postings(raw: DataFrame) -> DataFrame:
    """Distinct posting ids per scrape date."""
    return (
        distinct_postings(raw, "scraped_at")
        .where(F.col("scraped_at").isNotNull())
        .groupBy(F.to_date("scraped_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("jobs_posted"))
    )


def rolling_job_volume(raw: DataFrame, days: int = 7) -> DataFrame:
    """Daily postings over every calendar day with a trailing ``days``-day total and mean.

    Each day's count is sent to the ``days`` dates whose window holds it and
    summed there, so the trailing sum needs no window over the whole calendar.
    """
    daily = daily_postings(raw)
    bounds = daily.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    calendar = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("date"))
    spread = daily.select(
        F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("date"), "jobs_posted"
    ).groupBy("date").agg(F.sum("jobs_posted").alias("jobs_7d"))
    out = calendar.join(daily, "date", "left").join(spread, "date", "left")
    j7 = F.coalesce(F.col("jobs_7d"), F.lit(0)).cast("long")
    return out.select(
        "date",
        F.coalesce(F.col("jobs_posted"), F.lit(0)).cast("long").alias("jobs_posted"),
        j7.alias("jobs_7d"),
        (j7 / F.lit(float(days))).alias("avg_7d"),
    )


ROLLING_JOB_VOLUME_SQL = """
WITH d AS (SELECT CAST(scraped_at AS DATE) AS date, count(DISTINCT id) AS n FROM raw_jobs
           WHERE id IS NOT NULL AND scraped_at IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
j AS (SELECT c.date, coalesce(d.n, 0) AS n FROM c LEFT JOIN d USING (date)),
w AS (SELECT date, n, sum(n) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s FROM j)
SELECT date, CAST(n AS BIGINT) AS jobs_posted, CAST(s AS BIGINT) AS jobs_7d, CAST(s AS DOUBLE) / 7 AS avg_7d FROM w
"""


def unusual_posting_days(raw: DataFrame, weeks: int = 12, times: int = 5) -> DataFrame:
    """Days with far more or far fewer postings than the same weekday had in the ``weeks`` weeks before.

    A day is unusual when it differs from the median of those days by more than
    ``times`` their median absolute deviation, or ``times`` one posting if that is greater.  Days
    without postings count as 0; the first ``weeks`` weeks are not judged.
    """
    daily = daily_postings(raw)
    calendar = daily.agg(F.min("date").alias("a"), F.max("date").alias("b")).select(F.explode(F.sequence("a", "b")).alias("date"))
    counts = calendar.join(daily, "date", "left").select("date", F.coalesce("jobs_posted", F.lit(0)).cast("long").alias("jobs_posted"))
    same_weekday = Window.partitionBy(F.dayofweek("date")).orderBy("date").rowsBetween(-weeks, -1)
    median = lambda values: (F.get(F.array_sort(values), F.lit((weeks - 1) // 2)) + F.get(F.array_sort(values), F.lit(weeks // 2))) / F.lit(2.0)
    judged = counts.withColumn("_past", F.collect_list("jobs_posted").over(same_weekday)).where(F.size("_past") == weeks)
    judged = judged.withColumn("expected", median(F.col("_past")))
    judged = judged.withColumn("spread", median(F.transform("_past", lambda n: F.abs(n - F.col("expected")))))
    unusual = judged.where(F.abs(F.col("jobs_posted") - F.col("expected")) > times * F.greatest("spread", F.lit(1.0)))
    return unusual.select(
        "date", "jobs_posted", "expected", "spread", F.when(F.col("jobs_posted") > F.col("expected"), "high").otherwise("low").alias("kind")
    )


UNUSUAL_POSTING_DAYS_SQL = """
WITH d AS (SELECT CAST(scraped_at AS DATE) AS date, count(DISTINCT id) AS n FROM raw_jobs
           WHERE id IS NOT NULL AND scraped_at IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
j AS (SELECT c.date, coalesce(d.n, 0) AS n FROM c LEFT JOIN d USING (date)),
p AS (SELECT a.date, a.n, b.n AS past FROM j a JOIN j b ON b.date < a.date AND a.date - b.date <= 84 AND (a.date - b.date) % 7 = 0),
e AS (SELECT date, n, median(past) AS expected, list(past) AS pasts FROM p GROUP BY date, n HAVING count(*) = 12),
s AS (SELECT date, n, expected, median(abs(past - expected)) AS spread FROM (SELECT *, unnest(pasts) AS past FROM e) GROUP BY date, n, expected)
SELECT date, n AS jobs_posted, expected, spread, CASE WHEN n > expected THEN 'high' ELSE 'low' END AS kind
FROM s WHERE abs(n - expected) > 5 * greatest(spread, 1)
"""


def extraction_latency(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Seconds from scrape to extraction per scrape date: count, median, 95th percentile, max."""
    pairs = extraction_pairs(raw, processed, ["scraped_at"], ["processed_at"])
    micros = F.expr("timestampdiff(MICROSECOND, scraped_at, processed_at)")
    secs = F.call_function("div", micros - F.pmod(micros, F.lit(1_000_000)), F.lit(1_000_000))
    lat = pairs.where(F.col("scraped_at").isNotNull() & F.col("processed_at").isNotNull()).select(
        F.to_date("scraped_at").alias("scrape_date"), secs.alias("lat")
    )
    hist = lat.groupBy("scrape_date", "lat").agg(F.count(F.lit(1)).alias("_cnt"))
    pct = _nearest_rank(
        hist,
        ["scrape_date"],
        "lat",
        {
            "p50_seconds": F.call_function("div", F.col("_n") + 1, F.lit(2)),
            "p95_seconds": F.call_function("div", F.col("_n") * 95 + 99, F.lit(100)),
        },
    )
    stats = lat.groupBy("scrape_date").agg(F.count(F.lit(1)).alias("extractions"), F.max("lat").alias("max_seconds"))
    return stats.join(pct, "scrape_date").select(
        "scrape_date", "extractions", "p50_seconds", "p95_seconds", "max_seconds"
    )


EXTRACTION_LATENCY_SQL = """
WITH p AS (SELECT DISTINCT id, scraped_at FROM raw_jobs WHERE id IS NOT NULL),
l AS (SELECT CAST(p.scraped_at AS DATE) AS d,
             epoch_us(x.processed_at) - epoch_us(p.scraped_at) AS us
      FROM processed_jobs x JOIN p ON x.raw_job_id = p.id
      WHERE p.scraped_at IS NOT NULL AND x.processed_at IS NOT NULL),
s AS (SELECT d, (us - ((us % 1000000) + 1000000) % 1000000) // 1000000 AS lat FROM l),
r AS (SELECT d, lat, row_number() OVER (PARTITION BY d ORDER BY lat) AS rn, count(*) OVER (PARTITION BY d) AS n FROM s)
SELECT d AS scrape_date, max(n) AS extractions,
       max(lat) FILTER (WHERE rn = (n + 1) // 2) AS p50_seconds,
       max(lat) FILTER (WHERE rn = (95 * n + 99) // 100) AS p95_seconds,
       max(lat) AS max_seconds
FROM r GROUP BY d
"""


def salary_band_drift(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Per month and seniority-location band: mean integer midpoint and its change since the month before.

    Pairs are extraction-posting pairs with both salary bounds and a seniority
    other than NULL or ``unknown`` (as in the salary bands); the month is that
    of the posting's scrape.  ``change`` is NULL when the band had no pairs in
    the previous calendar month.
    """
    eligible = (
        F.col("salary_min").isNotNull()
        & F.col("salary_max").isNotNull()
        & F.col("seniority").isNotNull()
        & (F.col("seniority") != "unknown")
    )
    pairs = extraction_pairs(raw, processed, ["location", "scraped_at"], ["seniority", "salary_min", "salary_max"], eligible)
    g = (
        pairs.where(F.col("scraped_at").isNotNull())
        .groupBy(month_of("scraped_at").alias("month"), "seniority", "location")
        .agg(F.sum(midpoint("salary_min", "salary_max")).alias("_s"), F.count(F.lit(1)).alias("pairs"))
        .select("month", "seniority", "location", "pairs", mean_rounded("_s", "pairs").alias("avg_salary"))
    )
    prev = g.select(
        F.add_months("month", 1).alias("_m"), F.col("seniority").alias("_sen"), F.col("location").alias("_loc"),
        F.col("avg_salary").alias("_prev"),
    )
    cond = (F.col("month") == F.col("_m")) & (F.col("seniority") == F.col("_sen")) & F.col("location").eqNullSafe(F.col("_loc"))
    return g.join(prev, cond, "left").select(
        "month", "seniority", "location", "pairs", "avg_salary", (F.col("avg_salary") - F.col("_prev")).alias("change")
    )


SALARY_BAND_DRIFT_SQL = f"""
WITH p AS (SELECT DISTINCT id, location, scraped_at FROM raw_jobs WHERE id IS NOT NULL),
x AS (SELECT CAST(date_trunc('month', p.scraped_at) AS DATE) AS month, e.seniority, p.location,
             (CAST(e.salary_min AS BIGINT) + e.salary_max) // 2 AS mid
      FROM processed_jobs e JOIN p ON e.raw_job_id = p.id
      WHERE e.salary_min IS NOT NULL AND e.salary_max IS NOT NULL AND e.seniority IS NOT NULL
        AND e.seniority <> 'unknown' AND p.scraped_at IS NOT NULL),
g AS (SELECT month, seniority, location, count(*) AS pairs, CAST(sum(mid) AS BIGINT) AS s FROM x GROUP BY 1, 2, 3),
a AS (SELECT month, seniority, location, pairs, CAST({_RND.format(s='s', n='pairs')} AS BIGINT) AS avg_salary FROM g)
SELECT a.month, a.seniority, a.location, a.pairs, a.avg_salary, a.avg_salary - b.avg_salary AS change
FROM a LEFT JOIN a b ON b.seniority = a.seniority AND b.location IS NOT DISTINCT FROM a.location
 AND CAST(b.month + INTERVAL 1 MONTH AS DATE) = a.month
"""
