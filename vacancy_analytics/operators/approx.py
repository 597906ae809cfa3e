"""Approximate aggregates backed by mergeable sketches.

Each sketch is built per partition and merged, so hot months, seniorities or
skills never gather their rows in one task, and the memory per group is fixed
by the sketch size instead of the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.functions import company_key, midpoint
from vacancy_analytics.operators.postings import distinct_postings

# log2 of the HLL sketch's register count: relative standard error about 0.8%,
# so a 5% miss is a six-sigma event; small sets are counted from exact coupon lists.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most n / 10,000.
PERCENTILE_ACCURACY = 10000
# Frequent-items sketch capacity; its count error is a few thousandths of a percent of all mentions.
TOP_K_TRACKED = 16384
# Skills are reported from this share of all mentions (between the 1.5% floor and the 2% guarantee).
HEAVY_HITTER_CUTOFF = 0.0175


def approx_distinct_employers(raw: DataFrame) -> DataFrame:
    """Per month of scrape: estimated distinct non-empty employer keys, and exact postings."""
    month = F.trunc(F.to_date("scraped_at"), "month").alias("month")
    employers = (
        raw.where(F.col("scraped_at").isNotNull())
        .select(month, company_key("company").alias("_k"))
        .where(F.col("_k") != "")
        .groupBy("month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("_k", HLL_LG_K)).cast("double").alias("employers_estimate"))
    )
    postings = (
        distinct_postings(raw, "scraped_at")
        .where(F.col("scraped_at").isNotNull())
        .groupBy(month)
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    j = postings.join(employers, "month", "left")
    return j.select("month", F.coalesce(F.col("employers_estimate"), F.lit(0.0)).alias("employers_estimate"), "postings")


def approx_salary_percentiles(processed: DataFrame) -> DataFrame:
    """Per seniority: exact extraction count and approximate quartiles and 90th percentile of the midpoint."""
    rows = processed.where(
        F.col("salary_min").isNotNull()
        & F.col("salary_max").isNotNull()
        & F.col("seniority").isin("junior", "mid", "senior", "lead")
    ).select("seniority", midpoint("salary_min", "salary_max").alias("mid"))
    g = rows.groupBy("seniority").agg(
        F.count(F.lit(1)).alias("extractions"),
        F.percentile_approx("mid", [0.25, 0.5, 0.9], PERCENTILE_ACCURACY).alias("_q"),
    )
    return g.select(
        "seniority", "extractions",
        F.col("_q")[0].cast("long").alias("p25"),
        F.col("_q")[1].cast("long").alias("p50"),
        F.col("_q")[2].cast("long").alias("p90"),
    )


def approx_top_skills(processed: DataFrame, share: float = HEAVY_HITTER_CUTOFF) -> DataFrame:
    """Skills holding about ``share`` or more of all non-NULL mentions, with estimated counts."""
    mentions = processed.select(F.explode("skills").alias("skill")).where(F.col("skill").isNotNull())
    max_reported = int(1 / share) + 1
    agg = mentions.agg(
        F.count(F.lit(1)).alias("_total"),
        F.call_function("approx_top_k", F.col("skill"), F.lit(max_reported), F.lit(TOP_K_TRACKED)).alias("_top"),
    )
    items = agg.select("_total", F.explode("_top").alias("_t"))
    return items.where(F.col("_t.count") >= F.col("_total") * F.lit(share)).select(
        F.col("_t.item").alias("skill"), F.col("_t.count").cast("long").alias("estimated_mentions")
    )
