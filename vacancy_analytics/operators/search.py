"""Analyses of landed job-board search and detail responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.functions import posting_url
from vacancy_analytics.operators.postings import array_length

HIT_FIELDS = ["jobId", "jobTitle", "employerName", "locationName", "minimumSalary", "maximumSalary", "date"]


def search_hits(responses: DataFrame, max_hits: int | None = None) -> DataFrame:
    """One typed row per hit of each status-200 response, with its 1-based position.

    ``max_hits`` keeps only the first hits of each response, as a search that
    asked for that many results would have returned.
    """
    ok = responses.where(F.col("status") == 200).select(
        "response_id", "keyword", "fetched_at", F.posexplode("results").alias("_pos", "_hit")
    )
    if max_hits is not None:
        ok = ok.where(F.col("_pos") < max_hits)
    return ok.select(
        "response_id", "keyword", "fetched_at", (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col(f"_hit.{f}").alias(f) for f in HIT_FIELDS],
    )


SEARCH_HITS_SQL = """
WITH r AS (SELECT response_id, keyword, fetched_at, results FROM search_responses WHERE status = 200),
e AS (SELECT response_id, keyword, fetched_at, unnest(generate_series(1, len(results))) AS position, results FROM r
      WHERE len(results) > 0)
SELECT response_id, keyword, fetched_at, CAST(position AS INTEGER) AS position,
       results[position].jobId AS jobId, results[position].jobTitle AS jobTitle,
       results[position].employerName AS employerName, results[position].locationName AS locationName,
       results[position].minimumSalary AS minimumSalary, results[position].maximumSalary AS maximumSalary,
       results[position].date AS date
FROM e
"""


def job_hits(responses: DataFrame) -> DataFrame:
    """Hits of status-200 responses reduced to their job id (non-NULL) and 1-based position.

    Only ``results.jobId`` is read, so the Parquet scan prunes the other hit fields.
    """
    ok = responses.where(F.col("status") == 200).select(
        "response_id", "keyword", "fetched_at", F.posexplode(F.col("results.jobId")).alias("_pos", "jobId")
    )
    return ok.select(
        "response_id", "keyword", "fetched_at", (F.col("_pos") + 1).cast("int").alias("position"), "jobId"
    ).where(F.col("jobId").isNotNull())


def posting_visibility(responses: DataFrame) -> DataFrame:
    """Per job: first and last sighting, days and keywords listed, best position and hits."""
    hits = job_hits(responses)
    return hits.groupBy("jobId").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct(F.to_date("fetched_at")).alias("days_seen"),
        F.count_distinct("keyword").alias("keywords"),
        F.min("position").alias("best_position"),
        F.count(F.lit(1)).alias("hits"),
    )


POSTING_VISIBILITY_SQL = f"""
WITH h AS ({SEARCH_HITS_SQL.strip()})
SELECT jobId, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT CAST(fetched_at AS DATE)) AS days_seen, count(DISTINCT keyword) AS keywords,
       min(position) AS best_position, count(*) AS hits
FROM h WHERE jobId IS NOT NULL GROUP BY jobId
"""


def keyword_jobs(responses: DataFrame) -> DataFrame:
    """Distinct (keyword, jobId) pairs listed by status-200 responses."""
    return job_hits(responses).select("keyword", "jobId").distinct()


def keyword_overlap(responses: DataFrame) -> DataFrame:
    """Shared jobs and Jaccard index for every pair of keywords whose result sets meet.

    Jobs are first grouped by their exact keyword set; each distinct set is
    expanded into keyword pairs once, weighted by how many jobs share it.
    """
    kj = keyword_jobs(responses)
    sets = (
        kj.groupBy("jobId")
        .agg(F.array_sort(F.collect_set("keyword")).alias("s"))
        .where(F.size("s") >= 2)
        .groupBy("s")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    pairs = F.expr(
        "flatten(transform(sequence(1, size(s) - 1), i -> "
        "transform(sequence(i + 1, size(s)), j -> named_struct('a', s[i - 1], 'b', s[j - 1]))))"
    )
    shared = (
        sets.select(F.explode(pairs).alias("p"), "_n")
        .groupBy(F.col("p.a").alias("keyword_a"), F.col("p.b").alias("keyword_b"))
        .agg(F.sum("_n").alias("shared_jobs"))
    )
    sizes = kj.groupBy("keyword").agg(F.count(F.lit(1)).alias("_size"))
    sa = sizes.select(F.col("keyword").alias("_ka"), F.col("_size").alias("_sa"))
    sb = sizes.select(F.col("keyword").alias("_kb"), F.col("_size").alias("_sb"))
    j = shared.join(sa, F.col("keyword_a") == F.col("_ka")).join(sb, F.col("keyword_b") == F.col("_kb"))
    return j.select(
        "keyword_a", "keyword_b", "shared_jobs",
        (F.col("shared_jobs") / (F.col("_sa") + F.col("_sb") - F.col("shared_jobs"))).alias("jaccard"),
    )


KEYWORD_OVERLAP_SQL = f"""
WITH h AS ({SEARCH_HITS_SQL.strip()}),
kj AS (SELECT DISTINCT keyword, jobId FROM h WHERE jobId IS NOT NULL),
sz AS (SELECT keyword, count(*) AS n FROM kj GROUP BY keyword),
sh AS (SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS shared_jobs
       FROM kj a JOIN kj b ON a.jobId = b.jobId AND a.keyword < b.keyword GROUP BY 1, 2)
SELECT keyword_a, keyword_b, shared_jobs,
       CAST(shared_jobs AS DOUBLE) / (x.n + y.n - shared_jobs) AS jaccard
FROM sh JOIN sz x ON x.keyword = keyword_a JOIN sz y ON y.keyword = keyword_b
"""


def stored_job_ids(raw: DataFrame, job_ids: DataFrame, prefix: str) -> DataFrame:
    """The ``jobId`` values of ``job_ids`` whose posting URL is already stored.

    Adaptive execution broadcasts the landed ids where they turn out to be few.
    """
    wanted = job_ids.select("jobId").distinct().withColumn("_url", posting_url("jobId", prefix))
    urls = raw.select(F.col("url").alias("_stored")).where(F.col("_stored").isNotNull())
    hit = urls.join(wanted, F.col("_stored") == F.col("_url"), "inner")
    return hit.select("jobId").distinct()


def search_run_stats(responses: DataFrame, raw: DataFrame, prefix: str) -> DataFrame:
    """Per run date and keyword: responses, failures, hits, distinct jobs and already-stored jobs."""
    r = responses.withColumn("run_date", F.to_date("fetched_at"))
    per_resp = r.groupBy("run_date", "keyword").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status") != 200).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("status") == 200, array_length("results"))), F.lit(0)).cast("long").alias("hits"),
    )
    jobs = (
        job_hits(responses)
        .select(F.to_date("fetched_at").alias("_d"), F.col("keyword").alias("_k"), "jobId")
        .distinct()
    )
    stored = stored_job_ids(raw, jobs, prefix).withColumn("_stored", F.lit(True))
    per_job = (
        jobs.join(stored, "jobId", "left")
        .groupBy("_d", "_k")
        .agg(F.count(F.lit(1)).alias("distinct_jobs"), F.count_if(F.col("_stored")).alias("already_stored"))
    )
    j = per_resp.join(
        per_job, F.col("run_date").eqNullSafe(F.col("_d")) & F.col("keyword").eqNullSafe(F.col("_k")), "left"
    )
    return j.select(
        "run_date", "keyword", "responses", "failed", "hits",
        F.coalesce(F.col("distinct_jobs"), F.lit(0)).cast("long").alias("distinct_jobs"),
        F.coalesce(F.col("already_stored"), F.lit(0)).cast("long").alias("already_stored"),
    )


SEARCH_RUN_STATS_SQL = f"""
WITH rs AS (SELECT CAST(fetched_at AS DATE) AS run_date, keyword, count(*) AS responses,
                   count(*) FILTER (WHERE status <> 200) AS failed,
                   CAST(coalesce(sum(CASE WHEN status = 200 THEN coalesce(len(results), 0) END), 0) AS BIGINT) AS hits
            FROM search_responses GROUP BY 1, 2),
h AS ({SEARCH_HITS_SQL.strip()}),
j AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS run_date, keyword, jobId FROM h WHERE jobId IS NOT NULL),
u AS (SELECT DISTINCT url FROM raw_jobs WHERE url IS NOT NULL),
js AS (SELECT run_date, keyword, count(*) AS distinct_jobs,
              count(*) FILTER (WHERE 'https://jobs.example/jobs/' || CAST(jobId AS VARCHAR) IN (SELECT url FROM u)) AS already_stored
       FROM j GROUP BY 1, 2)
SELECT rs.run_date, rs.keyword, rs.responses, rs.failed, rs.hits,
       coalesce(js.distinct_jobs, 0) AS distinct_jobs, coalesce(js.already_stored, 0) AS already_stored
FROM rs LEFT JOIN js ON rs.run_date IS NOT DISTINCT FROM js.run_date AND rs.keyword IS NOT DISTINCT FROM js.keyword
"""


def detail_coverage(responses: DataFrame, details: DataFrame) -> DataFrame:
    """Per run date: listed jobs with a usable detail, only not-found answers, or none."""
    jobs = job_hits(responses).select(F.to_date("fetched_at").alias("run_date"), "jobId").distinct()
    per_job = details.where(F.col("jobId").isNotNull()).groupBy(F.col("jobId").alias("_jid")).agg(
        F.max(F.col("status") == 200).alias("_ok")
    )
    j = jobs.join(per_job, F.col("jobId") == F.col("_jid"), "left")
    return j.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.coalesce(F.col("_ok"), F.lit(False))).alias("with_detail"),
        F.count_if(F.col("_jid").isNotNull() & ~F.coalesce(F.col("_ok"), F.lit(False))).alias("not_found"),
        F.count_if(F.col("_jid").isNull()).alias("missing"),
    )


DETAIL_COVERAGE_SQL = f"""
WITH h AS ({SEARCH_HITS_SQL.strip()}),
j AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS run_date, jobId FROM h WHERE jobId IS NOT NULL),
d AS (SELECT jobId, bool_or(coalesce(status = 200, false)) AS ok FROM job_details GROUP BY jobId)
SELECT run_date, count(*) AS jobs, count(*) FILTER (WHERE d.ok) AS with_detail,
       count(*) FILTER (WHERE d.jobId IS NOT NULL AND NOT d.ok) AS not_found,
       count(*) FILTER (WHERE d.jobId IS NULL) AS missing
FROM j LEFT JOIN d USING (jobId) GROUP BY run_date
"""
