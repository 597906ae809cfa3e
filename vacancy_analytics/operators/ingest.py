"""Ingest: turn landed search hits and job details into new postings, one per URL.

Rules of one run:

* hits are the ``results`` of status-200 responses with a job id; a hit's URL
  is the board prefix plus the job id;
* hits whose URL is already stored are dropped; of the rest, the first hit per
  URL wins, ordered by ``fetched_at``, then ``response_id``, then position;
* text fields keep their text (NULL as '', NUL characters removed, no
  trimming); the description is the earliest successful detail's text, cut
  to 5,000 characters, or '' when there is none.

The first hit per URL is a ``min_by`` aggregate, which combines map-side, so
a URL listed under many keywords or days never gathers in one task.  Stored
URLs are found by joining the store's URL column with the candidate URLs;
adaptive execution picks the join from their sizes at run time.  For a small
batch the scan itself looks for its URLs, so that files and row groups whose
Bloom filters rule them out are never read.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.functions.dates import timestamp_literal
from vacancy_analytics import schemas
from vacancy_analytics.functions import (
    POSTING_URL_PREFIX,
    clean_text,
    posting_url,
    salary_text,
    truncate_text,
)
from vacancy_analytics.functions.text import STORED_DESCRIPTION_CHARS
from vacancy_analytics.operators.postings import array_length
from vacancy_analytics.operators.search import search_hits
from vacancy_analytics.operators.sponsors import current_register, match_flags, register_keys
from vacancy_analytics.session import staged

# The job board's name, stored as each ingested posting's source.
SOURCE_NAME = "reed"


def candidate_hits(responses: DataFrame, prefix: str = POSTING_URL_PREFIX) -> DataFrame:
    """Hits of status-200 responses with a job id, each with its posting URL."""
    return search_hits(responses).where(F.col("jobId").isNotNull()).withColumn("url", posting_url("jobId", prefix))


#: Rows of a batch up to which its URLs are written into the scan of the store.
LOOKUP_URLS = 100


def is_one_of(column: str, values: list[str]) -> Column:
    """Whether ``column`` has one of ``values``, as single comparisons: only these reach a file's Bloom filters in any number."""
    tests = [F.col(column) == v for v in values] or [F.lit(False)]
    while len(tests) > 1:  # in pairs, so that the expression stays flat
        tests = [reduce(Column.__or__, tests[i : i + 2]) for i in range(0, len(tests), 2)]
    return tests[0]


def stored_urls_among(stored: DataFrame, urls: DataFrame) -> DataFrame:
    """The URLs of ``urls`` (column ``url``) already present in ``stored``."""
    wanted = urls.select(F.col("url").alias("_u")).distinct()
    s = stored.select(F.col("url").alias("_s")).where(F.col("_s").isNotNull())
    few = urls.select("url").limit(LOOKUP_URLS + 1).collect()
    if len(few) <= LOOKUP_URLS:
        s = s.where(is_one_of("_s", sorted({r["url"] for r in few} - {None})))
    return s.join(wanted, F.col("_s") == F.col("_u"), "inner").select(F.col("_u").alias("url")).distinct()


def first_hits(hits: DataFrame) -> DataFrame:
    """The winning hit per URL: first by fetched_at, then response_id, then position."""
    order = F.struct("fetched_at", "response_id", "position")
    payload = F.struct(
        "keyword", "jobId", "jobTitle", "employerName", "locationName", "minimumSalary", "maximumSalary"
    )
    return (
        hits.groupBy("url")
        .agg(F.min_by(payload, order).alias("_w"))
        .select("url", "_w.*")
    )


def winning_hits(responses: DataFrame, stored: DataFrame, prefix: str = POSTING_URL_PREFIX) -> DataFrame:
    """Winning hits of URLs not stored before."""
    hits = candidate_hits(responses, prefix)
    known = stored_urls_among(stored, hits)
    fresh = hits.join(known, "url", "left_anti")
    return first_hits(fresh)


def earliest_details(details: DataFrame) -> DataFrame:
    """Per job id, the text of its earliest-fetched status-200 detail; of several at once the greatest text."""
    earlier = F.expr("timestampdiff(MICROSECOND, fetched_at, TIMESTAMP_NTZ '2200-01-01 00:00:00')")
    return (
        details.where((F.col("status") == 200) & F.col("jobId").isNotNull())
        .groupBy(F.col("jobId").alias("_jid"))
        .agg(F.max_by("jobDescription", F.struct(earlier, "jobDescription")).alias("_desc"))
    )


def posting_rows(hits: DataFrame, text: Column | str, scraped_at: Column) -> DataFrame:
    """New posting rows, with the keyword that found each, from one hit for each URL and the job's full ``text``."""
    return hits.select(
        F.xxhash64(F.col("url")).alias("id"),
        clean_text("jobTitle").alias("title"),
        clean_text("employerName").alias("company"),
        clean_text("locationName").alias("location"),
        salary_text("minimumSalary", "maximumSalary").alias("salary_raw"),
        truncate_text(clean_text(text), STORED_DESCRIPTION_CHARS).alias("description"),
        F.to_date(scraped_at).alias("date_posted"),
        F.lit(SOURCE_NAME).alias("source"),
        "url",
        scraped_at.alias("scraped_at"),
        "keyword",
    )


def postings_from_hits(winners: DataFrame, details: DataFrame, run_ts) -> DataFrame:
    """New posting rows from winning hits and their details."""
    # Only the texts of jobs that won are aggregated and moved.
    wanted = details.join(winners.select("jobId"), "jobId", "left_semi")
    j = winners.join(earliest_details(wanted), F.col("jobId") == F.col("_jid"), "left")
    return posting_rows(j, "_desc", timestamp_literal(run_ts))


def ingest_postings(
    responses: DataFrame, details: DataFrame, stored: DataFrame, run_ts, prefix: str = POSTING_URL_PREFIX
) -> DataFrame:
    """New postings of one ingest run, with the keyword that found each (``keyword``)."""
    return postings_from_hits(winning_hits(responses, stored, prefix), details, run_ts)


def ingest_summary(responses: DataFrame, stored_now: DataFrame) -> DataFrame:
    """Per keyword: hits found in successful responses and new postings it stored.

    ``stored_now`` is the run's new postings with their ``keyword``; counting from
    the staged batch keeps the numbers right after the batch is appended.
    """
    found = responses.groupBy("keyword").agg(
        F.coalesce(
            F.sum(F.when(F.col("status") == 200, array_length("results")).otherwise(0)), F.lit(0)
        ).cast("long").alias("jobs_found")
    )
    found = found.select(F.col("keyword").alias("_k"), "jobs_found")
    saved = stored_now.groupBy("keyword").agg(F.count(F.lit(1)).alias("jobs_saved"))
    j = found.join(saved, F.col("_k").eqNullSafe(F.col("keyword")), "left")
    return j.select(
        F.col("_k").alias("keyword"), "jobs_found", F.coalesce(F.col("jobs_saved"), F.lit(0)).cast("long").alias("jobs_saved")
    )


def not_yet_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``batch`` to insert: the first of each URL that ``stored`` lacks, and every row without a URL.

    Rows are taken by ``scraped_at``, then ``id``; URLs compare exactly.
    """
    fresh = batch.where("url IS NOT NULL").join(stored_urls_among(stored, batch), "url", "left_anti")
    whole = F.struct(*batch.columns)
    first = fresh.groupBy(F.col("url").alias("_url")).agg(F.min_by(whole, F.struct("scraped_at", "id")).alias("_row"))
    return first.select("_row.*").unionByName(batch.where("url IS NULL"))


def with_unused_ids(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` with an ``id`` each that neither ``stored`` nor another row has.

    Ids are hashes of a row number; should one be taken, all are drawn anew.
    """
    rows = staged(rows.withColumn("_row", F.monotonically_increasing_id()), "new-ids")
    for draw in count():
        drawn = rows.withColumn("id", F.xxhash64(F.lit("posting"), F.lit(draw), "_row"))
        repeated = drawn.groupBy("id").count().where("count > 1")
        if repeated.isEmpty() and drawn.join(stored.select("id"), "id", "left_semi").isEmpty():
            return drawn.drop("_row")


VISA_MENTION = r"(?iu)sponsor|visa|skilled worker"


def new_sponsor_jobs(responses: DataFrame, details: DataFrame, stored: DataFrame, register: DataFrame, prefix: str = POSTING_URL_PREFIX) -> DataFrame:
    """Newly listed jobs whose employer is a licensed sponsor or whose description mentions sponsorship.

    Any of a job's descriptions counts, and so do mentions that rule it out.
    """
    winners = winning_hits(responses, stored, prefix)
    told = details.where("status = 200").join(winners.select("jobId"), "jobId", "left_semi")
    mentions = told.groupBy("jobId").agg(F.max(F.coalesce(F.col("jobDescription").rlike(VISA_MENTION), F.lit(False))).alias("_told"))
    flagged = match_flags(winners.withColumn("company", clean_text("employerName")), register_keys(current_register(register)))
    found = flagged.join(mentions, "jobId", "left").select(
        "url",
        clean_text("jobTitle").alias("title"),
        clean_text("employerName").alias("company"),
        clean_text("locationName").alias("location"),
        F.col("_matched").alias("on_sponsor_register"),
        F.coalesce("_told", F.lit(False)).alias("mentions_visa"),
    )
    return found.where("on_sponsor_register OR mentions_visa")


NEW_POSTING_COLUMNS = schemas.NEW_POSTING_COLUMNS

INGEST_POSTINGS_SQL = r"""
WITH h AS (
  SELECT r.response_id, r.fetched_at, u.pos AS position, r.results[u.pos] AS hit
  FROM search_responses r, LATERAL (SELECT unnest(generate_series(1, len(r.results))) AS pos) u
  WHERE r.status = 200 AND len(r.results) > 0),
c AS (SELECT *, 'https://jobs.example/jobs/' || CAST(hit.jobId AS VARCHAR) AS url FROM h WHERE hit.jobId IS NOT NULL),
n AS (SELECT * FROM c WHERE url NOT IN (SELECT url FROM raw_jobs WHERE url IS NOT NULL)),
w AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id, position) AS rn FROM n),
d AS (SELECT jobId, arg_min(jobDescription, fetched_at) AS descr FROM job_details WHERE status = 200 GROUP BY jobId)
SELECT replace(coalesce(hit.jobTitle, ''), chr(0), '') AS title,
       replace(coalesce(hit.employerName, ''), chr(0), '') AS company,
       replace(coalesce(hit.locationName, ''), chr(0), '') AS location,
       coalesce(CASE WHEN regexp_matches(hit.minimumSalary, '^-?[0-9]+(\.[0-9]+)?$')
                     THEN regexp_replace(regexp_replace(CASE WHEN contains(hit.minimumSalary, '.') THEN hit.minimumSalary ELSE hit.minimumSalary || '.0' END, '0+$', ''), '\.$', '.0')
                     ELSE hit.minimumSalary END, 'None')
         || ' - ' ||
       coalesce(CASE WHEN regexp_matches(hit.maximumSalary, '^-?[0-9]+(\.[0-9]+)?$')
                     THEN regexp_replace(regexp_replace(CASE WHEN contains(hit.maximumSalary, '.') THEN hit.maximumSalary ELSE hit.maximumSalary || '.0' END, '0+$', ''), '\.$', '.0')
                     ELSE hit.maximumSalary END, 'None') AS salary_raw,
       substring(replace(coalesce(d.descr, ''), chr(0), ''), 1, 5000) AS description,
       DATE '2026-12-30' AS date_posted, 'reed' AS source, url, TIMESTAMP '2026-12-30 14:00:00' AS scraped_at
FROM w LEFT JOIN d ON d.jobId = w.hit.jobId
WHERE rn = 1
"""
