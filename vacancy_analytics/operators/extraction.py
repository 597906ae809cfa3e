"""Extraction: pending postings, model-reply parsing, stored extractions and counters.

Replies are parsed JVM-side (see ``functions.replies``).  A posting's chosen
reply is its lowest-attempt accepted reply; postings without one stay pending
and are offered again on the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.functions.dates import timestamp_literal
from vacancy_analytics import schemas
from vacancy_analytics.functions import replies as R
from vacancy_analytics.functions import skills_preview as preview_of
from vacancy_analytics.operators.postings import pending_postings as _pending


def pending_postings(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Postings still needing extraction: id, title, company, description, salary_raw."""
    return _pending(raw, processed, "title", "company", "description", "salary_raw")


PENDING_POSTINGS_SQL = """
SELECT DISTINCT id, title, company, description, salary_raw FROM raw_jobs r
WHERE id IS NOT NULL AND description IS NOT NULL AND description <> ''
  AND NOT EXISTS (SELECT 1 FROM processed_jobs x WHERE x.raw_job_id = r.id)
"""


def pending_backlog_by_day(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Pending postings per scrape date."""
    return (
        _pending(raw, processed, "scraped_at")
        .groupBy(F.to_date("scraped_at").alias("scrape_date"))
        .agg(F.count(F.lit(1)).alias("pending"))
    )


PENDING_BACKLOG_BY_DAY_SQL = """
WITH p AS (SELECT DISTINCT id, scraped_at FROM raw_jobs r
           WHERE id IS NOT NULL AND description IS NOT NULL AND description <> ''
             AND NOT EXISTS (SELECT 1 FROM processed_jobs x WHERE x.raw_job_id = r.id))
SELECT CAST(scraped_at AS DATE) AS scrape_date, count(*) AS pending FROM p GROUP BY 1
"""


def parse_replies(replies: DataFrame) -> DataFrame:
    """Every reply with its ``outcome`` and the eight parsed fields (NULL unless accepted)."""
    return R.parse_stages(replies)


def parse_model_replies(replies: DataFrame) -> DataFrame:
    """One row per reply: status (accepted, rejected, client_error) and the typed fields."""
    p = parse_replies(replies)
    status = F.when(F.col("outcome") == R.ACCEPTED, F.lit("accepted")).when(
        F.col("outcome") == R.CLIENT_ERROR, F.lit("client_error")
    ).otherwise(F.lit("rejected"))
    return p.select("raw_job_id", "attempt", status.alias("status"), *schemas.EXTRACTION_FIELDS)


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Replies that were not accepted, with the client error or a parse message."""
    return parsed.where(F.col("outcome") != R.ACCEPTED).select(
        "raw_job_id", "attempt", "reply",
        F.coalesce(F.col("error"), R.parse_message(F.col("outcome"))).alias("error"),
        "requested_at",
    )


def extraction_rejects(replies: DataFrame) -> DataFrame:
    """Side output of extraction: every failed or rejected reply, for inspection and retry."""
    return rejects_of(parse_replies(replies))


def reply_failure_breakdown(replies: DataFrame) -> DataFrame:
    """Replies per outcome: client_error, not_json, bad_field, accepted."""
    return parse_replies(replies).groupBy("outcome").agg(F.count(F.lit(1)).alias("replies"))


def chosen_replies(parsed: DataFrame) -> DataFrame:
    """Each posting's lowest-attempt accepted reply (one row per ``raw_job_id``)."""
    fields = F.struct(*[F.col(c) for c in schemas.EXTRACTION_FIELDS])
    return (
        parsed.where(F.col("outcome") == R.ACCEPTED)
        .groupBy("raw_job_id")
        .agg(F.min_by(fields, F.col("attempt")).alias("_f"), F.min("attempt").alias("attempt"))
        .select("raw_job_id", "attempt", "_f.*")
    )


def extraction_id() -> F.Column:
    """A stable extraction id derived from the posting and the attempt used."""
    return F.xxhash64(F.lit("extraction"), F.col("raw_job_id"), F.col("attempt"))


def chosen_extractions(pending: DataFrame, parsed: DataFrame, run_ts) -> DataFrame:
    """Extractions of pending postings with a chosen reply, and the ``attempt`` they come from."""
    chosen = chosen_replies(parsed)
    ids = pending.select(F.col("id").alias("_pid"))
    j = chosen.join(ids, F.col("raw_job_id") == F.col("_pid"), "left_semi")
    return j.select(
        extraction_id().alias("id"),
        "raw_job_id",
        *schemas.EXTRACTION_FIELDS,
        timestamp_literal(run_ts).alias("processed_at"),
        "attempt",
    )


def new_extractions(pending: DataFrame, parsed: DataFrame, run_ts) -> DataFrame:
    """Rows to append to the extractions store: pending postings with a chosen reply."""
    return chosen_extractions(pending, parsed, run_ts).drop("attempt")


def extract_postings(raw: DataFrame, processed: DataFrame, replies: DataFrame, run_ts) -> DataFrame:
    """New stored extractions for pending postings from their landed model replies."""
    return new_extractions(_pending(raw, processed), parse_replies(replies), run_ts)


def extraction_outcomes(raw: DataFrame, processed: DataFrame, replies: DataFrame) -> DataFrame:
    """Pending postings attempted, succeeded (an accepted reply) and failed, in one row."""
    pending = _pending(raw, processed).select(F.col("id").alias("_pid"))
    per_posting = (
        parse_replies(replies)
        .groupBy("raw_job_id")
        .agg(F.max(F.col("outcome") == R.ACCEPTED).alias("_ok"))
        .join(pending, F.col("raw_job_id") == F.col("_pid"), "left_semi")
    )
    agg = per_posting.agg(F.count(F.lit(1)).alias("attempted"), F.count_if(F.col("_ok")).alias("succeeded"))
    return agg.select("attempted", "succeeded", (F.col("attempted") - F.col("succeeded")).alias("failed"))


def extraction_summary(processed: DataFrame) -> DataFrame:
    """Counts over stored extractions: sponsoring, not sponsoring, contract, permanent."""
    return processed.agg(
        F.count_if(F.col("sponsors_visa")).alias("sponsoring"),
        F.count_if(~F.col("sponsors_visa")).alias("not_sponsoring"),
        F.count_if(F.col("contract_type") == "contract").alias("contracts"),
        F.count_if(F.col("contract_type") == "permanent").alias("permanent"),
    )


EXTRACTION_SUMMARY_SQL = """
SELECT count(*) FILTER (WHERE sponsors_visa) AS sponsoring, count(*) FILTER (WHERE NOT sponsors_visa) AS not_sponsoring,
       count(*) FILTER (WHERE contract_type = 'contract') AS contracts,
       count(*) FILTER (WHERE contract_type = 'permanent') AS permanent
FROM processed_jobs
"""


def skills_preview(processed: DataFrame) -> DataFrame:
    """Per extraction: the first three skills, comma-separated."""
    return processed.select("id", "raw_job_id", preview_of("skills").alias("preview"))


SKILLS_PREVIEW_SQL = """
SELECT id, raw_job_id, coalesce(array_to_string(list_filter(skills[1:3], lambda s: s IS NOT NULL), ', '), '') AS preview
FROM processed_jobs
"""

CONFORM_EXTRACTIONS_SQL = """
SELECT id, raw_job_id, skills, salary_min, salary_max, seniority, work_mode, experience_years,
       coalesce(sponsors_visa, false) AS sponsors_visa, contract_type, processed_at
FROM processed_jobs
"""
