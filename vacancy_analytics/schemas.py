"""Declared schemas of stored tables, landed inputs and the model reply.

Every field is nullable: the stores are append-only Parquet with no
constraints, so the quality checks in ``operators.quality`` stand in for keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_JOBS = _struct(
    ("id", _L), ("title", _S), ("company", _S), ("location", _S), ("salary_raw", _S),
    ("description", _S), ("date_posted", _D), ("source", _S), ("url", _S),
    ("scraped_at", _TS), ("on_sponsor_register", _B),
)

# Columns a new posting carries before register flagging (the flag is derived).
NEW_POSTING_COLUMNS = [f.name for f in RAW_JOBS.fields if f.name != "on_sponsor_register"]

PROCESSED_JOBS = _struct(
    ("id", _L), ("raw_job_id", _L), ("skills", T.ArrayType(_S, True)), ("salary_min", _I),
    ("salary_max", _I), ("seniority", _S), ("work_mode", _S), ("experience_years", _I),
    ("processed_at", _TS), ("sponsors_visa", _B), ("contract_type", _S),
)

SPONSOR_REGISTER = _struct(
    ("organisation", _S), ("town", _S), ("county", _S), ("type_rating", _S), ("route", _S),
    ("snapshot_date", _D), ("updated_at", _TS),
)

SEARCH_HIT = _struct(
    ("jobId", _L), ("jobTitle", _S), ("employerName", _S), ("locationName", _S),
    ("minimumSalary", _S), ("maximumSalary", _S), ("date", _S),
)

SEARCH_RESPONSES = _struct(
    ("response_id", _L), ("keyword", _S), ("location", _S), ("status", _I), ("fetched_at", _TS),
    ("results", T.ArrayType(SEARCH_HIT, True)),
)

JOB_DETAILS = _struct(("jobId", _L), ("status", _I), ("fetched_at", _TS), ("jobDescription", _S))

MODEL_REPLIES = _struct(
    ("raw_job_id", _L), ("attempt", _I), ("requested_at", _TS), ("reply", _S), ("error", _S),
)

# Answers of a recorded model client, by how often a posting was sent.
RECORDED_REPLIES = _struct(("raw_job_id", _L), ("attempt", _I), ("reply", _S), ("error", _S))

# Rejected or failed model replies, kept for inspection and retry.
EXTRACTION_REJECTS = _struct(
    ("raw_job_id", _L), ("attempt", _I), ("reply", _S), ("error", _S), ("requested_at", _TS),
)

# Durable record of register matches: the flag is derived on read, never updated in place.
SPONSOR_MATCHES = _struct(("raw_job_id", _L), ("matched_at", _TS))

# The eight fields a model reply (or the rule extractor) produces.
EXTRACTION_FIELDS = [
    "skills", "salary_min", "salary_max", "seniority", "work_mode",
    "experience_years", "sponsors_visa", "contract_type",
]

TABLES = {
    "raw_jobs": RAW_JOBS,
    "processed_jobs": PROCESSED_JOBS,
    "sponsor_register": SPONSOR_REGISTER,
    "search_responses": SEARCH_RESPONSES,
    "job_details": JOB_DETAILS,
    "model_replies": MODEL_REPLIES,
    "recorded_replies": RECORDED_REPLIES,
}
