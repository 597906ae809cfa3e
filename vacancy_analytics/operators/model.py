"""Extraction with a language model supplied by the caller.

Prompts are built JVM-side; only the model call runs in Python, inside
``mapInPandas`` with one client per partition, so calls spread over the
cluster and Arrow moves the batches.  The replies are returned with the
landed-reply schema and must be written once before they are parsed or
counted: recomputing this DataFrame would call the model again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancy_analytics import schemas

PROMPT_TEMPLATE = (
    "Read the job posting below and answer with one JSON object and nothing else.\n\n"
    "Title: %s\nEmployer: %s\nSalary: %s\nDescription: %s\n\n"
    "Fields: skills (list of technical skills named), salary_min and salary_max (integers or null), "
    "seniority (junior, mid, senior, lead or null), work_mode (remote, hybrid, onsite or null), "
    "experience_years (integer or null), sponsors_visa (true when the text mentions sponsor, visa, "
    "certificate of sponsorship or skilled worker, else false), "
    "contract_type (permanent, contract, temporary or null)."
)


def extraction_prompt(
    title: Column, company: Column, salary_raw: Column, description: Column, max_chars: int | None = None
) -> Column:
    """The prompt for one posting: its fields and its description.

    The whole stored description is sent unless ``max_chars`` caps it for a
    model with a small context window.
    """
    desc = F.coalesce(description, F.lit(""))
    if max_chars is not None:
        desc = F.substring(desc, 1, max_chars)
    return F.format_string(
        PROMPT_TEMPLATE,
        F.coalesce(title, F.lit("")),
        F.coalesce(company, F.lit("")),
        F.coalesce(salary_raw, F.lit("")),
        desc,
    )


def call_model(
    pending: DataFrame,
    client_factory: Callable[[], Callable[[str], str]],
    attempt: int = 1,
    partitions: int | None = None,
    max_chars: int | None = None,
) -> DataFrame:
    """Model replies for pending postings: ``raw_job_id, attempt, requested_at, reply, error``.

    ``client_factory`` makes a client (a callable from prompt to reply text)
    once per partition.  A raising call becomes an ``error`` row; it never
    stops the run, and the posting stays pending for the next one.
    ``partitions`` spreads the calls over that many tasks.
    """
    prompts = pending.select(
        F.col("id").alias("raw_job_id"),
        extraction_prompt(
            F.col("title"), F.col("company"), F.col("salary_raw"), F.col("description"), max_chars
        ).alias("prompt"),
    )
    if partitions:
        prompts = prompts.repartition(partitions, "raw_job_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            replies, errors, times = [], [], []
            for prompt in pdf["prompt"]:
                times.append(dt.datetime.now())
                try:
                    replies.append(client(prompt))
                    errors.append(None)
                except Exception as exc:  # the client's failure is data for this row
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame(
                {
                    "raw_job_id": pdf["raw_job_id"].astype("int64"),
                    "attempt": pd.Series([attempt] * len(pdf), dtype="int32"),
                    "requested_at": pd.Series(times, dtype="datetime64[us]"),
                    "reply": replies,
                    "error": errors,
                }
            )

    return prompts.mapInPandas(run, schemas.MODEL_REPLIES)


def recorded_answers(pending: DataFrame, recorded: DataFrame, attempt: int) -> DataFrame:
    """What a recorded client answers when pending postings are sent for the ``attempt``-th time.

    A posting without a recorded answer for that attempt is a failed call.
    """
    answers = recorded.where(F.col("attempt") == attempt).select(
        F.col("raw_job_id").alias("id"), "reply", "error", F.lit(True).alias("_known")
    )
    error = F.when(F.col("_known"), F.col("error")).otherwise("no recorded reply")
    return pending.select("id").join(answers, "id", "left").select(
        F.col("id").alias("raw_job_id"),
        F.lit(attempt).cast("int").alias("attempt"),
        F.current_timestamp().cast("timestamp_ntz").alias("requested_at"),
        "reply",
        error.alias("error"),
    )
