"""Offline extraction by fixed rules: the eight fields of a posting from its own text.

Everything is a JVM-side Column expression over one posting, so the result
never depends on other postings and the job needs no model and no shuffle
beyond the posting deduplication.

* Text read: the lower-cased title, then the whole lower-cased description.
* Skills: vocabulary terms found between non-alphanumeric characters, in
  vocabulary spelling, each once.  ``\\b`` would fail on ``C++``, so explicit
  look-arounds are used.
* Salary: the two sides of ``salary_raw`` when it reads ``<a> - <b>``.
* Experience: the first ``N years`` / ``N+ years``.
* Labels: the first whole-word hit, title before description, trying the
  labels in a fixed order.
* Visa: the description's first 3,000 characters (the span a model reads)
  mention a sponsorship phrase, ignoring case; negated mentions count too.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.functions.text import PROMPT_DESCRIPTION_CHARS
from vacancy_analytics.operators.postings import distinct_postings, has_description

# Phrases that mark a visa-sponsorship mention (matched as substrings, any case).
VISA_PHRASES = ["sponsor", "visa", "certificate of sponsorship", "skilled worker"]

# Technical skills recognised in posting text, in the spelling they are reported with.
SKILL_VOCABULARY = [
    "Python", "SQL", "AWS", "dbt", "Spark", "Azure", "GCP", "Airflow", "Kafka", "Docker",
    "Kubernetes", "Terraform", "Scala", "Java", "Rust", "C++", "C#", "JavaScript", "TypeScript",
    "Snowflake", "Databricks", "BigQuery", "Redshift", "PostgreSQL", "MySQL", "MongoDB", "NoSQL",
    "Hadoop", "Hive", "Flink", "Trino", "Tableau", "Power BI", "Looker", "pandas", "NumPy",
    "PyTorch", "TensorFlow", "scikit-learn", "Linux", "Git", "Jenkins", "MLflow", "Excel",
]

# Label words tried in order; the first whole-word hit wins (title before description).
SENIORITY_WORDS = [
    ("lead", ["lead", "principal", "head of"]),
    ("senior", ["senior", "snr", "sr"]),
    ("mid", ["mid", "mid-level", "intermediate"]),
    ("junior", ["junior", "jr", "graduate", "entry level", "entry-level"]),
]
WORK_MODE_WORDS = [
    ("hybrid", ["hybrid"]),
    ("remote", ["remote", "work from home", "fully remote"]),
    ("onsite", ["onsite", "on-site", "on site", "office based", "office-based"]),
]
CONTRACT_WORDS = [
    ("permanent", ["permanent", "perm"]),
    ("temporary", ["temporary", "temp", "fixed term", "fixed-term"]),
    ("contract", ["contract", "contractor", "freelance"]),
]

_LEFT = "(?<![\\p{L}\\p{N}])"
_RIGHT = "(?![\\p{L}\\p{N}+#])"


def _alternation(words: list[str]) -> str:
    return "|".join(re.escape(w.lower()) for w in sorted(words, key=len, reverse=True))


def _first_label(title: Column, body: Column, table: list[tuple[str, list[str]]]) -> Column:
    out = F.lit("unknown")
    for text in (body, title):
        for label, words in reversed(table):
            pattern = f"{_LEFT}({_alternation(words)}){_RIGHT}"
            out = F.when(F.coalesce(text.rlike(pattern), F.lit(False)), F.lit(label)).otherwise(out)
    return out


def _skills(text: Column) -> Column:
    pattern = f"{_LEFT}({_alternation(SKILL_VOCABULARY)}){_RIGHT}"
    found = F.regexp_extract_all(text, F.lit(pattern), 1)
    canon = F.create_map(*[x for s in SKILL_VOCABULARY for x in (F.lit(s.lower()), F.lit(s))])
    return F.array_distinct(F.transform(found, lambda m: F.element_at(canon, m)))


def _positive_int(c: Column) -> Column:
    v = F.round(c.try_cast("decimal(38,6)"), 0).try_cast("int")
    return F.when(v > 0, v)


def rule_fields(title: Column, description: Column, salary_raw: Column) -> dict[str, Column]:
    """The eight extraction fields of one posting."""
    desc = F.coalesce(description, F.lit(""))
    t = F.lower(F.coalesce(title, F.lit("")))
    body = F.lower(desc)
    head = F.lower(F.substring(desc, 1, PROMPT_DESCRIPTION_CHARS))
    text = F.concat_ws(" \n ", t, body)
    sal = r"^([0-9]+(?:\.[0-9]+)?|None) - ([0-9]+(?:\.[0-9]+)?|None)$"
    years = F.regexp_extract(text, r"(?<![\p{N}])([0-9]{1,2})\+?\s*(?:years?|yrs?)", 1)
    visa = "|".join(re.escape(p) for p in VISA_PHRASES)
    return {
        "skills": _skills(text),
        "salary_min": _positive_int(F.regexp_extract(F.coalesce(salary_raw, F.lit("")), sal, 1)),
        "salary_max": _positive_int(F.regexp_extract(F.coalesce(salary_raw, F.lit("")), sal, 2)),
        "seniority": _first_label(t, body, SENIORITY_WORDS),
        "work_mode": _first_label(t, body, WORK_MODE_WORDS),
        "experience_years": _positive_int(years),
        "sponsors_visa": F.coalesce(head.rlike(visa), F.lit(False)),
        "contract_type": _first_label(t, body, CONTRACT_WORDS),
    }


def extract_with_rules(raw: DataFrame) -> DataFrame:
    """Rule-based extraction for every posting with a description."""
    postings = distinct_postings(raw.where(has_description()), "title", "description", "salary_raw")
    fields = rule_fields(F.col("title"), F.col("description"), F.col("salary_raw"))
    return postings.select(F.col("id").alias("raw_job_id"), *[c.alias(n) for n, c in fields.items()])
