"""Column expressions shared by the jobs: text, keys, rounding and reply parsing."""

from vacancy_analytics.functions.numbers import (
    mean_rounded,
    midpoint,
    percentage,
    round_half_away,
    rounded_div,
)
from vacancy_analytics.functions.text import (
    POSTING_URL_PREFIX,
    clean_text,
    company_key,
    decimal_text,
    posting_url,
    salary_text,
    skills_preview,
    truncate_text,
)

__all__ = [
    "POSTING_URL_PREFIX",
    "clean_text",
    "company_key",
    "decimal_text",
    "mean_rounded",
    "midpoint",
    "percentage",
    "posting_url",
    "round_half_away",
    "rounded_div",
    "salary_text",
    "skills_preview",
    "truncate_text",
]
