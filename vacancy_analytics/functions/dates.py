"""Run timestamps as zone-free literals.

A Python ``datetime`` handed to ``F.lit`` becomes an instant through the
machine's and the session's time zones; timestamps here are wall-clock times
without a zone, so they are passed as text and cast, which no zone can shift.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: dt.datetime | str | Column | None) -> Column:
    """A ``timestamp_ntz`` Column holding exactly the given wall-clock time."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")
