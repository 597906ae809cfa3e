"""Sort specifications kept as plain text, turned into Columns when a plan is built."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_columns(spec: tuple[str, ...]) -> list[Column]:
    """``("a desc", "b")`` -> Columns; descending puts NULL first, ascending too.

    Putting NULL first in both directions gives one total, repeatable order;
    ties are broken by the later entries.
    """
    out = []
    for item in spec:
        parts = item.split()
        c = F.col(parts[0])
        out.append(c.desc_nulls_first() if len(parts) > 1 and parts[1] == "desc" else c.asc_nulls_first())
    return out
