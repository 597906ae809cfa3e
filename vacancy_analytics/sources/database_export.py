r"""Reader for PostgreSQL's text export format (``COPY table TO 'file'``, also found in plain dumps).

A row is a line and a tab stands between columns.  Line breaks, tabs and
backslashes inside a value are escaped with a backslash, so every line break
ends a row and large files are split among tasks.  ``\N`` is NULL.

Values are decoded with built-in functions.  That database holds no NUL
characters, so they can stand for a decoded backslash until the other escapes
are gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NULL = r"\N"
_END_OF_ROWS = r"\."
_CONTROLS = {r"\n": "\n", r"\t": "\t", r"\r": "\r", r"\b": "\b", r"\f": "\f", r"\v": "\v"}
# What stands for an escaped backslash and an escaped quote while an array literal is taken apart.
_BACKSLASH, _QUOTE = "\0b", "\0q"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def unescaped(value: Column) -> Column:
    """A column value without its escapes; ``\\N`` gives NULL."""
    text = _replace(value, "\\\\", "\0")
    for escape, char in _CONTROLS.items():
        text = _replace(text, escape, char)
    return F.when(value != _NULL, _replace(_replace(text, "\\", ""), "\0", "\\"))


def text_array(literal: Column) -> Column:
    """The elements of a one-dimensional array literal such as ``{Python,"Power BI",NULL}``."""
    marked = _replace(_replace(literal, "\\\\", _BACKSLASH), '\\"', _QUOTE)
    # Arrays that don't count from 1 name their bounds first, as in [0:1]={a,b}.
    inside = F.regexp_extract(marked, r"(?s)^(?:\[[-0-9:]+\]=)?\{(.*)\}$", 1)
    elements = F.regexp_extract_all(inside, F.lit(r'"[^"]*+"|[^",]++'), F.lit(0))

    def value(element: Column) -> Column:
        quoted = element.startswith('"')
        bare = F.when(quoted, F.substring(element, F.lit(2), F.length(element) - 2)).otherwise(element)
        return F.when(quoted | (element != "NULL"), _replace(_replace(bare, _QUOTE, '"'), _BACKSLASH, "\\"))

    return F.transform(elements, value)


def _typed(text: Column, field: T.StructField) -> Column:
    """``text`` as the field's type; a value that isn't one ends the job, rather than becoming NULL."""
    if isinstance(field.dataType, T.StringType):
        return text
    if isinstance(field.dataType, T.ArrayType):
        return text_array(text)
    wrong = F.raise_error(F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), text))
    return F.when(text.isNotNull(), F.coalesce(text.try_cast(field.dataType), wrong.cast(field.dataType)))


def read_database_export(spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None) -> DataFrame:
    """The rows of an exported table, typed by ``schema``.

    ``columns`` names the file's columns in order, by default those of
    ``schema``.  Columns that only the file has are left out, and those that
    only the schema has are NULL.  A line with another number of columns ends
    the job.
    """
    columns = columns or schema.fieldNames()
    lines = spark.read.option("lineSep", "\n").text(path).where(F.col("value") != _END_OF_ROWS)
    parts = F.split("value", "\t", -1)
    wrong = F.raise_error(F.concat(F.lit(f"expected {len(columns)} columns: "), F.substring("value", 1, 200)))
    rows = lines.select(F.when(F.size(parts) == len(columns), parts).otherwise(wrong.cast("array<string>")).alias("parts"))
    raw = rows.select(*[unescaped(F.col("parts")[columns.index(f.name)]).alias(f.name) if f.name in columns else F.lit(None).cast("string").alias(f.name) for f in schema])
    return raw.select(*[_typed(F.col(f.name), f).alias(f.name) for f in schema])
