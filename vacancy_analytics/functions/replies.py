"""Parsing of language-model replies into the eight typed extraction fields.

A reply is accepted when the client raised no error and the text, with
Markdown code-fence markers removed and outer whitespace stripped, is exactly
one JSON object whose fields pass these rules:

* ``skills``: missing or null gives ``[]``; an array gives its non-null
  elements in order; anything else rejects the reply.
* ``salary_min``, ``salary_max``, ``experience_years``: missing, null or the
  number 0 give NULL; a number or numeric string is rounded half away from
  zero; other text (``"50k"``) rejects.
* ``seniority``, ``work_mode``, ``contract_type``: missing, null or '' give
  ``unknown``; other text is kept as it is (``"null"`` stays), and values that
  are not text are kept as written.
* ``sponsors_visa``: missing or null gives false; a boolean is kept, as is text
  that says one (``"yes"``); anything else gives false.

Parsing runs JVM-side on Spark's VARIANT type: the text is parsed once and
each field is typed with ``schema_of_variant`` and ``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The outcome of one reply.
CLIENT_ERROR = "client_error"
NOT_JSON = "not_json"
BAD_FIELD = "bad_field"
ACCEPTED = "accepted"

NUMBER_FIELDS = ["salary_min", "salary_max", "experience_years"]
LABEL_FIELDS = ["seniority", "work_mode", "contract_type"]
UNKNOWN = "unknown"

_FENCE = r"```json|```"
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def reply_body(reply: Column) -> Column:
    """The reply with fence markers removed and outer whitespace stripped."""
    return F.regexp_replace(F.regexp_replace(reply, _FENCE, ""), _OUTER_SPACE, "")


def _field(obj: Column, name: str) -> Column:
    return F.call_function("variant_get", obj, F.lit(f"$.{name}"))


def _vtype(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


def _absent(v: Column) -> Column:
    return v.isNull() | F.coalesce(F.call_function("is_variant_null", v), F.lit(False))


def _try_get(v: Column, type_: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit(type_))


def parse_stages(df: DataFrame, reply: str = "reply", error: str = "error") -> DataFrame:
    """Adds ``outcome`` and the eight typed fields (NULL unless accepted) to ``df``.

    The work is staged over several projections: the body is cleaned once,
    parsed once, each field is pulled out once and then typed.  Each stage
    reads the previous stage's columns, so no expensive expression is copied
    into every field's expression.
    """
    body = reply_body(F.col(reply))
    # JSON functions ignore what follows the first whole value.  After its first value, the body must go on
    # with "]" or "," to pass as an array's content and with "}" or "," to pass as a field's value; a comma
    # makes the array longer.  So only a body that is a single value passes both.
    staged = df.withColumn("_body", body)
    as_field = F.concat(F.lit('{"reply":'), F.col("_body"), F.lit("}"))
    as_element = F.concat(F.lit("["), F.col("_body"), F.lit("]"))
    staged = staged.withColumn("_parsed", F.call_function("try_parse_json", as_field)).withColumn(
        "_is_object",
        F.col("_body").startswith("{")
        & F.col("_body").endswith("}")
        & F.col("_parsed").isNotNull()
        & (F.call_function("json_array_length", as_element) == 1),
    )
    staged = staged.withColumn("_obj", F.call_function("variant_get", F.col("_parsed"), F.lit("$.reply")))
    names = ["skills", *NUMBER_FIELDS, *LABEL_FIELDS, "sponsors_visa"]
    staged = staged.select("*", *[_field(F.col("_obj"), n).alias(f"_v_{n}") for n in names])
    staged = staged.select("*", *[_vtype(F.col(f"_v_{n}")).alias(f"_t_{n}") for n in names])

    # skills
    sv, st = F.col("_v_skills"), F.col("_t_skills")
    s_arr = _try_get(sv, "array<string>")
    staged = staged.withColumn("_s_arr", s_arr)
    skills_ok = _absent(sv) | (st.startswith("ARRAY") & F.col("_s_arr").isNotNull())
    skills = F.when(_absent(sv), F.array().cast("array<string>")).otherwise(
        F.filter(F.col("_s_arr"), lambda x: x.isNotNull())
    )

    # numbers
    cols = {}
    oks = [skills_ok]
    for name in NUMBER_FIELDS:
        v, t = F.col(f"_v_{name}"), F.col(f"_t_{name}")
        is_num = F.coalesce(t.rlike(_NUMERIC_TYPES), F.lit(False))
        as_text = _try_get(v, "string")
        is_text_num = (t == "STRING") & F.coalesce(as_text.rlike(_NUMERIC_TEXT), F.lit(False))
        dec = F.when(is_num, _try_get(v, "decimal(38,9)")).when(
            is_text_num, F.trim(as_text).try_cast("double").try_cast("decimal(38,9)")
        )
        staged = staged.withColumn(f"_d_{name}", dec).withColumn(f"_n_{name}", is_num | is_text_num).withColumn(
            f"_z_{name}", is_num & (dec == 0)
        )
        d, num, zero = F.col(f"_d_{name}"), F.col(f"_n_{name}"), F.col(f"_z_{name}")
        rounded = F.round(d, 0).try_cast("int")
        # A number that no int can hold is a valid answer without a usable value.
        oks.append(_absent(v) | num)
        cols[name] = F.when(_absent(v) | zero, F.lit(None).cast("int")).otherwise(rounded)

    # labels
    for name in LABEL_FIELDS:
        v = F.col(f"_v_{name}")
        text = _try_get(v, "string")
        cols[name] = F.when(_absent(v) | (text == ""), F.lit(UNKNOWN)).otherwise(text)

    # visa flag
    vv = F.col("_v_sponsors_visa")
    visa = F.coalesce(_try_get(vv, "boolean"), F.lit(False))

    fields_ok = oks[0]
    for ok in oks[1:]:
        fields_ok = fields_ok & ok
    outcome = (
        F.when(F.col(error).isNotNull(), F.lit(CLIENT_ERROR))
        .when(F.col(reply).isNull() | ~F.coalesce(F.col("_is_object"), F.lit(False)), F.lit(NOT_JSON))
        .when(~F.coalesce(fields_ok, F.lit(False)), F.lit(BAD_FIELD))
        .otherwise(F.lit(ACCEPTED))
    )
    staged = staged.withColumn("outcome", outcome)
    accepted = F.col("outcome") == ACCEPTED

    def keep(c: Column, type_: str) -> Column:
        return F.when(accepted, c).otherwise(F.lit(None).cast(type_))

    out = staged.select(
        *df.columns,
        "outcome",
        keep(skills, "array<string>").alias("skills"),
        keep(cols["salary_min"], "int").alias("salary_min"),
        keep(cols["salary_max"], "int").alias("salary_max"),
        keep(cols["seniority"], "string").alias("seniority"),
        keep(cols["work_mode"], "string").alias("work_mode"),
        keep(cols["experience_years"], "int").alias("experience_years"),
        keep(visa, "boolean").alias("sponsors_visa"),
        keep(cols["contract_type"], "string").alias("contract_type"),
    )
    return out


def parse_message(outcome: Column) -> Column:
    """A short reason for a reply that was not accepted."""
    return (
        F.when(outcome == NOT_JSON, F.lit("reply is not a single JSON object"))
        .when(outcome == BAD_FIELD, F.lit("reply has a field of the wrong type"))
    )
