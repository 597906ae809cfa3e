"""Random model replies: the Spark parser agrees with the plain-Python statement of the rules."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.reply_rules import ANY
from tests.reply_rules import parse as py_parse

from vacancy_analytics import schemas
from vacancy_analytics.operators import extraction as X

FIELDS = schemas.EXTRACTION_FIELDS

# Field values of every JSON type a model might produce, including wrong ones.
values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**12), max_value=10**12),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda f: round(f, 3)),
    st.sampled_from(["", "50", "5.5", "50k", "null", "senior", "Remote", " 42 ", "0"]),
    st.lists(st.one_of(st.none(), st.sampled_from(["Python", "SQL", "python", " dbt"]), st.integers(0, 9)), max_size=4),
)
objects = st.dictionaries(st.sampled_from(FIELDS + ["extra"]), values, max_size=len(FIELDS) + 1)


@st.composite
def replies(draw):
    obj = draw(objects)
    body = json.dumps(obj)
    shape = draw(st.sampled_from(["plain", "fenced", "prose_before", "prose_after", "array", "cut", "stray", "two", "error"]))
    if shape == "fenced":
        return "```json\n" + body + "\n```", None
    if shape == "prose_before":
        return "Here it is: " + body, None
    if shape == "prose_after":
        return body + "\nThanks", None
    if shape == "array":
        return "[" + body + "]", None
    if shape == "cut":
        return body[: max(1, len(body) // 2)], None
    if shape == "stray":
        return body + draw(st.sampled_from(["]", "}", "}]", "],[", "}}", ","])) + draw(st.sampled_from([" x ", ""])) + '{"b": 2}', None
    if shape == "two":
        return body + draw(st.sampled_from(["\n", ", ", ""])) + body, None
    if shape == "error":
        return None, "RateLimitError: 429"
    return body, None


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(batch=st.lists(replies(), min_size=20, max_size=60))
def test_random_replies_follow_the_rules(spark, batch):
    t = dt.datetime(2026, 1, 1)
    rows = [(i, 1, t, r, e) for i, (r, e) in enumerate(batch)]
    got = {r["raw_job_id"]: r for r in X.parse_replies(spark.createDataFrame(rows, schemas.MODEL_REPLIES)).collect()}
    for i, (reply, error) in enumerate(batch):
        outcome, fields = py_parse(reply, error)
        assert got[i]["outcome"] == outcome, reply
        if fields is not None:
            assert all(want is ANY or got[i][f] == want for f, want in zip(FIELDS, fields)), reply
