"""Runs of words against a brute-force search over all periods."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from vacancy_analytics.llm import periodic


def brute_force(words, min_length):
    """Every longest stretch for each period, unless a smaller period covers it too."""
    found = {}
    for p in range(1, len(words)):
        a = 0
        while a + p < len(words):
            end = a + p
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - a >= max(min_length, 2 * p):
                found.setdefault((a, end), p)
            a = max(end - p, a) + 1
    return sorted((a, end - a, p) for (a, end), p in found.items())


def smallest_only(runs):
    """Without multiples: a stretch of period p also repeats with 2p, but not as a run of its own."""
    return [r for r in runs if not any(s != r and s[0] <= r[0] and s[0] + s[1] >= r[0] + r[1] and r[2] % s[2] == 0 for s in runs)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=70), st.integers(1, 12), st.integers(1, 6))
def test_runs_equal_those_of_all_periods(words, min_length, times):
    words = words[:10] + words[10:30] * times + words[30:]
    got = [tuple(r) for r in periodic.find_runs(np.array(words, np.int64), min_length).tolist()]
    assert sorted(got) == smallest_only(brute_force(words, min_length)) and got == sorted(got, key=lambda r: (r[0], r[2]))


def expected(text, min_length=12):
    words = (text or "").encode().split()
    runs = sorted(smallest_only(brute_force(words, min_length)), key=lambda r: (r[0], r[2]))
    best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
    gone = {i for a, n, p in runs for i in range(a + p, a + n)}
    lines = "".join(f"{a},{n},{p}\n" for a, n, p in runs)
    kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
    top = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    return (len(runs), *top, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_odd_documents(spark):
    # Made up for the test.
    texts = {
        1: "one two three " * 8 + "end", 2: None, 3: "", 4: " \t\n", 5: "word", 6: "no " * 11, 7: "yes " * 12, 8: "  é x " * 9,
        9: "a b " * 7 + "c d e " * 6 + "a b " * 7, 10: " ".join(f"w{i}" for i in range(3000)) + " tail of it" * 900, 11: "a b " * 7,
    }
    rows = [(i, t, "extra") for i, t in texts.items()] + [(None, "x y " * 9, ""), (7, "yes " * 12, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_runs string")
    got = sorted((tuple(r) for r in periodic.describe_runs(docs).collect()), key=str)
    assert got == sorted(((i, *expected(t)) for i, t, _ in rows), key=str)
    assert periodic.describe_runs(docs.limit(0)).count() == 0
