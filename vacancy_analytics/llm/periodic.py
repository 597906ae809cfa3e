"""Periodic runs of words, such as a phrase that a broken page or model says over and over.

A run is a longest stretch of consecutive words in which words ``period`` apart
are identical, for its smallest period, at least twice as long as that period.

Runs are found from the text's suffixes.  Suffixes are united in classes by
decreasing length of their longest common prefix (LCP), as Kruskal's algorithm
unites nodes by weight, and a class keeps its positions in order.  When two
positions become neighbours in a class and lie no farther apart than the LCP,
the words from the first to the second repeat at once: there is a run.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words whose suffixes are sorted together; a longer text is sorted alone.
BLOCK_WORDS = 1 << 19
#: Words that are joined at a time when a text is written out.
JOIN_WORDS = 1 << 16

_FOUND = [
    ("n_runs", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64()),
    ("exponent_milli", pa.int64()), ("runs_sha256", pa.string()), ("collapsed_sha256", pa.string()),
]


def sorted_neighbours(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes next to each other in sorted order that share at least ``least`` symbols, and how many they share.

    Sorts by the first 1, 2, 4, ... symbols.  A class of equal beginnings is named
    by its first place in the order; suffixes that are alone in theirs are left out of further rounds.
    """
    n = len(symbols)
    rank = np.concatenate((np.zeros(n, np.int64), [-1]))
    levels, unsure, key = [], np.arange(n), symbols.astype(np.int64)
    while len(unsure):
        by_key = np.argsort(key, kind="stable")
        unsure, key = unsure[by_key], key[by_key]
        new = np.concatenate(([True], key[1:] != key[:-1]))
        old = rank[unsure]
        at = np.arange(len(unsure))
        place = old + at - np.maximum.accumulate(np.where(np.concatenate(([True], old[1:] != old[:-1])), at, 0))
        rank[unsure] = np.maximum.accumulate(np.where(new, place, 0))
        levels.append(rank.astype(np.int32))
        unsure = unsure[~(new & np.concatenate((new[1:], [True])))]
        ahead = np.minimum(unsure + (1 << len(levels) - 1), n)
        key = rank[unsure] * (n + 1) + rank[ahead] + 1
    order = np.empty(n, np.int64)
    order[rank[:n]] = np.arange(n)
    left, right = order[:-1], order[1:]
    if levels:  # nearly all neighbours differ early
        begin = levels[min(least.bit_length(), len(levels)) - 1]
        near = begin[left] == begin[right]
        left, right = left[near], right[near]
    shared = np.zeros(len(left), np.int64)
    for power in reversed(range(len(levels))):
        shared += (levels[power][left + shared] == levels[power][right + shared]).astype(np.int64) << power
    return left[shared >= least], right[shared >= least], shared[shared >= least]


def find_runs(symbols: np.ndarray, min_length: int = 12) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs of at least ``min_length`` symbols, by start, then period."""
    left, right, shared = sorted_neighbours(symbols, (min_length + 1) // 2)
    falling = np.argsort(-shared, kind="stable")
    owner: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    found: list[tuple[int, int, int]] = []

    def top(position: int) -> int:
        while (above := owner.setdefault(position, position)) != position:
            owner[position] = position = owner[above]
        return position

    def meet(a: int, b: int, lcp: int) -> None:
        # Further inside a run there are more such pairs; the one at its first symbol is enough.
        if b - a <= lcp and lcp + b - a >= min_length and (a == 0 or symbols[a - 1] != symbols[b - 1]):
            found.append((a, lcp + b - a, b - a))

    for a, b, lcp in zip(left[falling].tolist(), right[falling].tolist(), shared[falling].tolist()):
        a, b = top(a), top(b)
        into, small = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(into) < len(small):
            a, b, into, small = b, a, small, into
        gaps = [bisect_left(into, position) for position in small]
        for before, gap, after, position in zip([None, *gaps], gaps, [*gaps[1:], None], small):
            if gap > 0 and before != gap:
                meet(into[gap - 1], position, lcp)
            if gap < len(into) and after != gap:
                meet(position, into[gap], lcp)
        for gap, position in zip(reversed(gaps), reversed(small)):
            into.insert(gap, position)
        owner[b], members[a] = a, into
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _digest(words: list[bytes], ids: np.ndarray) -> str:
    """SHA-256 of the words with these numbers, joined by single spaces."""
    digest = hashlib.sha256()
    for at in range(0, len(ids), JOIN_WORDS):
        digest.update((b" " if at else b"") + b" ".join(map(words.__getitem__, ids[at : at + JOIN_WORDS].tolist())))
    return digest.hexdigest()


def _describe(words: list[bytes], ids: np.ndarray, runs: np.ndarray) -> tuple:
    """The values of ``_FOUND`` for one text."""
    start, length, period = runs.T
    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    lines = "".join(f"{a},{n},{p}\n" for a, n, p in runs.tolist())
    best = min(runs.tolist(), key=lambda run: (-run[1], run[0], run[2]), default=None)
    top = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    return len(runs), *top, hashlib.sha256(lines.encode()).hexdigest(), _digest(words, ids[np.cumsum(edges)[:-1] == 0])


def _describe_all(texts: Iterator[bytes], min_length: int) -> Iterator[tuple]:
    """``_describe`` of every text; short texts are worked on together."""
    held: list[tuple[list[bytes], np.ndarray]] = []
    size = 0

    def flush() -> Iterator[tuple]:
        ends = np.cumsum([len(ids) for _, ids in held], dtype=np.int64)
        # No two texts share a number, so no run reaches from one into the next.
        firsts = np.cumsum([0, *(len(words) for words, _ in held)])
        runs = find_runs(np.concatenate([ids + first for first, (_, ids) in zip(firsts, held)]), min_length)
        cuts = np.searchsorted(runs[:, 0], ends)
        for (words, ids), end, a, b in zip(held, ends, [0, *cuts], cuts):
            yield _describe(words, ids, runs[a:b] - [end - len(ids), 0, 0])

    for text in texts:
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        found = text.split()  # at ASCII white space
        ids = np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))
        held.append((list(numbers), ids))
        size += len(ids)
        if size >= BLOCK_WORDS:
            yield from flush()
            held, size = [], 0
    if held:
        yield from flush()


def periodic_runs(text: Column | str, min_length: int = 12) -> Column:
    """Struct column that describes the runs of at least ``min_length`` words of each whole text (see ``describe_runs``)."""
    kind = ", ".join(f"{name}: {'string' if type_ == pa.string() else 'long'}" for name, type_ in _FOUND)

    @F.arrow_udf(f"struct<{kind}>")
    def runs(texts: pa.Array) -> pa.Array:
        rows = list(_describe_all((t.as_py() or b"" for t in texts.cast(pa.binary())), min_length))
        columns = [pa.array([row[i] for row in rows], type_) for i, (_, type_) in enumerate(_FOUND)]
        return pa.StructArray.from_arrays(columns, [name for name, _ in _FOUND])

    return runs(text)


def describe_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """The runs of every row of ``docs`` (``doc_id``, ``text``), in words between ASCII white space.

    ``n_runs`` counts them.  ``start`` (from 0), ``length``, ``period`` and
    ``exponent_milli`` (thousandths of ``length / period``) tell of the longest one, the
    first of several; they are null where there is no run.
    ``runs_sha256`` is the digest of all runs, one ``start,length,period`` to a line.
    ``collapsed_sha256`` is that of the text with each run cut down to its first period.

    Null texts count as empty; null and repeated ids, repeated rows and other columns make no difference.
    """
    found = docs.select("doc_id", periodic_runs("text", min_length).alias("found"))
    return found.select("doc_id", "found.*")
