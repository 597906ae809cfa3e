"""Nearest neighbours by cosine through a block matrix join over 8-bit vectors.

Queries and candidates are dealt into blocks, and each pair of blocks is one
task's tile.  There the vectors are rounded to 8 bits; the products of the
rounded vectors, with bounds on what rounding can have changed, rule out most
pairs.  The rest are computed again from the original vectors in double
precision, and each query's best are kept in a heap.  As the bounds are exact,
the result is that of comparing every pair.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows of a block of queries and of candidates, which bound what a task holds, and rows multiplied at once.
QUERY_ROWS, CANDIDATE_ROWS, STEP = 8_192, 16_384, 1_024
#: Allowance for rounding in the bounds' own arithmetic.
_SLACK = 1e-5


class Rounded:
    """Unit vectors as 8-bit integers times a scale, with the length of what rounding left out."""

    def __init__(self, vectors: np.ndarray) -> None:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(unit).max(axis=1) / 127
        self.whole = np.rint(unit / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(unit - self.whole * self.scale[:, None], axis=1)

    def cosines(self, other: Rounded, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Approximate cosines of all own vectors with ``other``'s ``rows``, and how far off they may be.

        Products of 8-bit integers are exact in single precision for up to 1,040 dimensions; beyond that, in double.
        """
        kind = np.float32 if self.whole.shape[1] <= 1_040 else np.float64
        products = self.whole.astype(kind) @ other.whole[rows].astype(kind).T
        mine, theirs = self.error[:, None], other.error[None, rows]
        return products * self.scale[:, None] * other.scale[None, rows], mine + theirs + mine * theirs + _SLACK


def exact_cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def best_of_each_id(query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Places of the best ``score`` of each pair of query and id."""
    order = np.lexsort((-score, ids, query))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(query[order]) != 0) | (np.diff(ids[order]) != 0)
    return order[first]


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """``(query, candidate, cosine)`` of each query's ``k`` nearest candidates; ties go to the smaller id.

    An id with several vectors is one candidate, as near as the nearest of them.
    """
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    small, large = Rounded(queries), Rounded(vectors)
    floor = np.full(len(query_ids), -np.inf)  # the worst cosine in a full heap
    for first in range(0, len(ids), STEP):
        rows = slice(first, first + STEP)
        near, off = small.cosines(large, rows)
        others = query_ids[:, None] != ids[None, rows]
        starts = np.flatnonzero(np.diff(ids[rows], prepend=ids[first] - 1))
        sure = np.where(others, near - off, -np.inf)
        if len(starts) < sure.shape[1]:
            sure = np.maximum.reduceat(sure, starts, axis=1)
        if sure.shape[1] > k:
            # The k-th largest cosine of different ids that is certain within this step rules out whatever cannot reach it.
            floor_here = np.maximum(floor, np.partition(sure, -k, axis=1)[:, -k])
        else:
            floor_here = floor
        at, column = np.nonzero(others & (near + off >= floor_here[:, None]))
        for part in range(0, len(at), 65_536):
            q, c = at[part : part + 65_536], first + column[part : part + 65_536]
            score = exact_cosines(queries[q], vectors[c])
            best = best_of_each_id(q, ids[c], score)
            q, c, score = q[best], c[best], score[best]
            order = np.lexsort((ids[c], -score, q))
            rank = np.arange(len(order)) - np.searchsorted(q[order], q[order])
            for i in order[rank < k]:
                heap, entry = heaps[q[i]], (score[i], -ids[c[i]])
                # Vectors of one id follow each other, but may be spread over steps and parts.
                held = next((n for n, (_, other) in enumerate(heap) if other == entry[1]), None)
                if held is not None:
                    heap[held] = max(heap[held], entry)
                    heapq.heapify(heap)
                elif len(heap) < k:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
        floor = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
    for query, heap in zip(query_ids, heaps):
        for score, negated in heap:
            yield query, -negated, score


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5, query_rows: int = QUERY_ROWS, candidate_rows: int = CANDIDATE_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` candidates of largest cosine for each query.

    Both tables have ``vec_id`` and ``embedding``.  A query's own id is no candidate
    for it; ties go to the smaller id.  Rows whose id is null or whose vector is null, empty,
    zero, or holds a null or non-finite number take no part, nor do candidates of
    another length than the query.  Rows that repeat an id and vector count once,
    and an id with several vectors is as near as the nearest of them.
    Other columns are ignored.
    """

    def usable(table: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        kept = table.select("vec_id", vector.alias("v")).where("vec_id IS NOT NULL AND v IS NOT NULL")
        return kept.where(finite & F.exists("v", lambda x: x != 0)).dropDuplicates(["vec_id", "v"])

    queries, candidates = usable(queries), usable(candidates)
    query_blocks = queries.count() // query_rows + 1
    candidate_blocks = candidates.count() // candidate_rows + 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int, is_query: bool) -> DataFrame:
        """Each row once for every block of the other side."""
        block = F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)).alias(own)
        opposite = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return rows.select(block, opposite, F.size("v").alias("length"), F.lit(is_query).alias("is_query"), "vec_id", "v")

    rows = dealt(queries, "q", query_blocks, "c", candidate_blocks, True).unionByName(
        dealt(candidates, "c", candidate_blocks, "q", query_blocks, False)
    )

    def search(tile: pa.Table) -> pa.Table:
        asked = tile["is_query"].to_numpy()
        ids = tile["vec_id"].to_numpy()
        vectors = tile["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        # Scaling by a power of two changes no cosine and keeps squares of very large or small numbers finite.
        vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
        found = list(best_of_tile(ids[asked], vectors[asked], ids[~asked], vectors[~asked], k)) if asked.any() and not asked.all() else []
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = rows.groupBy("q", "c", "length").applyInArrow(search, "query_id long, vec_id long, score double")
    # Heaps of all tiles meet here: each adds at most k rows for a query.
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    # Spark keeps only the first k rows of each query before it shuffles, however many tiles there are.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest stored embeddings to every fiftieth one (ids divisible by 50)."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(table.where(F.col("vec_id") % 50 == 0), table)
