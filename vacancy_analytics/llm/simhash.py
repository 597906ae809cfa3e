"""SimHash near-duplicate detection with pigeonring filtering.

A text's fingerprint has 64 bits; bit ``b`` is set when it is set in more than
half of the hashes of the text's word shingles.  Texts whose fingerprints
differ in at most ``max_distance`` bits are linked, and linked texts form
groups.

Cut a fingerprint into ``max_distance + 1`` segments laid out on a ring.  If two
fingerprints differ in at most ``max_distance`` bits, then from some segment on
every chain of consecutive segments stays within its proportional share of
those bits: none in the first segment, at most one in the first two, and so on.
Fingerprints therefore meet in buckets keyed by one whole segment and half of
the next one (one of its halves must be equal), and a pair that meets must keep
to the budget of every longer chain before all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics.llm.texts import ROW, chosen, join_groups, numbered, word_blocks
from vacancy_analytics.operators.components import connected_components
from vacancy_analytics.session import staged

BITS = 64
HASH_SEED = 42
#: Fingerprints compared within one task; a larger bucket is dealt out as tiles of two blocks.
BLOCK_ROWS = 65_536
#: Buckets up to this size are compared pair by pair; in larger ones, linked fingerprints are set aside as they are found.
SMALL_BUCKET = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of ``text`` as an unsigned integer; zero when it has no word."""
    ones, total = np.zeros(BITS, np.int64), 0
    for words, last in word_blocks(text or "", overlap=shingle_words - 1):
        size = min(shingle_words, len(words)) if last and not total else shingle_words
        if size == 0 or len(words) < size:
            continue
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], np.uint64)
        for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Column of fingerprints (as signed longs) of the column ``text``; null texts count as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprints(text)


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment of the ring."""
    cuts = np.linspace(0, BITS, max_distance + 2).round().astype(int).tolist()
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _bits(first: int, width: int) -> Column:
    return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))


def _bucket_keys(max_distance: int) -> Column:
    """Array of ``(start, bucket)``: for each start on the ring, its segment with either half of the next."""
    ring = _segments(max_distance)
    keys = []
    for start, (first, width) in enumerate(ring):
        after, size = ring[(start + 1) % len(ring)]
        for a, w in ((after, size // 2), (after + size // 2, size - size // 2)):
            bucket = F.xxhash64(F.lit(start), F.lit(a), _bits(first, width), _bits(a, w))
            keys.append(F.struct(F.lit(start).alias("start"), bucket.alias("bucket")))
    return F.array(*keys)


def _chain_masks(max_distance: int) -> np.ndarray:
    """Row ``s`` holds the bits covered by the chains of 1, 2, ... segments that begin at segment ``s``."""
    ring = _segments(max_distance)
    single = [sum(1 << b for b in range(first, first + width)) for first, width in ring]
    chains = [[reduce(int.__or__, (single[(s + j) % len(ring)] for j in range(n + 1))) for n in range(len(ring))] for s in range(len(ring))]
    return np.array(chains, np.uint64)


def _within_budget(differing: np.ndarray, masks: np.ndarray, max_distance: int) -> np.ndarray:
    """Which XORed pairs keep every chain within its share; the last chain is the whole fingerprint."""
    left = np.arange(len(differing))
    for n in range(masks.shape[-1]):
        mask = masks[left, n] if masks.ndim == 2 else masks[n]
        budget = (n + 1) * max_distance // masks.shape[-1]
        left = left[np.bitwise_count(differing[left] & mask) <= budget]
    return left


def _links_in_large(prints: np.ndarray, masks: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is linked in one bucket, without listing all its pairs."""
    rest = prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            near = _within_budget(rest ^ reached[-1], masks, max_distance)
            here = reached.pop()
            if len(near):
                yield np.full(len(near), here), rest[near]
                reached.extend(rest[near])
                rest = np.delete(rest, near)


def _link_buckets(max_distance: int):
    """Function for ``mapInArrow`` over rows sorted by tile: links between the fingerprints of each tile."""
    chains = _chain_masks(max_distance)

    def links(tile: np.ndarray, start: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        new = (tile[1:] != tile[:-1]) | (start[1:] != start[:-1])
        first = np.concatenate(([0], np.flatnonzero(new) + 1, [len(tile)]))
        sizes = np.diff(first)
        for a, n in zip(first[:-1][sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
            yield from _links_in_large(prints[a : a + n], chains[start[a]], max_distance)
        small = np.repeat(sizes <= SMALL_BUCKET, sizes)
        tile, start, prints = tile[small], start[small], prints[small]
        for gap in range(1, SMALL_BUCKET):
            at = np.flatnonzero((tile[gap:] == tile[:-gap]) & (start[gap:] == start[:-gap]))
            if not len(at):
                break
            at = at[_within_budget(prints[at] ^ prints[at + gap], chains[start[at]], max_distance)]
            yield prints[at], prints[at + gap]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(np.stack([batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in ("tile", "start", "fingerprint")]))
            if held[0][0, 0] == held[-1][0, -1]:
                continue  # one tile so far
            rows = np.concatenate(held, axis=1)
            whole = int(np.searchsorted(rows[0], rows[0, -1]))
            held = [rows[:, whole:]]
            yield from emit(rows[:, :whole])
        if held:
            yield from emit(np.concatenate(held, axis=1))

    def emit(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for a, b in links(rows[0], rows[1], rows[2].view(np.uint64)):
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

    return run


def fingerprint_links(prints: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(src, dst)`` links that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Fingerprints that can be reached from each other through pairs within the
    distance can be reached through the returned links, and every link is such
    a pair; pairs that add nothing to a large bucket's groups are left out.
    """
    keyed = prints.select("fingerprint", F.inline(_bucket_keys(max_distance)))
    blocks = keyed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)))
    met = keyed.join(blocks.where("n > 1").select("bucket", "blocks"), "bucket").select(F.explode(tiles).alias("tile"), "start", "fingerprint")
    dealt = met.repartition("tile").sortWithinPartitions("tile", "start", "fingerprint")
    return dealt.mapInArrow(_link_buckets(max_distance), "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the least ``doc_id`` of the group of linked documents.
    Equal fingerprints are folded into one before anything is compared, so
    copies cost nothing and no two of them have to meet.  Null and wordless
    texts have fingerprint zero and are linked like any other; rows with a null
    id never name a group unless it holds no other.  Repeated rows come back as
    often as they came in; other columns are ignored.
    """
    marked = staged(docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")), "simhash")
    heads = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("members"))
    if max_distance == 0:
        named = heads.select("fingerprint", "members", F.col("head").alias("component_id"))
    else:
        groups = connected_components(fingerprint_links(heads.select("fingerprint"), max_distance))
        placed = staged(
            heads.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
                "fingerprint", "members", "head", F.coalesce("component", "fingerprint").alias("component")
            ),
            "simhash-groups",
        )
        least = placed.groupBy("component").agg(F.min("head").alias("component_id"))
        named = placed.join(least, "component").select("fingerprint", "members", "component_id")
    return join_groups(marked, named, "fingerprint", "members").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one that comes first in the table."""
    rows = numbered(docs)
    groups = near_duplicate_groups(rows.select(F.col(ROW).alias("doc_id"), "text"), shingle_words, max_distance)
    return chosen(rows, groups.where("doc_id = component_id").select(F.col("doc_id").alias(ROW)))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents: four-word shingles, at most four differing bits."""
    found = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
