"""Packing of tokenised documents into training sequences of several context sizes.

Whole windows of the largest context are cut from a document first.  What is
left of it is routed to the smallest context size that holds it.  Each size is
then packed, largest first: a document opens a sequence, and the gap behind it
is filled with the longest documents of the same or smaller sizes that fit, the
last of which is cut where nothing fits exactly.  Sequences are therefore full;
only the last one of each task may need padding.  Finally, sequences
of one size are dealt into step groups of equal token counts whose attention
costs are balanced.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from vacancy_analytics.llm.tokens import encoded, vocabulary_path

#: Context sizes in tokens, largest first; powers of two.
TIERS = (1024, 512, 256, 128)
#: Tokens that are packed together, which bounds a task's memory, and tokens of one training step.
BLOCK_TOKENS = 2_000_000
STEP_TOKENS = 8 * TIERS[0]

_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, `offset` long, "
    "tier int, step_group long"
)


class Piece(NamedTuple):
    """A run of a document's ids."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:size]), self._replace(start=self.start + size, ids=self.ids[size:])


class Pool:
    """Pieces by length, from which the longest that fits a gap can be taken."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[Piece]] = defaultdict(list)
        self.lengths = 0  # bit n is set when there is a piece of n ids
        self.tokens = 0

    def put(self, piece: Piece) -> None:
        size = len(piece.ids)
        self.by_length[size].append(piece)
        self.lengths |= 1 << size
        self.tokens += size

    def take(self, most: int) -> Piece | None:
        size = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if size < 0:
            return None
        piece = self.by_length[size].pop()
        if not self.by_length[size]:
            self.lengths &= ~(1 << size)
        self.tokens -= size
        return piece

    def fill(self, size: int) -> list[Piece]:
        """Pieces of ``size`` ids together, or all that is left."""
        taken, gap = [], size
        while gap and self.tokens:
            piece = self.take(gap)
            if piece is None:
                piece, rest = self.take(self.lengths.bit_length()).cut(gap)
                self.put(rest)
            taken.append(piece)
            gap -= len(piece.ids)
        return taken


def pack(pool: Pool, tiers: tuple[int, ...] = TIERS) -> Iterator[tuple[int, list[Piece]]]:
    """Full sequences with their size; what would not fill the smallest size stays in ``pool``."""
    for tier, smaller in zip(tiers, (*tiers[1:], 0)):
        # The documents that need this size, with gaps filled from all smaller sizes.
        while pool.lengths >> (smaller + 1) and pool.tokens >= tier:
            yield tier, pool.fill(tier)
    for tier in tiers:  # what smaller documents are left make up full sequences together
        while pool.tokens >= tier:
            yield tier, pool.fill(tier)


def step_groups(sequences: list[tuple[int, list[Piece]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """Group of each sequence: one size to a group, equal token counts, and like attention costs.

    The cost of a sequence is the sum of its pieces' squared lengths.  Sequences
    are dealt in order of cost, forwards and backwards in turn.
    """
    found, first = [0] * len(sequences), 0
    by_tier: dict[int, list[int]] = defaultdict(list)
    for i, (tier, _) in enumerate(sequences):
        by_tier[tier].append(i)
    for tier, own in by_tier.items():
        own.sort(key=lambda i: -sum(len(p.ids) ** 2 for p in sequences[i][1]))
        groups = -(-len(own) * tier // step_tokens)
        for rank, i in enumerate(own):
            lap, at = divmod(rank, groups)
            found[i] = first + (groups - 1 - at if lap % 2 else at)
        first += groups
    return found


def pack_documents(
    docs: DataFrame, path: str, end_id: int = 0, tiers: tuple[int, ...] = TIERS, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """One row for each piece of each row of ``docs`` (``doc_id``, ``text``), saying where it lies.

    A document is its tokens and ``end_id``; null texts count as empty.  Columns:
    where the piece begins in its document, its length and the CRC-32 of its ids,
    the document's length, the sequence, the place in it, its size (``tier``) and
    its step group.  Sequences hold ``tier`` ids, but for at most one in each task,
    which is padded.  Each task packs what it reads, block by block, so nothing is
    shuffled, a document may be of any length, and a repeated task gives the same
    sequences.  Repeated rows and ids are packed as often as they occur; other
    columns are ignored.
    """
    longest = tiers[0]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            ids = batch.column(0)
            parts: list[np.ndarray] = []
            now = 0
            for i, part in encoded((t.as_py() or "" for t in batch.column(1)), path):
                if i != now:
                    yield whole(ids[now].as_py(), parts)
                    parts, now = [], i
                parts.append(part)
            if batch.num_rows:
                yield whole(ids[now].as_py(), parts)

    def whole(doc_id: int | None, parts: list[np.ndarray]) -> Piece:
        ids = np.concatenate([*parts, [end_id]]).astype("<u4")
        return Piece(doc_id, 0, ids, len(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33  # of sequences and groups, unique to this task
        pool, full, held = Pool(), [], 0

        def placed(last: bool) -> pa.RecordBatch:
            nonlocal number
            sequences = [*full, *pack(pool, tiers)]
            if last and pool.tokens:
                sequences.append((longest, pool.fill(longest)))
            rows = []
            for n, ((tier, held_pieces), group) in enumerate(zip(sequences, step_groups(sequences))):
                at = 0
                for p in held_pieces:
                    rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids), p.doc_tokens, number + n, at, tier, number + group))
                    at += len(p.ids)
            number += len(sequences)
            names = [f.split()[0].strip("`") for f in _SCHEMA.split(", ")]
            kinds = [pa.int32() if n == "tier" else pa.int64() for n in names]
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for piece in pieces(batches):
            held += len(piece.ids)
            while len(piece.ids) >= longest:
                window, piece = piece.cut(longest)
                full.append((longest, [window]))
            if len(piece.ids):
                pool.put(piece)
            if held >= block_tokens:
                yield placed(last=False)
                full, held = [], 0
        yield placed(last=True)

    return docs.select("doc_id", "text").mapInArrow(run, _SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents packed into sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary_path("byte_bpe_50k.json"))
