r"""Chat formatting: conversations as training text, with spans that say which text is learned.

A turn is written as

    ### assistant
    its text
    </turn>

Backslashes, ``</turn>`` and runs of three or more ``#`` inside a text get a
backslash in front; a role has its backslashes doubled and line breaks written
as ``\n``.  So the marks of turns cannot be forged, and formatted text can be
read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "\n</turn>\n"
_CONTROL = r"(\\|#{3,}|</turn>)"
_ESCAPED = re.compile(r"\\" + _CONTROL)
#: Text bytes from which an unfinished conversation is passed on as a chunk of its own.
CHUNK_BYTES = 8 << 20

_CHUNK = "conv_id long, chunk long, turns long, text string, loss_starts array<long>, loss_ends array<long>"


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts``, one behind the other, and each text's length."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return flat, np.diff(offsets)


def _scatter(into: np.ndarray, flat: np.ndarray, lengths: np.ndarray, at: np.ndarray) -> None:
    """Copy segments of ``lengths``, which lie one behind the other in ``flat``, to the places ``at``."""
    shift = at - (np.cumsum(lengths) - lengths)
    into[np.arange(len(flat)) + np.repeat(shift, lengths)] = flat


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One buffer with all turns formatted, where each turn ends, and where its text begins and ends."""
    roles = pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n")
    headers, header_sizes = _bytes_of(pc.binary_join_element_wise(OPEN, roles, "\n", ""))
    contents, sizes = _bytes_of(pc.replace_substring_regex(texts, _CONTROL, r"\\\1"))
    close = np.frombuffer(CLOSE.encode(), np.uint8)
    ends = np.cumsum(header_sizes + sizes + len(close))
    begins = ends - len(close) - sizes
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    _scatter(out, headers, header_sizes, begins - header_sizes)
    _scatter(out, contents, sizes, begins)
    out[(begins + sizes)[:, None] + np.arange(len(close))] = close
    return out, ends, begins, begins + sizes


def _format(batches: Iterator[pa.RecordBatch], learned: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Chunks from turns that arrive in order; ``learned`` is the role whose texts are learned."""
    held: pa.Table | None = None
    before: tuple = (None, None, 0)  # the last conversation written (is null, id) and its chunks so far

    def write(turns: pa.Table) -> pa.RecordBatch:
        nonlocal before
        turns = turns.combine_chunks()
        ids, roles, texts = (turns[n].chunk(0) for n in ("conv_id", "role", "text"))
        out, ends, begins, stops = assemble(roles, texts)
        null, number = pc.is_null(ids).to_numpy(zero_copy_only=False), pc.fill_null(ids, 0).to_numpy()
        new = np.flatnonzero((null[1:] != null[:-1]) | (number[1:] != number[:-1])) + 1
        first = np.concatenate(([0], new))
        last = np.concatenate((new, [len(ids)])) - 1
        chunk = np.zeros(len(first), np.int64)
        if before[:2] == (null[0], number[0]):
            chunk[0] = before[2]
        before = (null[-1], number[-1], chunk[-1] + 1)
        base = np.concatenate(([0], ends[last][:-1]))
        text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.concatenate(([0], ends[last]))), pa.py_buffer(out))
        mask = pc.equal(roles, learned).to_numpy(zero_copy_only=False)
        per_chunk = np.add.reduceat(mask.astype(np.int64), first)
        offsets = pa.array(np.concatenate(([0], np.cumsum(per_chunk))), pa.int32())
        shift = np.repeat(base, per_chunk)
        spans = [pa.ListArray.from_arrays(offsets, pa.array(edge[mask] - shift)) for edge in (begins, stops)]
        columns = [ids.take(pa.array(first)), pa.array(chunk), pa.array(last - first + 1), text.cast(pa.string()), *spans]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "chunk", "turns", "text", "loss_starts", "loss_ends"])

    for batch in batches:
        if not batch.num_rows:
            continue
        held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
        ids = held["conv_id"]
        same = pc.is_null(ids) if not ids[-1].is_valid else pc.fill_null(pc.equal(ids, ids[-1]), False)
        start = pc.index(same, True).as_py()  # of the conversation that may go on in the next batch
        if start:
            yield write(held.slice(0, start))
            held = held.slice(start)
        if pc.sum(pc.binary_length(held["text"])).as_py() > chunk_bytes:
            yield write(held)
            held = None
    if held:
        yield write(held)


def format_conversations(turns: DataFrame, learned: str = "assistant", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Formatted text of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn`` (nulls first), ties by role and text; null roles
    and texts count as empty, and rows without ``conv_id`` are one conversation.
    Repeated rows are repeated turns.  ``loss_starts`` and ``loss_ends`` are byte
    offsets in ``text`` of what is learned: the texts of the role ``learned``.

    A conversation is one row, unless it is very long: then it comes as several,
    numbered by ``chunk``, so a task never holds it whole.  Chunks of a
    conversation lie in order in one partition.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(lambda batches: _format(batches, learned, chunk_bytes), _CHUNK)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of formatted ``text``."""
    turns = []
    for turn in text.split(CLOSE)[:-1]:
        role, _, content = turn.removeprefix(OPEN).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((role, unescape(content)))
    return turns


def conversation_digests(turns: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Digests of what formatted conversations say, read back from the formatted text.

    ``turns_sha256`` covers role and text of each turn, each followed by a line
    feed; ``loss_sha256`` covers all learned text.  Digests run over a
    conversation's chunks as they arrive.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, now = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    if now:
                        done.append(now)
                    now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                data = row["text"].encode()
                for role, text in (found := read_turns(row["text"])):
                    now[2].update(f"{role}\n{text}\n".encode())
                now[1] += len(found)
                for a, b in zip(row["loss_starts"], row["loss_ends"]):
                    text = unescape(data[a:b].decode())
                    now[3] += len(text)
                    now[4].update(text.encode())
                now[5] += len(row["text"])
            yield flush(done)
            done = []
        yield flush([now] if now else [])

    def flush(rows: list[list]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        values = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in r] for r in rows]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in values], k) for i, k in enumerate(kinds)], names)

    return format_conversations(turns, chunk_bytes=chunk_bytes).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
