"""Token counts of whole texts with the tokenizers that models are trained with."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters beyond which a text is encoded in parts, and bytes that are encoded together.
PART_CHARS = 1 << 20
BATCH_BYTES = 1 << 20

# How byte-level tokenizers cut a text into words before merging bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Such words never reach over a space that follows a letter, so a text may be parted before it.
_SAFE_CUT = re.compile(r"(?<=[A-Za-z]) ")
# The word pattern tries every length of a run of white space, and gives up on runs of about a million characters.
_LONG_BLANK = re.compile(r"(?<!\s)\s{100000}")


def vocabulary_path(name: str) -> str:
    """A vocabulary file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 characters as they are and other bytes from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _byte_level(spec: dict) -> tiktoken.Encoding | None:
    """A faster encoder with the same ids, where the vocabulary is plain byte-level BPE with ids in merge order."""
    model, words = spec["model"], spec.get("pre_tokenizer") or {}
    plain = model.get("type") == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    if not plain or spec.get("normalizer") or spec.get("post_processor"):
        return None
    if words.get("type") != "ByteLevel" or words.get("add_prefix_space") or not words.get("use_regex", True):
        return None
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        return None
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if any(model["vocab"].get(a + b) != 256 + i for i, (a, b) in enumerate(merges)):
        return None
    of = _byte_of_symbol()
    ranks = {bytes(of[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
    return tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=4)
def encoder(path: str) -> tuple[Callable[[list[str]], list[np.ndarray]], bool]:
    """Function from texts to their ids for a ``.json`` or ``.model`` file, and whether long texts may be parted.

    Nothing is added to the ids, and strings of special tokens inside texts are
    read as the file's own library reads them by default.
    """
    if path.endswith(".model"):
        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [np.array(ids, np.uint32) for ids in pieces.encode(texts, num_threads=1)], False
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    plain = tokenizers.Tokenizer.from_file(path)
    plain.no_truncation()
    plain.no_padding()

    def by_library(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in plain.encode_batch_fast(texts, add_special_tokens=False)]

    with open(path, encoding="utf-8") as file:
        fast = _byte_level(json.load(file))
    if not fast:
        return by_library, False

    def by_ranks(texts: list[str]) -> list[np.ndarray]:
        if any(_LONG_BLANK.search(t) for t in texts):
            return [by_library([t])[0] if _LONG_BLANK.search(t) else by_ranks([t])[0] for t in texts]
        return [np.array(ids, np.uint32) for ids in fast.encode_batch(texts, num_threads=1, allowed_special="all")]

    return by_ranks, True


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only where no token can reach over."""
    at = 0
    while cut := _SAFE_CUT.search(text, at + size) if len(text) - at > size else None:
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encoded(texts: Iterator[str], path: str) -> Iterator[tuple[int, np.ndarray]]:
    """``(index of the text, ids)`` for every text or part of a long one, in order, encoding like amounts of bytes at a time."""
    encode, may_part = encoder(path)
    held, owners, size = [], [], 0
    for i, text in enumerate(texts):
        for part in parts(text) if may_part else (text,):
            held.append(part)
            owners.append(i)
            size += len(part) if part.isascii() else len(part.encode())
            if size >= BATCH_BYTES:
                yield from zip(owners, encode(held))
                held, owners, size = [], [], 0
    yield from zip(owners, encode(held) if held else [])


def token_count(text: Column | str, path: str) -> Column:
    """Number of tokens of each whole text; null counts as empty.  Only the counts leave Python."""

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), np.int64)
        for i, ids in encoded((t.as_py() or "" for t in texts), path):
            found[i] += len(ids)
        return pa.array(found)

    return counts(text)


def count_tokens(docs: DataFrame, path: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs`` (``doc_id``, ``text``).

    Null texts count as empty; null and repeated ids, repeated rows and other
    columns make no difference.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the stored documents, and which exceed a context of 1024 tokens."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary_path("byte_bpe_50k.json"))
