"""SentencePiece encoding that says which bytes of the text each piece stands for, and decoding.

A text is normalised first: at each place the longest prefix that the model's
compiled character map knows is replaced, or one character is copied.  The model's own
library then cuts the normalised text into pieces and changes nothing more in it.  Recording
where every normalised byte came from lets each piece, whose bytes lie one
behind the other in the normalised text, be projected to a span of the text's
own UTF-8 bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from vacancy_analytics.llm.tokens import vocabulary_path

#: The character that stands for a space inside pieces.
SPACE = "▁".encode()
#: Tokens that leave a task together.
BATCH_TOKENS = 200_000


class CharacterMap:
    """Replacement rules as models hold them: the size of a trie, the trie, and the replacements, each ended by a zero byte.

    The trie is a double array of 32-bit units.  A unit's low byte (with the
    sign bit) is its label; bits 10 and up are the offset to its children, to be
    shifted by 8 more where bit 9 is set; bit 8 says that one child holds a value.
    """

    def __init__(self, compiled: bytes) -> None:
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << (8 if unit & 0x200 else 0)

    def longest(self, text: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest rule that matches ``text`` at ``at``."""
        if not self.units:
            return None
        found = None
        node = self._children(self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._children(unit)
            if unit & 0x100:
                start = self.units[node] & 0x7FFFFFFF
                found = self.replacements[start : self.replacements.index(b"\0", start)], end + 1 - at
        return found


class Normaliser:
    """A model's normalisation of texts, with the source of every byte."""

    def __init__(self, spec: sentencepiece_model_pb2.NormalizerSpec) -> None:
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.space = SPACE if spec.escape_whitespaces else b" "

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised ``text``, and for each of its bytes and its end the place in ``text`` that it came from."""
        if not self.map.units and not self.squeeze:
            raw = np.frombuffer(text, np.uint8)
            source = np.repeat(np.arange(len(raw)), np.where(raw == 0x20, len(self.space), 1))
            prefix = self.space if self.prefix and text else b""
            source = np.concatenate((np.zeros(len(prefix), np.int64), source, [len(raw)]))
            return prefix + text.replace(b" ", self.space), source
        return self._by_rules(text)

    def _by_rules(self, text: bytes) -> tuple[bytes, np.ndarray]:
        out, source, at, spaced = bytearray(), [], 0, True
        while at < len(text):
            rule = self.map.longest(text, at)
            if rule is None:
                size = 1
                while at + size < len(text) and text[at + size] & 0xC0 == 0x80:
                    size += 1
                rule = text[at : at + size], size
            new, size = rule
            for byte in (bytes((b,)) for b in new):
                before, spaced = spaced, byte == b" "
                if spaced and self.squeeze and before:
                    continue
                byte = self.space if spaced else byte
                out += byte
                source += [at] * len(byte)
            at += size
        end = len(text)
        while self.squeeze and out.endswith(self.space):
            end = source[-len(self.space)]
            del out[-len(self.space) :], source[-len(self.space) :]
        if self.prefix and out:
            out[:0] = self.space
            source[:0] = [source[0]] * len(self.space)
        return bytes(out), np.array([*source, end])


class PieceCodec:
    """Encodes texts to ids and byte spans, and decodes ids."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.model.serialized_model_proto())
        if not proto.trainer_spec.byte_fallback:
            raise ValueError("spans need a model with byte fallback, whose pieces cover every byte")
        self.normalise = Normaliser(proto.normalizer_spec)
        proto.normalizer_spec.CopyFrom(
            sentencepiece_model_pb2.NormalizerSpec(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False)
        )
        self.cut = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self.sizes = np.array([1 if p.type == byte else len(p.piece.encode()) for p in proto.pieces])

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of each text, and where each piece begins and ends in its UTF-8 bytes."""
        for text in texts:
            normal, source = self.normalise(text.encode())
            ids = np.array(self.cut.encode(normal), np.int32)
            ends = np.cumsum(self.sizes[ids])
            if len(normal) != (ends[-1] if len(ids) else 0):
                raise ValueError("the pieces do not cover the normalised text")
            bounds = source[np.concatenate(([0], ends))].astype(np.int32)
            yield ids, bounds[:-1], bounds[1:]


@lru_cache(maxsize=4)
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, ids, starts, ends)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``ids`` are the pieces' ids as the model's own library gives them, without
    begin or end ids; piece ``i`` stands for the text's UTF-8 bytes from
    ``starts[i]`` up to ``ends[i]``.  Null texts count as empty and have no piece.
    Repeated rows come back as often; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(path)
        for batch in batches:
            begin, held, size = 0, [], 0
            for i, text in enumerate(batch.column(1)):
                held += pieces.encode([text.as_py() or ""])
                size += len(held[-1][0])
                if size >= BATCH_TOKENS or i + 1 == batch.num_rows:
                    offsets = np.cumsum([0, *(len(ids) for ids, _, _ in held)]).astype(np.int32)
                    lists = [pa.ListArray.from_arrays(offsets, np.concatenate(column)) for column in zip(*held)]
                    yield pa.RecordBatch.from_arrays([batch.column(0)[begin : i + 1], *lists], ["doc_id", "ids", "starts", "ends"])
                    begin, held, size = i + 1, [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, starts array<int>, ends array<int>")


def decode_pieces(ids: Column | str, path: str) -> Column:
    """The text that the library decodes from a column of id lists; null lists count as empty."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        model = codec(path).model
        # Whole lists are converted at once, which is far quicker than number by number.
        plain = (x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else [] for x in lists)
        return pa.array([model.decode(ids) for ids in plain], pa.string())

    return decoded(ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the stored documents' piece ids, of where the pieces begin, and of the texts decoded from them."""
    path = vocabulary_path("piece_bpe_32k.model")
    pieces = encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return pieces.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(decode_pieces("ids", path), 256).alias("decoded_sha256"),
        F.sha2(F.array_join("starts", ","), 256).alias("starts_sha256"),
    )
