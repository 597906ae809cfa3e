"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Runs of letters, lower-cased and set apart by single spaces, are cut into
character n-grams of one to three characters, which are hashed into a fixed
number of buckets.  How many documents hold each bucket is counted over all
training documents.  The weights are learned from a bounded sample of them by
the follow-the-regularised-leader rule, whose L1 penalty leaves most weights
zero and whose L2 penalty keeps the rest small.  A part of the sample that the
weights have not seen then sets the temperature that calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


BUCKETS = 1 << 15
#: Documents that the weights are learned from, about the same number for each language.
SAMPLE_DOCS = 3_000
#: Prediction for texts without any letter.
UNDETERMINED = "und"
_BLOCK_CHARS = 1 << 20
_SPACE = np.array([32], np.uint32)
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams in ``text`` and how often they occur; none when it has no letter."""
    counts: np.ndarray | int = 0
    text = text or ""
    for at in range(0, len(text), _BLOCK_CHARS):
        codes = np.frombuffer(text[at : at + _BLOCK_CHARS].lower().encode("utf-32-le"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        kept = letter.copy()
        kept[1:] |= letter[:-1]  # one space behind each run of letters
        codes = np.concatenate((_SPACE, np.where(letter, codes, _SPACE)[kept], _SPACE))
        hashed, grams = np.zeros(len(codes), np.uint32), []
        for n, multiplier in enumerate(_MULTIPLIERS):
            hashed = (hashed[: len(codes) - n] + codes[n:]) * np.uint32(multiplier)
            grams.append(hashed >> np.uint32(17))
        counts = counts + np.bincount(np.concatenate(grams), minlength=BUCKETS)
    held = np.flatnonzero(np.greater(counts, 0))
    return held, counts[held] if len(held) else held


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray  # inverse document frequency of each bucket
    weights: np.ndarray  # buckets x languages
    temperature: float = 1.0

    def features(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF values of length one."""
        values = np.log1p(counts) * self.rarity[buckets]
        return values / (np.sqrt(values @ values) or 1.0)

    def probabilities(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(self.features(buckets, counts) @ self.weights[buckets] / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exponents = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exponents / exponents.sum(axis=-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: int, passes: int = 3,
                rate: float = 1.0, smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights learned one document at a time from ``(buckets, values, language)``."""
    pull, squares = np.zeros((BUCKETS, languages)), np.zeros((BUCKETS, languages))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((smoothing + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            buckets, values, language = rows[i]
            z, n = pull[buckets], squares[buckets]
            now = weights(z, n)
            wrong = _softmax(values @ now)
            wrong[language] -= 1
            slope = values[:, None] * wrong
            grown = n + slope**2
            pull[buckets] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * now
            squares[buckets] = grown
    return weights(pull, squares)


def fit_temperature(logits: np.ndarray, languages: np.ndarray) -> float:
    """The temperature under which ``logits`` make the true ``languages`` most likely."""
    if not len(logits):
        return 1.0
    choices = np.geomspace(0.02, 20, 121)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(logits)), languages] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs, and at the end the number of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found[gram_counts(text.as_py())[0]] += 1
                found[-1] += 1
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["bucket", "docs"])

    counted = texts.mapInArrow(run, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs"))
    total = np.zeros(BUCKETS + 1)
    for bucket, docs in counted.collect():  # at most one row for each bucket
        total[bucket] = docs
    return total


def learn_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """A model of the languages in ``lang``, learned from ``text`` of the rows of ``docs`` where it is not null.

    About ``sample_docs`` documents are sampled to fit the weights; document
    frequencies are counted over all rows.  Without a usable row the model knows no language.
    """
    docs = docs.select("doc_id", "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)))
    frequencies = _document_frequencies(docs.select("text"))
    rarity = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1

    @F.arrow_udf("struct<buckets: binary, counts: binary>")
    def grams(texts: pa.Array) -> pa.Array:
        found = [(h.astype(np.uint16), c.astype(np.uint32)) for h, c in (gram_counts(t.as_py()) for t in texts)]
        return pa.StructArray.from_arrays([pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1)], ["buckets", "counts"])

    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, sample_docs / len(sizes) / n)])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sample = docs.where(draw < F.element_at(share, F.col("lang"))).select("doc_id", "lang", grams("text").alias("grams"))
    model = LanguageModel(languages, rarity, np.zeros((BUCKETS, len(languages))))
    rows = []
    for _, lang, (buckets, counts) in sorted(sample.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"], r["grams"])):
        held = np.frombuffer(buckets, np.uint16)
        rows.append((held, model.features(held, np.frombuffer(counts, np.uint32)), languages.index(lang)))
    unseen = rows[::5] if len(rows) >= 50 else []
    model.weights = fit_weights([r for i, r in enumerate(rows) if not unseen or i % 5], len(languages))
    logits = np.array([values @ model.weights[held] for held, values, _ in unseen])
    model.temperature = fit_temperature(logits, np.array([r[2] for r in unseen], int))
    return model


def detect_language(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (its probability) for a column of whole texts.

    Null texts and texts without a letter give ``und`` and 0, as does a model that knows no language.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def detect(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for text in texts:
            buckets, counts = gram_counts(text.as_py())
            if not model.languages or not len(buckets):
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            likely = model.probabilities(buckets, counts)
            names.append(model.languages[int(likely.argmax())])
            scores.append(float(likely.max()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return detect(text)


def keep_known_languages(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose text is in one of the model's languages with at least ``least_score``."""
    found = detect_language("text", model)
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= least_score))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every stored document.

    A third of the documents (by the CRC-32 of their id) is held out: nothing is learned from them.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), detect_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
