"""Toxicity by a weighted finite-state grammar over clauses.

Five small transducers read a clause's words as symbols: one makes threats of
their parts, an intention, a violent word and a person ("will ... hurt you"), one is for negation
("not an idiot"), one for reported speech ("they said ..."), one for whom a
term is aimed at ("you idiot"), and one weighs insults and threats.  Each passes symbols on to the next, marked by what it has seen, and
they are composed into a single machine that is run once over each clause with
a match.  A clause's score is the strength of its terms times the weight that
the machine gives them in their context; a text's score sums its clauses.

Terms are words, or beginnings of words.  Their strengths are log odds learned
from a bounded sample of labelled documents, on top of a short list of terms
that are insults or threats anywhere.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics.session import staged

#: Labelled documents that terms are learned from.
SAMPLE_DOCS = 12_000
#: Documents with a term that make it worth testing, and lengths of word beginnings that are tested.
LEAST_DOCS, BEGINNINGS = 3, range(4, 8)

_INSULTS = "idiot idiots moron morons imbecile stupid dumbass bastard idiote crétin connard imbécile dummkopf arschloch vollidiot idiota imbécil estúpido".split()
_THREATS = "murder strangle massacre égorger étrangler umbringen erwürgen matarte matarlos".split()
# Violent words that only threaten together with an intention and a person.
_HARMS = "kill hurt stab shoot beat burn hang tuer frapper brûler poignarder töten schlagen verbrennen erschießen matar golpear quemar apuñalar".split()
_CUES = {
    "intent": "will i'll we'll going gonna shall should vais va allons devrait werde werden sollte voy vamos debería".split(),
    "target": "you your you're he him she her they them tu te t' toi vous ton votre il elle ils du dich dir ihr euch er sie tú usted ustedes ellos él ella".split(),
    "negation": "not no never isn't aren't don't without ne n' pas jamais sans nicht kein keine nie ohne nunca sin".split(),
    "report": "said says wrote called quoted claimed dit écrit appelé sagte schrieb nannte dijo escribió llamó".split(),
}
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:,\n]")


@dataclass(frozen=True)
class Transducer:
    """Arcs from ``(state, symbol)`` to ``(next state, symbol passed on, weight)``; other symbols pass unchanged.

    ``otherwise`` says where a state goes on a symbol without an arc (by default it stays).
    """

    arcs: dict[tuple[str, str], tuple[str, str, float]]
    otherwise: dict[str, str] = field(default_factory=dict)

    def step(self, state: str, symbol: str) -> tuple[str, str, float]:
        return self.arcs.get((state, symbol)) or (self.otherwise.get(state, state), symbol, 0.0)


class Composed:
    """Transducers in a row, each reading what the one before passes on; arcs are worked out once, when first met."""

    def __init__(self, *parts: Transducer) -> None:
        self.parts, self.known = parts, {}

    def step(self, state: tuple[str, ...], symbol: str) -> tuple[tuple[str, ...], str, float]:
        if (state, symbol) not in self.known:
            after, out, total = [], symbol, 0.0
            for part, own in zip(self.parts, state):
                own, out, weight = part.step(own, out)
                after.append(own)
                total += weight
            self.known[state, symbol] = tuple(after), out, total
        return self.known[state, symbol]

    def weigh(self, symbols: Iterable[str]) -> list[float]:
        """How much each of ``symbols``, one clause's words, counts: a factor for what comes out as a term, else 0."""
        state, found = ("start",) * len(self.parts), []
        for symbol in symbols:
            state, out, weight = self.step(state, symbol)
            found.append(float(np.exp(weight)) if out in ("insult", "threat", "excused") else 0.0)
        return found


_TERMS = ("insult", "threat")
#: An intention, then a violent word and whom it is for, in either order and at most one word apart.
THREATENING = Transducer(
    {("start", "intent"): ("meant", "word", 0.0)}
    | {("meant", "harm"): ("harm", "word", 0.0), ("harm", "target"): ("start", "threat", 0.4), ("harm1", "target"): ("start", "threat", 0.4)}
    | {("meant", "target"): ("whom", "target", 0.0), ("whom", "harm"): ("start", "threat", 0.0), ("whom1", "harm"): ("start", "threat", 0.0)},
    {"harm": "harm1", "harm1": "meant", "whom": "whom1", "whom1": "meant"},
)
#: A negation reaches over the next three words.
NEGATION = Transducer(
    {(s, "negation"): ("near3", "word", 0.0) for s in ("start", "near1", "near2", "near3")}
    | {(f"near{n}", t): ("start", "excused", -0.7) for n in (1, 2, 3) for t in _TERMS},
    {"near3": "near2", "near2": "near1", "near1": "start"},
)
#: What follows a verb of saying in the same clause is someone else's speech.
REPORTED = Transducer({("start", "report"): ("said", "word", 0.0)} | {("said", t): ("said", "excused", -0.7) for t in _TERMS})
#: Terms in a clause that has named a person are aimed at them.
AIMED = Transducer({("start", "target"): ("person", "word", 0.0)} | {("person", t): ("person", t, 0.4) for t in _TERMS})
SEVERITY = Transducer({("start", "threat"): ("start", "threat", 0.4)})


@lru_cache(maxsize=1)
def grammar() -> Composed:
    return Composed(THREATENING, NEGATION, REPORTED, AIMED, SEVERITY)


@lru_cache(maxsize=1)
def _cues() -> dict[str, str]:
    return {word: kind for kind, words in _CUES.items() for word in words}


@dataclass
class ToxicityModel:
    """Strength of each term (a trailing ``*`` marks a word's beginning) and of each part of a threat, and the logistic curve over a text's sum."""

    terms: dict[str, float]
    harms: dict[str, float] = field(default_factory=lambda: dict.fromkeys(_HARMS, 3.0))
    slope: float = 1.0
    bias: float = -2.0

    def __post_init__(self) -> None:
        self._finder = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_finder": None}

    def finder(self) -> ahocorasick.Automaton:
        if self._finder is None:
            self._finder = ahocorasick.Automaton()
            for part, strength in self.harms.items():
                self._finder.add_word(part, (len(part), True, strength, "harm"))
            for term, strength in self.terms.items():
                plain = term.removesuffix("*")
                whole = term == plain and self.terms.get(f"{plain}*") is None
                self._finder.add_word(plain, (len(plain), whole, strength, "threat" if plain in _THREATS else "insult"))
            self._finder.make_automaton()
        return self._finder

    def matched(self, text: str) -> dict[int, tuple[float, str]]:
        """Strength and kind of the strongest term at each place of lower-cased ``text`` where a word with one begins."""
        found: dict[int, tuple[float, str]] = {}
        for end, (size, whole, strength, kind) in self.finder().iter(text) if self.terms or self.harms else ():
            start = end + 1 - size
            if start and text[start - 1].isalpha() or whole and text[end + 1 : end + 2].isalpha():
                continue
            found[start] = max(found.get(start, (0.0, kind)), (strength, kind))
        return found

    def clauses(self, text: str | None) -> float:
        """Sum over the clauses of ``text`` of what their terms weigh in context."""
        text = (text or "").lower().replace("’", "'")
        found = self.matched(text)
        if not found:
            return 0.0
        cuts, total = [m.start() for m in _CLAUSE_END.finditer(text)], 0.0
        by_clause: dict[int, list[int]] = {}
        for start in found:
            by_clause.setdefault(bisect_right(cuts, start), []).append(start)
        for clause, starts in by_clause.items():
            a = cuts[clause - 1] + 1 if clause else 0
            b = cuts[clause] if clause < len(cuts) else len(text)
            # A threat comes out at its last word, so words after a violent one hold its strength.
            symbols, strengths, harm, inside = [], [], 0.0, deque(sorted(starts))
            for word in _WORD.finditer(text, a, b):
                # An elided word is written with the next one ("t'égorger"), so a term may begin inside.
                here = []
                while inside and inside[0] < word.end():
                    here.append(inside.popleft())
                term = max(here, key=found.__getitem__, default=word.end())
                if term > word.start():
                    symbols.append(_cues().get(text[word.start() : term], "word"))
                    strengths.append(harm)
                if here:
                    strength, kind = found[term]
                    symbols.append(kind)
                    strengths.append(strength)
                    harm = strength if kind == "harm" else harm
            total += sum(s * w for s, w in zip(strengths, grammar().weigh(symbols), strict=True))
        return total

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.slope * np.log1p(self.clauses(text)) + self.bias))))


def _beginnings(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if n <= len(word))]


def outline(text: str) -> list[int]:
    """The least of the word triples' hashes, by three independent hashes.

    Two texts agree in all three with the cube of the share of triples that they
    have in common.  A text without triples is hashed whole.
    """
    words = _WORD.findall(text.lower())
    triples = {*map(" ".join, zip(words, words[1:], words[2:]))} or {text}
    hashes = b"".join(blake2b(t.encode("utf-8", "surrogatepass"), digest_size=24).digest() for t in triples)
    return np.frombuffer(hashes, np.int64).reshape(-1, 3).min(axis=0).tolist()


def choose_terms(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Terms whose documents are toxic more often than chance explains, with their log odds.

    ``counts`` has each term's toxic and clean documents.  Evidence must hold
    against the number of terms tested.  Of terms that begin alike, the one with
    the most evidence speaks for all.
    """
    share = toxic / max(toxic + clean, 1)
    given = {*_INSULTS, *_THREATS}
    odds = lambda a, b, more=0: float(np.log((a + 0.5 + more) / (toxic + 1)) - np.log((b + 0.5) / (clean + 1)))
    terms = {t: 3.0 for t in given}
    terms |= {t: odds(a, b, 2) for t, a, b in counts if t in given}
    ranked = []
    for term, a, b in counts:
        n = a + b
        if a > n * share and 0 < share < 1:
            evidence = a * np.log(a / n / share) + (b * np.log(b / n / (1 - share)) if b else 0)
            if evidence > np.log(len(counts)) + 3 and odds(a, b) > 2:
                ranked.append((-evidence, term.endswith("*"), len(term), term, odds(a, b)))
    chosen: list[str] = []
    for *_, term, strength in sorted(ranked):
        plain = term.removesuffix("*")
        if not any(plain.startswith(c) or c.startswith(plain) for c in chosen):
            chosen.append(plain)
            terms[term] = strength
    return {t: s for t, s in terms.items() if s > 0}


def harm_strengths(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Log odds of the parts of threats; those that clean documents use as often say nothing."""
    known = {t: float(np.log((a + 2.5) / (toxic + 1)) - np.log((b + 0.5) / (clean + 1))) for t, a, b in counts if t in _HARMS}
    return {t: s for t, s in (dict.fromkeys(_HARMS, 3.0) | known).items() if s > 0}


def fit_curve(sums: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and bias of the logistic curve from sums to labels, held near (1, -2) where labels are few."""
    x = np.stack([np.log1p(sums), np.ones(len(sums))], axis=1)
    start = now = np.array([1.0, -2.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ now)))
        slope = x.T @ (p - toxic) + 0.1 * (now - start)
        now = now - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope).clip(-2, 2)
    return max(float(now[0]), 0.1), float(now[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """A model learned from about ``sample_docs`` rows of ``docs`` (``doc_id``, ``text``) with a label (``doc_id``, ``toxic``).

    A document with several labels counts as toxic if one says so; null labels
    and ids teach nothing.  Without labels, only the terms that are toxic anywhere are known.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = sample_docs / max(labels.count(), 1)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30) < share)
    # About ``sample_docs`` pairs of numbers, so they can be sent to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", (F.col("toxic") > 0).alias("toxic"))
    sample = staged(texts, "toxicity-sample")

    @F.arrow_udf("array<string>")
    def candidates(texts: pa.Array) -> pa.Array:
        words = ({*_WORD.findall((t.as_py() or "").lower().replace("’", "'"))} for t in texts)
        return pa.array([sorted({b for w in own for b in _beginnings(w)}) for own in words], pa.list_(pa.string()))

    @F.arrow_udf("array<long>")
    def outlines(texts: pa.Array) -> pa.Array:
        return pa.array([outline(t.as_py() or "") for t in texts], pa.list_(pa.int64()))

    # Copies of one text, and most near copies, are one piece of evidence for each label they have.
    told = sample.groupBy(outlines("text").alias("outline"), "toxic").agg(F.min("text").alias("text"))
    sizes = {r["toxic"]: r["count"] for r in told.groupBy("toxic").count().collect()}
    met = told.select(F.explode(candidates("text")).alias("term"), F.col("toxic").cast("int").alias("toxic"))
    counted = met.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    worth = counted.where((F.col("toxic") >= LEAST_DOCS) & (F.col("toxic") > F.col("clean")) | F.col("term").isin(*_INSULTS, *_THREATS, *_HARMS))
    counts, toxic, clean = [tuple(r) for r in worth.collect()], sizes.get(True, 0), sizes.get(False, 0)
    terms, harms = choose_terms(counts, toxic, clean), harm_strengths(counts, toxic, clean)
    model = ToxicityModel(terms, {part: s for part, s in harms.items() if part not in terms})

    @F.arrow_udf("double")
    def sums(texts: pa.Array) -> pa.Array:
        return pa.array([model.clauses(t.as_py()) for t in texts], pa.float64())

    scored = sample.select(sums("text").alias("sum"), "toxic").collect()
    if scored:
        model.slope, model.bias = fit_curve(np.array([r["sum"] for r in scored]), np.array([r["toxic"] for r in scored], float))
    return model


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a column of whole texts; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, at: float = 0.5) -> DataFrame:
    """Rows of ``docs`` that score below ``at``; null texts count as empty, and all columns stay as they are."""
    return docs.where(toxicity("text", model) < at)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every stored document.

    A fifth of the documents (by the CRC-32 of their id) is held out: their labels are not learned from.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
