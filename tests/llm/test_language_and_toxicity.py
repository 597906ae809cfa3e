"""Learned operators: held-out accuracy on stored documents, and rows made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from vacancy_analytics.llm import language, toxicity


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def test_held_out_languages_are_found(spark, data_dir, docs):
    found = language.document_languages(spark, data_dir).join(docs, "doc_id").where("held_out AND lang IS NOT NULL")
    right, total, score = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.avg("score")).first()
    assert total > 100 and right > 0.95 and 0.9 < score <= 1


def test_odd_texts_have_a_defined_language(spark, docs):
    model = language.learn_languages(docs, sample_docs=300)
    rows = [(1, None, 0), (2, "", 0), (3, "12 .,! \n", 0), (4, "é", 0), (None, "the thing " * 300_000, 0)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang int")
    found = [r[0] for r in odd.select(language.detect_language("text", model)).collect()]
    assert [r["lang"] for r in found[:3]] == ["und"] * 3 and found[0]["score"] == 0
    assert all(r["lang"] in model.languages and 0 < r["score"] <= 1 for r in found[3:])
    kept = language.keep_known_languages(odd, model)
    assert kept.columns == odd.columns and None in [r["doc_id"] for r in kept.collect()]


def test_nothing_to_learn_a_language_from(spark):
    none = spark.createDataFrame([(1, None, "text")], "doc_id long, lang string, text string")
    model = language.learn_languages(none)
    assert none.select(language.detect_language("text", model)["lang"]).first()[0] == "und"


def test_temperature_corrects_overconfidence():
    rng = np.random.default_rng(0)
    truth = rng.integers(0, 2, 4000)
    logits = np.stack([np.zeros(4000), np.where(truth == 1, 1, -1) * np.where(rng.random(4000) < 0.75, 1, -1) * 10.0], axis=1)
    assert abs(10 / language.fit_temperature(logits, truth) - np.log(3)) < 0.1


def test_penalties_leave_weights_of_noise_at_zero():
    rng = np.random.default_rng(1)
    rows = [(np.array([y, *rng.choice(np.arange(10, 2000), 3, replace=False)]), np.array([0.9, 0.1, 0.1, 0.1]), y) for y in rng.integers(0, 2, 500)]
    weights = language.fit_weights(rows, 2, l1=0.3)
    assert weights[0, 0] > 1 and weights[1, 1] > 1
    assert (weights[10:2000] == 0).mean() > 0.9


def test_held_out_toxic_documents_are_found(spark, data_dir):
    labels = spark.read.parquet(os.path.join(data_dir.replace("sf0.01", "sf0.1"), "labels.parquet"))
    found = toxicity.document_toxicity(spark, data_dir.replace("sf0.01", "sf0.1")).join(labels, "doc_id").where("held_out")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[0, 0] > 0.97 * (counts[0, 0] + counts.get((0, 1), 0))


def test_context_changes_what_a_term_weighs():
    """Sentences made up to hold one insult each."""
    model = toxicity.ToxicityModel({"idiot": 3.0, "vermi*": 3.0})
    plain = model.clauses("An idiot came by.")
    assert model.clauses("You idiot!") > plain
    assert model.clauses("He said an idiot came by.") < plain
    assert model.clauses("Not an idiot at all.") < plain
    assert model.clauses("That is not right, an idiot came by.") == plain
    assert model.clauses("idiotic idioms") == 0 == model.clauses(None)
    assert model.clauses("Vermin.") == 3.0
    assert model.clauses("a patio without words") == 0


def test_terms_behind_elided_words_count():
    """French sentences made up to hold insults and threats behind an apostrophe."""
    model = toxicity.ToxicityModel({"idiot": 3.0, "égorger": 2.0, "crétin": 1.0})
    assert model.clauses("Espèce d'idiot") == model.clauses("Espèce de idiot") == 3.0
    assert model.clauses("Je vais t'égorger") == pytest.approx(2.0 * np.exp(0.8))
    assert model.clauses("Il va n'égorger personne") == model.clauses("Il va ne égorger personne")
    assert model.clauses("L'idiot et crétin") == model.clauses("Le idiot et crétin") == 4.0
    learned = toxicity.ToxicityModel({"idiot": 3.0, "d'idi*": 2.0})
    assert learned.clauses("Espèce d'idiot") == 3.0


def test_threats_are_made_of_their_parts():
    """Sentences made up to threaten, or to use the same words without a threat."""
    model = toxicity.ToxicityModel({"idiot": 3.0})
    for threat in ("I will hurt you", "We’re going to burn them all.", "Ich werde dich töten", "Je vais te frapper, toi", "they should hang her"):
        assert model.clauses(threat) > 3.0, threat
    for clean in ("They will beat the eggs.", "Burn the candle, you will see.", "You hurt them", "He will come. Hang you coat here", "to kill time"):
        assert model.clauses(clean) == 0, clean
    assert 0 < model.clauses("I will not hurt you") < model.clauses("I will hurt you")
    assert toxicity.harm_strengths([("beat", 1, 900), ("stab", 9, 1)], 50, 5000).keys() == {*toxicity._HARMS} - {"beat"}


def test_curly_apostrophes_read_as_straight_ones():
    model = toxicity.ToxicityModel({"idiot": 3.0})
    for text in ("He isn't an idiot", "Espèce d'idiot", "You're an idiot"):
        assert model.clauses(text) == model.clauses(text.replace("'", "’")) > 0


def test_composition_equals_running_one_machine_after_the_other():
    parts = (toxicity.THREATENING, toxicity.NEGATION, toxicity.REPORTED, toxicity.AIMED, toxicity.SEVERITY)
    rng = np.random.default_rng(2)
    for _ in range(200):
        symbols = list(rng.choice(["word", "insult", "threat", "target", "negation", "report", "intent", "harm"], 12))
        passed, weights = symbols, np.zeros(12)
        for part in parts:
            state, out = "start", []
            for i, symbol in enumerate(passed):
                state, symbol, weight = part.step(state, symbol)
                out.append(symbol)
                weights[i] += weight
            passed = out
        terms = [np.exp(weights[i]) if s in ("insult", "threat", "excused") else 0 for i, s in enumerate(passed)]
        assert np.allclose(toxicity.grammar().weigh(symbols), terms)


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (None, "You idiot! " * 50, 9)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(1, None), (None, 1), (1, 0), (1, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = toxicity.learn_toxicity(docs, known)
        scores = [r[0] for r in docs.select(toxicity.toxicity("text", model)).collect()]
        assert scores[0] == scores[1] < 0.5 < scores[2] <= 1
        assert sorted(r["doc_id"] for r in toxicity.drop_toxic(docs, model).collect()) == [1, 2]


def test_only_copies_count_as_one_text(spark):
    """Texts made up to be short, with "zorgle" as their insult."""
    texts = [(f"zorgle {chr(97 + i % 26)}{chr(97 + i // 26)}", 1) for i in range(40)] + [(f"pleasant {chr(97 + i % 26)}{chr(97 + i // 26)}", 0) for i in range(200)]
    texts += [("blimped all over again", 1)] * 40
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(rows, rows.select("doc_id", "toxic"))
    assert model.clauses("zorgle") > 0 == model.clauses("blimped")


def test_texts_that_share_a_passage_are_not_copies():
    passage = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40))
    texts = [f"{passage} " + " ".join(f"{chr(97 + n % 26)}{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(80)) for n in range(26)]
    assert len({tuple(toxicity.outline(t)) for t in texts}) > 20
    assert toxicity.outline(texts[0]) == toxicity.outline(texts[0].upper())
