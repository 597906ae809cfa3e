"""The whole preparation of a corpus, with documents planted among the stored ones."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_planted_documents_end_as_they_should(spark, small_dir, tmp_path):
    stored = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    longest = stored.where("lang = 'en'").orderBy(F.length("text").desc()).first()["text"].split()[:3000]
    # Made-up documents: a clean one with an exact and a near copy, an insulting one and some without a word.
    clean = " ".join(reversed(longest))
    near = clean.replace(f" {longest[1500]} ", " changed ", 1)
    planted = {-1: clean, -2: clean.upper() if clean.isascii() else clean, -3: near, -4: "You idiot, they said. " + "What an idiot you are! " * 30, -5: "12 34 .. !!", -6: None}
    rows = spark.createDataFrame(list(planted.items()), "doc_id long, text string")
    stored.unionByName(rows, allowMissingColumns=True).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(os.path.join(small_dir, "labels.parquet")).write.parquet(str(tmp_path / "labels.parquet"))

    docs = before = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.schema.names == before.schema.names
        left[name] = {r["doc_id"] for r in docs.collect()}
    assert left["language"] & set(planted) == {-1, -2, -3, -4}
    assert left["toxicity"] & set(planted) == {-1, -2, -3}
    assert left["exact copies"] & set(planted) == {-1, -3}
    assert len(left["near copies"] & set(planted)) == 1
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == left["near copies"]


def test_an_empty_corpus_stays_empty(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
