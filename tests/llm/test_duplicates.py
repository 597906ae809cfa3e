"""Exact and near duplicates against brute force, on texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vacancy_analytics.llm import exact_dedup, simhash
from vacancy_analytics.llm.texts import ROW, numbered, word_blocks

WORDS = "river stone cloud amber field north quiet lamp bridge copper winter garden".split()


def made_up_rows():
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(40)]
    texts = base + [t.upper() for t in base[:10]] + [base[0]] * 120
    for t in base[10:30]:
        words = t.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append("  ".join(words))
    texts += [None, "", " \n", "É", "é", "word " * 5000]
    rows = [(i * 3 % 1009, t) for i, t in enumerate(texts)]
    return rows + [(None, "only here"), (None, base[1]), (7, "twice"), (7, "twice"), (7, "another text")]


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain_fingerprint(text, size=4):
    words = lowered(text).replace("\n", " ").split(" ")
    words = [w for w in words if w]
    grams = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(prints, distance):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda text: F.length(text).cast("string")])
@pytest.mark.parametrize("common_share", [exact_dedup.COMMON_SHARE, 8, 1])
def test_equal_texts_are_found_whatever_the_digest(spark, digest, common_share):
    """A digest that many different texts share gives the same groups as a strong one, and common groups the same as others."""
    docs = numbered(spark.createDataFrame(made_up_rows(), "doc_id long, text string"))
    texts = {r[ROW]: r["text"] for r in docs.collect()}
    found = exact_dedup.find_copies(docs, digest, common_share).collect()
    assert len(found) == len(texts)
    members = {}
    for r in found:
        members.setdefault(lowered(texts[r[ROW]]), []).append(r)
    for rows in members.values():
        ids = [r["doc_id"] for r in rows if r["doc_id"] is not None]
        assert {r["keep_id"] for r in rows} == {max(ids, default=None)}
        assert {r["group_size"] for r in rows} == {len(rows)}
        assert sum(r["kept"] for r in rows) == 1


def test_exact_dedup_keeps_other_columns_and_clean_rows(spark):
    rows = [(1, "a b", "x"), (2, "A b", "y"), (3, None, "z"), (4, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    kept = exact_dedup.keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(rows[1:], key=repr)


def test_fingerprints_follow_the_definition():
    for _, text in made_up_rows():
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text)


def test_long_texts_give_the_same_words_in_blocks():
    text = " ".join(random.Random(1).choices(WORDS, k=3000))
    whole = text.encode().split()
    grams = [tuple(w[i : i + 4]) for w, _ in word_blocks(text, 3, block_bytes=50) for i in range(len(w) - 3)]
    assert grams == [tuple(whole[i : i + 4]) for i in range(len(whole) - 3)]


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_near_duplicate_groups_equal_brute_force(spark, distance):
    rows = [r for r in made_up_rows() if r[0] is not None]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), max_distance=distance)
    prints = [plain_fingerprint(t) for _, t in rows]
    group = groups_by_brute_force(prints, distance)
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    want = sorted((r[0], np.uint64(p).astype(np.int64).item(), least[g]) for r, p, g in zip(rows, prints, group))
    assert sorted(map(tuple, found.collect())) == want


def test_links_connect_the_same_prints_in_blocks_and_large_buckets(spark):
    """Dense clouds of fingerprints, with blocks far smaller than the buckets."""
    rng = random.Random(3)
    prints = set()
    for _ in range(3):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))) for _ in range(150)}
    prints = sorted(prints)
    signed = [np.uint64(p).astype(np.int64).item() for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    wanted = groups_by_brute_force(prints, 4)
    at = {p: i for i, p in enumerate(signed)}
    for block_rows in (20, 65_536):
        links = simhash.fingerprint_links(table, 4, block_rows).distinct().collect()
        group = list(range(len(prints)))
        for a, b in links:
            assert (prints[at[a]] ^ prints[at[b]]).bit_count() <= 4
            old, new = group[at[a]], group[at[b]]
            group = [new if g == old else g for g in group]
        assert len(set(zip(group, wanted))) == len(set(wanted)) == len(set(group))


def test_near_duplicates_keep_one_row_of_each_group(spark):
    text = " ".join(random.Random(2).choices(WORDS, k=300))
    rows = [(5, text), (5, text), (None, text), (9, "quite another text it is"), (None, None)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] or "" for r in kept) == sorted(["", text, "quite another text it is"])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, extra int")
    assert exact_dedup.keep_one_copy(none).count() == 0
    assert simhash.keep_one_of_each_group(none).count() == 0


def test_sha256_is_of_the_normalised_text(spark):
    docs = spark.createDataFrame([("ÀB c",)], "text string").select(exact_dedup.sha256_hex(exact_dedup.normalised("text")))
    assert docs.first()[0] == hashlib.sha256("Àb c".encode()).hexdigest()


def test_copies_are_found_though_scans_are_split_anew(spark, tmp_path, monkeypatch):
    """An executor lost or won between two scans changes how files are split."""
    rows = [(i, f"text {i % 7}") for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(6).write.parquet(str(tmp_path / "documents.parquet"))
    fold = exact_dedup._fold_into_state

    def fold_then_split(entries, folder):
        state = fold(entries, folder)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2500")
        return state

    monkeypatch.setattr(exact_dedup, "_fold_into_state", fold_then_split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        found = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.document_copies(spark, str(tmp_path)).collect()}
    finally:
        for key in ("maxPartitionBytes", "openCostInBytes", "minPartitionNum"):
            spark.conf.unset(f"spark.sql.files.{key}")
    groups = {k: [i for i, text in rows if text == f"text {k}"] for k in range(7)}
    assert found == {i: (max(own), len(own)) for own in groups.values() for i in own}


@pytest.mark.parametrize("keep", [exact_dedup.keep_one_copy, simhash.keep_one_of_each_group])
def test_input_columns_come_back_whatever_their_names(spark, keep):
    docs = spark.createDataFrame([(1, "some text", "a"), (2, "some text", "b"), (3, None, None)], f"doc_id long, text string, {ROW} string")
    kept = keep(docs)
    assert kept.columns == docs.columns
    rows = {tuple(r) for r in kept.collect()}
    assert len(rows) == 2 and (3, None, None) in rows and rows < {tuple(r) for r in docs.collect()}
