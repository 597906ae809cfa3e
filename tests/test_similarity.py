import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tests.conftest import assert_same, duck_for

from vacancy_analytics.operators import similarity
from vacancy_analytics.sources.tables import read_table

WORD = re.compile(r"[^\W_]+")


def shingles(text):
    words = WORD.findall(text.lower())
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force_pairs(rows, floor):
    sets = {i: shingles(t) for i, t in rows if t}
    sets = {i: s for i, s in sets.items() if s}
    by_size = sorted(sets, key=lambda i: len(sets[i]))
    out = {}
    for x, y in itertools.combinations(by_size, 2):
        a, b = sets[x], sets[y]
        if len(a) < floor * len(b):
            continue
        j = len(a & b) / len(a | b)
        if j >= floor:
            out[(min(x, y), max(x, y))] = j
    return out


@pytest.fixture(scope="module")
def similar_pairs(spark, data_dir):
    raw = read_table(spark, data_dir, "raw_jobs")
    rows = {r["id"]: r["description"] for r in raw.select("id", "description").collect()}
    return brute_force_pairs(rows.items(), 0.7)


@pytest.mark.parametrize("block_rows", [similarity.PAIR_BLOCK_ROWS, 2])
def test_near_duplicates_recall_and_precision(spark, data_dir, similar_pairs, block_rows):
    raw, truth = read_table(spark, data_dir, "raw_jobs"), similar_pairs
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in similarity.near_duplicate_descriptions(raw, block_rows=block_rows).collect()}
    assert len(got) == len(set(got))
    strong = {p for p, j in truth.items() if j >= 0.8}
    assert strong, "the data should hold near copies"
    assert len(strong & set(got)) >= 0.9 * len(strong)
    for pair, sim in got.items():
        assert pair in truth and abs(truth[pair] - sim) < 1e-9


def test_postings_in_much_the_same_phrases_rarely_meet(spark):
    # Texts made up for the test: each has 20 of the same 60 phrases, so any two share some shingles and none are near copies.
    rng = random.Random(5)
    phrases = [" ".join(f"p{n}w{i}" for i in range(12)) for n in range(60)]
    texts = [(" ".join(rng.sample(phrases, 20)),) for _ in range(2_000)]
    sketched = spark.createDataFrame(texts, "t string").select(similarity.sketch(similarity.word_hashes("t")).alias("s"))
    shared = Counter(r["band"] for r in sketched.select(F.explode("s.bands").alias("band")).collect())
    assert sum(n * (n - 1) // 2 for n in shared.values()) < len(texts) / 10


def test_copies_pair_with_each_other_and_with_all_near_copies(spark):
    # Texts made up for the test: 5 copies, one of them stored twice, and 3 copies of a text that ends in another word.
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(i, text) for i in (7, 3, 9, 1, 5, 5)] + [(i, text + " more") for i in (2, 8, 4)] + [(6, text[::-1]), (10, None), (11, "too short")]
    got = similarity.near_duplicate_descriptions(spark.createDataFrame(rows, "id long, description string"), block_rows=2).collect()
    want = {(a, b): 1.0 if (a in (2, 4, 8)) == (b in (2, 4, 8)) else 56 / 57 for a, b in itertools.combinations([1, 2, 3, 4, 5, 7, 8, 9], 2)}
    assert len(got) == len(want) and {(r["id_a"], r["id_b"]): r["similarity"] for r in got} == pytest.approx(want)


def test_pairs_of_a_large_group_meet_once_in_tiles(spark):
    rows = spark.createDataFrame([("one", i) for i in range(50)] + [("two", 1), ("three", 7), ("three", 8)], "g string, n long")
    got = [(r["a"]["n"], r["b"]["n"]) for r in similarity.pairs_within(rows, "g", "n", block_rows=6).collect()]
    assert sorted(got) == sorted([*itertools.combinations(range(50), 2), (7, 8)])


def test_word_hashes_follow_unicode_words(spark):
    # Made-up texts: the same words in other case and with other separators, and texts too short to compare.
    texts = ["Ünïcode WORDS, 42 times_over!", "ünïcode words 42 times over", "only four words here", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string").select("n", similarity.word_hashes("t").alias("w")).orderBy("n").collect()
    assert rows[0]["w"] == rows[1]["w"] and len(rows[0]["w"]) == 5
    assert [r["w"] and len(r["w"]) for r in rows[2:]] == [4, [], None]


def test_employer_clusters_match_brute_force(spark, data_dir):
    raw = read_table(spark, data_dir, "raw_jobs")
    rows = raw.select("id", "company", "description").distinct().collect()
    by_desc = {}
    for r in rows:
        k = (r["company"] or "").lower().strip(" ")
        d = r["description"]
        if k and d is not None and len(d) >= 200:
            by_desc.setdefault(d, set()).add(k)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for keys in by_desc.values():
        keys = sorted(keys)
        for k in keys[1:]:
            ra, rb = find(keys[0]), find(k)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for k in parent:
        comps.setdefault(find(k), set()).add(k)
    want = {k: (min(c), len(c)) for c in comps.values() if len(c) > 1 for k in c}
    got = {r["company_key"]: (r["cluster"], r["size"]) for r in similarity.employer_clusters(raw).collect()}
    assert got == want


def test_reposts_match_sql(spark, data_dir, duck, odd_dir):
    assert_same(similarity.repost_candidates(read_table(spark, data_dir, "raw_jobs")), duck, similarity.REPOST_CANDIDATES_SQL)
    assert_same(similarity.repost_candidates(read_table(spark, odd_dir, "raw_jobs")), duck_for(odd_dir), similarity.REPOST_CANDIDATES_SQL)


def test_reposts_split_by_time_bucket(spark):
    import datetime as dt

    from vacancy_analytics import schemas

    # Postings made up for the test: one employer, title and location, across bucket edges.
    base = dt.datetime(2026, 1, 1, 13, 0)
    offsets = [0, 10, 13.9, 20, 40, 40, 55]
    rows = [
        (i + 1, "Data Engineer", " Acme Ltd", "London", "None - None", "x", None, "reed", f"u{i}", base + dt.timedelta(days=o), None)
        for i, o in enumerate(offsets)
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_JOBS)
    got = {r["id"]: (r["repost_of"], r["days_between"]) for r in similarity.repost_candidates(raw).collect()}
    assert got == {2: (1, 10), 3: (1, 13), 4: (2, 10)}
