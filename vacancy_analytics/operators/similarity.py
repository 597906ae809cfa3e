"""Text similarity over postings: near-duplicate descriptions, employer clusters, reposts.

Near duplicates use MinHash with banded locality-sensitive hashing:

1. words are maximal runs of Unicode letters or digits, lower-cased and hashed;
   a description's shingles are its distinct 5-word sequences;
2. each description is reduced to a sketch: the digest of its shingle set, the
   set's size, and a MinHash signature cut into bands.  Only sketches are kept
   until candidates are known, and of equal sets one posting stands for all;
3. sets that share a band and are alike in size are candidates;
4. the shingles of candidates alone are worked out again, and every candidate
   pair is verified with its exact Jaccard index, so no returned pair is below
   the threshold.

With 43 bands of 8 rows a pair of similarity 0.8 is a candidate with
probability 1 - (1 - 0.8^8)^43 > 0.999.  Postings are written in much the same
phrases, so that any two share some shingles: at a similarity of 0.2 one pair
in 9,000 is a candidate, where 20 bands of 5 rows would make it one in 150.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancy_analytics.functions import company_key
from vacancy_analytics.operators.components import connected_components
from vacancy_analytics.operators.postings import distinct_postings
from vacancy_analytics.session import staged

SHINGLE_WORDS = 5
BANDS = 43
ROWS_PER_BAND = 8
#: Rows of one group that meet in one task; a larger group's pairs are dealt out as tiles.
PAIR_BLOCK_ROWS = 4_096

SKETCH = T.StructType().add("set_key", "binary").add("size", "integer").add("bands", T.ArrayType(T.LongType()))

# Multipliers and offsets of the MinHash family (odd and any 32-bit numbers from a seeded generator).
_RNG = np.random.default_rng(20240601)
_A = _RNG.integers(0, 2**32, (BANDS * ROWS_PER_BAND, 1), dtype=np.uint32) | np.uint32(1)
_B = _RNG.integers(0, 2**32, (BANDS * ROWS_PER_BAND, 1), dtype=np.uint32)
# Odd multiplier that folds word hashes into one shingle hash (mod 2**64).
_FOLD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: Column | str) -> Column:
    """Array with the hash of each word of ``text``, in order."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda word: F.xxhash64(word))


def _shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the 5-word sequences in a text's word hashes."""
    count = max(len(words) - SHINGLE_WORDS + 1, 0)
    folded = np.zeros(count, np.uint64)
    for first in range(SHINGLE_WORDS):
        folded = folded * _FOLD + words[first : first + count]
    return np.unique(folded)


def _each(lists: pa.Array) -> list[np.ndarray]:
    """The shingles of each row of an Arrow array of word hashes."""
    flat, ends = lists.values.to_numpy(zero_copy_only=False).view(np.uint64), lists.offsets.to_numpy()
    return [_shingles(flat[a:b]) for a, b in zip(ends, ends[1:])]


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingle_hashes(words: pa.Array) -> pa.Array:
    """Distinct shingle hashes of each row of word hashes."""
    return pa.array([s.view(np.int64) for s in _each(words)], pa.list_(pa.int64()))


@F.arrow_udf(SKETCH)
def sketch(words: pa.Array) -> pa.Array:
    """Digest and size of each row's shingle set, and a hash of each band of its MinHash signature."""
    keys, sizes, bands = [], [], []
    for shingles in _each(words):
        keys.append(blake2b(shingles, digest_size=16).digest())
        sizes.append(len(shingles))
        high = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(_A), 2**32 - 1, np.uint32)
        for part in np.array_split(high, len(high) // 1_024 + 1):
            hashed = _A * part
            hashed += _B
            least = np.minimum(least, hashed.min(axis=1, initial=2**32 - 1))
        folded = np.arange(BANDS, dtype=np.uint64)
        for row in least.astype(np.uint64).reshape(BANDS, ROWS_PER_BAND).T:
            folded = (folded ^ row) * _FOLD
            folded ^= folded >> np.uint64(32)
        bands.append(folded.view(np.int64))
    columns = [pa.array(keys, pa.binary()), pa.array(sizes, pa.int32()), pa.array(bands, pa.list_(pa.int64()))]
    return pa.StructArray.from_arrays(columns, ["set_key", "size", "bands"])


def _spread(df: DataFrame) -> DataFrame:
    """``df`` over at least one partition per core: a table of few files would leave cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def pairs_within(rows: DataFrame, group: str, item: str, block_rows: int = PAIR_BLOCK_ROWS) -> DataFrame:
    """Every pair of rows of one ``group`` as structs ``a`` and ``b`` with ``a.item < b.item``.

    A group of more than ``block_rows`` rows is cut into blocks, and each two
    blocks meet in a task of their own, so no task holds a whole large group.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    dealt = rows.join(sizes.select(group, F.ceil(F.col("_rows") / block_rows).cast("int").alias("_blocks")), group)
    own = F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    row = F.struct(*[c for c in rows.columns if c != group])
    a = dealt.select(group, own.alias("_row"), every.alias("_column"), row.alias("a"))
    b = dealt.select(group, every.alias("_row"), own.alias("_column"), row.alias("b"))
    return a.join(b, [group, "_row", "_column"]).where(F.col(f"a.{item}") < F.col(f"b.{item}")).select("a", "b")


def near_duplicate_descriptions(raw: DataFrame, threshold: float = 0.8, block_rows: int = PAIR_BLOCK_ROWS) -> DataFrame:
    """Pairs ``id_a < id_b`` whose descriptions' shingle sets have Jaccard index >= ``threshold``."""
    described = raw.select("id", "description").where("id IS NOT NULL AND description IS NOT NULL")
    sketched = _spread(described).select("id", sketch(word_hashes("description")).alias("s"))
    # Filtered only once written: a filter on a sketch before that would have it worked out twice.
    sketches = staged(sketched, "description-sketches").where("s.size > 0").select("id", "s.*")

    # The least id of postings with equal sets stands for all of them until pairs are known.
    keyed = sketches.select("set_key", "id").distinct()
    firsts = keyed.groupBy("set_key").agg(F.min("id").alias("first"))
    copies = staged(keyed.join(firsts, "set_key").where("id > first").select("first", "id"), "description-copies")

    banded = sketches.join(copies, "id", "left_anti").select("id", "size", F.explode("bands").alias("band"))
    in_band = Window.partitionBy("band")
    met = banded.withColumn("_met", F.min("id").over(in_band) < F.max("id").over(in_band)).where("_met").drop("_met")
    alike = F.least("a.size", "b.size") >= threshold * F.greatest("a.size", "b.size")  # or the index cannot reach it
    pairs = pairs_within(staged(met, "description-bands"), "band", "id", block_rows).where(alike)
    candidates = staged(pairs.select(F.col("a.id").alias("fa"), F.col("b.id").alias("fb")).distinct(), "description-candidates")

    wanted = candidates.select(F.explode(F.array("fa", "fb")).alias("id")).distinct()
    texts = described.join(wanted, "id", "left_semi").dropDuplicates(["id"])
    sets = staged(texts.select("id", shingle_hashes(word_hashes("description")).alias("sh")), "description-shingles")
    shared = F.size(F.array_intersect("sa", "sb"))
    scored = (
        candidates.join(sets.select(F.col("id").alias("fa"), F.col("sh").alias("sa")), "fa")
        .join(sets.select(F.col("id").alias("fb"), F.col("sh").alias("sb")), "fb")
        .select("fa", "fb", (shared / (F.size("sa") + F.size("sb") - shared)).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    members = copies.unionByName(wanted.select(F.col("id").alias("first"), "id"))
    across = (
        scored.join(members.select(F.col("first").alias("fa"), F.col("id").alias("ia")), "fa")
        .join(members.select(F.col("first").alias("fb"), F.col("id").alias("ib")), "fb")
        .select(F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "similarity")
    )
    equal = copies.unionByName(copies.select("first", F.col("first").alias("id")).distinct())
    within = pairs_within(equal, "first", "id", block_rows)
    return across.unionByName(within.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.lit(1.0).alias("similarity")))


MIN_SHARED_DESCRIPTION_CHARS = 200


def employer_clusters(raw: DataFrame) -> DataFrame:
    """Employer keys linked through identical descriptions, grouped into connected components.

    Each description links every key that used it to the least such key (a
    star), which connects the same keys as linking all pairs but needs one
    edge per key instead of one per pair.
    """
    keyed = (
        distinct_postings(raw, "company", "description")
        .where(F.length("description") >= MIN_SHARED_DESCRIPTION_CHARS)
        .select(company_key("company").alias("k"), F.sha2(F.col("description"), 256).alias("d"))
        .where(F.col("k") != "")
        .distinct()
    )
    roots = keyed.groupBy("d").agg(F.min("k").alias("root"))
    edges = keyed.join(roots, "d").where(F.col("k") != F.col("root")).select(
        F.col("k").alias("src"), F.col("root").alias("dst")
    ).distinct()
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("company_key"), F.col("component").alias("cluster"), "size"
    )


REPOST_WINDOW_DAYS = 14
_DAY_MICROS = 86_400_000_000


def repost_candidates(raw: DataFrame, days: int = REPOST_WINDOW_DAYS) -> DataFrame:
    """Postings that repeat an earlier posting of the same employer, title and location within ``days``.

    For each posting the earliest earlier posting in the window is the first
    one at or after ``scraped_at - days``; it is found with a running
    "last seen" over the group sorted backwards, which is linear in the group.
    Groups are split into ``days``-long time buckets (each posting is also
    offered as a candidate to the next bucket), so one busy employer's
    postings never have to meet in a single task.
    """
    width = days * _DAY_MICROS
    p = distinct_postings(raw, "company", "title", "location", "scraped_at").select(
        "id",
        company_key("company").alias("ck"),
        F.coalesce(F.btrim(F.lower("title"), F.lit(" ")), F.lit("")).alias("tk"),
        "location",
        F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', scraped_at)").alias("ts"),
    ).where((F.col("ck") != "") & (F.col("tk") != "") & F.col("location").isNotNull() & F.col("ts").isNotNull())
    bucket = F.floor(F.col("ts") / F.lit(width)).cast("long")
    targets = p.select("ck", "tk", "location", bucket.alias("b"), F.lit(0).alias("kind"),
                       (F.col("ts") - F.lit(width)).alias("sort"), "id", "ts")
    own = p.select("ck", "tk", "location", bucket.alias("b"), F.lit(1).alias("kind"), F.col("ts").alias("sort"), "id", "ts")
    nxt = own.withColumn("b", F.col("b") + 1)
    rows = targets.unionByName(own).unionByName(nxt)
    w = (
        Window.partitionBy("ck", "tk", "location", "b")
        .orderBy(F.col("sort").desc(), F.col("kind").desc(), F.col("id").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cand = F.when(F.col("kind") == 1, F.struct(F.col("ts").alias("cts"), F.col("id").alias("cid")))
    found = rows.withColumn("_c", F.last(cand, ignorenulls=True).over(w)).where(F.col("kind") == 0)
    hit = found.where(F.col("_c").isNotNull() & (F.col("_c.cts") < F.col("ts")))
    return hit.select(
        "id",
        F.col("_c.cid").alias("repost_of"),
        F.floor((F.col("ts") - F.col("_c.cts")) / F.lit(_DAY_MICROS)).cast("int").alias("days_between"),
    )


REPOST_CANDIDATES_SQL = """
WITH p AS (SELECT DISTINCT id, coalesce(trim(lower(company), ' '), '') AS ck, coalesce(trim(lower(title), ' '), '') AS tk,
                  location, scraped_at FROM raw_jobs WHERE id IS NOT NULL),
q AS (SELECT * FROM p WHERE ck <> '' AND tk <> '' AND location IS NOT NULL AND scraped_at IS NOT NULL),
m AS (SELECT a.id, b.id AS bid, b.scraped_at AS bts, a.scraped_at AS ats,
             row_number() OVER (PARTITION BY a.id ORDER BY b.scraped_at, b.id) AS rn
      FROM q a JOIN q b ON a.ck = b.ck AND a.tk = b.tk AND a.location = b.location
       AND b.scraped_at < a.scraped_at AND b.scraped_at >= a.scraped_at - INTERVAL 14 DAY)
SELECT id, bid AS repost_of,
       CAST(floor((epoch_us(ats) - epoch_us(bts)) / 86400000000.0) AS INTEGER) AS days_between
FROM m WHERE rn = 1
"""
