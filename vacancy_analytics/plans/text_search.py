"""Job search by text over a large store, through an index that is extended as postings are appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics.operators import reports
from vacancy_analytics.operators.ingest import is_one_of
from vacancy_analytics.operators.text_index import LOOKUP_GRAMS, ids_with_all, index_entries, term_trigrams
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.session import new_run_dir
from vacancy_analytics.sources.sinks import complete_versions, publish

INDEX = "posting_text_index"
#: Postings up to which their ids are written into the scan of the store.
LOOKUP_IDS = 100
#: A term whose rarest trigram is in a larger share of the postings is searched for without the index.
COMMON_SHARE = 0.1


def _parts(wh: Warehouse) -> list[str]:
    return complete_versions(wh.spark, wh.path(INDEX))


def _covered(wh: Warehouse, parts: list[str]) -> set[str]:
    return {r["batch"] for r in wh.spark.read.parquet(*(f"{p}/coverage" for p in parts)).collect()} if parts else set()


def index_postings(wh: Warehouse) -> None:
    """Index the postings appended since the last call; the first call indexes the whole store.

    Each call publishes a part of the index with the append batches that it
    covers.  A batch that is still being written is left for the next call.
    """
    parts = _parts(wh)
    finished = wh.finished_batches()
    new = [b for b in finished if b not in _covered(wh, parts)]
    if parts and not new:
        return
    postings = wh.batches(new) if parts else wh.stored_postings()
    root = wh.path(INDEX)
    coverage = wh.spark.createDataFrame([(b,) for b in new], "batch string")
    sizes = postings.groupBy().agg(F.lit("").alias("gram"), F.count(F.lit(1)).alias("n"))
    entries = index_entries(postings)
    counts = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    publish(wh.spark, root, {"entries": entries, "counts": counts.unionByName(sizes).coalesce(1), "coverage": coverage})


def postings_to_search(wh: Warehouse, term: str, literal: bool = False) -> DataFrame:
    """Stored postings, without most of those that don't have ``term`` in title or company.

    None that has it is missing, those appended after the index included.
    Terms without a plain trigram, and very common ones, get all postings.
    """
    postings, parts, grams = wh.postings(), _parts(wh), term_trigrams(term, literal)
    if not parts or not grams:
        return postings
    read = lambda name: wh.spark.read.parquet(*(f"{p}/{name}" for p in parts))
    counts = read("counts").where(F.col("gram").isin(["", *grams])).groupBy("gram").agg(F.sum("n").alias("n"))
    known = {r["gram"]: r["n"] for r in counts.collect()}
    rarest = sorted(grams, key=lambda g: known.get(g, 0))[:LOOKUP_GRAMS]
    if known.get(rarest[0], 0) > COMMON_SHARE * known[""] > LOOKUP_IDS:
        return postings
    covered = _covered(wh, parts)
    newer = wh.batches([b for b in wh.all_batches() if b not in covered])
    ids = ids_with_all(read("entries"), rarest).unionByName(newer.where(reports.text_match(term, literal)).select("id"))
    few = ids.limit(LOOKUP_IDS + 1).collect()
    if len(few) <= LOOKUP_IDS:
        return postings.where(is_one_of("id", sorted({r["id"] for r in few} - {None})))
    return postings.join(ids, "id", "left_semi")


def find_jobs(wh: Warehouse, term: str, literal: bool = False, **facets) -> DataFrame:
    """The faceted job search (see ``reports.find_jobs``) over a store, its text term looked up in the index."""
    return reports.find_jobs(postings_to_search(wh, term, literal), wh.extractions(), term, literal, **facets)


def find_jobs_by_text(spark: SparkSession, data_dir: str, term: str = "machine learning") -> DataFrame:
    """Index a data folder's postings and search them for ``term``, newest first."""
    wh = Warehouse(spark, f"{new_run_dir(spark, 'text-search')}/warehouse", base=data_dir)
    index_postings(wh)
    return find_jobs(wh, term)


FIND_JOBS_BY_TEXT_SQL = """
WITH p AS (SELECT DISTINCT id, title, company, location, salary_raw, url, scraped_at, on_sponsor_register
           FROM raw_jobs WHERE title ILIKE '%machine learning%' OR company ILIKE '%machine learning%')
SELECT p.title, p.company, p.location, p.salary_raw, x.seniority, x.work_mode, x.contract_type,
       x.sponsors_visa, p.on_sponsor_register, p.url
FROM processed_jobs x JOIN p ON x.raw_job_id = p.id
ORDER BY p.scraped_at DESC NULLS FIRST, p.url NULLS FIRST
"""
