"""The warehouse: append-only stores layered over a folder of base tables.

A warehouse has a writable ``root`` on shared storage and, optionally, a
read-only ``base`` folder holding tables written earlier (``<name>.parquet``).
Each stored table is the union of its base copy and the files appended under
the root, so jobs never rewrite data they read:

* ``raw_jobs/``           postings, appended one ``batch=<time-ordered name>`` folder per
                          append, in few files that each cover some months and have
                          Bloom filters on ``url`` and ``id``
* ``raw_jobs_compacted/`` published compacted copies of all postings; each version
                          records the append batches it covers, and readers add
                          only the others
* ``processed_jobs/``     extractions, appended
* ``extraction_rejects/`` failed and rejected model replies, appended
* ``sponsor_matches/``    ids of postings found on the register, appended;
                          the posting flag is derived on read, never updated
* ``register/``           published register snapshots (newest complete wins)
* ``marts/``              published marts
* ``posting_text_index/`` published parts of the index of titles and companies
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics import schemas
from vacancy_analytics.sources.sinks import (
    append,
    has_data_files,
    latest_version,
    list_dirs,
    new_version_name,
    path_exists,
    publish,
    read_published,
)
from vacancy_analytics.sources.tables import table_path


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    base: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _layers(self, name: str) -> list[str]:
        paths = []
        if self.base is not None:
            paths.append(table_path(self.base, name))
        if has_data_files(self.spark, self.path(name)):
            paths.append(self.path(name))
        return paths

    def _read(self, name: str, schema) -> DataFrame:
        layers = self._layers(name)
        if not layers:
            return self.spark.createDataFrame([], schema)
        dfs = [self.spark.read.schema(schema).parquet(p).select(*schema.fieldNames()) for p in layers]
        out = dfs[0]
        for df in dfs[1:]:
            out = out.unionByName(df)
        return out

    def all_batches(self) -> list[str]:
        """Names of the append batches of postings, oldest first."""
        return [d for d in list_dirs(self.spark, self.path("raw_jobs")) if d.startswith("batch=")]

    def finished_batches(self) -> list[str]:
        """Those of ``all_batches`` that are no longer being written."""
        return [b for b in self.all_batches() if path_exists(self.spark, f"{self.path('raw_jobs')}/{b}/_SUCCESS")]

    def batches(self, names: list[str]) -> DataFrame:
        """Postings of the given append batches."""
        read = self._read_batches(names)
        return read[0] if read else self.spark.createDataFrame([], schemas.RAW_JOBS)

    def _read_batches(self, batches: list[str]) -> list[DataFrame]:
        """One scan over any number of append folders."""
        if not batches:
            return []
        root = self.path("raw_jobs")
        reader = self.spark.read.schema(schemas.RAW_JOBS).option("basePath", root)
        return [reader.parquet(*(f"{root}/{b}" for b in batches)).select(*schemas.RAW_JOBS.fieldNames())]

    def stored_postings(self) -> DataFrame:
        """Postings as stored, with the flag they were written with.

        The newest compacted copy (if any) plus the batches that it doesn't cover;
        otherwise the base table plus every appended batch.
        """
        parts = self._posting_parts(self.all_batches(), *self._compacted())
        if not parts:
            return self.spark.createDataFrame([], schemas.RAW_JOBS)
        out = parts[0]
        for df in parts[1:]:
            out = out.unionByName(df)
        return out

    def _compacted(self) -> tuple[str | None, set[str]]:
        """The newest compacted copy, if any, and the append batches that it covers."""
        version = latest_version(self.spark, self.path("raw_jobs_compacted"))
        if version is None:
            return None, set()
        return version, {r["batch"] for r in self.spark.read.parquet(f"{version}/coverage").collect()}

    def _posting_parts(self, batches: list[str], compacted: str | None, covered: set[str]) -> list[DataFrame]:
        """Scans that together give the postings of the compacted copy or base table, and of ``batches``."""
        if compacted is not None:
            first = [f"{compacted}/raw_jobs"]
        else:
            first = [table_path(self.base, "raw_jobs")] if self.base is not None else []
        scans = [self.spark.read.schema(schemas.RAW_JOBS).parquet(path).select(*schemas.RAW_JOBS.fieldNames()) for path in first]
        return scans + self._read_batches([b for b in batches if b not in covered])

    def compact_postings(self) -> DataFrame:
        """Publish a copy of all postings without repeated rows; returns the store as then read.

        The copy records which batches it covers.  Those that are still being
        written when it starts, or come later, are read beside it.  Readers
        keep using the previous copy until the new one is complete.
        """
        from vacancy_analytics.plans.maintenance import compact

        batches = self.finished_batches()
        compacted, covered = self._compacted()
        everything = reduce(DataFrame.unionByName, self._posting_parts(batches, compacted, covered), self.spark.createDataFrame([], schemas.RAW_JOBS))
        coverage = self.spark.createDataFrame([(b,) for b in sorted(covered.union(batches))], "batch string").coalesce(1)
        publish(self.spark, self.path("raw_jobs_compacted"), {"raw_jobs": compact(everything), "coverage": coverage})
        return self.stored_postings()

    def postings(self) -> DataFrame:
        """Postings with the register flag: stored flag OR a recorded match."""
        raw = self.stored_postings()
        if not has_data_files(self.spark, self.path("sponsor_matches")):
            return raw
        matched = (
            self.spark.read.schema(schemas.SPONSOR_MATCHES)
            .parquet(self.path("sponsor_matches"))
            .select(F.col("raw_job_id").alias("_mid"))
            .distinct()
            .withColumn("_m", F.lit(True))
        )
        j = raw.join(matched, F.col("id") == F.col("_mid"), "left")
        flag = F.coalesce(F.col("on_sponsor_register"), F.lit(False)) | F.coalesce(F.col("_m"), F.lit(False))
        return j.select(
            *[flag.alias(c) if c == "on_sponsor_register" else F.col(c) for c in schemas.RAW_JOBS.fieldNames()]
        )

    def extractions(self) -> DataFrame:
        return self._read("processed_jobs", schemas.PROCESSED_JOBS)

    def rejects(self) -> DataFrame:
        return self._read("extraction_rejects", schemas.EXTRACTION_REJECTS)

    def register(self) -> DataFrame:
        """The newest published register snapshot, else the base register."""
        published = read_published(self.spark, self.path("register"), "sponsor_register", schemas.SPONSOR_REGISTER)
        if published is not None:
            return published
        return self._read("sponsor_register", schemas.SPONSOR_REGISTER)

    def append_postings(self, postings: DataFrame) -> None:
        """Store new postings.

        Rows are dealt out by month: small months share a file and large ones are
        split, so the number of files follows the amount of data, not the dates.
        Within a file they lie in the order of ``scraped_at``, by which scans skip row groups.
        """
        cols = schemas.RAW_JOBS.fieldNames()
        out = postings.select(
            *[F.col(c) if c in postings.columns else F.lit(None).cast(schemas.RAW_JOBS[c].dataType).alias(c) for c in cols]
        )
        by_month = out.withColumn("_month", F.trunc("scraped_at", "month")).hint("rebalance", "_month").sortWithinPartitions("scraped_at")
        batch = new_version_name().replace("v=", "batch=", 1)
        append(by_month.drop("_month"), f"{self.path('raw_jobs')}/{batch}", looked_up_by=("url", "id"))

    def append_extractions(self, rows: DataFrame) -> None:
        append(rows.select(*schemas.PROCESSED_JOBS.fieldNames()), self.path("processed_jobs"))

    def append_rejects(self, rows: DataFrame) -> None:
        append(rows.select(*schemas.EXTRACTION_REJECTS.fieldNames()), self.path("extraction_rejects"))

    def append_matches(self, rows: DataFrame) -> None:
        append(rows.select(*schemas.SPONSOR_MATCHES.fieldNames()), self.path("sponsor_matches"))
