"""Live marts over streams: postings per date, skill mentions and salary bands.

All are stateful Structured Streaming queries: repeated ids are dropped by
streaming deduplication and counts are kept by a streaming aggregation, so a
micro-batch costs work in proportion to its own rows, not to the history.
The state holds every id seen, on the executors' disks, and is checkpointed.
Each micro-batch writes only the groups that it changed, and now and then one
writes all groups; readers take the last counts of each group since then.
Each micro-batch visits the state of every partition, so a long history is read
in micro-batches of many files (``max_files=None``), not file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancy_analytics import schemas
from vacancy_analytics.functions.ordering import sort_columns
from vacancy_analytics.operators import marts
from vacancy_analytics.session import new_run_dir, stateful_session
from vacancy_analytics.streaming.common import BATCH_BYTES, added_up, file_stream, latest_groups, start_stream, write_changes

JOB_VOLUME = T.StructType().add("date", "date").add("jobs_posted", "long").add("sponsoring_jobs", "long").add("non_sponsoring_jobs", "long")
BAND = T.StructType().add("seniority", "string").add("location", "string")
BAND_SUMS = T.StructType().add("band", BAND).add("sum_min", "long").add("sum_max", "long").add("sum_mid", "long").add("job_count", "long")
SKILL_COUNTS = T.StructType().add("skill", "string").add("job_count", "long")
#: Micro-batches after which all groups are written anew.  A stream keeps the number it began with.
MERGE_EVERY = 100


def _keep_current(counts: DataFrame, schema: T.StructType, key: str, root: str, checkpoint: str, every: str | None, merge_every: int):
    """Write the groups that each micro-batch changes below ``root``."""

    def save(changed: DataFrame, batch: int) -> None:
        write_changes(changed, root, batch, schema, key, merge_every)

    return start_stream(counts, save, checkpoint, root, every, "update")


def stream_job_volume_into(
    spark: SparkSession, postings_path: str, root: str, checkpoint: str, max_files: int | None = 1, every: str | None = None,
    merge_every: int = MERGE_EVERY,
):
    """Keep the job-volume counts under ``root`` current while postings stream in (read by ``live_job_volume``).

    The stream drops repeated posting ids (state keyed by id, kept for all
    history because a replayed file may arrive at any time) and keeps running
    counts for each date.
    """
    flag = F.col("on_sponsor_register")
    counts = (
        file_stream(stateful_session(spark), postings_path, schemas.RAW_JOBS, max_files, BATCH_BYTES)
        .select("id", "scraped_at", "on_sponsor_register")
        .where(F.col("id").isNotNull())
        .dropDuplicates(["id"])
        .groupBy(F.to_date("scraped_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("jobs_posted"),
            F.count_if(flag).alias("sponsoring_jobs"),
            F.count_if(~flag).alias("non_sponsoring_jobs"),
        )
    )
    return _keep_current(counts, JOB_VOLUME, "date", root, checkpoint, every, merge_every)


def live_job_volume(spark: SparkSession, root: str) -> DataFrame:
    """The job-volume mart as the stream left it."""
    return latest_groups(spark, root, JOB_VOLUME, "date")


def stream_job_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's postings into a live job-volume mart and return it."""
    run = new_run_dir(spark, "stream-job-volume")
    stream_job_volume_into(spark, f"{data_dir.rstrip('/')}/raw_jobs*.parquet", f"{run}/counts", f"{run}/checkpoint", max_files=None)
    return live_job_volume(spark, f"{run}/counts").orderBy(F.col("date").desc_nulls_first())


def stream_skill_demand_into(
    spark: SparkSession, extractions_path: str, root: str, checkpoint: str, max_files: int | None = 1, every: str | None = None,
    merge_every: int = MERGE_EVERY,
):
    """Keep per-skill mention counts under ``root`` current while extractions stream in (read by ``live_skill_demand``).

    Replayed extractions (same id) are dropped by the stream's id state;
    mentions are counted per skill in the stream's aggregation state.
    """
    counts = (
        file_stream(stateful_session(spark), extractions_path, schemas.PROCESSED_JOBS, max_files, BATCH_BYTES)
        .select("id", "skills")
        .where(F.col("id").isNotNull())
        .dropDuplicates(["id"])
        .select(F.explode("skills").alias("skill"))
        .groupBy("skill")
        .agg(F.count(F.lit(1)).alias("job_count"))
    )
    return _keep_current(counts, SKILL_COUNTS, "skill", root, checkpoint, every, merge_every)


def live_skill_demand(spark: SparkSession, root: str) -> DataFrame:
    """The skill-demand mart from the counts as the stream left them."""
    counts = latest_groups(spark, root, SKILL_COUNTS, "skill")
    return marts.with_share(counts, "job_count").select("skill", "job_count", "percentage")


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's extractions into live skill counts; returns the skill-demand view."""
    run = new_run_dir(spark, "stream-skill-demand")
    stream_skill_demand_into(spark, f"{data_dir.rstrip('/')}/processed_jobs*.parquet", f"{run}/counts", f"{run}/checkpoint", max_files=None)
    return live_skill_demand(spark, f"{run}/counts").orderBy(*sort_columns(marts.SKILL_DEMAND_ORDER))


def stream_salary_bands_into(
    spark: SparkSession, postings_path: str, extractions_path: str, root: str, checkpoint: str, max_files: int | None = 1, every: str | None = None,
    merge_every: int = MERGE_EVERY,
):
    """Keep the sums of the salary bands under ``root`` current while postings and extractions stream in.

    The two streams are joined as they come: each new posting meets the
    extractions known so far and each new extraction the postings, however far
    apart they arrive, so each pair is seen once and its salaries are added to
    its band.  State holds the few columns that this needs, for all history.
    """
    session = stateful_session(spark)
    postings = file_stream(session, postings_path, schemas.RAW_JOBS, max_files, BATCH_BYTES).where("id IS NOT NULL").select("id", "location")
    extractions = file_stream(session, extractions_path, schemas.PROCESSED_JOBS, max_files, BATCH_BYTES).where(marts.salary_eligible())
    extractions = extractions.select(F.col("id").alias("extraction_id"), "raw_job_id", "seniority", "salary_min", "salary_max")
    pairs = extractions.where("raw_job_id IS NOT NULL").dropDuplicates(["extraction_id"]).join(
        postings.dropDuplicates(["id"]), F.col("raw_job_id") == F.col("id")
    )

    def save(new: DataFrame, batch: int) -> None:
        added = marts.band_sums(new).withColumn("band", F.struct("seniority", "location")).select(*BAND_SUMS.fieldNames())
        write_changes(added, root, batch, BAND_SUMS, "band", merge_every, added_up)

    return start_stream(pairs, save, checkpoint, root, every)


def live_salary_bands(spark: SparkSession, root: str) -> DataFrame:
    """The salary-bands mart from the sums as the stream left them."""
    return marts.band_means(latest_groups(spark, root, BAND_SUMS, "band", added_up).select("band.*", *BAND_SUMS.fieldNames()[1:]))


def stream_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's postings and extractions into live salary bands; returns the mart."""
    run = new_run_dir(spark, "stream-salary-bands")
    folder = data_dir.rstrip("/")
    stream_salary_bands_into(spark, f"{folder}/raw_jobs*.parquet", f"{folder}/processed_jobs*.parquet", f"{run}/sums", f"{run}/checkpoint", max_files=None)
    return live_salary_bands(spark, f"{run}/sums").orderBy(*sort_columns(marts.SALARY_BANDS_ORDER))
