"""Moving an installation that kept its tables in PostgreSQL over to the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancy_analytics import schemas
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.sources.database_export import read_database_export


def import_database(wh: Warehouse, postings_path: str, extractions_path: str) -> None:
    """Store the exported postings and extractions under the ids that they had.

    Rows whose id is stored already are left out, so an import that was
    interrupted can be run again.
    """
    postings = read_database_export(wh.spark, postings_path, schemas.RAW_JOBS)
    wh.append_postings(postings.join(wh.stored_postings().select("id"), "id", "left_anti"))
    extractions = read_database_export(wh.spark, extractions_path, schemas.PROCESSED_JOBS)
    wh.append_extractions(extractions.join(wh.extractions().select("id"), "id", "left_anti"))


def extractions_with_postings(wh: Warehouse) -> DataFrame:
    """Every stored extraction with the title, location, URL and description of its posting, if that is stored."""
    postings = wh.stored_postings().select(F.col("id").alias("raw_job_id"), "title", "location", "url", "description")
    columns = [*schemas.PROCESSED_JOBS.fieldNames(), "title", "location", "url", "description"]
    return wh.extractions().join(postings, "raw_job_id", "left").select(*columns)
