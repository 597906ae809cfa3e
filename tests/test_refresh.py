import datetime as dt

from pyspark.sql import functions as F

from vacancy_analytics.plans import refresh
from vacancy_analytics.plans.marts import read_marts
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.sources.tables import read_table

RUN = dt.datetime(2026, 12, 30, 13, 0)


def test_refresh_twice_changes_nothing(spark, data_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), base=data_dir)
    inputs = [read_table(spark, data_dir, n) for n in ("search_responses", "job_details", "model_replies")]
    register = read_table(spark, data_dir, "sponsor_register")
    first = refresh.run_daily_refresh(wh, *inputs, RUN, str(tmp_path / "r1"), register_rows=register)
    assert first["postings_ingested"] > 0 and first["extraction_succeeded"] > 0
    postings = wh.postings().count()
    extractions = wh.extractions().count()
    second = refresh.run_daily_refresh(wh, *inputs, RUN, str(tmp_path / "r2"), register_rows=register)
    assert second["postings_ingested"] == 0 and second["extraction_succeeded"] == 0 and second["postings_flagged"] == 0
    assert wh.postings().count() == postings and wh.extractions().count() == extractions
    marts = read_marts(spark, wh.path("marts"))
    volume = marts["job_volume"].agg(F.sum("jobs_posted")).first()[0]
    assert volume == wh.postings().select("id").distinct().count()
    assert first["mart_job_volume_rows"] == second["mart_job_volume_rows"]


def test_new_postings_reach_the_marts(spark, data_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), base=data_dir)
    inputs = [read_table(spark, data_dir, n) for n in ("search_responses", "job_details", "model_replies")]
    refresh.run_daily_refresh(wh, *inputs, RUN, str(tmp_path / "r1"), register_rows=read_table(spark, data_dir, "sponsor_register"))
    marts = read_marts(spark, wh.path("marts"))
    day = marts["job_volume"].where(F.col("date") == F.lit(RUN.date())).first()
    ingested = spark.read.parquet(wh.path("raw_jobs")).count()
    base_day = read_table(spark, data_dir, "raw_jobs").where(F.to_date("scraped_at") == F.lit(RUN.date())).select("id").distinct().count()
    assert day["jobs_posted"] == ingested + base_day
