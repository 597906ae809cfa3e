"""Held-out quality of the learned models: fit on a random 80%, score the other 20%."""

import statistics

from pyspark.sql import functions as F

from vacancy_analytics.operators import models, skills
from vacancy_analytics.operators.rules import extract_with_rules
from vacancy_analytics.plans import analytics
from vacancy_analytics.sources.tables import read_table


def _split(df):
    return df.randomSplit([0.8, 0.2], seed=7)


def test_seniority_beats_majority(spark, data_dir):
    raw, processed = read_table(spark, data_dir, "raw_jobs"), read_table(spark, data_dir, "processed_jobs")
    labelled = models.labelled_postings(raw, processed, "seniority").where(F.col("seniority").isin(models.SENIORITY_LABELS))
    train, test = _split(labelled)
    model = models.fit_seniority(train)
    scored = model.transform(models.seniority_features(test)).select("seniority", "predicted_seniority").collect()
    acc = sum(r[0] == r[1] for r in scored) / len(scored)
    counts = {}
    for r in scored:
        counts[r[0]] = counts.get(r[0], 0) + 1
    majority = max(counts.values()) / len(scored)
    assert acc >= majority + 0.2, (acc, majority)
    out = models.seniority_model(raw, processed)
    assert out.columns == ["id", "predicted_seniority"]
    assert {r[0] for r in out.select("predicted_seniority").distinct().collect()} <= set(models.SENIORITY_LABELS)


def test_visa_f1(spark, data_dir):
    # The larger tables: with some 35 positives held out, the score at the smaller scale moves by 0.1 with the split.
    data_dir = data_dir.replace("sf0.01", "sf0.1")
    raw, processed = read_table(spark, data_dir, "raw_jobs"), read_table(spark, data_dir, "processed_jobs")
    labelled = models.labelled_postings(raw, processed, "sponsors_visa").where(F.col("sponsors_visa").isNotNull())
    train, test = _split(labelled)
    model = models.fit_visa(train)
    truth = {r["id"]: r["sponsors_visa"] for r in test.select("id", "sponsors_visa").collect()}
    pred = {r["id"]: r["predicted"] for r in models.visa_scores(model, test).collect()}
    tp = sum(1 for i, t in truth.items() if t and pred[i])
    fp = sum(1 for i, t in truth.items() if not t and pred[i])
    fn = sum(1 for i, t in truth.items() if t and not pred[i])
    f1 = 2 * tp / (2 * tp + fp + fn)
    assert f1 >= 0.8, (tp, fp, fn)
    out = models.visa_mention_model(raw, processed)
    assert out.where((F.col("visa_probability") < 0) | (F.col("visa_probability") > 1)).count() == 0
    assert out.where(F.col("predicted") != (F.col("visa_probability") >= 0.5)).count() == 0


def test_salary_mdape(spark, data_dir):
    raw, processed = read_table(spark, data_dir, "raw_jobs"), read_table(spark, data_dir, "processed_jobs")
    labelled = models.salary_labelled(raw, processed)
    train, test = _split(labelled)
    model = models.fit_salary(train)
    truth = {r["id"]: r["salary"] for r in test.select("id", "salary").collect()}
    est = {r["id"]: r["estimated_salary"] for r in models.salary_estimates(model, test).collect()}
    mdape = statistics.median(abs(est[i] - t) / t for i, t in truth.items())
    assert mdape <= 0.2, mdape
    out = models.salary_estimate_model(raw, processed)
    assert out.where(F.col("estimated_salary") <= 0).count() == 0
    assert out.select("id").distinct().count() == out.count()


def test_skills_beat_the_rules(spark, data_dir):
    raw, processed = read_table(spark, data_dir, "raw_jobs"), read_table(spark, data_dir, "processed_jobs")
    train, test = _split(skills.labelled_postings(raw, processed))
    named = {r["id"]: set(r["skills"]) for r in skills.name_skills(test, skills.learn_skill_phrases(train)).collect()}
    ruled = {r["raw_job_id"]: set(r["skills"]) for r in extract_with_rules(test.withColumn("salary_raw", F.lit(""))).collect()}
    truth = {r["id"]: set(r["skills"]) for r in test.collect()}

    def f1(found):
        both = sum(len(found[i] & truth[i]) for i in truth)
        return 2 * both / sum(len(found[i]) + len(truth[i]) for i in truth)

    assert f1(named) >= 0.9 and f1(named) > f1(ruled), (f1(named), f1(ruled))
    out = analytics.skill_model(spark, data_dir)
    assert out.where("skills IS NULL").isEmpty() and out.count() == out.select("id").distinct().count() > 0


def test_phrases_of_texts_are_not_shuffled_to_meet_known_skills(spark):
    from vacancy_analytics.operators import skills

    texts = spark.createDataFrame([(1, "Python developer", "Python and SQL"), (2, "Cook", "Bread")], "id long, title string, description string")
    known = spark.range(2).selectExpr("IF(id = 0, 'Python', 'SQL') AS phrase", "IF(id = 0, 'Python', 'SQL') AS skill").groupBy("phrase", "skill").count()
    named = skills.name_skills(texts, known)
    assert "BroadcastHashJoin [phrase" in named._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, named.collect())) == [(1, ["Python", "SQL"]), (2, [])]
