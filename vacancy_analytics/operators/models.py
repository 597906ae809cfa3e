"""Learned models over postings and past extractions, as Spark ML pipelines.

Features are hashed token counts (no vocabulary is gathered on the driver),
weighted by IDF; training and scoring are distributed.  Labels come from each
posting's first stored extraction (by ``processed_at``, then extraction id).

* seniority: multinomial logistic regression on title and description tokens
  (title tokens are kept apart from description tokens);
* visa mention: logistic regression on sponsorship cue phrases of the
  description and their pairwise combinations, so "visa sponsorship is
  available" and "unable to offer visa sponsorship" weigh differently;
* salary: linear regression of log midpoint salary on title words, location
  and skills; estimates are exponentiated back, so they are always positive.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.operators.postings import distinct_postings, first_extraction, has_description, pending_postings

SENIORITY_LABELS = ["junior", "mid", "senior", "lead", "unknown"]
FEATURES = 1 << 16
_WORD = r"[\p{L}\p{N}+#]+"


def _tokens(text: Column, prefix: str = "") -> Column:
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0)
    return F.transform(words, lambda w: F.concat(F.lit(prefix), w)) if prefix else words


def _text_pipeline(stages_after: list) -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            *stages_after,
        ]
    )


def labelled_postings(raw: DataFrame, processed: DataFrame, *extraction_cols: str) -> DataFrame:
    """Postings with a description and an extraction, with fields of their first extraction."""
    first = first_extraction(processed, *extraction_cols)
    postings = distinct_postings(raw.where(has_description()), "title", "description", "location")
    return postings.join(first, postings["id"] == first["raw_job_id"]).drop("raw_job_id")


# Seniority.

def seniority_features(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", F.concat(_tokens(F.col("title"), "t_"), _tokens(F.col("description"))))



def fit_seniority(labelled: DataFrame) -> PipelineModel:
    # Tokenising long descriptions is the costly step; keep the tokens for the
    # indexer, IDF and optimiser passes of this one fit, then release them.
    data = (
        seniority_features(labelled.where(F.col("seniority").isin(SENIORITY_LABELS)))
        .select("seniority", "tokens")
        .persist()
    )
    try:
        indexer = StringIndexer(inputCol="seniority", outputCol="label", handleInvalid="skip").fit(data)
        pipe = _text_pipeline(
            [
                LogisticRegression(family="multinomial", maxIter=30, regParam=0.002, elasticNetParam=0.0),
                IndexToString(inputCol="prediction", outputCol="predicted_seniority", labels=indexer.labels),
            ]
        )
        return pipe.fit(indexer.transform(data))
    finally:
        data.unpersist()


def seniority_model(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Predicted seniority of every pending posting, learned from past extractions."""
    model = fit_seniority(labelled_postings(raw, processed, "seniority"))
    pending = pending_postings(raw, processed, "title", "description")
    return model.transform(seniority_features(pending)).select("id", "predicted_seniority")


# Visa mention.

# What makes a sentence worth reading for the visa model; what it says is learned.
VISA_TOPIC = r"sponsor|visa|skilled worker"


def visa_features(df: DataFrame) -> DataFrame:
    """``tokens``: words, word pairs and word triples of the sentences about sponsorship."""
    text = F.lower(F.regexp_replace(F.coalesce(F.col("description"), F.lit("")), "<[^>]*>", ". "))
    about = F.filter(F.split(text, r"[.!?;\n]+"), lambda s: s.rlike(VISA_TOPIC))
    words = F.filter(F.split(F.concat_ws(" | ", about), r"[^\p{L}|']+"), lambda w: w != "")
    with_words = df.withColumn("_words", words)

    def runs_of(n: int):
        return F.transform("_words", lambda _, i: F.concat_ws(" ", F.slice("_words", i + 1, n)))

    return with_words.withColumn("tokens", F.array_distinct(F.concat(runs_of(1), runs_of(2), runs_of(3)))).drop("_words")


def fit_visa(labelled: DataFrame) -> PipelineModel:
    data = visa_features(labelled.where(F.col("sponsors_visa").isNotNull())).withColumn(
        "label", F.col("sponsors_visa").cast("double")
    )
    rates = data.agg(F.avg("label").alias("p")).first()["p"] or 0.5
    rates = min(max(rates, 1e-6), 1 - 1e-6)
    # Balance the classes so the rarer one is not ignored at the 0.5 cut.
    weighted = data.withColumn(
        "weight", F.when(F.col("label") == 1, F.lit(0.5 / rates)).otherwise(F.lit(0.5 / (1 - rates)))
    )
    pipe = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 14, binary=True),
            LogisticRegression(maxIter=100, regParam=0.01, weightCol="weight"),
        ]
    )
    return pipe.fit(weighted)


def visa_scores(model: PipelineModel, postings: DataFrame) -> DataFrame:
    scored = model.transform(visa_features(postings))
    p = vector_to_array("probability")[1]
    return scored.select("id", p.alias("visa_probability"), (p >= 0.5).alias("predicted"))


def visa_mention_model(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Probability that each pending posting's text offers visa sponsorship."""
    model = fit_visa(labelled_postings(raw, processed, "sponsors_visa"))
    return visa_scores(model, pending_postings(raw, processed, "description"))


# Salary.

def salary_features(df: DataFrame) -> DataFrame:
    skills = F.transform(F.coalesce(F.col("skills"), F.array().cast("array<string>")), lambda s: F.concat(F.lit("s_"), F.lower(s)))
    loc = F.array(F.concat(F.lit("l_"), F.lower(F.coalesce(F.col("location"), F.lit("")))))
    return df.withColumn("tokens", F.concat(_tokens(F.col("title"), "t_"), loc, F.filter(skills, lambda s: s.isNotNull())))


def salary_labelled(raw: DataFrame, processed: DataFrame) -> DataFrame:
    first = first_extraction(processed, "salary_min", "salary_max", "skills")
    ok = first.where(
        (F.col("salary_min") > 0) & (F.col("salary_max") > 0) & (F.col("salary_min") <= F.col("salary_max"))
    )
    postings = distinct_postings(raw, "title", "location")
    j = postings.join(ok, postings["id"] == ok["raw_job_id"])
    return j.select(
        "id", "title", "location", "skills",
        ((F.col("salary_min").cast("double") + F.col("salary_max")) / 2).alias("salary"),
    )


def fit_salary(labelled: DataFrame) -> PipelineModel:
    data = salary_features(labelled).withColumn("label", F.log(F.col("salary")))
    pipe = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES),
            LinearRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0),
        ]
    )
    return pipe.fit(data)


def salary_estimates(model: PipelineModel, postings: DataFrame) -> DataFrame:
    return model.transform(salary_features(postings)).select("id", F.exp("prediction").alias("estimated_salary"))


def salary_estimate_model(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Estimated salary of every extracted posting whose extractions all lack a salary bound."""
    model = fit_salary(salary_labelled(raw, processed))
    per_posting = (
        processed.where(F.col("raw_job_id").isNotNull())
        .groupBy("raw_job_id")
        .agg(F.max(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()).alias("_stated"))
        .where(~F.col("_stated"))
    )
    first = first_extraction(processed, "skills")
    targets = per_posting.join(first, "raw_job_id")
    postings = distinct_postings(raw, "title", "location")
    rows = postings.join(targets, postings["id"] == targets["raw_job_id"]).select("id", "title", "location", "skills")
    return salary_estimates(model, rows)
