"""Skills that a posting's text asks for, as past extractions show how skills are written.

A phrase of the text (one to three words) speaks for the skill that it spells,
in any case.  How far to trust it is learned: of the extracted postings with
that very phrase, the share whose extraction names the skill.  So "Go" counts and "go"
in "good to go" does not, and a skill is named as extractions usually write it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.operators.postings import distinct_postings, first_extraction, has_description
from vacancy_analytics.session import staged

MAX_WORDS = 3
#: Share of a phrase's postings whose extraction must name the skill.
MIN_SHARE = 0.5


def _words(text: Column) -> Column:
    """Words with the signs that belong to them, as in C++, Node.js or CI/CD."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"(?U)[\w.+#/-]+"), F.lit(0)), lambda w: F.regexp_replace(w, r"[./-]+$", ""))


def _phrases(words: str) -> Column:
    """All distinct runs of one to ``MAX_WORDS`` words."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)))
    lengths = F.sequence(F.lit(1), F.lit(MAX_WORDS))
    return F.array_distinct(F.flatten(F.transform(starts, lambda i: F.transform(lengths, lambda n: F.array_join(F.slice(words, i, n), " ")))))


def phrases_of(postings: DataFrame) -> DataFrame:
    """``(id, phrase)`` for every distinct phrase of each posting's title and description."""
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" | "), F.regexp_replace("description", "<[^>]*>", " "))
    return postings.select("id", _words(text).alias("_words")).select("id", F.explode(_phrases("_words")).alias("phrase"))


def labelled_postings(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Postings with a description and the distinct ``skills`` of their first extraction, unless it left them out."""
    first = first_extraction(processed, "skills").where("skills IS NOT NULL")
    postings = distinct_postings(raw.where(has_description()), "title", "description")
    skills = F.array_distinct(F.filter("skills", lambda s: s.isNotNull() & (s != "")))
    return postings.join(first.withColumn("skills", skills), F.col("id") == F.col("raw_job_id")).drop("raw_job_id")


def learn_skill_phrases(labelled: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``(phrase, skill, share)``: which phrases name which skill, from ``labelled`` postings."""
    named = labelled.select("id", F.explode("skills").alias("skill")).withColumn("_spelling", F.lower(F.array_join(_words(F.col("skill")), " ")))
    spellings = named.groupBy(F.col("_spelling").alias("_known"), "skill").agg(F.count(F.lit(1)).alias("_n")).where("_known <> ''")
    usual = spellings.groupBy("_known").agg(F.max_by("skill", F.struct("_n", "skill")).alias("skill"))
    # Written first, so that its size is known: a vocabulary that is small goes to the texts, whose many phrases then stay where they are.
    usual = staged(usual, "skill-spellings")
    said = phrases_of(labelled).join(usual, F.lower("phrase") == F.col("_known")).select("id", "phrase", "skill")
    agreed = said.join(named.select("id", "skill", F.lit(1).alias("_agreed")), ["id", "skill"], "left")
    shares = agreed.groupBy("phrase", "skill").agg(F.avg(F.coalesce("_agreed", F.lit(0))).alias("share"))
    return shares.where(F.col("share") >= min_share)


def name_skills(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(id, skills)`` for every posting; ``skills`` is empty if the text names none."""
    known = staged(phrases.select("phrase", "skill"), "skill-phrases")
    found = phrases_of(postings).join(known, "phrase").groupBy("id").agg(F.array_sort(F.collect_set("skill")).alias("skills"))
    return postings.select("id").join(found, "id", "left").select("id", F.coalesce("skills", F.array().cast("array<string>")).alias("skills"))
