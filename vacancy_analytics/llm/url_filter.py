"""Allow and block rules for the addresses of web pages.

A rule is a host, a slash and how the path begins, such as ``example.net/en/``;
it holds for the host and all below it, and ``*`` stands for any characters.
Trying every rule on every address would take too long for lists of many
thousand rules.  Each rule is therefore filed under one whole word of its text,
the one that fewest addresses have; an address looks up its own words and
tries only the rules that it finds there.

Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancy_analytics.llm.exact_dedup import normalised
from vacancy_analytics.session import staged

ALLOW, BLOCK = "allow", "block"
# Words of an address, and those of a rule that are whole words of every address it fits.
_WORD = r"[A-Za-z0-9]+"
_WHOLE_WORD = rf"(?<![A-Za-z0-9*]){_WORD}(?=[^A-Za-z0-9*])"

#: Which parts of the stored web pages are wanted.
PAGE_RULES = [("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW)]


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of an address; both are empty if it is null or has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return normalised(part(1)), part(2)


def _words(text: str, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def _as_pattern(rule: str) -> Column:
    literal = F.regexp_replace(rule, r"[\\\[\](){}.+?^$|]", r"\\$0")
    return F.concat(F.lit(r"(?s)^([^/]*\.)?"), F.replace(literal, F.lit("*"), F.lit(".*")))


def indexed_rules(rules: DataFrame, words: DataFrame) -> DataFrame:
    """``rules`` with their ``pattern`` and the ``word`` that they are filed under.

    ``words`` has a row for each word of each address.  Rules without a whole
    word are filed under the empty one, which every address looks up.
    """
    rules = rules.where("rule IS NOT NULL").select("rule", "verdict").distinct()
    own = rules.select("rule", F.explode(_words("rule", _WHOLE_WORD)).alias("word"))
    common = words.join(own.select("word").distinct(), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = own.join(common, "word", "left").groupBy("rule").agg(F.min_by("word", F.struct(F.coalesce("n", F.lit(0)), "word")).alias("word"))
    return rules.join(rarest, "rule", "left").select("rule", "verdict", _as_pattern("rule").alias("pattern"), F.coalesce("word", F.lit("")).alias("word"))


def judge_addresses(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has a ``rule`` and its ``verdict`` in each row.  The longest rule
    that fits decides; of equal ones with two verdicts the one that blocks.
    Where none fits, as for null addresses, ``rule`` is null and the verdict is ``otherwise``.
    Null and repeated ids, repeated rows and other columns make no difference.
    """
    host, path = host_and_path("url")
    sites = pages.select("page_id", host.alias("host"), path.alias("path"))
    # Each address is judged once, however many pages have it.
    known = staged(sites.where("host <> ''").select(F.concat("host", "path").alias("address")).distinct(), "addresses")
    words = known.select("address", F.explode(F.array_append(_words("address", _WORD), F.lit(""))).alias("word"))
    tried = words.join(indexed_rules(rules, words.select("word")), "word").where(F.expr("address RLIKE pattern"))
    best = tried.groupBy("address").agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
    judged = sites.withColumn("address", F.concat("host", "path")).join(best, "address", "left")
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored web pages may be used, by their address."""
    listed = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in PAGE_RULES))
    return judge_addresses(spark.read.parquet(f"{data_dir}/pages.parquet"), spark.range(1).select(F.inline(listed)))
