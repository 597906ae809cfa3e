"""Sponsor-register matching: flags, coverage, register changes and employer views.

An employer matches the register when the company's key (Unicode lower
case, outer spaces removed) equals an organisation's key; an empty key never
matches.  The register side is reduced to distinct keys before any join, so
repeated register rows (one per route) never multiply postings.  The key set
is bounded by the size of the published register, not by the postings, and is
broadcast only behind a check of its estimated size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancy_analytics.functions import company_key, percentage
from vacancy_analytics.operators.postings import distinct_postings


def current_register(register: DataFrame) -> DataFrame:
    """Rows of the newest snapshot (greatest ``snapshot_date``)."""
    return register.where(F.col("snapshot_date") == register.agg(F.max("snapshot_date")).scalar())


def register_keys(register: DataFrame) -> DataFrame:
    """Distinct non-empty organisation keys of a register, as ``_key``."""
    return (
        register.select(company_key("organisation").alias("_key"))
        .where(F.col("_key") != "")
        .distinct()
    )


def match_flags(postings: DataFrame, keys: DataFrame) -> DataFrame:
    """Adds ``_matched``: whether the posting's company key is a register key."""
    k = keys.select(F.col("_key").alias("_rkey"), F.lit(True).alias("_hit"))
    withkey = postings.withColumn("_ckey", company_key("company"))
    j = withkey.join(k, (F.col("_ckey") == F.col("_rkey")) & (F.col("_ckey") != ""), "left")
    return j.withColumn("_matched", F.coalesce(F.col("_hit"), F.lit(False))).drop("_rkey", "_hit")


def flag_register_matches(raw: DataFrame, register: DataFrame) -> DataFrame:
    """One row per posting: stored flag OR a match against the current register.

    A set flag is never cleared, whatever the current register says.
    """
    postings = distinct_postings(raw, "company", "on_sponsor_register")
    flagged = match_flags(postings, register_keys(current_register(register)))
    return flagged.select(
        "id", "company",
        (F.coalesce(F.col("on_sponsor_register"), F.lit(False)) | F.col("_matched")).alias("on_sponsor_register"),
    )


def sponsor_status_when_scraped(raw: DataFrame, register: DataFrame) -> DataFrame:
    """Per posting: was its employer on the register published last before it was scraped, and is it now?

    Each employer key meets the register as one row that lists its snapshots.
    """
    dates = register.agg(F.collect_set("snapshot_date")).scalar()
    listed = (
        register.select(company_key("organisation").alias("_key"), "snapshot_date")
        .where("_key <> ''")
        .groupBy("_key")
        .agg(F.collect_set("snapshot_date").alias("_listed"))
    )
    postings = distinct_postings(raw, "company", "scraped_at").withColumn("_key", company_key("company"))
    before = F.array_max(F.filter("_dates", lambda d: d <= F.to_date("scraped_at")))
    known = postings.join(listed, "_key", "left").withColumn("_dates", dates).withColumn("snapshot_date", before)
    on = lambda date: F.coalesce(F.array_contains("_listed", date), F.lit(False))
    return known.select(
        "id",
        "snapshot_date",
        F.when(F.col("snapshot_date").isNotNull(), on(F.col("snapshot_date"))).alias("licensed_then"),
        on(F.array_max("_dates")).alias("licensed_now"),
    )


SPONSOR_STATUS_WHEN_SCRAPED_SQL = """
WITH r AS (SELECT DISTINCT snapshot_date AS d, trim(lower(organisation), ' ') AS k FROM sponsor_register),
p AS (SELECT DISTINCT id, coalesce(trim(lower(company), ' '), '') AS k, CAST(scraped_at AS DATE) AS day FROM raw_jobs WHERE id IS NOT NULL),
s AS (SELECT p.*, (SELECT max(d) FROM r WHERE d <= p.day) AS snapshot_date FROM p)
SELECT id, snapshot_date,
       CASE WHEN snapshot_date IS NOT NULL THEN k <> '' AND EXISTS (SELECT 1 FROM r WHERE r.k = s.k AND r.d = s.snapshot_date) END AS licensed_then,
       k <> '' AND EXISTS (SELECT 1 FROM r WHERE r.k = s.k AND r.d = (SELECT max(d) FROM r)) AS licensed_now
FROM s
"""


def licence_periods(register: DataFrame) -> DataFrame:
    """Unbroken periods in which each organisation was listed, over all snapshots of ``register``.

    ``removed_on`` is the first snapshot without the organisation, NULL while it
    is still listed.  A snapshot has a number by its date, so consecutive
    listings of an organisation keep the same distance to their own count.
    """
    listed = register.select(company_key("organisation").alias("organisation_key"), "snapshot_date").where("organisation_key <> ''").distinct()
    dates = register.agg(F.sort_array(F.collect_set("snapshot_date"))).scalar()
    numbered = listed.withColumn("_dates", dates).withColumn("_n", F.array_position("_dates", F.col("snapshot_date")))
    own = F.row_number().over(Window.partitionBy("organisation_key").orderBy("snapshot_date"))
    periods = numbered.withColumn("_run", F.col("_n") - own).groupBy("organisation_key", "_run").agg(
        F.min("snapshot_date").alias("listed_from"),
        F.get(F.first("_dates"), F.max("_n").cast("int")).alias("removed_on"),
        F.count(F.lit(1)).cast("int").alias("snapshots"),
    )
    return periods.drop("_run")


#: The characters of a key fall into this many groups, whatever their script.
LETTER_GROUPS = 8
#: Replacing a character touches the groups of the old and the new one, so two errors touch at most four.
TOUCHED_GROUPS = 4


def _by_what_stays(keys: DataFrame, name: str) -> DataFrame:
    """``keys`` once for each choice of groups that errors may touch, with the hash of the other groups' characters, in order."""
    untouched = [groups for groups in range(1 << LETTER_GROUPS) if groups.bit_count() == LETTER_GROUPS - TOUCHED_GROUPS]
    # Few bytes make many rows here, so the number of tasks is set instead of left to the size of the input.
    keys = keys.repartition(int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    letter = F.transform(F.split(name, ""), lambda c: F.struct(c.alias("c"), F.pmod(F.xxhash64(c), F.lit(LETTER_GROUPS)).cast("int").alias("group")))
    dealt = keys.select(name, letter.alias("_letters")).select(name, "_letters", F.explode(F.lit(untouched)).alias("_groups"))
    left = F.filter("_letters", lambda x: F.getbit(F.col("_groups"), x["group"]) == 1)
    return dealt.select(name, F.xxhash64("_groups", left["c"]).alias("_left"))


def misspelt_matches(employers: DataFrame, register: DataFrame, min_length: int = 8) -> DataFrame:
    """Employers (``employer_key``) that are not on ``register`` but one or two typing errors away from an organisation that is.

    Characters are dealt into groups.  Two errors touch few of them, so two keys
    at most two characters apart are equal once the characters of the right
    groups are left out.  Keys meet by what is then left of them, which still
    comes from the whole name, so common words like "services limited" bring no
    keys together, and only keys that meet are compared.
    Keys of fewer than ``min_length`` characters are left out, as nearly anything is close to them.
    """
    organisations = register_keys(register).select(F.col("_key").alias("organisation_key"))
    others = employers.select("employer_key").distinct().join(organisations, F.col("employer_key") == F.col("organisation_key"), "left_anti")
    sides = [_by_what_stays(keys.where(F.length(name) >= min_length), name) for keys, name in ((others, "employer_key"), (organisations, "organisation_key"))]
    # Each key makes many rows, which estimated sizes leave out: without the hint a side may be sent to every executor whole.
    met = sides[0].join(sides[1].hint("merge"), "_left").select("employer_key", "organisation_key")
    return met.withColumn("distance", F.levenshtein("employer_key", "organisation_key", 2)).where("distance BETWEEN 1 AND 2").distinct()


_CURRENT_KEYS_SQL = """
cur AS (SELECT * FROM sponsor_register WHERE snapshot_date = (SELECT max(snapshot_date) FROM sponsor_register)),
k AS (SELECT DISTINCT trim(lower(organisation), ' ') AS key FROM cur WHERE trim(lower(organisation), ' ') <> '')"""

FLAG_REGISTER_MATCHES_SQL = f"""
WITH {_CURRENT_KEYS_SQL.strip()},
p AS (SELECT DISTINCT id, company, on_sponsor_register FROM raw_jobs WHERE id IS NOT NULL)
SELECT p.id, p.company,
       coalesce(p.on_sponsor_register, false)
       OR coalesce(trim(lower(p.company), ' '), '') IN (SELECT key FROM k) AS on_sponsor_register
FROM p
"""


def register_coverage(raw: DataFrame, register: DataFrame) -> DataFrame:
    """Postings on the register after flagging, and the rest."""
    f = flag_register_matches(raw, register)
    return f.agg(
        F.count_if(F.col("on_sponsor_register")).alias("on_register"),
        F.count_if(~F.col("on_sponsor_register")).alias("not_on_register"),
    )


REGISTER_COVERAGE_SQL = f"""
WITH f AS ({FLAG_REGISTER_MATCHES_SQL.strip()})
SELECT count(*) FILTER (WHERE on_sponsor_register) AS on_register,
       count(*) FILTER (WHERE NOT on_sponsor_register) AS not_on_register FROM f
"""


def register_changes(register: DataFrame) -> DataFrame:
    """Organisation keys added or removed between the two newest snapshots."""
    newest = register.agg(F.max("snapshot_date")).scalar()
    older = register.where(F.col("snapshot_date") < newest).agg(F.max("snapshot_date")).scalar()
    keyed = (
        register.where((F.col("snapshot_date") == newest) | (F.col("snapshot_date") == older))
        .select(
            company_key("organisation").alias("organisation_key"),
            F.when(F.col("snapshot_date") == newest, F.lit(1)).otherwise(F.lit(2)).alias("_r"),
        )
        .where(F.col("organisation_key") != "")
        .distinct()
    )
    per_key = keyed.groupBy("organisation_key").agg(
        F.max(F.col("_r") == 1).alias("_new"), F.max(F.col("_r") == 2).alias("_old")
    )
    return per_key.where(F.col("_new") != F.col("_old")).select(
        "organisation_key", F.when(F.col("_new"), F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )


REGISTER_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date FROM sponsor_register WHERE snapshot_date IS NOT NULL),
r AS (SELECT snapshot_date, dense_rank() OVER (ORDER BY snapshot_date DESC) AS rk FROM d),
n AS (SELECT DISTINCT trim(lower(organisation), ' ') AS k FROM sponsor_register
      WHERE snapshot_date = (SELECT snapshot_date FROM r WHERE rk = 1) AND trim(lower(organisation), ' ') <> ''),
o AS (SELECT DISTINCT trim(lower(organisation), ' ') AS k FROM sponsor_register
      WHERE snapshot_date = (SELECT snapshot_date FROM r WHERE rk = 2) AND trim(lower(organisation), ' ') <> '')
SELECT k AS organisation_key, 'added' AS change FROM n WHERE k NOT IN (SELECT k FROM o)
UNION ALL
SELECT k, 'removed' FROM o WHERE k NOT IN (SELECT k FROM n)
"""


def delisted_employer_postings(raw: DataFrame, register: DataFrame) -> DataFrame:
    """Postings flagged true whose employer key is empty or not on the current register."""
    postings = distinct_postings(raw.where(F.col("on_sponsor_register")), "company", "scraped_at")
    flagged = match_flags(postings, register_keys(current_register(register)))
    return flagged.where(~F.col("_matched")).select("id", "company", "scraped_at")


DELISTED_EMPLOYER_POSTINGS_SQL = f"""
WITH {_CURRENT_KEYS_SQL.strip()},
p AS (SELECT DISTINCT id, company, scraped_at FROM raw_jobs WHERE id IS NOT NULL AND on_sponsor_register)
SELECT id, company, scraped_at FROM p
WHERE coalesce(trim(lower(company), ' '), '') NOT IN (SELECT key FROM k)
"""


def postings_by_sponsor_route(raw: DataFrame, register: DataFrame) -> DataFrame:
    """Per register route: postings and distinct employers (keys) that match it."""
    routes = (
        current_register(register)
        .select("route", company_key("organisation").alias("_key"))
        .where(F.col("_key") != "")
        .distinct()
    )
    postings = distinct_postings(raw, "company").select("id", company_key("company").alias("_pkey")).where(
        F.col("_pkey") != ""
    )
    # Counted by employer first, so a busy employer is one row when it meets its routes.
    volumes = postings.groupBy("_pkey").agg(F.count(F.lit(1)).alias("n"))
    found = (
        routes.join(volumes, F.col("_pkey") == F.col("_key"), "left")
        .groupBy("route")
        .agg(F.sum("n").alias("postings"), F.count("n").alias("employers"))
    )
    return found.select("route", F.coalesce("postings", F.lit(0)).cast("long").alias("postings"), "employers")


POSTINGS_BY_SPONSOR_ROUTE_SQL = """
WITH cur AS (SELECT * FROM sponsor_register WHERE snapshot_date = (SELECT max(snapshot_date) FROM sponsor_register)),
r AS (SELECT DISTINCT route, trim(lower(organisation), ' ') AS k FROM cur WHERE trim(lower(organisation), ' ') <> ''),
p AS (SELECT DISTINCT id, coalesce(trim(lower(company), ' '), '') AS k FROM raw_jobs WHERE id IS NOT NULL),
m AS (SELECT r.route, p.id, r.k FROM r JOIN p ON p.k = r.k)
SELECT rt.route, count(DISTINCT m.id) AS postings, count(DISTINCT m.k) AS employers
FROM (SELECT DISTINCT route FROM r) rt LEFT JOIN m ON m.route IS NOT DISTINCT FROM rt.route
GROUP BY rt.route
"""


def employer_volume(raw: DataFrame, register: DataFrame) -> DataFrame:
    """Per company key: postings, first and last scrape, distinct locations, register membership."""
    postings = distinct_postings(raw, "company", "scraped_at", "location").withColumn(
        "company_key", company_key("company")
    )
    stats = postings.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("postings"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        F.count_distinct("location").alias("locations"),
    )
    keys = register_keys(current_register(register)).withColumn("_hit", F.lit(True))
    j = stats.join(keys, F.col("company_key") == F.col("_key"), "left")
    return j.select(
        "company_key", "postings", "first_seen", "last_seen", "locations",
        ((F.col("company_key") != "") & F.coalesce(F.col("_hit"), F.lit(False))).alias("on_register"),
    )


EMPLOYER_VOLUME_SQL = f"""
WITH {_CURRENT_KEYS_SQL.strip()},
p AS (SELECT DISTINCT id, coalesce(trim(lower(company), ' '), '') AS company_key, scraped_at, location
      FROM raw_jobs WHERE id IS NOT NULL)
SELECT company_key, count(*) AS postings, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       count(DISTINCT location) AS locations,
       company_key <> '' AND company_key IN (SELECT key FROM k) AS on_register
FROM p GROUP BY company_key
"""


def top_hiring_employers(raw: DataFrame, n: int = 20, days: int = 90) -> DataFrame:
    """The ``n`` employers with most postings in the latest ``days`` days, with their share."""
    latest = raw.where("id IS NOT NULL").agg(F.max("scraped_at")).scalar()
    recent = raw.where(F.col("scraped_at") > latest - F.expr(f"INTERVAL {days} DAYS"))
    window = distinct_postings(recent, "company").select(company_key("company").alias("company_key"))
    total = window.agg(F.count(F.lit(1))).scalar()
    top = (
        window.where(F.col("company_key") != "")
        .groupBy("company_key")
        .agg(F.count(F.lit(1)).alias("postings"))
        .orderBy(F.col("postings").desc(), F.col("company_key").asc())
        .limit(n)
    )
    # ``top`` holds at most n rows, so ranking it in one partition is cheap.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("postings").desc(), F.col("company_key").asc())).cast("int")
    )
    return ranked.select("rank", "company_key", "postings", percentage(F.col("postings"), total).alias("share")).orderBy("rank")


TOP_HIRING_EMPLOYERS_SQL = """
WITH p AS (SELECT DISTINCT id, company, scraped_at FROM raw_jobs WHERE id IS NOT NULL),
w AS (SELECT coalesce(trim(lower(company), ' '), '') AS k FROM p
      WHERE scraped_at > (SELECT max(scraped_at) FROM p) - INTERVAL 90 DAY),
t AS (SELECT count(*) AS total FROM w),
c AS (SELECT k, count(*) AS postings FROM w WHERE k <> '' GROUP BY k ORDER BY postings DESC, k LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY postings DESC, k) AS INTEGER) AS rank, k AS company_key, postings,
       CAST((20000 * postings + total) // (2 * total) AS DOUBLE) / 100 AS share
FROM c, t ORDER BY rank
"""


# Legal-form words and the short form each is compared under.
LEGAL_FORMS = [("public limited company", "plc"), ("limited", "ltd"), ("incorporated", "inc"), ("company", "co")]
# Characters that do not separate words in a name but break an exact match.
_INVISIBLE = "[\\x00\\u200b\\u200c\\u200d\\u2060\\ufeff]"
_SPACES = "[\\s\\u00a0\\u2000-\\u200a\\u202f\\u205f\\u3000]+"


def loose_company_key(c) -> "F.Column":
    """A looser employer key: invisible characters dropped, any spaces folded, dots and
    commas removed, ``&`` read as ``and``, and legal forms shortened (``limited`` -> ``ltd``)."""
    k = F.lower(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")))
    k = F.regexp_replace(k, _INVISIBLE, "")
    k = F.regexp_replace(k, _SPACES, " ")
    k = F.regexp_replace(k, "[.,]", "")
    k = F.regexp_replace(k, " ?& ?", " and ")
    for long, short in LEGAL_FORMS:
        k = F.regexp_replace(k, f"(^| ){long}( |$)", f"$1{short}$2")
    return F.btrim(F.regexp_replace(k, " +", " "), F.lit(" "))


def legal_form_register_matches(raw: DataFrame, register: DataFrame) -> DataFrame:
    """Postings missing the current register only through spelling of legal form, spacing or invisible characters.

    One row per posting whose exact key matches no register organisation but
    whose loose key does: ``id``, ``company`` as stored, and
    ``organisation_key``, the least exact register key sharing the loose key.
    A review list for the exact matcher, which keeps these apart on purpose.
    """
    reg = current_register(register).select(
        company_key("organisation").alias("_key"), loose_company_key("organisation").alias("_loose")
    ).where((F.col("_key") != "") & (F.col("_loose") != ""))
    by_loose = reg.groupBy("_loose").agg(F.min("_key").alias("organisation_key"))
    exact = register_keys(current_register(register))
    postings = distinct_postings(raw, "company")
    unmatched = match_flags(postings, exact).where(~F.col("_matched")).select("id", "company")
    probes = unmatched.withColumn("_l", loose_company_key("company")).where(F.col("_l") != "")
    j = probes.join(by_loose, F.col("_l") == F.col("_loose"), "inner")
    return j.select("id", "company", "organisation_key")
