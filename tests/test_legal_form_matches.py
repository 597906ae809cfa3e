import datetime as dt
import re

from pyspark.sql import functions as F

from vacancy_analytics import schemas
from vacancy_analytics.operators import sponsors
from vacancy_analytics.sources.tables import read_table


def py_loose(name):
    k = (name or "").lower()
    k = re.sub("[\x00\u200b\u200c\u200d\u2060\ufeff]", "", k)
    k = re.sub("[\\s\u00a0\u2000-\u200a\u202f\u205f\u3000]+", " ", k)
    k = re.sub("[.,]", "", k)
    k = re.sub(" ?& ?", " and ", k)
    for long, short in sponsors.LEGAL_FORMS:
        k = re.sub(f"(^| ){long}( |$)", lambda m: f"{m.group(1)}{short}{m.group(2)}", k)
    return re.sub(" +", " ", k).strip(" ")


def test_matches_brute_force(spark, data_dir):
    raw = read_table(spark, data_dir, "raw_jobs")
    reg = read_table(spark, data_dir, "sponsor_register")
    newest = reg.agg(F.max("snapshot_date")).first()[0]
    orgs = [r[0] for r in reg.where(F.col("snapshot_date") == newest).select("organisation").collect()]
    exact = {o.lower().strip(" ") for o in orgs} - {""}
    loose = {}
    for o in orgs:
        k, lk = o.lower().strip(" "), py_loose(o)
        if k and lk:
            loose[lk] = min(loose.get(lk, k), k)
    want = {}
    for r in raw.select("id", "company").distinct().collect():
        k = (r["company"] or "").lower().strip(" ")
        if k in exact:
            continue
        lk = py_loose(r["company"])
        if lk and lk in loose:
            want[r["id"]] = loose[lk]
    got = {r["id"]: r["organisation_key"] for r in sponsors.legal_form_register_matches(raw, reg).collect()}
    assert got == want
    assert got, "the data should hold legal-form variants"


def test_golden_variants(spark):
    # Names made up for the test.
    reg = spark.createDataFrame(
        [(n, "", "", "", "Skilled Worker", dt.date(2026, 1, 1), dt.datetime(2026, 1, 1)) for n in ["Acme Ltd", "Beta & Co", "Gamma Data PLC"]],
        schemas.SPONSOR_REGISTER,
    )
    # "ACME\u00a0LTD" holds a no-break space, which only the loose key ignores.
    names = ["Acme Limited", "ACME\u00a0LTD", "Beta and Company", "Gamma Data Public Limited Company", "Acme Ltd", "Delta Ltd", "Acme L.t.d."]
    raw = spark.createDataFrame(
        [(i, "t", n, "x", "None - None", "d", None, "reed", f"u{i}", dt.datetime(2026, 1, 2), None) for i, n in enumerate(names)],
        schemas.RAW_JOBS,
    )
    got = {r["id"]: r["organisation_key"] for r in sponsors.legal_form_register_matches(raw, reg).collect()}
    assert got == {0: "acme ltd", 1: "acme ltd", 2: "beta & co", 3: "gamma data plc", 6: "acme ltd"}
