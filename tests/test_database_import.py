"""PostgreSQL text exports: escapes, arrays, types, and imports that are run again."""

import datetime as dt

import pytest

from vacancy_analytics import schemas
from vacancy_analytics.plans.database_import import extractions_with_postings, import_database
from vacancy_analytics.plans.store import Warehouse
from vacancy_analytics.sources.database_export import read_database_export

# Exported lines made up for the test, as that database writes them.
POSTINGS = (
    "1\tData\\tEngineer\\n\\\\N\t\\N\t\t\\\\N\t C:\\\\new\\\\\\\\table\\r\\n\\\\\\n \t2026-01-02\treed\thttps://jobs.example/jobs/1\t2026-01-02 13:00:00.000001\tt\n"
    "2\t\\b\\f\\v\u2028é😀\t{}\t\"q\"\t\\N\t\t\\N\t\\N\t\\N\t2026-01-02 13:00:00\t\\N\n"
    "\\.\n"
)
EXTRACTIONS = (
    '10\t1\t{Python,"Power BI",NULL,"NULL","null","","a\\\\\\\\b","say \\\\"hi\\\\"","{x,y}"," \\t\\n"}\t-5\t2147483647\tnull\t\t\\N\t2026-01-03 00:00:00.123456\tf\t\\\\N\n'
    "11\t99\t{}\t\\N\t\\N\t\\N\t\\N\t3\t2026-01-03 00:00:00\tt\t\\N\n"
    "12\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\n"
    "13\t2\t[0:1]={a,b}\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\n"
)


@pytest.fixture
def exports(tmp_path):
    paths = tmp_path / "raw_jobs.txt", tmp_path / "processed_jobs.txt"
    for path, text in zip(paths, (POSTINGS, EXTRACTIONS)):
        path.write_bytes(text.encode())
    return [str(p) for p in paths]


def test_texts_and_types(spark, exports):
    first, second = sorted(read_database_export(spark, exports[0], schemas.RAW_JOBS).collect())
    assert tuple(first) == (
        1, "Data\tEngineer\n\\N", None, "", "\\N", " C:\\new\\\\table\r\n\\\n ", dt.date(2026, 1, 2), "reed",
        "https://jobs.example/jobs/1", dt.datetime(2026, 1, 2, 13, 0, 0, 1), True,
    )
    assert tuple(second)[1:6] == ("\b\f\v\u2028é😀", "{}", '"q"', None, "")


def test_import_keeps_ids_and_can_be_run_again(spark, exports, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    import_database(wh, *exports)
    import_database(wh, *exports)
    assert sorted(r["id"] for r in wh.stored_postings().collect()) == [1, 2]
    rows = {r["id"]: r for r in extractions_with_postings(wh).collect()}
    assert wh.extractions().count() == len(rows) == 4
    assert rows[10]["skills"] == ["Python", "Power BI", None, "NULL", "null", "", "a\\b", 'say "hi"', "{x,y}", " \t\n"]
    assert tuple(rows[10])[3:12] == (-5, 2147483647, "null", "", None, dt.datetime(2026, 1, 3, 0, 0, 0, 123456), False, "\\N", "Data\tEngineer\n\\N")
    assert (rows[11]["skills"], rows[11]["title"], rows[11]["sponsors_visa"]) == ([], None, True)
    assert tuple(rows[12]) == (12, *[None] * 14)
    assert rows[13]["skills"] == ["a", "b"]


def test_other_column_order(spark, tmp_path):
    (tmp_path / "t").write_text("x\t7\told\n")
    rows = read_database_export(spark, str(tmp_path / "t"), schemas.PROCESSED_JOBS, ["seniority", "id", "dropped"]).collect()
    assert (rows[0]["id"], rows[0]["seniority"], rows[0]["skills"]) == (7, "x", None)


@pytest.mark.parametrize("line", ["1\t2", "one" + "\t\\N" * 10])
def test_damaged_exports_end_the_job(spark, tmp_path, line):
    (tmp_path / "t").write_text(line + "\n")
    with pytest.raises(Exception, match="expected 11 columns|id is no bigint"):
        read_database_export(spark, str(tmp_path / "t"), schemas.PROCESSED_JOBS).collect()
