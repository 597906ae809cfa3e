"""Text search through the trigram index finds what a scan finds, and reads less."""

import pytest

from tests.conftest import assert_same, duck_for
from tests.test_store_layout import made_up_postings, rows_scanned
from vacancy_analytics.operators import reports
from vacancy_analytics.operators.text_index import index_entries, term_trigrams
from vacancy_analytics.plans import text_search
from vacancy_analytics.plans.store import Warehouse


def test_case_is_folded_as_the_match_folds_it(spark):
    """Of all single characters, those that match an ASCII letter are indexed as that letter."""
    chars = [chr(c) for c in range(1, 0x1F000) if not 0xD800 <= c < 0xE000]
    texts = spark.createDataFrame([(ord(c), f"{c}--", None) for c in chars], "id int, title string, company string").repartition(8).cache()
    indexed = {(r["gram"][0], r["id"]) for r in index_entries(texts).where("gram RLIKE '^[a-z]--'").collect()}
    matched = set()
    for letter in "abcdefghijklmnopqrstuvwxyz":
        matched |= {(letter, r["id"]) for r in texts.where(reports.text_match(f"{letter}--", True)).select("id").collect()}
    assert indexed == matched


def test_trigrams_of_terms():
    assert term_trigrams("Data") == ["ata", "dat"]
    assert term_trigrams("MÜLLER") == ["ler", "lle"]
    assert term_trigrams("C++ dev") == [] and " de" in term_trigrams("C++ dev", literal=True)
    assert term_trigrams("ab") == term_trigrams("") == term_trigrams("日本語") == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_same_postings_as_a_scan(spark, folder, request, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path), base=request.getfixturevalue(folder))
    text_search.index_postings(wh)
    wh.append_postings(made_up_postings(spark, 10**9, 5))
    text_search.index_postings(wh)
    text_search.index_postings(wh)  # nothing new
    assert len(text_search._parts(wh)) == 2
    wh.append_postings(made_up_postings(spark, 10**9 + 5, 5))  # after the index
    for limits in ((100, 0.1), (0, 1.0)):
        monkeypatch.setattr(text_search, "LOOKUP_IDS", limits[0])
        monkeypatch.setattr(text_search, "COMMON_SHARE", limits[1])
        for term, literal in [("engineer", False), ("DATA sci", True), ("job 100000000", False), ("zzz", False), ("(", True), ("lead|head", False), ("ltd", True), ("é", False)]:
            match = reports.text_match(term, literal)
            got = text_search.postings_to_search(wh, term, literal).where(match).select("id")
            assert sorted(got.collect()) == sorted(wh.postings().where(match).select("id").collect()), term


def test_reads_few_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for batch in range(8):
        wh.append_postings(made_up_postings(spark, batch * 1000, 1000))
    text_search.index_postings(wh)
    found = text_search.postings_to_search(wh, "job 5123")
    assert rows_scanned(found) <= 2000 < wh.postings().count()
    assert [r["title"] for r in found.where(reports.text_match("job 5123")).collect()] == ["job 5123"]


def test_search_equals_sql(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        assert_same(text_search.find_jobs_by_text(spark, folder), duck_for(folder), text_search.FIND_JOBS_BY_TEXT_SQL)
