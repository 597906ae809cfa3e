"""Address rules against trying every rule on every address."""

import itertools
import re

import pytest

from vacancy_analytics.llm import url_filter


def brute_force(url, rules):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule, verdict in rules:
        rule_host, _, begin = rule.partition("/")
        for cut in [i + 1 for i, c in enumerate("." + host) if c == "."] if host else []:
            text = f".{host}"[cut:] + path
            pattern = "".join(".*" if c == "*" else re.escape(c) for c in f"{rule_host}/{begin}")
            if re.match(pattern, text, re.DOTALL):
                fits.append((len(rule), rule, verdict))
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


# Invented addresses and rules.
HOSTS = ["Foo.example.NET", "example.net", "badexample.net", "a.example.com:80", "x.org", "net", "", "É.org", "example.net.", "b..net"]
PATHS = ["", "/", "/en/", "/en", "/EN/x", "/de/1?u=/en/", "/fr/#top", "?q=http://example.net/en/", "#/", "/a+b(1)/x", "/ads/banner.js", "/line\nbreak/ads"]
RULES = [*url_filter.PAGE_RULES, ("com:80/", "block"), ("*/ads", "block"), ("org/a+b(1)", "block"), ("net/d*1", "allow"), ("*b*/x*y", "block"), ("x.org/fr", "block")]


@pytest.mark.parametrize("rules", [url_filter.PAGE_RULES, RULES, []])
def test_verdicts_equal_those_of_all_rules(spark, rules):
    urls = [f"{s}://{h}{p}" for s, h, p in itertools.product(("http", ""), HOSTS, PATHS)] + [None, "", "no address", "://", "a:/b", "x" * 100_000 + "://net/" + "y" * 100_000]
    rows = [(i, u, "extra") for i, u in enumerate(urls)] + [(None, urls[0], ""), (3, urls[3], "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    table = spark.createDataFrame([*rules, *rules[:1]], "rule string, verdict string")
    got = sorted((tuple(r) for r in url_filter.judge_addresses(pages, table).collect()), key=str)
    assert got == sorted(((i, *brute_force(u, rules)) for i, u, _ in rows), key=str)


def test_only_rules_with_the_rarest_word_are_tried(spark):
    rules = spark.createDataFrame([("example.net/en/", "allow"), ("net/*", "block"), ("*/x", "block"), ("rare.net/d", "allow")], "rule string, verdict string")
    words = spark.createDataFrame([("example",)] * 3 + [("net",)] * 5 + [("en",)] * 2, "word string")
    filed = {r["rule"]: r["word"] for r in url_filter.indexed_rules(rules, words).collect()}
    assert filed == {"example.net/en/": "en", "net/*": "net", "*/x": "", "rare.net/d": "rare"}
