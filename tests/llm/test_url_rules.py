"""URL rules: canonical parts, longest rule, subdomains, and the Bloom filter against a plain scan of the list."""

from __future__ import annotations

from tidemark.llm.url_rules import judge_urls

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"),
         ("twice.org/", "allow"), ("twice.org/", "block"), (None, "block")]


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    out = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    return [tuple(r)[2:] for r in sorted(out)]


def test_parts_and_longest_rule(spark):
    urls = ["http://A.Example.NET/en/1?x=/y", "https://example.net/EN/", "ftp://com/de/", "http://m.example.com/de/#a",
            "http://notexample.com/de/", "http://x.org/fr/a/b", "http://net", "http://net/", "no scheme", None,
            "http://twice.org/a", "http:///only/path", "http://h?q://x/y", ""]
    assert judged(spark, urls) == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/EN/", "net/", "block"),
        ("com", "/de/", None, "allow"), ("m.example.com", "/de/", "example.com/de/", "block"),
        ("notexample.com", "/de/", None, "allow"), ("x.org", "/fr/a/b", "org/fr/", "allow"),
        ("net", "", None, "allow"), ("net", "/", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("twice.org", "/a", "twice.org/", "block"), ("", "/only/path", None, "allow"), ("h", "", None, "allow"),
        ("", "", None, "allow")]


def test_long_list_equals_plain_scan(spark):
    rules = [(f"h{i}.org/{'a/' * (i % 4)}", "block") for i in range(0, 600, 3)]
    urls = [f"http://w.h{i}.org/{'a/' * (i % 5)}x" for i in range(600)]
    expected = []
    for url in urls:
        host, path = url[7:].split("/", 1)
        fits = [r for r, _ in rules if ("." + host).endswith("." + r.split("/")[0]) and f"/{path}".startswith(r[r.index("/"):])]
        expected.append(max(fits, key=len, default=None))
    assert [r[2] for r in judged(spark, urls, rules)] == expected


def test_empty_list_and_empty_table(spark):
    assert judged(spark, ["http://a.net/"], [(None, None)])[0][2:] == (None, "allow")
    assert judged(spark, []) == []
