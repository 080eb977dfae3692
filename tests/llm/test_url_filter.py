"""Address rules and learned templates on made-up addresses."""

import pytest

from rentscope.llm import url_filter

ALLOWED, BLOCKED = ["example.net/en/", "org/fr/"], ["net/", "example.com/de/"]


def judged(spark, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, bad int")
    return {r.page_id: r for r in url_filter.judge_urls(pages, ALLOWED, BLOCKED).collect()}


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("http://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http://x.net", "x.net", "", None, "allow"),
    ("http://x.net?a=/b://c/", "x.net", "", None, "allow"),
    ("https://x.example.com/de/\n?y", "x.example.com", "/de/\n", "example.com/de/", "block"),
    ("ÀB.org/fr/", "", "", None, "allow"),
    ("//://ÀB.org/fr/", "Àb.org", "/fr/", "org/fr/", "allow"),
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
])
def test_rules(spark, url, host, path, rule, verdict):
    got = judged(spark, [(1, url, None)])[1]
    assert (got.host, got.path, got.rule, got.verdict) == (host, path, rule, verdict)


def test_learned_templates(spark):
    def pages(start, folder, bad, host="shop.test", n=60):
        return [(start + i, f"http://{host}/{folder}/{start + i}/view", bad if i < n // 2 else None) for i in range(n)]

    rows = pages(0, "ads", 1) + pages(100, "news", 0) + pages(200, "promo", 1) + pages(300, "ads", None, "other.test")
    rows += [(900, "http://shop.test/ads/" + "deep/" * 300, None), (901, "http://shop.test/rare", None), rows[0]]
    got = judged(spark, rows)
    assert {got[i].verdict for i in (*range(60), *range(200, 260))} == {"block"}
    assert {got[i].verdict for i in (*range(100, 160), *range(300, 360), 901)} == {"allow"}
    assert got[5].pattern == "ads/*/view" and got[305].pattern == "ads/*/view"


def test_similar_branches_share_their_labels(spark):
    rows = [(i, f"http://site.test/{'abc'[i % 3]}/{i}", int(i % 10 > 1) if i % 3 or i < 12 else None) for i in range(120)]
    got = judged(spark, rows)
    assert {r.pattern for r in got.values()} == {"*/*"} and {r.verdict for r in got.values()} == {"block"}


def test_empty_table(spark):
    assert judged(spark, []) == {}
