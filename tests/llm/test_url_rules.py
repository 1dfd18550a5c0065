"""URL rules against trying every rule on every URL."""

import itertools

from tickframe.llm.url_rules import UrlRule, judge_urls, split_url

RULES = [UrlRule("com/", "allow"), UrlRule("example.com/en/", "block"), UrlRule("www.example.com/en/", "allow"), UrlRule("net/es/", "block")]
PATTERNS = [UrlRule("spam-farm.*/", "block"), UrlRule("org/*casino", "block")]


def test_split_url():
    assert split_url("HTTP://WWW.Example.com/En/1?q#f") == ("www.example.com", "/En/1")
    assert split_url("x://É.com?a/b") == ("É.com", "") and split_url("http://a#/b") == ("a", "")
    assert split_url(None) == split_url("no scheme/x") == ("", "") and split_url("a://b://c/d") == ("b:", "//c/d")


def test_equals_trying_all_rules(spark):
    hosts = ["com", "example.com", "www.example.com", "myexample.com", "WWW.EXAMPLE.COM", "net", "a.net", "b.spam-farm.org", "xspam-farm.org", "c.org"]
    paths = ["", "/", "/en", "/en/", "/EN/", "/en/x?y", "/es/", "/es", "/my-casinos/1", "?q=/en/", "#/es/"]
    urls = [f"https://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "com/", "x" * 100_000]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, judged string")
    for row in judge_urls(pages, RULES, PATTERNS).collect():
        host, path = split_url(row.url)
        fits = []
        for r in RULES:
            h, _, p = r.pattern.partition("/")
            if f".{host}".endswith(f".{h}") and path.startswith(f"/{p}"):
                fits.append(r)
        best = max(fits, key=lambda r: len(r.pattern), default=None)
        pattern = None
        if not best and ".spam-farm." in f".{host}" and path:
            pattern = PATTERNS[0]
        if not best and f".{host}".endswith(".org") and "casino" in path and not pattern:
            pattern = PATTERNS[1]
        expected = (host, path, best and best.pattern, pattern and pattern.pattern, best.verdict if best else "block" if pattern else "allow")
        assert tuple(row.judged) == expected, row.url


def test_no_rules_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert judge_urls(pages, []).first().judged.verdict == "allow"
    assert judge_urls(pages.limit(0), RULES).collect() == []
