"""URL rules against a plain look at every rule."""

from __future__ import annotations

from urllib.parse import urlsplit

from nutrilake.llm import url_filter
from nutrilake.llm.url_filter import DigestArray, filter_urls

SCHEMA = "host string, path string, verdict string"
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("Shop.Example.com", "/de/deals", "allow"),
         ("é.net", "/ü", "block"), ("twice.net", "/", "allow"), ("twice.net", "/", "block"),
         (None, "/", "block"), ("null.net", None, "block")]


def plain_verdict(host: str, path: str) -> tuple[str | None, str]:
    fits = [((len((h + p).encode()), len(h.encode())), (h + p).lower(), verdict) for h, p, verdict in RULES if h and p
            and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, "allow")


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, rule int")
    return {r.url: (r.url_filter.host, r.url_filter.path, r.url_filter.rule, r.url_filter.verdict)
            for r in filter_urls(pages, spark.createDataFrame(rules, SCHEMA)).collect()}


def test_rules_equal_a_plain_search(spark):
    hosts = ["example.org", "www.example.org", "notexample.org", "org", "EXAMPLE.com", "shop.example.com", "é.net",
             "a.twice.net", "null.net", "example.org.uk", "", "a..org"]
    paths = ["", "/", "/es", "/es/1", "/en/1", "/en/123.html", "/en/2", "/fr/x", "/de/", "/de/deals/4", "/ü/b", "/ES/"]
    urls = [f"http://{h}{p}{end}" for h in hosts for p in paths for end in ("", "?page=/de/", "#/es/")]
    found = judged(spark, urls)
    for url in urls:
        parts = urlsplit(url)
        host = parts.netloc.replace("EXAMPLE", "example")
        assert found[url] == (host, parts.path, *plain_verdict(host, parts.path)), url


def test_odd_urls_and_empty_rules(spark):
    nothing = ("", "", None, "allow")
    assert judged(spark, [None, "", "example.org/es/", "mailto:a@example.org"]) == dict.fromkeys(
        [None, "", "example.org/es/", "mailto:a@example.org"], nothing)
    long_path = "/es/" + "a/" * 100_000
    assert judged(spark, ["x://example.org" + long_path])["x://example.org" + long_path][2:] == ("example.org/es/", "block")
    assert judged(spark, ["http://example.org/es/"], [])["http://example.org/es/"] == ("example.org", "/es/", None, "allow")
    assert judged(spark, []) == {}


def test_rules_in_several_files(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "FILE_RULES", 3)
    urls = ["http://a.example.org/es/1", "http://b.org/x", "http://shop.example.com/de/deals", "http://x.com/de/1"]
    assert [r[2:] for r in judged(spark, urls).values()] == [
        ("example.org/es/", "block"), ("org/", "allow"), ("shop.example.com/de/deals", "allow"), ("com/de/", "block")]


def test_colliding_hashes_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter, "xxh64_intdigest", lambda text: len(text))       # a deliberately weak hash
    rules = {b"aa.org/": True, b"ab.org/": False, b"b.org/": True}
    (tmp_path / "rules").write_bytes(DigestArray.content(rules))
    array = DigestArray(str(tmp_path / "rules"))
    places = array.find([b"ab.org/", b"ac.org/", b"aa.org/", b"b.org/", b"c.org/", b"long.org/"])
    assert [array.rule(i) if i >= 0 else None for i in places] == [b"ab.org/", None, b"aa.org/", b"b.org/", None, None]
