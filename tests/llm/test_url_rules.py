"""URL verdicts against trying every rule on every URL."""

from __future__ import annotations

import random

from blocklake.llm import url_rules


def parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:]
    return host, path[: min([path.find(c) for c in "?#" if c in path] or [len(path)])]


def plain_match(url, rules):
    host, path = parts(url)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return (host, path, best[0] + best[1], best[2]) if best else (host, path, None, "allow")


def test_matches_trying_every_rule(spark):
    rnd = random.Random(8)
    hosts = ["com", "example.com", "EXAMPLE.com", "www.example.com", "notexample.com", "a.b.net", "net", "b.net.", "..", "", "ü.com", "com:80"]
    paths = ["", "/", "/en/", "/en", "/en/a/b", "/fr/x", "//", "/é", "\nx"]
    urls = [None, "", "example.com/en/", "://", "http://", "a://b://com/en/", "http://com?x://net/"]
    urls += [f"http://{rnd.choice(hosts)}{rnd.choice(paths)}{rnd.choice(['', '?q=/en/', '#/fr/'])}" for _ in range(400)]
    urls += ["https://www.example.com/en/hot"] * 300
    rules = list({(rnd.choice(hosts).lower(), rnd.choice(paths)): None for _ in range(60)})
    rules = [(h, p, rnd.choice(["allow", "block"])) for h, p in rules]
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    odd = [(None, "/", "block"), ("com", None, "block"), ("com", "/", None)]
    got = url_rules.match(frame, spark.createDataFrame(rules + odd, "host string, path string, verdict string"))
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert rows == {i: plain_match(u, rules) for i, u in enumerate(urls)}


def test_no_urls_or_no_rules(spark):
    urls = spark.createDataFrame([(1, "http://com/")], "page_id long, url string")
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    assert url_rules.match(urls.limit(0), rules).collect() == []
    row = url_rules.match(urls, rules.limit(0), default="block").first()
    assert (row.rule, row.verdict) == (None, "block")
