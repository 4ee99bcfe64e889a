"""Golden parsing cases: hosts and Adblock lines into ads and malware records."""

from __future__ import annotations

import pytest

from blocklake.functions import text
from blocklake.operators import parse

HOSTS_CASES = [
    # line, ads (ip, url) or None when dropped, malware url
    ("0.0.0.0 a.example", ("0.0.0.0", "a.example"), ""),
    ("  127.0.0.1\tb.example\r", ("127.0.0.1", "b.example"), ""),
    ("0.0.0.0 c.example # note", ("0.0.0.0", "c.example"), ""),
    ("0.0.0.0 d.example e.example", ("0.0.0.0", "d.example"), ""),
    ("f.example", ("", "f.example"), "f.example"),
    ("g.example # note", ("g.example", "#"), ""),
    ("0.0.0.0 h.example#x", ("0.0.0.0", "h.example#x"), ""),
    ("0.0.0.0\xa0i.example", ("0.0.0.0", "i.example"), ""),
    ("::1 localhost", ("::1", "localhost"), ""),
    ("\ufeff0.0.0.0 bom.example", ("\ufeff0.0.0.0", "bom.example"), ""),
    ("\ufeff# kept: a byte-order mark is not whitespace", ("\ufeff#", "kept:"), ""),
    ("0.0.0.0 UPPER.Example", ("0.0.0.0", "UPPER.Example"), ""),
    ("0.0.0.0 o'quote.example", ("0.0.0.0", "o'quote.example"), ""),
    ("0.0.0.0 back\\slash.example", ("0.0.0.0", "back\\slash.example"), ""),
    ("  # c", None, None),
    (" \t", None, None),
    ("", None, None),
    (" \u3000", None, None),
]

ADBLOCK_CASES = [
    ("||a.example^", "a.example"),
    ("||b.example^$third-party", "b.example"),
    ("@@||c.example^", "c.example"),
    ("! see ||d.example^", "d.example"),
    ("||e.example^ ||f.example^", "e.example"),
    ("||*.g.example/ads^", "*.g.example/ads"),
    ("|||i.example^", "i.example"),
    ("||h.example", None),
    ("||^", None),
    ("0.0.0.0 j.example", None),
    ("||Mixed.Case^\r", "Mixed.Case"),
]


def _lines(spark, cases, fmt, table):
    rows = [(i, line, fmt, table) for i, line in enumerate(c[0] for c in cases)]
    df = spark.createDataFrame(rows, "line_no int, line string, format string, table_name string")
    return df.selectExpr(
        "CAST(NULL AS TIMESTAMP) AS run_ts", "CAST(1 AS BIGINT) AS fetch_id", "line_no", "CAST(1 AS BIGINT) AS source_id",
        "table_name", "format", "line",
    )


def _parsed(spark, cases, fmt, table):
    out = parse.parse_lines(_lines(spark, cases, fmt, table)).collect()
    return {r.line_no: r for r in out}


def test_hosts_lines_to_ads_records(spark):
    got = _parsed(spark, HOSTS_CASES, "hosts", "ads_and_trackers")
    for i, (line, ads, _) in enumerate(HOSTS_CASES):
        if ads is None:
            assert i not in got, line
        else:
            assert (got[i].ip, got[i].url) == ads, line


def test_hosts_lines_to_malware_records(spark):
    got = _parsed(spark, HOSTS_CASES, "hosts", "malware")
    for i, (line, _, url) in enumerate(HOSTS_CASES):
        if url is None:
            assert i not in got, line
        else:
            assert got[i].ip is None and got[i].url == url, line


def test_lines_of_unregistered_feeds_are_read_as_hosts(spark):
    got = _parsed(spark, [("0.0.0.0 a.example",), ("# note",)], None, "ads_and_trackers")
    assert {i: (r.ip, r.url) for i, r in got.items()} == {0: ("0.0.0.0", "a.example")}


@pytest.mark.parametrize("table", ["ads_and_trackers", "malware"])
def test_adblock_lines(spark, table):
    got = _parsed(spark, ADBLOCK_CASES, "adblock", table)
    for i, (line, host) in enumerate(ADBLOCK_CASES):
        if host is None:
            assert i not in got, line
        else:
            expected_ip = "" if table == "ads_and_trackers" else None
            assert (got[i].ip, got[i].url) == (expected_ip, host), line


def test_length_limits(spark):
    rows = [
        ("1" * 20 + " ok.example", True),
        ("1" * 21 + " long-ip.example", False),
        ("0.0.0.0 " + "u" * 255, True),
        ("0.0.0.0 " + "u" * 256, False),
        ("0.0.0.0 " + "ü" * 255, True),
    ]
    cases = [(line,) for line, _ in rows]
    got = _parsed(spark, cases, "hosts", "ads_and_trackers")
    for i, (line, valid) in enumerate(rows):
        assert got[i].valid is valid, line


def test_feed_format(spark):
    urls = [
        ("https://x.example/list.txt", None, "adblock"),
        ("https://x.example/hosts", None, "hosts"),
        ("https://x.example/hosts.txt", None, "adblock"),
        ("https://x.example/ADBLOCK.TXT", None, "hosts"),
        ("https://x.example/adblock.txt?v=3", None, "hosts"),
        ("https://x.example/adblock.txt?v=3", "adblock", "adblock"),
        ("https://x.example/file.pdf", None, "hosts"),
    ]
    df = spark.createDataFrame([(u, d) for u, d, _ in urls], "url string, declared string")
    got = [r.f for r in df.select(text.feed_format(df.declared, df.url).alias("f")).collect()]
    assert got == [f for _, _, f in urls]


def test_adblock_option(spark):
    lines = ["||a.example^$third-party  ", "||b.example^", "||c.example^ ||d.example^", "@@||e.example^$doc\t"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.o for r in df.select(text.adblock_option(df.line).alias("o")).collect()]
    assert got == ["$third-party", "", "", "$doc"]
