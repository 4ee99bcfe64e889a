"""Remarks on hosts, strict parsing and the choice of feeds; all lines are made up."""

from __future__ import annotations

import random

import pytest

from blocklake.operators import selection


def _lines(spark, lines: list[tuple[str, str]]):
    rows = [("malware", n, "2024-03-04", form, line) for n, (form, line) in enumerate(lines)]
    return spark.createDataFrame(rows, "table_name string, source_id long, run_ts string, format string, line string")


def test_choice_of_feeds_against_brute_force(spark):
    rnd = random.Random(5)
    listed = [(s, f"{rnd.choice('hH')}{rnd.randint(1, 60)}.example") for s in range(1, 9) for _ in range(rnd.randint(1, 30))]
    listed += [(9, ""), (9, "no host"), (9, "a|b"), (9, "c#d"), (10, "h1.example")]
    sets = {}
    for source, url in listed:
        if url.endswith(".example"):
            sets.setdefault(source, set()).add(url.lower())
    want, have = [], set()
    while len(want) < 6:
        gain, source = max((len(hosts - have), -source) for source, hosts in sets.items())
        if not gain:
            break
        have |= sets[-source]
        want.append((len(want) + 1, -source, gain, len(have)))
    frame = spark.createDataFrame(listed, "source_id long, url string")
    assert [tuple(r) for r in selection.choose_feeds(frame, 6).orderBy("pick").collect()] == want
    assert selection.choose_feeds(frame.limit(0), 6).count() == 0
