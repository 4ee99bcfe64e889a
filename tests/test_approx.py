"""Approximate jobs against exact answers computed from the same records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blocklake.plans import queries as q
from blocklake.plans.history import History
from blocklake.sources.inputs import FeedInputs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def records(spark, base):
    return History(FeedInputs(spark, base)).records(dedup=True).cache()


def test_distinct_hosts_within_five_percent(spark, base, records):
    exact = {r.source_id: r.n for r in records.groupBy("source_id").agg(F.count_distinct("url").alias("n")).collect()}
    est = {r.source_id: r.est_hosts for r in q.approx_distinct_hosts_per_source(spark, base).collect()}
    assert est.keys() == exact.keys()
    for s, n in exact.items():
        assert abs(est[s] - n) <= 0.05 * n


def test_top_hosts_bounds(spark, base, records):
    total = records.count()
    exact = {r.url: r.n for r in records.groupBy("url").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.url: r.est_count for r in q.approx_top_hosts(spark, base).collect()}
    assert len(got) <= 100
    for url, n in exact.items():
        if n > 0.01 * total:
            assert url in got
    for url, c in got.items():
        assert abs(c - exact[url]) <= 0.01 * total


def test_feed_size_quantiles_rank_error(spark, base):
    lines = q.landed_lines(spark, base).groupBy("fetch_id", "table_name").agg(F.count(F.lit(1)).alias("n"))
    sizes = {}
    for r in lines.collect():
        sizes.setdefault(r.table_name, []).append(r.n)
    for r in q.approx_feed_size_quantiles(spark, base).collect():
        values = sorted(sizes[r.table_name])
        below = sum(v < r.est_lines for v in values)
        at_most = sum(v <= r.est_lines for v in values)
        target = r.q * len(values)
        assert below - 0.01 * len(values) - 1 <= target <= at_most + 0.01 * len(values) + 1


def test_similarity_against_exact_overlap(spark, base):
    exact = {(r.source_a, r.source_b): r.jaccard for r in q.feed_overlap(spark, base).collect()}
    est = {(r.source_a, r.source_b): r.est_jaccard for r in q.approx_feed_similarity(spark, base).collect()}
    for pair, j in exact.items():
        if j >= 0.2:
            assert pair in est
    for pair, e in est.items():
        j = exact.get(pair, 0.0)
        assert j >= 0.1 and abs(e - j) <= 0.05


def test_components_against_exact_overlap(spark, base, records):
    links = [(r.source_a, r.source_b) for r in q.feed_overlap(spark, base).collect() if r.shared >= 100]
    nodes = {r.source_id for r in records.select("source_id").distinct().collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for n in nodes}
    got = {r.source_id: r.component for r in q.source_overlap_components(spark, base).collect()}
    assert got == want
