"""Poisson replication: exact counts, target shares, repeatable draws."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from blocklake.llm import mixture


def test_counts_invert_the_distribution():
    rng = np.random.default_rng(0)
    for rate in (0.0, 0.01, 0.7, 3.0, 40.0, 2000.0):
        points = rng.random(300)
        got = mixture.poisson_counts(np.full(300, rate), points)
        for k, u in zip(got.tolist(), points.tolist()):
            if rate == 0:
                assert k == 0
                continue
            chance = [math.exp(j * math.log(rate) - rate - math.lgamma(j + 1)) for j in range(k + 1)]
            assert sum(chance[:-1]) <= u + 1e-9 and u - 1e-9 < sum(chance)


def test_shares_meet_the_weights(spark):
    rows = [(i, "a" if i % 3 == 0 else "b" if i % 50 else None, "x" * 9) for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.25), (None, 0.25), ("absent", 0.0)], "source string, weight double")
    rates = mixture.repetition_rates(mixture.source_sizes(docs), weights)
    mixed = mixture.replicate(docs, rates, seed=7)
    share = {r.source: r["count"] / 20000 for r in mixed.groupBy("source").count().collect()}
    assert abs(share["a"] - 0.5) < 0.03 and abs(share["b"] - 0.25) < 0.03 and abs(share[None] - 0.25) < 0.06
    again = mixture.replicate(docs.repartition(3), rates, seed=7)
    as_set = lambda df: Counter((r.doc_id, r.copy) for r in df.collect())
    assert as_set(mixed) == as_set(again)
    first = [r.source for r in mixed.limit(400).collect()]
    assert len(set(first)) == 3


def test_odd_rows(spark):
    schema = "doc_id long, source string, text string, rate string, copy string"
    rows = [(None, None, None, "r", "c"), (1, "a", "", None, None), (1, "a", "", None, None)]
    mixed = mixture.mix(spark.createDataFrame(rows, schema), power=0.5, seed=1)
    assert mixed.columns == ["doc_id", "source", "text", "rate", "copy"]
    n = Counter(r.copy for r in mixed.where("doc_id = 1").collect())
    assert all(v == 2 for v in n.values())
    assert mixture.mix(spark.createDataFrame([], schema), power=0.5, seed=1).count() == 0


def test_rows_without_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, "a", f"text {i}") for i in range(400)], "doc_id long, source string, text string")
    rates = spark.createDataFrame([("a", 1.5)], "source string, rate double")
    copies = [r.text for r in mixture.replicate(docs, rates, 7).collect()]
    assert 480 < len(copies) < 720 and 250 < len(set(copies)) < 370
