"""Feed overlap against brute force, MinHash accuracy and clusters."""

from __future__ import annotations

import random

from blocklake.operators import overlap


def _sets(n_feeds=7, universe=3000, seed=7):
    rnd = random.Random(seed)
    sets = {}
    for f in range(n_feeds):
        size = rnd.randint(0, 1500)
        base = rnd.randint(0, universe // 2)
        sets[100 + f * 3] = {f"h{(base + rnd.randint(0, 900)) % universe}.example" for _ in range(size)}
    sets[999] = {"lonely.example"}
    return sets


def _frame(spark, sets):
    rows = [(s, u) for s, urls in sets.items() for u in urls]
    return spark.createDataFrame(rows, "source_id long, url string")


def test_exact_overlap_matches_brute_force(spark):
    sets = _sets()
    got = {(r.source_a, r.source_b): (r.shared, r.jaccard) for r in overlap.exact_overlap(_frame(spark, sets)).collect()}
    want = {}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared:
                want[(a, b)] = (shared, shared / len(sets[a] | sets[b]))
    assert got.keys() == want.keys()
    for k, (s, j) in want.items():
        assert got[k][0] == s and abs(got[k][1] - j) < 1e-12


def test_minhash_estimates_within_tolerance(spark):
    sets = _sets(seed=11)
    est = {(r.source_a, r.source_b): r.est_jaccard for r in overlap.minhash_similarity(_frame(spark, sets)).collect()}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            exact = len(sets[a] & sets[b]) / max(len(sets[a] | sets[b]), 1)
            assert abs(est.get((a, b), 0.0) - exact) <= 0.05
