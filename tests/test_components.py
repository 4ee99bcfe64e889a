"""Connected components: small graphs, a long chain, odd edges."""

from __future__ import annotations

import random

from blocklake.operators.components import component_labels, connected_components


def test_small_graph(spark):
    nodes = spark.createDataFrame([(n,) for n in range(1, 8)], "node long")
    edges = spark.createDataFrame([(1, 2), (3, 2), (5, 6), (4, 4), (None, 7), (6, 5), (1, 2)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7}


def test_long_chain_is_one_component(spark):
    names = list(range(300))
    random.Random(2).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")
    assert {tuple(r) for r in component_labels(edges).collect()} == {(n, 0) for n in range(300)}
