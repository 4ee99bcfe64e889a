"""Found neighbours against comparing every pair of vectors."""

from __future__ import annotations

import os

import numpy as np
import pytest

from blocklake.llm import permutation_index


def plain_search(vectors: dict[int, np.ndarray], asks, k: int) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(sorted(vectors))
    matrix = np.stack([vectors[i] for i in ids])
    out = {}
    for q in filter(asks, ids.tolist()):
        scores = (matrix * vectors[q]).sum(axis=1)
        order = [n for n in np.lexsort((ids, -scores)) if ids[n] != q][:k]
        out[q] = [(int(ids[n]), float(scores[n])) for n in order]
    return out


def found(df) -> dict[int, list[tuple[int, float]]]:
    out: dict[int, list[tuple[int, float]]] = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def recall(got, want) -> float:
    return sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want) / sum(map(len, want.values()))


def test_recall_on_given_vectors(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    vectors = {r.vec_id: np.array(r.embedding, dtype=float) for r in table.collect()}
    got = found(permutation_index.search(table, "vec_id % 20 = 0"))
    want = plain_search(vectors, lambda i: i % 20 == 0, 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert recall(got, want) >= 0.9


@pytest.mark.parametrize("spread", [0.5, 1.0, 2.0])
def test_recall_on_unequal_lengths(spark, spread):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet")).orderBy("vec_id").collect()
    lengths = np.random.default_rng(3).lognormal(0, spread, len(table))
    vectors = {r.vec_id: np.array(r.embedding, dtype=float) * n for r, n in zip(table, lengths)}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    got = found(permutation_index.search(frame, "vec_id % 20 = 0"))
    assert recall(got, plain_search(vectors, lambda i: i % 20 == 0, 20)) >= 0.9


def test_equal_vectors_odd_rows_and_ties(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(-3, 4, (30, 4)).astype(float)
    base[(base == 0).all(axis=1)] = 1.0
    vectors = {i: base[0] if i % 3 == 0 else base[i % 30] for i in range(150)}
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 4, [1.0, None, 1.0, 1.0], [nan] * 4, [inf, 1.0, 1.0, 1.0], [9.0, 9.0]]
    rows += [(200 + 20 * n, v, "x") for n, v in enumerate(odd)] + [(None, [9.0] * 4, "x"), rows[40]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = found(permutation_index.search(frame, "vec_id % 20 = 0"))
    assert got == plain_search(vectors, lambda i: i % 20 == 0, 20)


def test_few_or_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0])], "vec_id long, embedding array<double>")
    assert found(permutation_index.search(frame, "vec_id % 20 = 0")) == {0: [(1, 11.0)]}
    assert found(permutation_index.search(frame.where("vec_id = 0"), "true")) == {}
    assert found(permutation_index.search(frame.limit(0), "true")) == {}


def test_comparing_all_rows_is_exact(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "BLOCK_ROWS", 700)
    rng = np.random.default_rng(6)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(2000, 8)) * rng.lognormal(size=(2000, 1)))}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    got = found(permutation_index.search(frame, "vec_id % 100 = 0", reranked_share=1.0))
    assert got == plain_search(vectors, lambda i: i % 100 == 0, 20)
