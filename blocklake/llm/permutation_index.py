"""Nearest neighbours by inner product, found through a permutation index.

A vector is described by its nearest pivots in order. Inverted files hold, for
each pivot, the vectors that list it and at which place. A query opens the
files of its own nearest pivots and compares vectors by footrule distance, the
sum of differences in place. That tells directions apart, not lengths, so the
ranking multiplies closeness by length. The best share is then ranked by true
inner product.

Every vector is indexed, in blocks that fit one task, and every query meets
every block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 512
LISTED = 128  # pivots that describe a vector
OPENED = 32  # inverted files that a query opens
MARGIN = 2.0  # standard deviations by which a vector may be closer than its places say
RERANKED_SHARE = 0.2
LEAST_RERANKED = 200
BLOCK_ROWS = 4096
QUERY_ROWS = 4096


class Block:
    """Inverted files over the rows of one block."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        self.vectors = vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.listed = min(LISTED, len(pivots))
        nearest = nearest_pivots(vectors, pivots)[:, : self.listed]
        order = np.argsort(nearest.ravel(), kind="stable")
        self.rows = order // self.listed
        self.places = (order % self.listed).astype(np.int32)
        self.starts = np.searchsorted(nearest.ravel()[order], np.arange(len(pivots) + 1))

    def nearest(self, query: np.ndarray, query_pivots: np.ndarray, k: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the ``k`` best, ties to the smaller row,
        among the likeliest ``share`` of all rows.

        A vector that does not list a pivot counts as ``listed`` places away,
        so each shared pivot brings it closer by what it is short of that. An
        average vector is taken to stand at a right angle to the query.
        """
        closer = np.zeros(len(self.vectors), dtype=np.int32)
        for place, pivot in enumerate(query_pivots[:OPENED]):
            posted = slice(self.starts[pivot], self.starts[pivot + 1])
            closer[self.rows[posted]] += self.listed - np.abs(self.places[posted] - place)
        likely = (closer - closer.mean() + MARGIN * max(closer.std(), 1.0)) * self.lengths
        wanted = max(math.ceil(share * len(closer)), LEAST_RERANKED, k)
        rows = np.arange(len(closer)) if wanted >= len(closer) else np.argpartition(-likely, wanted)[:wanted]
        rows.sort()
        scores = (self.vectors[rows] * query).sum(axis=1)
        best = np.argsort(-scores, kind="stable")[:k]
        return rows[best], scores[best]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Pivot numbers by growing angle, for each vector; ``pivots`` have length one."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")


def search(
    vectors: DataFrame,
    is_query: str,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    reranked_share: float = RERANKED_SHARE,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest rows found for each query row.

    ``is_query`` is a SQL condition on ``vectors``; all rows but the query's own
    are candidates. Nearness is the inner product in double precision, ties go
    to the smaller id. Rows with a NULL id, and vectors that are NULL, empty,
    zero, or hold NULL or non-finite parts take no part; nor do vectors whose
    length is not the most common one among the pivots. A row repeated with its
    id counts once.

    Of each block the ``reranked_share`` that shares most pivots with a query is
    compared with it; with 1.0 every row is, and the result is exact.

    Equal vectors are searched once. Of their ids only the ``k + 1`` smallest
    can be among anyone's ``k`` nearest, so no more are carried along.
    """
    spark = vectors.sparkSession
    part = F.col(vector_column)
    finite = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & finite & F.exists(part, lambda x: x != 0)).select(
        F.col(id_column).alias("id"), part.cast("array<double>").alias("vector"), F.coalesce(F.expr(is_query), F.lit(False)).alias("asks")
    )
    distinct = rows.groupBy("vector").agg(F.min("id").alias("first_id"), F.max("asks").alias("asks"))
    sample = distinct.orderBy(F.xxhash64("vector"), "first_id").limit(PIVOTS).select("vector").collect()
    sizes = [len(r.vector) for r in sample]
    size = max(set(sizes), key=lambda n: (sizes.count(n), n)) if sizes else 0
    chosen = [np.array(r.vector) for r in sample if len(r.vector) == size]
    pivots = spark.sparkContext.broadcast(np.array([v / np.linalg.norm(v) for v in chosen]))
    distinct = distinct.where(F.size("vector") == size)

    counts = distinct.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = (max(1, math.ceil(n / most)) for n, most in zip(counts, (BLOCK_ROWS, QUERY_ROWS)))
    number = lambda n: F.pmod(F.xxhash64("first_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = distinct.select("first_id", "vector", F.lit(False).alias("asks"), number(blocks).alias("block"), every(query_blocks).alias("queries"))
    asked = distinct.where("asks").select("first_id", "vector", "asks", number(query_blocks).alias("queries"), every(blocks).alias("block"))

    def find(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first_id")
        asks = group["asks"].to_numpy(dtype=bool)
        ids, found = group["first_id"].to_numpy(), []
        if asks.any() and not asks.all():
            matrix = np.stack(group["vector"].to_numpy())
            block, block_ids = Block(matrix[~asks], pivots.value), ids[~asks]
            for query, order, query_id in zip(matrix[asks], nearest_pivots(matrix[asks], pivots.value), ids[asks]):
                near, scores = block.nearest(query, order, k + 1, reranked_share)
                found.append(pd.DataFrame({"asked": query_id, "first_id": block_ids[near], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"asked": [], "first_id": [], "score": []})

    near = indexed.unionByName(asked).groupBy("block", "queries").applyInPandas(find, "asked long, first_id long, score double")
    best = lambda by: Window.partitionBy(by).orderBy(F.desc("score"), "id")
    near = near.withColumn("id", F.col("first_id")).withColumn("n", F.row_number().over(best("asked"))).where(F.col("n") <= k + 1)

    # From distinct vectors back to rows.
    named = rows.join(distinct.select("vector", "first_id"), "vector").select("id", "first_id", "asks").distinct()
    smallest = Window.partitionBy("first_id").orderBy("id")
    named_few = named.withColumn("m", F.row_number().over(smallest)).where(F.col("m") <= k + 1).select("first_id", "id")
    per_vector = near.select("asked", "first_id", "score").join(named_few, "first_id")
    per_vector = per_vector.withColumn("n", F.row_number().over(best("asked"))).where(F.col("n") <= k + 1).drop("n", "first_id")
    queries = named.where("asks").select(F.col("id").alias("query_id"), F.col("first_id").alias("asked")).distinct()
    ranked = queries.join(per_vector, "asked").where("id <> query_id").withColumn("rank", F.row_number().over(best("query_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
