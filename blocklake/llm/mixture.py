"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the mixture over its
share of the corpus. A document appears as often as a Poisson distribution with
that mean says at a point that a hash of its id fixes, so a rerun of any task
gives the same copies, and no task needs to know what the others drew.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocklake.llm.columns import spare_name
from blocklake.session import broadcast_if_small


def source_sizes(docs: DataFrame, source_column: str = "source", text_column: str = "text") -> DataFrame:
    """(source, size): characters per source, with one more for each document,
    so that sources of empty texts have a size too."""
    length = F.coalesce(F.length(text_column), F.lit(0)) + 1
    return docs.groupBy(F.col(source_column).alias("source")).agg(F.sum(length.cast("double")).alias("size"))


def tempered_weights(sizes: DataFrame, power: float) -> DataFrame:
    """(source, weight) with weights in proportion to ``size ** power``.

    1 keeps the corpus as it is, 0 gives every source the same share.
    """
    return sizes.select("source", F.pow("size", F.lit(float(power))).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """(source, rate): how often to repeat each source's documents on average.

    The mixture is ``epochs`` times as long as the corpus. A source without a
    weight, or with one that is NULL or not above 0, has rate 0. NULL is a
    source like any other.
    """
    weights = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    s, w = sizes.alias("s"), weights.alias("w")
    both = s.join(w, F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
        "s.source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")
    )
    totals = both.agg(F.sum("size").alias("all_sizes"), F.sum("weight").alias("all_weights")).first()
    if not totals.all_weights:
        return both.select("source", F.lit(0.0).alias("rate"))
    scale = epochs * totals.all_sizes / totals.all_weights
    return both.select("source", (F.col("weight") * scale / F.col("size")).alias("rate"))


def poisson_counts(rates: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The smallest k whose cumulative Poisson probability exceeds each point."""
    counts = np.zeros(len(rates), dtype=np.int32)
    for rate in np.unique(rates[rates > 0]):
        k = np.arange(1, int(rate + 12 * np.sqrt(rate) + 40))
        log_chance = np.concatenate([[0.0], np.cumsum(np.log(rate / k))]) - rate
        rows = rates == rate
        counts[rows] = np.searchsorted(np.cumsum(np.exp(log_chance)), points[rows], side="right")
    return counts


def replicate(
    docs: DataFrame, rates: DataFrame, seed: int, id_column: str = "doc_id", source_column: str = "source"
) -> DataFrame:
    """``docs``, each row as often as drawn, in random order over all partitions.

    Adds ``copy``, from 1 (replaced if ``docs`` has it). Rows with equal ids are
    drawn alike, and so are equal rows without an id. Sources missing in ``rates`` have rate 0.
    """
    docs = docs.drop("copy")
    rate, order = spare_name(docs, "rate"), spare_name(docs, "place")
    known = broadcast_if_small(rates.select(F.col("source").alias(spare_name(docs, "rated")), F.col("rate").alias(rate)))
    rated = docs.join(known, docs[source_column].eqNullSafe(F.col(known.columns[0])))

    @F.pandas_udf("int")
    def draw(rates: pd.Series, points: pd.Series) -> pd.Series:
        return pd.Series(poisson_counts(rates.to_numpy(), points.to_numpy()))

    whole_row = F.to_json(F.struct(*docs.columns))

    def mixed(before: list[Column], after: list[Column]) -> Column:
        by_id, by_row = (F.xxhash64(F.lit(seed), *before, c, *after) for c in (F.col(id_column), whole_row))
        return F.when(F.col(id_column).isNull(), by_row).otherwise(by_id)

    point = F.shiftrightunsigned(mixed([], []), 11) * F.lit(2.0**-53)
    drawn = rated.select(*docs.columns, draw(F.col(rate), point).alias(rate)).where(F.col(rate) > 0)
    copies = drawn.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(rate))).alias("copy"))
    copies = copies.withColumn(order, mixed([F.lit("place")], [F.col("copy")]))
    return copies.repartition(F.col(order)).sortWithinPartitions(order).drop(order)


def mix(docs: DataFrame, power: float, seed: int) -> DataFrame:
    """One epoch of ``docs`` (doc_id, source, text, ...) at tempered weights."""
    sizes = source_sizes(docs)
    return replicate(docs, repetition_rates(sizes, tempered_weights(sizes, power)), seed)
