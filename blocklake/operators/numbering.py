"""Numbering rows in order without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(values: DataFrame, column: str, name: str) -> DataFrame:
    """The distinct non-NULL values of ``column`` with their 1-based position ``name``.

    Values are sorted in ranges; a value's number is its place in its range plus
    the sizes of the ranges before it. Only those sizes meet in one task.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    in_order = distinct.repartitionByRange(column).sortWithinPartitions(column)
    place = F.monotonically_increasing_id()  # the range in the upper bits, the place in the lower 33
    placed = in_order.select(column, place.alias("place")).withColumn("part", F.shiftright("place", 33)).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    number = F.col("offset") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(offsets, "part").select(column, number.cast("int").alias(name))
