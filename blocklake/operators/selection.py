"""Choosing the feeds that are worth listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklake.operators.listings import NO_SPACE


def choose_feeds(listed: DataFrame, most: int) -> DataFrame:
    """Pick up to ``most`` feeds, each time the one with the most hosts that no
    earlier pick has (the smallest source_id among equals).

    ``listed`` are (source_id, url) of any multiplicity. Letter case is ignored,
    and entries that can't be a host are left out. Returns pick, source_id,
    new_hosts and covered (the sum so far).

    Hosts are counted once by the set of feeds that list them. Every pick then
    reads those counts, never the hosts again.
    """
    hosts = listed.select("source_id", F.lower("url").alias("host"))
    hosts = hosts.where(F.col("host").rlike(NO_SPACE) & ~F.col("host").rlike("[#|^]"))
    by_host = hosts.groupBy("host").agg(F.array_sort(F.collect_set("source_id")).alias("sources"))
    uncovered = by_host.groupBy("sources").agg(F.count(F.lit(1)).alias("hosts")).checkpoint()
    picks, covered = [], 0
    while len(picks) < most:
        gains = uncovered.select(F.explode("sources").alias("source_id"), "hosts").groupBy("source_id").agg(F.sum("hosts").alias("new"))
        best = gains.orderBy(F.desc("new"), "source_id").first()
        if best is None:
            break
        covered += best.new
        picks.append((len(picks) + 1, best.source_id, best.new, covered))
        uncovered = uncovered.where(~F.array_contains("sources", best.source_id))
    return listed.sparkSession.createDataFrame(picks, "pick int, source_id long, new_hosts long, covered long")
