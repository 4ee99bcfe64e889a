"""Allow and block rules on URL prefixes, matched by a sort-merge range join.

A rule has a host and a path. It fits the host and its subdomains when the
URL's path starts with the rule's path. Hosts are written backwards, so that a
rule is a prefix of the keys it fits, and thus an interval in their sort order.
URLs and rules are cut into the same key ranges; in each range one sweep in key
order keeps a stack of the rules that are open, each inside the one below it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocklake.llm.columns import spare_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CUTS_SAMPLED_PER_RANGE = 40
BEYOND = "\U0010ffff"  # sorts after every other character


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; '' without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column, path: Column) -> Column:
    """Backward host, a separator that sorts first, and the path."""
    return F.concat(F.reverse(F.concat(F.lit("."), host)), F.lit("\0"), path)


def match(urls: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """``urls`` with host, path, rule and verdict (columns of these names are replaced).

    ``rules``: (host, path, verdict). The longest fitting rule, host and path
    together, decides; between equally long ones the longer host, then the
    smaller verdict. ``rule`` is its host and path, NULL when none fits, and the
    verdict is then ``default``. Rules with a NULL field are left out.

    Each distinct host and path is judged once, at its host and every parent
    domain. Neither side needs to fit in memory.
    """
    spark = urls.sparkSession
    keep = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    source = spare_name(urls, "source_url")
    named = urls.withColumn(source, F.col(url_column)).select(
        *keep, url_host(F.col(source)).alias("host"), url_path(F.col(source)).alias("path")
    )
    places = named.select("host", "path").distinct()
    labels = F.split("host", r"\.", -1)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    probes = places.select("host", "path", F.explode(parents).alias("parent")).select(
        "host", "path", _key(F.col("parent"), F.col("path")).alias("key")
    )
    rules = rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    rules = rules.withColumn("key", _key(F.col("host"), F.col("path")))

    cuts = _range_cuts(probes.select("key"))
    shared = spark.sparkContext.broadcast(cuts)

    @F.pandas_udf("int")
    def url_range(keys: pd.Series) -> pd.Series:
        # A key that fills several ranges is dealt over all of them.
        low = [bisect_left(shared.value, k) for k in keys]
        high = [bisect_right(shared.value, k) for k in keys]
        return pd.Series([a + (i % (b - a + 1)) for i, (a, b) in enumerate(zip(low, high))], dtype="int32")

    @F.pandas_udf("array<int>")
    def rule_ranges(keys: pd.Series) -> pd.Series:
        cuts = shared.value
        return pd.Series([np.arange(bisect_left(cuts, k), bisect_right(cuts, k + BEYOND) + 1, dtype=np.int32) for k in keys])

    both = probes.select(url_range("key").alias("range"), "key", F.lit(True).alias("is_url"), "host", "path", F.lit("").alias("verdict")).unionByName(
        rules.select(F.explode(rule_ranges("key")).alias("range"), "key", F.lit(False).alias("is_url"), "host", "path", "verdict")
    )
    swept = (
        both.repartition(len(cuts) + 1, "range")
        .sortWithinPartitions("range", "key", "is_url")
        .mapInPandas(_sweep, "host string, path string, rule_host string, rule_path string, verdict string")
    )
    length = F.length("rule_host") + F.length("rule_path")
    best = swept.groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), F.struct(length, F.length("rule_host"))).alias("best")
    )
    return named.join(best, ["host", "path"], "left").select(
        *keep, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def _range_cuts(keys: DataFrame) -> list[str]:
    """Sorted keys that cut the rest into about even ranges, one per shuffle partition.

    They come from a sample whose size depends only on the number of ranges.
    They decide where work is done, not what it gives.
    """
    ranges = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = ranges * CUTS_SAMPLED_PER_RANGE
    sample = keys.select("key", F.xxhash64("key").alias("h")).orderBy("h").limit(wanted).select("key")
    found = sorted(r.key for r in sample.collect())
    return [found[len(found) * k // ranges] for k in range(1, ranges)] if found else []


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order of range and key, rules before URLs of the same key."""
    now, open_rules = None, []
    for batch in batches:
        out = []
        for place, key, is_url, host, path, verdict in zip(*(batch[c].tolist() for c in ("range", "key", "is_url", "host", "path", "verdict"))):
            if place != now:
                now, open_rules = place, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if not is_url:
                open_rules.append((key, host, path, verdict))
            elif open_rules:
                out.append((host, path, *open_rules[-1][1:]))
        yield pd.DataFrame(out, columns=["host", "path", "rule_host", "rule_path", "verdict"])
