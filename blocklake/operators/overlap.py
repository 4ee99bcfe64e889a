"""Host-set overlap between feeds: exact co-occurrence, MinHash similarity
and clusters of overlapping feeds.

The exact overlap of feed host sets is the sparse product ``A^T A`` of the
host x feed incidence matrix. It is computed without joining hosts to hosts
or emitting pairs of rows:

1. each host's set of feeds becomes a sorted array of feed indexes (its size
   is bounded by the number of feeds, not by rows);
2. hosts with the same feed set are counted together (map-side partial
   aggregation, so a feed set shared by millions of hosts is one row);
3. each partition multiplies its weighted incidence block with numpy in
   fixed-size tiles and emits partial (feed_a, feed_b, shared) counts;
4. a final aggregation sums the partial counts.

Memory per task is bounded by the batch size times the tile width.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklake.operators.numbering import numbered
from blocklake.session import broadcast_if_small

# The partition function below is the only Python that runs inside tasks.
# Shipping this module by value lets executors run it without the package
# installed; numpy and pandas are all it needs there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE = 1024
PAIR_SCHEMA = "a long, b long, shared long"


def feed_index(pairs: DataFrame, member: str = "source_id") -> DataFrame:
    """Dense 0-based index ``idx`` of each distinct member, marked for broadcast
    if there are few enough."""
    index = numbered(pairs, member, "place").select(member, (F.col("place") - F.lit(1)).alias("idx"))
    return broadcast_if_small(index)


def _pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        if pdf.empty:
            continue
        members = pdf["members"].to_numpy()
        weights = pdf["weight"].to_numpy(dtype=np.float64)
        lengths = np.fromiter((len(m) for m in members), dtype=np.int64, count=len(members))
        rows = np.repeat(np.arange(len(members)), lengths)
        cols = np.concatenate([np.asarray(m, dtype=np.int64) for m in members])
        tiles = np.unique(cols // TILE)
        out = []
        for ti in tiles:
            sel_i = (cols // TILE) == ti
            xi = np.zeros((len(members), TILE), dtype=np.float64)
            xi[rows[sel_i], cols[sel_i] - ti * TILE] = 1.0
            xiw = xi * weights[:, None]
            for tj in tiles[tiles >= ti]:
                sel_j = (cols // TILE) == tj
                xj = np.zeros((len(members), TILE), dtype=np.float64)
                xj[rows[sel_j], cols[sel_j] - tj * TILE] = 1.0
                block = xiw.T @ xj
                a, b = np.nonzero(block)
                a_glob = a + ti * TILE
                b_glob = b + tj * TILE
                keep = a_glob < b_glob
                if keep.any():
                    out.append(
                        pd.DataFrame(
                            {
                                "a": a_glob[keep].astype(np.int64),
                                "b": b_glob[keep].astype(np.int64),
                                "shared": np.rint(block[a[keep], b[keep]]).astype(np.int64),
                            }
                        )
                    )
        if out:
            yield pd.concat(out, ignore_index=True)


def cooccurrence(memberships: DataFrame) -> DataFrame:
    """Pairwise co-occurrence counts from distinct (item, idx) rows.

    Returns (a, b, shared) for a < b with shared > 0: the number of items whose
    member set holds both a and b.
    """
    sets = memberships.groupBy("item").agg(F.array_sort(F.collect_set("idx")).alias("members"))
    weighted = sets.where(F.size("members") >= 2).groupBy("members").agg(F.count(F.lit(1)).alias("weight"))
    partial = weighted.mapInPandas(_pair_counts, PAIR_SCHEMA)
    return partial.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def exact_overlap(host_sets: DataFrame) -> DataFrame:
    """Exact overlap of feed host sets.

    ``host_sets`` holds distinct (source_id, url). Returns one row per pair of
    feeds sharing at least one url: source_a < source_b, shared, jaccard.
    """
    host_sets = host_sets.checkpoint()  # read three times below
    index = feed_index(host_sets)
    sizes = host_sets.groupBy("source_id").agg(F.count(F.lit(1)).alias("size"))
    memberships = host_sets.join(index, "source_id").select(F.col("url").alias("item"), "idx")
    pairs = cooccurrence(memberships)
    ia = index.select(F.col("idx").alias("a"), F.col("source_id").alias("source_a"))
    ib = index.select(F.col("idx").alias("b"), F.col("source_id").alias("source_b"))
    sa = sizes.select(F.col("source_id").alias("source_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("source_id").alias("source_b"), F.col("size").alias("size_b"))
    out = pairs.join(ia, "a").join(ib, "b").join(sa, "source_a").join(sb, "source_b")
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return out.select("source_a", "source_b", "shared", (F.col("shared") / union).alias("jaccard"))


# ------------------------------------------------------------------ MinHash

MINHASH_BINS = 1 << 16


def minhash_signatures(host_sets: DataFrame, bins: int = MINHASH_BINS) -> DataFrame:
    """One-permutation MinHash: each url hashes to a bin and a value; a feed's
    signature keeps the smallest value per non-empty bin. A plain grouped
    minimum, so it aggregates map-side at any feed size.

    Returns (source_id, bin, minval) with at most ``bins`` rows per feed.
    """
    h = F.xxhash64(F.col("url"))
    return host_sets.select(
        "source_id", F.pmod(h, F.lit(bins)).alias("bin"), F.xxhash64(F.col("url"), F.lit("minhash")).alias("val")
    ).groupBy("source_id", "bin").agg(F.min("val").alias("minval"))


def minhash_similarity(host_sets: DataFrame, min_estimate: float = 0.0, bins: int = MINHASH_BINS) -> DataFrame:
    """Estimated Jaccard similarity of feed host sets from MinHash signatures.

    est = bins where both signatures hold the same minimum / bins non-empty in
    either signature. Only signatures are compared, never the host sets.
    Returns source_a < source_b, est_jaccard for pairs with any match and an
    estimate of at least ``min_estimate``.
    """
    sig = minhash_signatures(host_sets, bins).checkpoint()
    index = feed_index(sig)
    sig = sig.join(index, "source_id")
    matches = cooccurrence(sig.select(F.struct("bin", "minval").alias("item"), "idx")).withColumnRenamed(
        "shared", "matches"
    )
    both = cooccurrence(sig.select(F.col("bin").alias("item"), "idx")).withColumnRenamed("shared", "both_nonempty")
    filled = sig.groupBy("idx").agg(F.count(F.lit(1)).alias("filled"))
    fa = filled.select(F.col("idx").alias("a"), F.col("filled").alias("filled_a"))
    fb = filled.select(F.col("idx").alias("b"), F.col("filled").alias("filled_b"))
    est = (
        matches.join(both, ["a", "b"])
        .join(fa, "a")
        .join(fb, "b")
        .select(
            "a",
            "b",
            (F.col("matches") / (F.col("filled_a") + F.col("filled_b") - F.col("both_nonempty"))).alias("est_jaccard"),
        )
    )
    ia = index.select(F.col("idx").alias("a"), F.col("source_id").alias("source_a"))
    ib = index.select(F.col("idx").alias("b"), F.col("source_id").alias("source_b"))
    out = est.where(F.col("est_jaccard") >= F.lit(min_estimate)).join(ia, "a").join(ib, "b")
    return out.select("source_a", "source_b", "est_jaccard")
