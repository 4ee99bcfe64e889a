"""Near-duplicate texts by SimHash fingerprints and a binary trie self-join.

A text's fingerprint has 64 bits; bit i is set when it is set in more than
half of the text's shingle hashes. Two texts are linked when their fingerprints
differ in at most ``max_bits`` bits, and linked texts form one group.

The fingerprints form a binary trie, one bit a level. Comparing the trie with
itself means walking pairs of nodes downward together: a pair that takes
different branches spends one bit of the error budget, and a pair that has
spent it all is dropped with everything below it. The top levels of the trie
are dealt over tasks as node pairs, the rest is walked inside a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklake.operators.components import component_labels
from blocklake.session import new_workspace

SEED = 42
NODE_CAPACITY = 1 << 21  # fingerprints of one trie node that a task holds at once
LEAST_NODE_BITS = 4
WALK_BLOCK = 1 << 18  # node pairs walked at once
LEAF_PAIRS = 32  # below this many pairs, comparing all is cheaper than walking on
BITS_BLOCK = 1 << 17


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit integer.

    A-Z count as lower case and words are split at ASCII white space. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
    else:
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-shingle_words].tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b], SEED) for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist())]
    packed = np.array(hashes, dtype=np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(packed), BITS_BLOCK):
        ones += np.unpackbits(packed[at : at + BITS_BLOCK], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(packed)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint) for every row of ``docs``; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text")).mapInArrow(
        run, "id long, fingerprint long"
    )


def close_pairs(a: np.ndarray, b: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j) with a[i] and b[j] at most ``max_bits`` bits apart.

    Both arrays are sorted, distinct uint64. Pairs come in bounded blocks. When
    ``a is b``, mirrored node pairs are walked once.
    """
    same = a is b
    # Each entry: trie level and, for many node pairs, both index ranges and the bits spent.
    todo = [(0, np.array([[0], [len(a)], [0], [len(b)], [0]], dtype=np.int64))]
    while todo:
        level, nodes = todo.pop()
        if nodes.shape[1] > WALK_BLOCK:
            todo += [(level, part) for part in np.array_split(nodes, nodes.shape[1] // WALK_BLOCK + 1, axis=1)]
            continue
        size = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
        leaf = (size <= LEAF_PAIRS) | (level == 64)
        yield from _compare(a, b, nodes[:, leaf], max_bits)
        nodes = nodes[:, ~leaf]
        if not nodes.shape[1]:
            continue
        a_low, a_high, b_low, b_high, spent = nodes
        a_cut, b_cut = _branch(a, a_low, level), _branch(b, b_low, level)
        a_cut, b_cut = np.clip(a_cut, a_low, a_high), np.clip(b_cut, b_low, b_high)
        below = np.concatenate(
            [
                (a_low, a_cut, b_low, b_cut, spent),
                (a_cut, a_high, b_cut, b_high, spent),
                (a_low, a_cut, b_cut, b_high, spent + 1),
                (a_cut, a_high, b_low, b_cut, spent + 1),
            ],
            axis=1,
        )
        keep = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        if same:
            keep &= below[0] <= below[2]
        todo.append((level + 1, below[:, keep]))


def _branch(values: np.ndarray, low: np.ndarray, level: int) -> np.ndarray:
    """Where, in nodes that begin at ``low``, the values with bit ``level`` set begin."""
    bit = np.uint64(1 << (63 - level))
    return np.searchsorted(values, (values[low] & ~np.uint64((1 << (64 - level)) - 1 & (1 << 64) - 1)) | bit)


def _compare(a, b, nodes, max_bits) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare all values of each node pair; level-64 nodes hold one value each."""
    width = nodes[3] - nodes[2]
    size = (nodes[1] - nodes[0]) * width
    if not size.sum():
        return
    pair = np.repeat(np.arange(len(size)), size)
    within = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
    i = nodes[0][pair] + within // width[pair]
    j = nodes[2][pair] + within % width[pair]
    close = np.bitwise_count(a[i] ^ b[j]) <= max_bits
    yield i[close], j[close]


def spanning_links(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what all close pairs connect, at most one per value.

    Returns positions in ``a`` followed by ``b`` (only ``a`` when ``a is b``).
    """
    shift = 0 if a is b else len(a)
    root = np.arange(shift + len(b))
    for i, j in close_pairs(a, b, max_bits):
        j = j + shift
        while len(i):
            low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
            apart = low != high
            i, j = i[apart], j[apart]
            root[high[apart]] = low[apart]
            while True:
                above = root[root]
                if np.array_equal(above, root):
                    break
                root = above
    linked = np.flatnonzero(root != np.arange(len(root)))
    return linked, root[linked]


def trie_links(prints: DataFrame, max_bits: int, node_capacity: int = NODE_CAPACITY) -> DataFrame:
    """(src, dst) links between the ids of ``prints`` (id, fingerprint), whose
    fingerprints are distinct; together they connect exactly the ids that links
    of at most ``max_bits`` bits connect.

    The trie's top levels are cut so that an average node fits one task. A node
    that holds more is cut into blocks, and each pair of blocks is a task.
    """
    bits = max(LEAST_NODE_BITS, math.ceil(math.log2(max(prints.count(), 1) / node_capacity)))
    masks = [m for m in range(1 << bits) if m.bit_count() <= max_bits]
    node = F.shiftrightunsigned("fingerprint", 64 - bits).cast("int")
    blocks = prints.groupBy(node.alias("node")).agg(F.ceil(F.count(F.lit(1)) / node_capacity).cast("int").alias("blocks"))
    blocks = F.broadcast(blocks)  # one row per node: at most 2 ** bits
    dealt = (
        prints.withColumn("node", node)
        .join(blocks, "node")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
        .select("id", "fingerprint", "node", "block", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
        .withColumn("other", F.col("node").bitwiseXOR(F.col("mask")))
        .join(blocks.select(F.col("node").alias("other"), F.col("blocks").alias("other_blocks")), "other")
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)))
    )
    own, other = F.struct("node", "block"), F.struct(F.col("other").alias("node"), F.col("other_block").alias("block"))
    dealt = dealt.select(
        "id", "fingerprint", F.least(own, other).alias("first"), F.greatest(own, other).alias("second"), (own > other).alias("side")
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(key=group["fingerprint"].to_numpy().view(np.uint64)).sort_values(["side", "key"])
        ids, keys = group["id"].to_numpy(), group["key"].to_numpy()
        split = int((~group["side"]).sum())
        if group["itself"].iloc[0]:
            left, right = spanning_links(keys, keys, max_bits)
        else:
            left, right = spanning_links(keys[:split], keys[split:], max_bits)
        return pd.DataFrame({"src": ids[left], "dst": ids[right]})

    return (
        dealt.withColumn("itself", F.col("first") == F.col("second"))
        .groupBy("first", "second")
        .applyInPandas(link, "src long, dst long")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among all texts that a chain of links
    reaches. Exact copies meet once in the join, as one distinct fingerprint.
    Empty and NULL texts have fingerprint 0 and link like any other. Rows with
    a NULL id get the group of their text's fingerprint, NULL if it has no id.
    """
    folder = new_workspace(docs.sparkSession, "simhash")
    fingerprints(docs, shingle_words, id_column, text_column).write.parquet(folder)
    prints = docs.sparkSession.read.parquet(folder)
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    known = distinct.where("first_id IS NOT NULL").select(F.col("first_id").alias("id"), "fingerprint")
    labels = component_labels(trie_links(known, max_bits)).withColumnRenamed("node", "first_id")
    groups = distinct.join(labels, "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
