"""The trie of conversation beginnings, and what sharing them would save.

A node is a distinct sequence of first turns. Most conversations soon go their
own way, and from there on every beginning is theirs alone. A count-min sketch
of all beginnings proves that for most of them: a cell that was hit once holds
one beginning of one conversation. Those nodes are written where they are;
only beginnings that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocklake.session import new_workspace

WORD = r"[^\x20\x09-\x0D]+"
LEAST_CELLS = 1 << 16
MOST_CELLS = 1 << 27  # two rows of so many bits, 32 MB, are the most that tasks are sent
CELLS_A_BEGINNING = 4
BITMAP_BITS = 1 << 15  # bits of one value of Spark's bitmap functions
IDS_A_PIECE = 1 << 16


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, a, b, words): turns in order, with a 128-bit hash of role
    and text. NULL turn numbers come first; equal ones are ordered by role and text."""
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return filled.withColumn("place", F.row_number().over(order)).select(
        "conv_id",
        "place",
        F.xxhash64("role", "text").alias("a"),
        F.xxhash64(F.lit(1), "text", "role").alias("b"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )


def with_borrowed_heads(turns: DataFrame, family: int = 20, most: int = 4) -> DataFrame:
    """Conversations whose first turns are those of their family's first conversation.

    Conversation c takes its first ``h`` turns, ``h`` being the CRC-32 of c modulo
    ``most``, from conversation ``c - c % family``, and the rest from its own
    turns after the first ``h``. Returns ``turns`` (conv_id, place, ..) with
    places in the new order, and a row with place 0 for every conversation.
    """
    borrowed = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).cast("int")
    convs = turns.select("conv_id").distinct().withColumn("part", F.lit(0))
    columns = ["conv_id", "part", "place", "a", "b", "words"]
    roots = convs.select("conv_id", "part", *(F.lit(0).cast(t).alias(c) for c, t in zip(columns[2:], ("int", "long", "long", "long"))))
    first = turns.where((F.col("conv_id") % family == 0) & (F.col("place") < most)).withColumnRenamed("conv_id", "lender")
    heads = convs.withColumn("lender", F.col("conv_id") - F.col("conv_id") % family).join(first, "lender").where(F.col("place") <= borrowed)
    own = turns.where(F.col("place") > borrowed).withColumn("part", F.lit(1))
    every = roots.unionByName(heads.select(*columns)).unionByName(own.select(*columns))
    order = Window.partitionBy("conv_id").orderBy("part", "place")
    return every.select("conv_id", (F.row_number().over(order) - 1).alias("place"), "a", "b", "words")


def beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, size, words, a, b, up_a, up_b, end_a, end_b) for every
    beginning of every conversation in ``turns`` (conv_id, place from 0, a, b, words).

    A beginning is named by the XOR of its turns' hashes, each mixed with its
    place; ``up`` names it without its last turn, ``end`` the whole conversation.
    """
    at_root = F.col("place") == 0
    placed = turns.select(
        "conv_id",
        "place",
        "words",
        F.when(at_root, 0).otherwise(F.xxhash64("place", "a", "b")).alias("own_a"),
        F.when(at_root, 0).otherwise(F.xxhash64("b", "a", "place")).alias("own_b"),
    )
    conv = Window.partitionBy("conv_id").orderBy("place")
    so_far, whole = conv.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("conv_id")
    named = placed.select(
        "*",
        F.max("place").over(whole).alias("size"),
        *(F.bit_xor(f"own_{c}").over(so_far).alias(c) for c in "ab"),
        *(F.bit_xor(f"own_{c}").over(whole).alias(f"end_{c}") for c in "ab"),
    )
    up = [F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c in "ab"]
    return named.select("conv_id", F.col("place").alias("depth"), "size", "words", "a", "b", *up, "end_a", "end_b")


def crowded_cells(names: DataFrame, cells: int) -> list[np.ndarray]:
    """One bit for each cell of a two-row count-min sketch of ``names`` (a, b):
    set if more than one row fell there."""
    spots = names.select(F.explode(F.array(*(F.struct(F.lit(i).alias("line"), F.pmod(c, F.lit(cells)).alias("cell")) for i, c in enumerate("ab")))).alias("s"))
    crowded = spots.groupBy("s.line", "s.cell").count().where("count > 1")
    bitmaps = crowded.groupBy("line", F.shiftright("cell", 15).alias("piece")).agg(
        F.bitmap_construct_agg(F.col("cell") % BITMAP_BITS).alias("bits")
    )
    lines = [np.zeros(cells // 8, np.uint8) for _ in "ab"]
    for row in bitmaps.toLocalIterator():
        part = lines[row.line][row.piece * BITMAP_BITS // 8 :][: BITMAP_BITS // 8]
        part[:] = np.frombuffer(row.bits, np.uint8)[: len(part)]
    return lines


def screen(rows: DataFrame, cells: int) -> DataFrame:
    """Add ``shared``, ``up_shared`` and ``end_shared`` to :func:`beginnings`: false
    where the sketch proves that only one conversation begins so."""
    sketch = rows.sparkSession.sparkContext.broadcast(crowded_cells(rows.select("a", "b"), cells))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = []
            for prefix in ("", "up_", "end_"):
                seen = np.ones(batch.num_rows, bool)
                for line, name in zip(sketch.value, "ab"):
                    cell = batch.column(batch.schema.get_field_index(prefix + name)).to_numpy() % cells
                    seen &= (line[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
                flags.append(pa.array(seen))
            yield pa.record_batch([*batch.columns, *flags], [*batch.schema.names, "shared", "up_shared", "end_shared"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{fields}, shared boolean, up_shared boolean, end_shared boolean")


def joined_ids_sha256(members: DataFrame) -> DataFrame:
    """(a, b, sha256): SHA-256 of each node's ids in ``members`` (a, b, conv_id),
    ascending and comma-joined. Ids are first joined to pieces wherever they lie
    in sorted order, so a node with very many of them is spread over tasks."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            cuts = np.union1d(np.concatenate([[0], cuts, [len(a)]]), np.arange(0, len(a), IDS_A_PIECE)).astype(np.int64)
            texts = [",".join(map(str, ids[low:high].tolist())) for low, high in zip(cuts, cuts[1:])]
            first = cuts[:-1]
            yield pa.record_batch([pa.array(a[first]), pa.array(b[first]), pa.array(ids[first]), pa.array(texts)], ["a", "b", "id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, text in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if key == (a, b):
                    state.update(b"," + text.encode())
                    continue
                if key is not None:
                    done.append((*key, state.hexdigest()))
                key, state = (a, b), hashlib.sha256(text.encode())
            yield _digests(done)
        if key is not None:
            yield _digests([(*key, state.hexdigest())])

    ordered = members.select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    pieces = ordered.mapInArrow(join, "a long, b long, id long, ids string")
    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "id").mapInArrow(digest, "a long, b long, sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    types = {"a": pa.int64(), "b": pa.int64(), "sha256": pa.string()}
    return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def _children(column: Column) -> Column:
    return F.coalesce(column, F.lit(0)).cast("long")


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """One row for every node of the trie of ``turns`` (conv_id, place from 0, a, b, words).

    conv_id: the smallest conversation that begins so; depth; parent_conv_id;
    n_convs: how many begin so; n_children; n_leaves: childless nodes in the
    subtree; saved_tokens: words that needn't be read again if every shared
    turn of the subtree were read once; ends_sha256: digest of the ids of the
    conversations that end here. No turns give no rows.
    """
    spark = turns.sparkSession
    folder = new_workspace(spark, "prefix-trie")
    beginnings(turns).write.parquet(f"{folder}/beginnings")
    rows = spark.read.parquet(f"{folder}/beginnings")
    cells = min(max(LEAST_CELLS, 1 << (CELLS_A_BEGINNING * rows.count()).bit_length()), MOST_CELLS)
    screen(rows, cells).write.parquet(f"{folder}/screened")
    rows = spark.read.parquet(f"{folder}/screened")
    alone, maybe = rows.where("NOT shared"), rows.where("shared")

    ends_here = F.col("depth") == F.col("size")
    no_ids = F.sha2(F.lit("").cast("binary"), 256)
    nodes = maybe.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.first(c).alias(c) for c in ("depth", "words", "up_a", "up_b", "up_shared")),
        F.count(F.lit(1)).alias("n_convs"),
    )
    up = ["up_a", "up_b"]
    births = nodes.where("depth > 0").select(*up).unionByName(alone.where("up_shared").select(*up))
    children = births.groupBy(*up).agg(F.count(F.lit(1)).alias("n_children")).toDF("a", "b", "n_children")
    nodes.join(children, ["a", "b"], "left").withColumn("n_children", _children(F.col("n_children"))).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    # A node's share in the sums of its subtree travels up along its smallest conversation.
    shares = nodes.select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    carried = maybe.join(shares, ["conv_id", "depth"], "left").select(
        "a",
        "b",
        (F.coalesce(F.sum("leaf").over(below), F.lit(0)) + (~F.col("end_shared")).cast("long")).alias("leaves"),
        F.coalesce(F.sum("saved").over(below), F.lit(0)).alias("saved"),
    )
    sums = carried.groupBy("a", "b").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = joined_ids_sha256(maybe.where(ends_here))
    grouped = nodes.join(sums, ["a", "b"]).join(ends, ["a", "b"], "left").withColumn("ends_sha256", F.coalesce("sha256", no_ids))

    one = lambda c, name: c.cast("long").alias(name)
    single = alone.select(
        *("conv_id", "depth", "up_a", "up_b", "up_shared"),
        one(F.lit(1), "n_convs"),
        one(~ends_here, "n_children"),
        one(F.lit(1), "n_leaves"),
        one(F.lit(0), "saved_tokens"),
        F.when(ends_here, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(no_ids).alias("ends_sha256"),
    )
    every = single.unionByName(grouped.select(*single.columns))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    below_shared = every.where("up_shared AND depth > 0").join(parents, up)
    rest = every.where("NOT up_shared OR depth = 0").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    columns = ["conv_id", one(F.col("depth"), "depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return below_shared.select(*columns).unionByName(rest.select(*columns))
