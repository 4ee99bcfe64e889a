"""Near-duplicate texts by word-shingle Jaccard similarity, joined on parity sketches.

A text's set holds the hashes of its distinct shingles. Its parity sketch has
one bit per hash bucket, flipped by every shingle that falls there. Two
sketches can differ in no more bits than the sets differ in shingles, because
what both sets hold flips the same bits in both. Long texts have wider sketches,
since one with few bits looks close to any other.

Sets of similar size meet in a size band. There a similar pair differs in at
most ``k`` shingles, so of more than ``k`` blocks that a sketch is cut into,
some block is equal in both. Equal blocks find the candidates, whole sketches
rule most of them out, and the shingle sets decide the rest.

Texts with equal sets count as one throughout. Candidates of one block are
compared in bounded slices, and only the closest few partners of each text go
on to the exact check; linked texts drop out, and the rest is compared again
with more partners until none is left unchecked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklake.operators.components import component_labels
from blocklake.session import broadcast_if_small, new_workspace

SKETCH_BITS, MOST_SKETCH_BITS = 1024, 1 << 15  # powers of two
SLICE = 2048  # sets of one block that a task compares with another such slice at once
SPARE_BLOCKS = 0.4  # blocks beyond k + 1, as a share of them, so that blocks with few shingles can be left out
REMEMBERED_SETS = 1 << 20  # sets whose blocks a task will not send twice
FIRST_PARTNERS = 4
BASE = 0x9E3779B97F4A7C15  # any large odd number


def _scramble(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; different values stay different."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


UP, DOWN = _powers(BASE, 1 << 16), _powers(pow(BASE, -1, 1 << 64), 1 << 16)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of a UTF-8 text, in order.

    A-Z count as lower case and words are split at ASCII white space. A word's
    letters are the coefficients of a polynomial in BASE, so all words of a text
    are hashed at once: powers of BASE run over the whole text, and each word's
    sum is divided by the power at its start.
    """
    letters = np.frombuffer(text.lower(), np.uint8)
    space = (letters - np.uint8(9) < 5) | (letters == 32)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(letters) and not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    if len(ends) < len(starts):
        ends = np.append(ends, len(letters))
    count = len(letters)
    up, down = (UP, DOWN) if count <= len(UP) else (_powers(BASE, count), _powers(int(DOWN[0]), count))
    # White space after a word counts as zeros; the word's length tells them from zero letters.
    sums = np.add.reduceat(up[:count] * (letters * ~space), starts)
    return _scramble(sums * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a UTF-8 text.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    shingles = words[:count]
    for place in range(1, width):
        shingles = _scramble(shingles * np.uint64(BASE) + words[place : place + count])
    shingles = np.sort(shingles)
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def set_id(shingles: np.ndarray) -> int:
    """One signed 64-bit name for a set of shingles."""
    value = xxhash.xxh64_intdigest(shingles.tobytes())
    return value - (1 << 64) if value >> 63 else value


def parity_sketch(shingles: np.ndarray) -> bytes:
    """The set's sketch, with two bits or more for each shingle between the two limits."""
    bits = min(max(SKETCH_BITS, 1 << (2 * len(shingles)).bit_length()), MOST_SKETCH_BITS)
    flips = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % bits, minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def same_width(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words, all as wide as the narrowest: the XOR of
    a sketch's halves is the set's sketch of half the width."""
    width = min(map(len, sketches))
    narrow = [
        s if len(s) == width else np.bitwise_xor.reduce(np.frombuffer(s, np.uint8).reshape(-1, width)).tobytes() for s in sketches
    ]
    return np.frombuffer(b"".join(narrow), np.uint64).reshape(len(sketches), -1)


def most_different(size: int, other: int, percent: int) -> int:
    """How many shingles two similar sets of these sizes can differ in."""
    return (size + other) * (100 - percent) // (100 + percent)


def bands(size: int, percent: int) -> list[tuple[int, int]]:
    """(number, largest size) of the size bands in which a set looks for partners:
    its own band, and the next one if a similar set there can be larger."""
    number, low = 0, 1
    while True:
        high = max(low + 1, low * 3 // 2, -(-low * 100 // percent))
        if size < high:
            after = max(high + 1, high * 3 // 2, -(-high * 100 // percent))
            near = [(number, high - 1)]
            return near + [(number + 1, after - 1)] if 100 * size >= percent * high else near
        number, low = number + 1, high


def blocks(shingles: np.ndarray, band: int, largest: int, percent: int) -> np.ndarray:
    """Names of the sketch blocks by which a set is found in a band.

    Each block is named by the XOR of its shingles' hashes, as a parity sketch
    with one bit for every hash would be. With ``spare`` more blocks than
    needed, a similar pair shares ``spare + 1`` of them; so each set can leave
    out its ``spare`` blocks with the fewest shingles and still share one.
    """
    k = most_different(largest, largest, percent)
    if k == 0:  # only equal sets are similar
        return np.empty(0, np.int64)
    count = k + 1 + int(SPARE_BLOCKS * (k + 1))
    block = (shingles % np.uint64(count)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    held = np.bincount(block, minlength=count)
    filled = np.flatnonzero(held)
    names = np.zeros(count, np.uint64)
    names[filled] = np.bitwise_xor.reduceat(shingles[order], (np.cumsum(held) - held)[filled])
    fullest = np.argsort(-held, kind="stable")[: k + 1]
    salt = (fullest.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)
    mixed = (names[fullest] ^ salt) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.col(text_column).cast("binary")
    return docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))


def text_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """(id, text_hash, size, set, sketch) for each of ``texts`` (id, text, text_hash)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, sketches = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py() or b"", shingle_words)
                sizes.append(len(shingles))
                names.append(set_id(shingles))
                sketches.append(parity_sketch(shingles))
            columns = [pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(sketches, pa.binary())]
            yield pa.record_batch([batch.column(0), batch.column(2), *columns], ["id", "text_hash", "size", "set", "sketch"])

    return texts.mapInArrow(run, "id long, text_hash long, size long, set long, sketch binary")


def block_rows(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(block, set) for every block of every text's sketch; a task sends the
    blocks of equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            found, names = [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py() or b"", shingle_words)
                name = set_id(shingles)
                if not len(shingles) or name in sent:
                    continue
                if len(sent) >= REMEMBERED_SETS:
                    sent.clear()
                sent.add(name)
                for band, largest in bands(len(shingles), percent):
                    found.append(blocks(shingles, band, largest, percent))
                    names.append(np.full(len(found[-1]), name))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(found)), pa.array(np.concatenate(names))], ["block", "set"])

    return texts.mapInArrow(run, "block long, set long")


def _runs(batches: Iterator[pa.RecordBatch], keys: int, most: int) -> Iterator[tuple[np.ndarray, pa.RecordBatch, bool]]:
    """Cut sorted rows into runs of two or more with equal values in the first ``keys`` columns.

    Yields (key, rows, last); a run longer than ``most`` comes in parts, of
    which only the last is marked so.
    """
    held: pa.RecordBatch | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        held = batch if held is None else pa.concat_batches([held, batch])
        values = np.stack([held.column(i).to_numpy() for i in range(keys)])
        cuts = np.concatenate([[0], np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1])
        repeated = np.flatnonzero(np.diff(cuts) > 1)
        for low, high in zip(cuts[repeated].tolist(), cuts[repeated + 1].tolist()):
            for at in range(low, high, most):
                yield values[:, low], held.slice(at, min(most, high - at)), at + most >= high
        low = int(cuts[-1])
        while held.num_rows - low > most:
            yield values[:, -1], held.slice(low, most), False
            low += most
        held = held.slice(low)
    if held is not None and held.num_rows > 1:
        yield np.array([held.column(i)[0].as_py() for i in range(keys)]), held, True


def candidate_groups(rows: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """(grp, part, set): sets that share a block, for every block in more than one set.

    Blocks shared by exactly the same sets give one group. A group of more than
    ``slice_size`` sets is numbered in parts of that size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int, np.ndarray]] = []
        current, part, held = None, 0, 0
        for key, rows, last in _runs(batches, 1, slice_size):
            sets = np.unique(rows.column(1).to_numpy())
            if current != key[0]:
                current, part = key[0], 0
            if part or not last:
                out.append((int(key[0]), part, sets))
            elif len(sets) > 1:
                out.append((set_id(sets), 0, sets))
            part += 1
            held += len(sets)
            if held > 100_000:
                yield _group_batch(out)
                out, held = [], 0
        if out:
            yield _group_batch(out)

    dealt = rows.repartition("block").sortWithinPartitions("block", "set")
    return dealt.mapInArrow(run, "grp long, part int, set long").distinct()


def _group_batch(groups: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    sizes = [len(g[2]) for g in groups]
    return pa.record_batch(
        [
            pa.array(np.repeat(np.array([g[0] for g in groups], np.int64), sizes)),
            pa.array(np.repeat(np.array([g[1] for g in groups], np.int32), sizes)),
            pa.array(np.concatenate([g[2] for g in groups]) if groups else np.empty(0, np.int64)),
        ],
        ["grp", "part", "set"],
    )


def close_partners(
    sizes: np.ndarray, labels: np.ndarray, sketches: np.ndarray, split: int, partners: int, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """For each row the ``partners`` closest rows that may be similar and are not linked yet.

    Yields (left rows, right rows, whether some row has more). Rows from
    ``split`` on are compared with those before it; with ``split`` 0, all with all.
    """
    right = np.arange(len(sizes)) if split == 0 else np.arange(split)
    step = max(1, (1 << 21) // max(1, len(right) * sketches.shape[1]))
    for low in range(split, len(sizes), step):
        left = np.arange(low, min(low + step, len(sizes)))
        total = sizes[left, None] + sizes[None, right]
        budget = total * (100 - percent) // (100 + percent)
        differ = np.bitwise_count(sketches[left, None] ^ sketches[None, right]).sum(axis=2, dtype=np.int64)
        may = (labels[left, None] != labels[None, right]) & (differ <= budget)
        may &= np.abs(sizes[left, None] - sizes[None, right]) <= budget
        if split == 0:
            may &= left[:, None] > right
        if not may.any():
            continue
        more = False
        if may.shape[1] > partners:
            counts = may.sum(axis=1)
            more = bool((counts > partners).any())
            if more:
                differ = np.where(may, differ, 1 << 40)
                nearest = np.argpartition(differ, partners - 1, axis=1)[:, :partners]
                kept = np.zeros_like(may)
                np.put_along_axis(kept, nearest, True, axis=1)
                may &= kept
        i, j = np.nonzero(may)
        yield left[i], right[j], more


def candidate_pairs(members: DataFrame, partners: int, percent: int) -> DataFrame:
    """(grp, a, b, more): pairs of sets to check, from ``members`` (grp, first,
    second, side, set, size, label, sketch); see :func:`close_partners`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows, _ in _runs(batches, 3, 4 * SLICE):
            side, names, sizes, labels = (rows.column(i).to_numpy() for i in range(3, 7))
            if (labels == labels[0]).all():
                continue
            sketches = same_width(rows.column(7).to_pylist())
            split = 0 if key[1] == key[2] else int((side == 0).sum())
            for i, j, more in close_partners(sizes, labels, sketches, split, partners, percent):
                a, b = np.minimum(names[i], names[j]), np.maximum(names[i], names[j])
                same = [pa.array(np.full(len(i), key[0])), pa.array(np.full(len(i), more))]
                yield pa.record_batch([same[0], pa.array(a), pa.array(b), same[1]], ["grp", "a", "b", "more"])

    columns = ["grp", "first", "second", "side", "set", "size", "label", "sketch"]
    dealt = members.select(*columns).repartition("grp", "first", "second")
    return dealt.sortWithinPartitions("grp", "first", "second", "side").mapInArrow(run, "grp long, a long, b long, more boolean")


def _deal(groups: DataFrame) -> DataFrame:
    """Give each pair of parts of a group its own task key: (grp, first, second, side, set)."""
    parts = groups.where("part > 0").groupBy("grp").agg(F.max("part").alias("last"))
    every = F.explode(F.sequence(F.lit(0), F.coalesce("last", F.lit(0)))).alias("other")
    dealt = groups.join(parts, "grp", "left").select("grp", "part", "set", every)
    return dealt.select(
        "grp",
        F.least("part", "other").alias("first"),
        F.greatest("part", "other").alias("second"),
        (F.col("part") > F.col("other")).cast("int").alias("side"),
        "set",
    )


def similar_pairs(pairs: DataFrame, texts: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    one = F.min(F.struct("id", "text_hash"))  # of the texts with this set
    chosen = sets.join(wanted, "set", "left_semi").groupBy("set").agg(one.alias("one")).select("set", "one.*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [shingle_set(text.as_py() or b"", shingle_words).view(np.int64) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(lists, pa.list_(pa.int64()))], ["set", "shingles"])

    chosen = broadcast_if_small(chosen.checkpoint())  # else all texts would be shuffled to find a few
    same = texts["text_hash"].eqNullSafe(chosen["text_hash"]) & texts["id"].eqNullSafe(chosen["id"])
    held = texts.join(chosen, same).select("set", "text").mapInArrow(run, "set long, shingles array<long>")
    held = held.dropDuplicates(["set"])
    both = pairs.join(held.withColumnsRenamed({"set": "a", "shingles": "of_a"}), "a").join(
        held.withColumnsRenamed({"set": "b", "shingles": "of_b"}), "b"
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def similar_text_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two texts are linked when their sets of distinct shingles share at least
    ``percent`` percent of what both hold together. ``component_id`` is the
    smallest id that a chain of links reaches. Texts without words (NULL and
    empty ones too) have no shingles and are linked with nothing. Rows with a
    NULL id link like others, but never name a group. Other columns are
    ignored. Shingles are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "parity-join")
    texts = _texts(docs, id_column, text_column)
    text_sets(texts, shingle_words).write.parquet(f"{folder}/texts")
    per_text = spark.read.parquet(f"{folder}/texts")
    sets = per_text.where("size > 0").groupBy("set").agg(
        F.min("id").alias("first_id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")
    )
    candidate_groups(block_rows(texts, shingle_words, percent)).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    links, labels, partners = None, None, FIRST_PARTNERS
    while True:
        members = _deal(groups).join(sets.select("set", "size", "sketch"), "set")
        if labels is None:
            members = members.withColumn("label", F.col("set"))
        else:
            members = members.join(labels, "set", "left").withColumn("label", F.coalesce("label", "set"))
        found = candidate_pairs(members, partners, percent).checkpoint()
        similar = similar_pairs(found.select("a", "b").distinct(), texts, per_text, shingle_words, percent).checkpoint()
        links = similar if links is None else links.unionByName(similar)
        labels = component_labels(links.toDF("src", "dst")).toDF("set", "label")
        unfinished = found.where("more").select("grp").distinct()
        if unfinished.isEmpty():
            break
        groups = groups.join(unfinished, "grp", "left_semi")
        partners *= 8
    joined = sets.select("set", "first_id").join(labels, "set", "left").withColumn("label", F.coalesce("label", "set"))
    named = joined.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = joined.join(named, "label").select("set", "component_id")
    linked = per_text.join(groups, "set", "left")
    own = F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id"))
    return linked.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), own.alias("component_id"))
