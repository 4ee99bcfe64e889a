"""How differently the sources of one language use its terms.

Terms are runs of letters A-Z and of any non-ASCII characters. Inside a task
they are counted in numpy by length: a term of up to eight bytes is packed
into one 64-bit word and a term of up to sixteen into two, which are radix
sorted and counted by runs; longer terms are sorted as bytes, in buckets of
similar length. Spark adds up the counts of all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocklake.session import new_workspace

TEXT_BYTES = 1 << 22  # texts counted at once, unless a single text is longer
BLOCK_ROWS = 50_000  # counts that a task holds when it compares sources
SCALE = 1_000_000_000
PRIOR = 5

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_IN_TERM = _UPPER | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 0x80)
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_FIRST_BYTES = np.array([0] + [(1 << 64) - (1 << (64 - 8 * n)) for n in range(1, 9)], dtype=np.uint64)


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by unsigned ``columns``, the first one deciding
    most: one counting pass for every 16 bits that differ."""
    order = np.arange(len(columns[0]))
    for column in reversed(columns):
        for shift in range(0, 8 * column.dtype.itemsize, 16):
            digit = (column >> column.dtype.type(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _count_runs(columns: list[np.ndarray], document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first row, rows, documents) of each run of equal rows; rows of a run are in order of document."""
    new = np.ones(len(document), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    first = np.flatnonzero(new)
    new[1:] |= document[1:] != document[:-1]
    return first, np.diff(np.append(first, len(document))), np.add.reduceat(new.astype(np.int64), first)


def count_terms(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """Yield (group, term, occurrences, documents) for the texts that lie in
    ``data`` between ``offsets``; ``group`` numbers each text's group."""
    padded = np.zeros(len(data) + 16, np.uint8)
    padded[: len(data)] = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_TERM[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    low, high = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0] - 1
    begins[low], stops[high] = inside[1:-1][low], inside[1:-1][high]
    start = np.flatnonzero(begins)
    length = np.flatnonzero(stops) + 1 - start
    document = np.searchsorted(offsets, start, "right") - 1
    owner = group[document].astype(np.uint32)
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))  # eight bytes from every position
    for least, most in ((1, 8), (9, 16)):
        at = np.flatnonzero((length >= least) & (length <= most))
        if not len(at):
            continue
        columns = [owner[at]]
        for skip in range(0, most, 8):
            columns.append(words[start[at] + skip].astype(np.uint64) & _FIRST_BYTES[np.clip(length[at] - skip, 0, 8)])
        order = radix_order(columns)
        columns = [c[order] for c in columns]
        first, rows, documents = _count_runs(columns, document[at][order])
        packed = np.stack([c[first] for c in columns[1:]], axis=1).astype(">u8")
        yield columns[0][first], packed.view(f"S{most}").ravel().tolist(), rows, documents
    width = 32
    while (length > width // 2).any():
        at = np.flatnonzero((length > max(16, width // 2)) & (length <= width))
        if len(at):
            ends = start[at] + length[at]
            terms = np.array([padded[a:b].tobytes() for a, b in zip(start[at].tolist(), ends.tolist())], f"S{width}")
            order = np.argsort(terms, kind="stable")
            order = order[np.argsort(owner[at][order], kind="stable")]
            columns = [owner[at][order], terms[order]]
            first, rows, documents = _count_runs(columns, document[at][order])
            yield columns[0][first], columns[1][first].tolist(), rows, documents
        width *= 2


def _slices(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + TEXT_BYTES, "right")) - 1)
        yield low, high
        low = high


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, occurrences, documents) of ``docs`` (lang, source, text), none of them NULL."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            lang, source = (batch.column(i).dictionary_encode() for i in range(2))
            group = lang.indices.to_numpy() * len(source.dictionary) + source.indices.to_numpy()
            for low, high in _slices(batch, offsets):
                part = offsets[low : high + 1]
                for owner, terms, rows, documents in count_terms(data[part[0] : part[-1]], part - part[0], group[low:high]):
                    owner = owner.astype(np.int64)
                    yield pa.record_batch(
                        [
                            lang.dictionary.take(pa.array(owner // len(source.dictionary))),
                            source.dictionary.take(pa.array(owner % len(source.dictionary))),
                            pa.array(terms, pa.binary()),
                            pa.array(rows, pa.int64()),
                            pa.array(documents, pa.int64()),
                        ],
                        ["lang", "source", "term", "occurrences", "documents"],
                    )

    schema = "lang string, source string, term binary, occurrences long, documents long"
    counted = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(run, schema)
    return counted.groupBy("lang", "source", "term").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")
    )


def _share(occurrences: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; 0 where no term is kept."""
    whole = lambda c: c.cast("decimal(19,0)")
    over = F.nullif(total + PRIOR * terms, F.lit(0))
    parts = F.call_function("div", whole(F.lit(SCALE)) * whole(occurrences + PRIOR), whole(over))
    return F.coalesce(parts + 1, F.lit(0)).cast("long")


def _source_distances(kept: DataFrame, groups: DataFrame, blocks: int) -> DataFrame:
    """(lang, source, item, value): summed differences of shares between each two
    sources of a language. ``kept`` holds (lang, source, term, share) for terms
    that a source uses, ``groups`` (lang, source, rest): the share of all others.

    Terms are dealt over ``blocks`` tasks a language, and every task gets all
    its sources."""
    marks = groups.select(
        "lang", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "source", F.lit(None).cast("binary").alias("term"), F.col("rest").alias("share")
    )
    used = kept.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"), "source", "term", "share")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        mark = rows["term"].isna()
        rest = rows[mark].set_index("source")["share"].sort_index()
        used = rows[~mark]
        column = rest.index.get_indexer(used["source"])
        line, terms = pd.factorize(used["term"])
        order = np.argsort(line, kind="stable")
        line, column, share = line[order], column[order], used["share"].to_numpy()[order]
        apart = np.zeros((len(rest), len(rest)), np.int64)
        step = max(1, (1 << 22) // len(rest))
        for low in range(0, len(terms), step):
            a, b = np.searchsorted(line, [low, low + step])
            shares = np.tile(rest.to_numpy(), (min(step, len(terms) - low), 1))
            shares[line[a:b] - low, column[a:b]] = share[a:b]
            for i in range(len(rest)):
                apart[i] += np.abs(shares - shares[:, i : i + 1]).sum(axis=0)
        i, j = np.nonzero(~np.eye(len(rest), dtype=bool))
        names = rest.index.to_numpy()
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[i], "item": names[j], "value": apart[i, j]})

    parts = marks.unionByName(used).groupBy("lang", "block").applyInPandas(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the language's other sources by how much their use of
    terms differs, and part ``term`` the ``top`` terms that the source uses
    more than its language does. Only terms in at least ``least_documents`` of
    a language's documents count. Shares are whole billionths, so results are
    exact. NULL languages, sources and texts count as empty; repeated rows are
    documents of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "terms")
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    term_counts(docs).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    common = (
        counts.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("lang_occurrences"))
        .where(F.col("documents") >= least_documents)
        .select("lang", "term", "lang_occurrences")
    )
    counts.join(common, ["lang", "term"]).write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")
    langs = kept.groupBy("lang", "term").agg(F.first("lang_occurrences").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total")
    )
    totals = kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = (
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("rest", _share(F.lit(0), F.col("total"), F.col("terms")))
    )
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        _share(F.col("occurrences"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_occurrences"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _source_distances(shares, groups, kept.count() // BLOCK_ROWS + 1).withColumn("rank", F.row_number().over(by_value))
    terms = (
        shares.where("share > lang_share")
        .select("lang", "source", F.col("term").cast("string").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
        .withColumn("rank", F.row_number().over(by_value))
        .where(F.col("rank") <= top)
    )
    columns = ["lang", "source", F.lit("pair").alias("part"), "item", "value", "rank"]
    return pairs.select(*columns).unionByName(terms.select(*columns[:2], F.lit("term").alias("part"), *columns[3:]))
