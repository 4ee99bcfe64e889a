"""Score texts with a byte-level context-tree weighting model.

A text runs as its lower-cased words, a space after each, and an end mark. Each
byte is coded as eight binary decisions. A decision's chance mixes
Krichevsky-Trofimov estimates of all context depths, from none to the last
``depth`` bytes of the running text, whatever words they belong to. How much
each depth counts follows from how well it codes the training texts.

The tree grows with the corpus instead of being cut to fit a machine: its
contexts are dealt over tasks by their last two bytes. A byte after the same
``depth`` bytes has the same chance everywhere, so it is computed once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklake.session import new_workspace

DEPTH = 5  # bytes of context unless asked otherwise; 2 to DEEPEST
DEEPEST = 6  # a context, its next byte and the bits so far are packed in 64 bits
END = b"\n"  # the end mark; words hold no white space
FREQUENT_WORDS = 1 << 17
FREQUENT_CODES = 1 << 20
PIECE = 1 << 21  # bytes of running text that are coded at once
HELD_COUNTS = 1 << 18  # distinct words that a task counts before it passes them on; of codes four times as many
LN2 = np.log(2.0)


def words(text: bytes | None) -> list[bytes]:
    """The text's words, A-Z lower-cased, and the end mark."""
    return [*(text or b"").lower().split(), END]


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about PIECE bytes of text, their last column: a
    text's words take many times its memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PIECE, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def codes_in_pieces(texts: list[list[bytes]], depth: int = DEPTH) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(codes, text numbers) of all bytes of the running ``texts``, some at a time.

    A code is one integer, the ``depth`` bytes before and the byte itself. Before a
    text stand end marks.
    """
    piece, numbers, held = [], [], 0
    for number, found in enumerate(texts):
        running = END * depth + b" ".join(found)
        for start in range(0, len(running) - depth, PIECE):
            piece.append(running[start : start + depth + PIECE])
            numbers.append(number)
            held += len(piece[-1])
            if held >= PIECE:
                yield _codes(piece, numbers, depth)
                piece, numbers, held = [], [], 0
    if piece:
        yield _codes(piece, numbers, depth)


def _codes(piece: list[bytes], numbers: list[int], depth: int) -> tuple[np.ndarray, np.ndarray]:
    row = np.frombuffer(b"".join(piece), dtype=np.uint8)
    codes = np.zeros(len(row) - depth, dtype=np.int64)
    for k in range(depth + 1):
        codes <<= 8
        codes |= row[k : k + len(codes)]
    sizes = np.array([len(p) for p in piece]) - depth
    own = np.ones(len(codes), dtype=bool)  # false where a code spans two parts
    gaps = np.cumsum(sizes + depth)[:-1] - depth
    own[(gaps[:, None] + np.arange(depth)).ravel()] = False
    return codes[own], np.repeat(numbers, sizes)


# ------------------------------------------------------------------ counting


def summed(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the sum of each one's counts."""
    every, where = np.unique(np.concatenate(codes), return_inverse=True)
    return every, np.bincount(where, np.concatenate(counts), len(every)).astype(np.int64)


def count_parts(texts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(word, code, n, met) from (held_out, text): each row counts a word or a
    code within a task, ``n`` in training texts and ``met`` in all."""

    def rows(held_out: bool, counts, word=None, code=None) -> pa.RecordBatch:
        met = pa.array(counts, pa.int64())
        word = pa.nulls(len(met), pa.binary()) if word is None else pa.array(word, pa.binary())
        code = pa.nulls(len(met), pa.int64()) if code is None else pa.array(code, pa.int64())
        n = pa.array(np.zeros(len(met), dtype=np.int64)) if held_out else met
        return pa.record_batch([word, code, n, met], ["word", "code", "n", "met"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {False: Counter(), True: Counter()}
        codes = {False: ([], []), True: ([], [])}
        for batch in small_batches(batches):
            held = batch.column(0).to_pylist()
            found = [words(t) for t in batch.column(1).to_pylist()]
            for held_out in (False, True):
                part = [f for f, h in zip(found, held) if h == held_out]
                for one in part:
                    tokens[held_out].update(one)
                    if len(tokens[held_out]) >= HELD_COUNTS:
                        yield rows(held_out, list(tokens[held_out].values()), word=list(tokens[held_out]))
                        tokens[held_out].clear()
                values, counts = codes[held_out]
                for piece, _ in codes_in_pieces(part, depth):
                    for kept, new in zip((values, counts), np.unique(piece, return_counts=True)):
                        kept.append(new)
                    if sum(map(len, values)) >= 8 * HELD_COUNTS:
                        values[:], counts[:] = ([x] for x in summed(values, counts))
                        if len(values[0]) >= 4 * HELD_COUNTS:
                            yield rows(held_out, counts.pop(), code=values.pop())
        for held_out in (False, True):
            yield rows(held_out, list(tokens[held_out].values()), word=list(tokens[held_out]))
            if codes[held_out][0]:
                every, counts = summed(*codes[held_out])
                yield rows(held_out, counts, code=every)

    return texts.select("held_out", F.col("text").cast("binary")).mapInArrow(run, "word binary, code long, n long, met long")


def most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """Rows of ``counted`` with the largest ``met``, at most ``most``; rows met
    about equally often are all in or all out."""
    level = F.floor(F.log2("met") * 8)
    least, total = None, 0
    for r in sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += r["count"]
        if total > most:
            break
        least = r.level
    return counted.where(F.lit(False) if least is None else level >= least)


class CodeTable:
    """Scores of frequent codes by hashing; of codes that share a slot the first stays."""

    BITS = 22

    def __init__(self, codes: np.ndarray, scores: np.ndarray):
        self.codes = np.full(1 << self.BITS, -1, dtype=np.int64)
        self.scores = np.zeros(1 << self.BITS)
        slots = self.slots(codes)[::-1]
        self.codes[slots] = codes[::-1]
        self.scores[slots] = scores[::-1]
        self.scores[self.codes < 0] = 0.0

    def slots(self, codes: np.ndarray) -> np.ndarray:
        return ((codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.BITS)).view(np.int64)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes' scores, 0 for those not held, and which are held."""
        slots = self.slots(codes)
        held = self.codes[slots] == codes
        return self.scores[slots] * held, held


# ------------------------------------------------------------------ estimates


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of a bit sequence."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up by eight."""
    y = x + 8.0
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(np.prod([x + k for k in range(8)], axis=0))


def bit_counts(context: np.ndarray, following: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted decision keys (context * 256 + bits so far, led by a 1) with their zeros and ones."""
    keys, bits, counts = [], [], []
    for k in range(8):
        keys.append(context * 256 + ((following | 256) >> (8 - k)))
        bits.append((following >> (7 - k)) & 1)
        counts.append(count)
    keys, where = np.unique(np.concatenate(keys), return_inverse=True)
    bits, counts = np.concatenate(bits), np.concatenate(counts).astype(np.float64)
    both = np.bincount(where, counts, len(keys))
    ones = np.bincount(where, counts * bits, len(keys))
    return keys, both - ones, ones


class Subtree:
    """The decisions in all contexts that share their last ``top`` bytes.

    ``levels[d]`` has the keys, zeros, ones and log weighted probability of
    depth ``d``; a context keeps its last ``d`` bytes.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, top: int, bottom: int = DEPTH, below=None):
        """``below`` has the log weighted probabilities of the deeper contexts, when those were weighted elsewhere."""
        self.levels = {}
        for depth in range(bottom, top - 1, -1):
            context = (codes >> 8) & ((1 << 8 * depth) - 1)
            keys, zeros, ones = bit_counts(context, codes & 255, counts)
            weighted = own = log_kt(zeros, ones)
            if below is not None:
                deeper, log_weight = below
                shorter = ((deeper >> 8) & ((1 << 8 * depth) - 1)) * 256 + (deeper & 255)
                under = np.bincount(np.searchsorted(keys, shorter), log_weight, len(keys))
                weighted = np.logaddexp(own, under) - LN2
            self.levels[depth] = (keys, zeros, ones, own, weighted)
            below = (keys, weighted)

    def log_odds_of_bytes(self, codes: np.ndarray, deepest: np.ndarray | None = None, bottom: int = DEPTH) -> np.ndarray:
        """Chance of a one at each of the eight decisions of each code, by the
        contexts in this subtree; ``deepest`` is what still deeper ones say."""
        chance = deepest
        for depth in range(bottom, min(self.levels) - 1, -1):
            keys, zeros, ones, own, weighted = self.levels[depth]
            at = np.searchsorted(keys, self._keys(codes, depth))
            here = (ones[at] + 0.5) / (zeros[at] + ones[at] + 1.0)
            if chance is None:
                chance = here
            else:
                stop = np.exp(own[at] - weighted[at] - LN2)
                chance = stop * here + (1 - stop) * chance
        return chance

    @staticmethod
    def _keys(codes: np.ndarray, depth: int) -> np.ndarray:
        context = (codes >> 8) & ((1 << 8 * depth) - 1)
        return np.stack([context * 256 + (((codes & 255) | 256) >> (8 - k)) for k in range(8)])


def log10_of_bytes(codes: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Log10 probability of each code's byte from the chances of its ones."""
    bits = np.stack([(codes >> (7 - k)) & 1 for k in range(8)])
    return np.log10(np.where(bits == 1, chance, 1 - chance)).sum(axis=0)


# ------------------------------------------------------------------ the model


def byte_scores(codes: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(code, met, log10p) from training counts (code, n, met); n may be 0.

    Contexts of two and more bytes are weighted where they are grouped. The
    driver weights the two depths above them, at most 256 contexts, from one
    summed row per pair of bytes and decision.
    """
    group = F.shiftright("code", 8).bitwiseAND(F.lit(0xFFFF)).alias("last_two")

    def summarise(rows: pd.DataFrame) -> pd.DataFrame:
        tree = Subtree(rows["code"].to_numpy(), rows["n"].to_numpy(), top=2, bottom=depth)
        keys, _, _, _, weighted = tree.levels[2]
        short = (rows["code"] & 0xFFFFFF).to_numpy()
        distinct, where = np.unique(short, return_inverse=True)
        totals = pd.DataFrame({"code": distinct, "n": np.bincount(where, rows["n"]), "key": -1, "weighted": 0.0})
        return pd.concat([totals, pd.DataFrame({"code": -1, "n": 0.0, "key": keys, "weighted": weighted})])

    summary = codes.groupBy(group).applyInPandas(summarise, "code long, n double, key long, weighted double").toArrow().to_pandas()
    totals, deeper = summary[summary["key"] < 0], summary[summary["key"] >= 0]
    top = None
    if len(summary):
        top = Subtree(totals["code"].to_numpy(), totals["n"].to_numpy(), 0, 1, (deeper["key"].to_numpy(), deeper["weighted"].to_numpy()))
    shared = codes.sparkSession.sparkContext.broadcast(top)

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        found = rows["code"].to_numpy()
        tree = Subtree(found, rows["n"].to_numpy(), top=2, bottom=depth)
        chance = shared.value.log_odds_of_bytes(found, tree.log_odds_of_bytes(found, bottom=depth), bottom=1)
        return pd.DataFrame({"code": found, "met": rows["met"], "log10p": log10_of_bytes(found, chance)})

    return codes.groupBy(group).applyInPandas(score, "code long, met long, log10p double")


def score_texts(
    docs: DataFrame, held_out: str, id_column: str = "doc_id", text_column: str = "text", depth: int = DEPTH
) -> DataFrame:
    """Score every text by a model of those where the SQL condition ``held_out`` is not true.

    Returns id, held_out, n_tokens (words and the end), n_known (seen in
    training), train_tokens, base_score (log10 probability by add-one word
    counts), score (log10 probability by the context tree) and bits_per_byte.
    A NULL or empty text is its end mark alone.

    Words are counted, and bytes with their contexts scored, once each. The most
    frequent are then looked up where the texts are read, all others are joined.
    With more bytes of context (``depth``, 2 to 6) held-out texts score better and
    the contexts take more space: about 2.6 times as much for 6 as for 5.
    """
    if not 2 <= depth <= DEEPEST:
        raise ValueError(f"depth must be 2 to {DEEPEST}, not {depth}")
    spark = docs.sparkSession
    folder = new_workspace(spark, "context-tree")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    out = F.coalesce(F.expr(held_out), F.lit(False))
    texts = docs.select(F.col(id_column).alias("id"), out.alias("held_out"), F.col(text_column).alias("text"))
    parts = stored(count_parts(texts, depth), "parts")
    counted = lambda key: parts.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("n").alias("n"), F.sum("met").alias("met"))
    known = stored(counted("word"), "words")
    scored = stored(byte_scores(stored(counted("code"), "codes"), depth), "scores")

    totals = known.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    words_held = most_frequent(known, FREQUENT_WORDS).select("word", "n").toArrow()
    codes_held = most_frequent(scored, FREQUENT_CODES).toArrow()
    order = np.argsort(-codes_held["met"].to_numpy(), kind="stable")
    shared = spark.sparkContext.broadcast((
        dict(zip(words_held["word"].to_pylist(), np.log10(words_held["n"].to_numpy() + 1.0).tolist())),
        codes_held["code"].to_numpy()[order], codes_held["log10p"].to_numpy()[order],
    ))
    schema = (
        "row long, id long, held_out boolean, bytes long, n_tokens long, n_known long, log_counts double, log10p double, "
        "words array<binary>, codes array<long>"
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums for each text, with the words and codes that are still to be joined."""
        log_count, codes, scores = shared.value
        table = CodeTable(codes, scores)
        row = TaskContext.get().partitionId() << 40  # unique, and the same in a repeated attempt
        for batch in small_batches(batches):
            found = [words(t) for t in batch.column(2).to_pylist()]
            n_known, log_counts, rare_words = [], [], []
            for one in found:
                logs = list(map(log_count.get, one))
                seen = list(filter(None, logs))  # neither missing nor 0, the logarithm for a word without training count
                n_known.append(len(seen))
                log_counts.append(sum(seen))
                rare_words.append([w for w, x in zip(one, logs) if x is None] if None in logs else [])
            log10p, size, n_rare, rare_codes = np.zeros(len(found)), np.zeros(len(found)), np.zeros(len(found)), [np.zeros(0, dtype=np.int64)]
            for piece, numbers in codes_in_pieces(found, depth):
                values, held = table.find(piece)
                log10p += np.bincount(numbers, values, len(found))
                size += np.bincount(numbers, minlength=len(found))
                n_rare += np.bincount(numbers[~held], minlength=len(found))
                rare_codes.append(piece[~held])
            ends = pa.array(np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32))
            columns = [
                pa.array(np.arange(row, row + len(found))), batch.column(0), batch.column(1), pa.array(size.astype(np.int64)),
                pa.array([len(f) for f in found], pa.int64()), pa.array(n_known, pa.int64()), pa.array(log_counts, pa.float64()), pa.array(log10p),
                pa.array(rare_words, pa.list_(pa.binary())), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rare_codes))),
            ]
            row += len(found)
            yield pa.record_batch(columns, [f.split()[0] for f in schema.split(", ")])

    looked_up = stored(texts.select("id", "held_out", F.col("text").cast("binary")).mapInArrow(look_up, schema), "texts")
    sums = ["n_known", "log_counts", "log10p"]
    rare_words = looked_up.select("row", F.explode("words").alias("word")).join(known, "word").select(
        "row", (F.col("n") > 0).cast("long").alias("n_known"), F.log10(F.col("n") + 1).alias("log_counts"), F.lit(0.0).alias("log10p")
    )
    rare_codes = looked_up.select("row", F.explode("codes").alias("code")).join(scored, "code").select(
        "row", F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("log_counts"), "log10p"
    )
    whole = ["id", "held_out", "bytes", "n_tokens"]
    rare = rare_words.unionByName(rare_codes).groupBy("row").agg(*(F.sum(c).alias(c) for c in sums))
    total = looked_up.select("row", *whole, *sums).unionByName(rare, allowMissingColumns=True)
    total = total.groupBy("row").agg(*(F.max(c).alias(c) for c in whole), *(F.sum(c).alias(c) for c in sums))
    smoothing = float(np.log10(totals.tokens + totals.distinct + 1))
    return total.select(
        F.col("id").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * smoothing).alias("base_score"),
        F.col("log10p").alias("score"), (-F.col("log10p") / float(np.log10(2)) / F.col("bytes")).alias("bits_per_byte"),
    )
