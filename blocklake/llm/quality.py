"""Document quality: text statistics judged by boosted trees.

The trees learn from labelled documents. They are bound to judge a document no
better for more symbols, repetition or capitals, so odd training rows cannot
teach them to reward junk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklake.llm import boosting
from blocklake.llm.columns import spare_name

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
TRAINING_ROWS = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Model features and the direction each may move the score.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "duplicate_lines": -1,
    "repeated_words": -1,
    "same_as_previous": -1,
    "distinct_words": 1,
    "capitals": -1,
    "marks_per_word": -1,
}


def statistics(raw: bytes | None) -> tuple[list[int], list[float]]:
    """COUNTS and FEATURES of one UTF-8 text; NULL counts as empty.

    Words are runs of anything but ASCII white space. Repeated words are those
    in any eight-word window found at least twice in the text. A duplicate line
    has a word and equals an earlier line.
    """
    raw = raw or b""
    text = raw.decode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    duplicates = len(lines) - len(set(lines))
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=n).view(np.uint64)  # 64-bit, keyed per process
    repeated = _repeated(codes)
    letters = raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    marks = sum(map(raw.count, (b"!", b"?", b"=", b"{", b"}", b"\\", b"~", b"^", b"@")))
    total = max(n, 1)
    features = [
        float(np.log1p(n)),
        word_chars / total,
        symbols / total,
        duplicates / max(len(lines), 1),
        repeated / total,
        float((codes[1:] == codes[:-1]).sum()) / total,
        len(set(words)) / total,
        (len(raw) - len(letters)) / max(word_chars, 1),
        marks / total,
    ]
    return [n, word_chars, symbols, duplicates, repeated], features


def _repeated(codes: np.ndarray) -> int:
    if len(codes) <= WINDOW:
        return 0
    windows = np.zeros(len(codes) - WINDOW + 1, dtype=np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(windows)]
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    starts = np.zeros(len(codes) + 1, dtype=np.int64)
    starts[order[1:][same]] = 1
    starts[order[:-1][same]] = 1
    covered = np.cumsum(starts)
    covered[WINDOW:] -= covered[:-WINDOW].copy()
    return int((covered[: len(codes)] > 0).sum())


def with_statistics(docs: DataFrame, name: str, text_column: str = "text", model: boosting.Trees | None = None) -> DataFrame:
    """Add a struct column ``name`` with COUNTS, FEATURES and the model's score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join([*(f"{c} long" for c in COUNTS), *(f"{f} double" for f in FEATURES), "score double"])

    def measure(texts: pd.Series) -> pd.DataFrame:
        measured = [statistics(t) for t in texts]
        counts = np.array([m[0] for m in measured], dtype=np.int64).reshape(-1, len(COUNTS))
        features = np.array([m[1] for m in measured]).reshape(-1, len(FEATURES))
        score = shared.value.score(features) if shared.value else np.zeros(len(measured))
        return pd.concat(
            [pd.DataFrame(counts, columns=COUNTS), pd.DataFrame(features, columns=list(FEATURES)), pd.Series(score, name="score")],
            axis=1,
        )

    return docs.withColumn(name, F.pandas_udf(measure, schema)(F.col(text_column).cast("binary")))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> boosting.Trees:
    """Learn from at most ``max_rows`` labelled documents (0 is bad, 1 is good).

    The sample is chosen by a hash of the id, so it is the same in every run;
    only its statistics reach the driver. Without labels of both kinds the
    model accepts everything.
    """
    key = F.col(id_column).cast("string")
    chosen = (
        labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
        .select(key.alias("id"), F.col(label_column).cast("double").alias("label"))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(key.alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    rows = with_statistics(texts, "measured").select("id", "label", *(f"measured.{f}" for f in FEATURES)).toPandas()
    rows = rows.sort_values(["id", *FEATURES])
    return boosting.fit(rows[list(FEATURES)].to_numpy(), rows["label"].to_numpy(), np.array(list(FEATURES.values())))


def judge(docs: DataFrame, model: boosting.Trees, text_column: str = "text") -> DataFrame:
    """``docs`` with COUNTS, ``base_failed``, ``quality_score`` and ``kept``.

    ``base_failed``: under 20 words, or over 30 percent repeated words. Other
    documents are kept when the model's log-odds of being good are not negative.
    Columns of these names in ``docs`` are replaced.
    """
    added = [*COUNTS, "base_failed", "quality_score", "kept"]
    docs = docs.drop(*(c for c in added if c != text_column))
    name = spare_name(docs, "measured")
    m = F.col(name)
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
    return with_statistics(docs, name, text_column, model).select(
        *docs.columns,
        *(m[c].alias(c) for c in COUNTS),
        failed.alias("base_failed"),
        m["score"].alias("quality_score"),
        (~failed & (m["score"] >= 0)).alias("kept"),
    )
