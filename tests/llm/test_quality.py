"""Text statistics against plain counting, and what the trees learn."""

from __future__ import annotations

import os
import random
import re

import numpy as np

from blocklake.llm import boosting, quality


def plain_counts(text: str | None) -> list[int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = text.split("\n")
    again = sum(1 for i, x in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", x) and x in lines[:i])
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)]


def test_counts_match_plain_counting():
    rnd = random.Random(4)
    texts = [None, "", " \n \n", "a", "é　ö x\x85y", "a b c d e f g h " * 3, "a " * 9, "x\ny\nx\nx \n\n"]
    texts += ["".join(rnd.choice(["ab ", "c\n", "ü ", "#", "|\t"]) for _ in range(rnd.randint(0, 150))) for _ in range(300)]
    for text in texts:
        assert quality.statistics(None if text is None else text.encode())[0] == plain_counts(text)


def test_bound_features_keep_their_direction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] < 0.6) ^ (rng.random(4000) < 0.1) ^ ((x[:, 0] > 0.9) & (x[:, 2] > 0.5))).astype(float)
    model = boosting.fit(x, y, np.array([-1, 0, 1]))
    grid = np.linspace(0, 1, 200)
    for other in rng.random((50, 3)):
        for feature, sign in ((0, -1), (2, 1)):
            line = np.tile(other, (200, 1))
            line[:, feature] = grid
            assert (sign * np.diff(model.score(line)) >= -1e-12).all()
    assert ((model.score(x) > 0) == (y > 0.5)).mean() > 0.85


def test_one_class_or_no_rows_accept_everything():
    for x, y in ((np.zeros((0, 2)), np.zeros(0)), (np.ones((5, 2)), np.ones(5))):
        assert (boosting.fit(x, y, np.array([0, 0])).score(np.ones((3, 2))) > 0).all()


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    learn = labels.where("doc_id % 10 < 6")
    judged = quality.judge(docs, quality.fit(docs, learn)).join(labels.where("doc_id % 10 >= 6"), "doc_id").toPandas()
    good, bad = judged[judged.quality == 1], judged[judged.quality == 0]
    print(good.kept.mean(), bad.kept.mean())
    assert good.kept.mean() > 0.95
    assert bad.kept.mean() < 0.2


def test_odd_rows_and_clashing_columns(spark):
    schema = "doc_id long, text string, kept string, measured int"
    rows = [(1, None, "x", 1), (None, "", None, None), (2, "word " * 25, "y", 2), (2, "word " * 25, "y", 2)]
    model = boosting.fit(np.zeros((0, len(quality.FEATURES))), np.zeros(0), np.zeros(len(quality.FEATURES)))
    judged = quality.judge(spark.createDataFrame(rows, schema), model)
    assert judged.columns[:3] == ["doc_id", "text", "measured"]
    assert [r.kept for r in judged.collect()] == [False] * 4
    assert quality.judge(spark.createDataFrame([], schema), model).count() == 0
