"""Word counts against plain counting, the tree against the recursive formula."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

from blocklake.llm import context_tree


def plain_tokens(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "\n"]


class PlainTree:
    """Context-tree weighting as defined: one node at a time."""

    def __init__(self, texts: list[list[str]], depth: int):
        self.depth = depth
        self.nodes: dict[tuple, list[float]] = {}
        for tokens in texts:
            for path, bit in self.decisions(tokens):
                for node in path:
                    self.nodes.setdefault(node, [0, 0])[bit] += 1
        self.children: dict[tuple, set] = {}
        for context, bits in self.nodes:
            if context:
                self.children.setdefault((context[1:], bits), set()).add((context, bits))

    def decisions(self, tokens: list[str]):
        raw = " ".join(tokens).encode()
        padded = b"\n" * self.depth + raw
        for i, byte in enumerate(raw):
            context = padded[i : i + self.depth]
            for k in range(8):
                bits = (byte | 256) >> (8 - k)
                yield [(context[self.depth - d :], bits) for d in range(self.depth + 1)], (byte >> (7 - k)) & 1

    def own(self, node) -> float:
        a, b = self.nodes.get(node, (0, 0))
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weighted(self, node) -> float:
        if len(node[0]) == self.depth:
            return self.own(node)
        below = sum(self.weighted(c) for c in self.children.get(node, ()))
        return math.log(0.5 * math.exp(self.own(node)) + 0.5 * math.exp(below))

    def score(self, tokens: list[str]) -> float:
        total = 0.0
        for path, bit in self.decisions(tokens):
            chance = None
            for node in reversed(path):
                a, b = self.nodes.get(node, (0, 0))
                here = ((b if bit else a) + 0.5) / (a + b + 1)
                stop = 0.5 * math.exp(self.own(node) - self.weighted(node))
                chance = here if chance is None else stop * here + (1 - stop) * chance
            total += math.log10(chance)
        return total


@pytest.mark.parametrize("frequent, piece, depth", [(3, 7, 6), (40, 1 << 21, 2), (1 << 17, 1 << 21, 5)])
def test_scores_match_the_definition(spark, monkeypatch, frequent, piece, depth):
    monkeypatch.setattr(context_tree, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(context_tree, "FREQUENT_CODES", frequent)
    monkeypatch.setattr(context_tree, "PIECE", piece)
    monkeypatch.setattr(context_tree, "HELD_COUNTS", frequent)
    rnd = random.Random(4)
    vocabulary = ["a", "ab", "Abc", "b", "é", "ba", "xyz", "ax", "a\x85b"]
    texts = [None, "", " \n", "a"] + [" ".join(rnd.choice(vocabulary) for _ in range(rnd.randint(1, 3))) for _ in range(12)] + ["new wörd"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "x"), (3, "a", "x")]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 or i == len(texts) - 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = context_tree.score_texts(docs, f"crc32(cast(doc_id as string)) % 7 = 2 or doc_id = {len(texts) - 1}", depth=depth).collect()
    counts = Counter(w for i, t, _ in rows if not held(i) for w in plain_tokens(t))
    tree, n, v = PlainTree([plain_tokens(t) for i, t, _ in rows if not held(i)], depth), sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for r in got:
        tokens = plain_tokens(next(t for i, t, _ in rows if i == r.doc_id))
        assert (r.held_out, r.train_tokens) == (held(r.doc_id), n)
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens), abs=1e-9)
        assert r.score == pytest.approx(tree.score(tokens), abs=1e-6)
        assert r.bits_per_byte == pytest.approx(-r.score / math.log10(2) / len(" ".join(tokens).encode()))


def test_order_of_words_counts(spark):
    rows = [(i, "one two three four five six") for i in range(20)] + [(20, "one two three four five six"), (21, "four one six three two five")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in context_tree.score_texts(docs, "doc_id >= 20").collect()}
    assert scores[20] > scores[21] + 5


def test_held_out_texts_score_above_word_counts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).where("doc_id % 4 = 0")
    scores = context_tree.score_texts(docs, "crc32(cast(doc_id as string)) % 7 = 2").where("held_out")
    total = scores.selectExpr("sum(score) AS score", "sum(base_score) AS base_score").first()
    assert total.score > total.base_score


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert context_tree.score_texts(docs, "false").collect() == []


def test_chances_of_a_byte_sum_to_one():
    import numpy as np

    rng = np.random.default_rng(1)
    seen = np.unique(rng.integers(0, 2**48, 500))
    every = np.unique(np.concatenate([seen, (seen[0] >> 8 << 8) + np.arange(256)]))
    counts = np.where(np.isin(every, seen), 3, 0)
    below = context_tree.Subtree(every, counts, 0)
    scores = context_tree.log10_of_bytes(every, below.log_odds_of_bytes(every))
    assert np.isclose((10 ** scores[(every >> 8) == (seen[0] >> 8)]).sum(), 1)
