"""The trie of conversation beginnings against a plain one in memory."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from blocklake.llm import prefix_trie


def plain_nodes(rows) -> set[tuple]:
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    original = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    rebuilt = {}
    for c in original:
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = original.get(c - c % 20, [])[:h] + original[c][h:]
    members = defaultdict(list)
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for node, ids in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        children = [n for n in subtree if len(n) == len(node) + 1]
        leaves = [n for n in subtree if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall("[^\x20\x09-\x0d]+", n[-1][1])) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(ids) if rebuilt[c] == list(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, digest))
    return out


def made_up_turns(seed: int):
    """Chats invented for the test: few different turns, so that many begin alike."""
    rnd = random.Random(seed)
    turns = ["hi", "hi there", "", None, "tell me\tmore ", "é è", "bye"]
    rows = []
    for conv in rnd.sample(range(1, 400), 60) + [0, 20, 100, 120]:
        for turn in range(rnd.choice([1, 1, 2, 3, 4, 6])):
            text = rnd.choice(turns) if rnd.random() < 0.8 else f"own {conv} {turn}"
            rows.append((conv, rnd.choice([turn, turn, turn, None]), rnd.choice(["user", "user", None]), text))
    return rows + rows[:9]


@pytest.mark.parametrize("cells", [8, 1 << 16])
def test_equal_to_plain_trie(spark, monkeypatch, cells):
    """With 8 cells nearly every beginning seems shared; the nodes stay the same."""
    monkeypatch.setattr(prefix_trie, "LEAST_CELLS", cells)
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", cells)
    monkeypatch.setattr(prefix_trie, "IDS_A_PIECE", 2)
    rows = made_up_turns(cells)
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, words int, a string")
    got = prefix_trie.prefix_nodes(prefix_trie.with_borrowed_heads(prefix_trie.numbered_turns(turns)))
    found = [tuple(r) for r in got.collect()]
    want = plain_nodes(rows)
    assert len(found) == len(want)
    assert set(found) == want


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_nodes(prefix_trie.with_borrowed_heads(prefix_trie.numbered_turns(turns))).collect() == []
