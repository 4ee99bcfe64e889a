"""SimHash groups against comparing every pair of texts."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from blocklake.llm import simhash


def plain_fingerprint(text: str | None, size: int) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def made_up_texts() -> list[str | None]:
    rnd = random.Random(5)
    words = [f"Wort{i}ä" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "a\x0bb", "a b", " ", " x"]
    for _ in range(25):
        base = [rnd.choice(words) for _ in range(rnd.randint(2, 260))]
        texts.append(" ".join(base))
        for _ in range(rnd.randint(0, 4)):
            copy = list(base)
            copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append("\n".join(copy))
    return texts + texts[10:14]


def test_groups_match_all_pairs(spark):
    rows = [(i * 3 + 1, t) for i, t in enumerate(made_up_texts())]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t in rows}
    groups = plain_groups(prints, 3)
    assert got == {i: (prints[i], groups[i]) for i in prints}
    assert len(set(groups.values())) < len(rows) - 10


def test_walk_finds_every_close_pair():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = centre[rng.integers(0, 40, 3000)]
    for _ in range(4):
        near = near ^ (np.uint64(1) << rng.integers(0, 64, 3000, dtype=np.uint64))
    a, b = np.unique(near[:1500]), np.unique(near[1500:])
    for x, y in ((a, b), (a, a)):
        found = {(int(i), int(j)) for p in simhash.close_pairs(x, y, 3) for i, j in zip(*p)}
        want = {(i, j) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(np.bitwise_count(x[:, None] ^ y) <= 3)))}
        if x is y:
            found |= {(j, i) for i, j in found}
        assert found == want


def test_large_nodes_are_cut_into_blocks(spark):
    rng = random.Random(9)
    base = rng.getrandbits(60)
    prints = {i: base ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for i in range(80)}
    prints = {i: p for i, p in prints.items() if list(prints.values()).index(p) == i}
    frame = spark.createDataFrame(list(prints.items()), "id long, fingerprint long")
    links = [(r.src, r.dst) for r in simhash.trie_links(frame, 3, node_capacity=16).collect()]
    group = {i: i for i in prints}
    for _ in prints:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    assert group == plain_groups(prints, 3)


def test_no_rows_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(empty).collect() == []
    odd = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "x y z q")], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.near_duplicate_groups(odd).collect())
    assert got == [(-1, -1), (-1, 4), (4, 4), (4, 4)]
