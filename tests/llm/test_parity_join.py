"""Groups of similar texts against comparing every pair of shingle sets."""

from __future__ import annotations

import random

import numpy as np

from blocklake.llm import parity_join


def plain_set(text: str | None, size: int = 5) -> frozenset:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def similar(a: frozenset, b: frozenset) -> bool:
    return bool(a) and bool(b) and 100 * len(a & b) >= 80 * len(a | b)


def plain_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: plain_set(t) for i, t in rows}
    group = {i: i for i in sets}
    near = [(i, j) for i in sets for j in sets if i < j and similar(sets[i], sets[j])]
    for _ in sets:
        for i, j in near:
            group[i] = group[j] = min(group[i], group[j])
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_texts(seed: int) -> list[str | None]:
    rnd = random.Random(seed)
    words = [f"Wort{i}ä" for i in range(3000)]
    common = [rnd.choice(words) for _ in range(60)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "a b c d", "A\x0bb c\td", "a b c d e", "a b c d f"]
    for size in [4, 5, 6, 7, 8, 9, 10, 12, 17, 30, 31, 60, 90, 140, 300, 900]:
        base = [rnd.choice(words) for _ in range(size)]
        texts.append(" ".join(base))
        for edits in [0, 1, 1, 2, 3, 5, size // 60, size // 45, size // 30]:
            copy = list(base)
            for _ in range(edits):
                at = rnd.randrange(len(copy))
                copy[at : at + 1] = rnd.choice([[], [rnd.choice(words)], [rnd.choice(words), copy[at]]])
            texts.append("\n".join(copy))
        texts.append(" ".join(common + base[: size // 3]))
    return texts


def test_equal_words_have_equal_hashes():
    long = "x" * 70_000  # longer than the table of powers
    words = ["a", "a\0", "\0a", "\0", "\0\0", "ab", "ba", "é", "\u00a0", "A", long, long + "x", "a", "ba"]
    for start, gap, end in [("", " ", ""), (" ", "\t\n", "\r"), ("\x0b", "  ", "")]:
        hashes = parity_join.word_hashes((start + gap.join(words) + end).encode()).tolist()
        assert len(hashes) == len(words)
        assert {(a == b) for a, b in zip(hashes, parity_join.word_hashes(" ".join(words).encode()).tolist())} == {True}
        for i, a in enumerate(words):
            assert [h == hashes[i] for h in hashes] == [w.lower() == a.lower() for w in words]


def test_groups_match_all_pairs(spark):
    seed = 2
    rows = [(i * 3 + 1, t) for i, t in enumerate(made_up_texts(seed))]
    random.Random(seed).shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, size int, set string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in parity_join.similar_text_groups(docs).collect()}
    want = plain_groups(rows)
    assert got == want
    assert len({g for _, g in want.values()}) < len(rows) - 40


def test_similar_sets_share_a_block():
    """Pairs of random sets at the very edge of similarity, all sizes from 1 to 400."""
    rng = np.random.default_rng(4)
    for size in range(1, 400):
        pool = np.unique(rng.integers(0, 2**63, 3 * size + 10, dtype=np.uint64))
        rng.shuffle(pool)
        only = rng.integers(0, size // 5 + 1)
        other = max(0, size // 5 - only)
        shared = size - only
        while 100 * shared < 80 * (shared + only + other):
            other -= 1
            if other < 0:
                only, other, shared = 0, 0, size
        a, b = np.sort(pool[: shared + only]), np.sort(np.concatenate([pool[:shared], pool[size : size + other]]))
        if only == other == 0:
            continue
        found = [
            {int(x) for band, top in parity_join.bands(len(s), 80) for x in parity_join.blocks(s, band, top, 80)} for s in (a, b)
        ]
        assert found[0] & found[1]


def test_large_groups_are_compared_in_parts(spark):
    rnd = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(60):
        copy = list(base)
        for _ in range(rnd.randint(1, 6)):
            copy[rnd.randrange(len(copy))] = f"x{rnd.random()}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = parity_join._texts(docs, "doc_id", "text")
    groups = parity_join.candidate_groups(parity_join.block_rows(texts, 5, 80), slice_size=7)
    assert groups.where("part > 2").count() > 0
    sets = parity_join.text_sets(texts, 5)
    members = parity_join._deal(groups).join(sets.drop("id"), "set").withColumn("label", sets["set"])
    pairs = {(r.a, r.b) for r in parity_join.candidate_pairs(members, 1000, 80).collect()}
    names = {r.set: plain_set(dict(rows)[r.id]) for r in sets.collect()}
    want = {(a, b) for a in names for b in names if a < b and similar(names[a], names[b])}
    assert want and want <= pairs


def test_no_rows_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert parity_join.similar_text_groups(empty).collect() == []
    text = " ".join(f"w{i}" for i in range(80))
    odd = [(None, text), (None, text), (9, text + " end"), (9, text + " end"), (None, "alone"), (None, None), (3, "")]
    got = parity_join.similar_text_groups(spark.createDataFrame(odd, "doc_id long, text string")).collect()
    key = lambda row: [-1 if v is None else v for v in row]
    want = [(None, 0, None), (None, 1, None), (None, 76, 9), (None, 76, 9), (3, 0, 3), (9, 77, 9), (9, 77, 9)]
    assert sorted(map(tuple, got), key=key) == want


def test_sketches_tell_long_texts_apart():
    """Of sets of 6000 shingles, those that share nine tenths may be similar, those that share half may not."""
    pool = np.unique(np.random.default_rng(6).integers(0, 2**63, 20_000, dtype=np.uint64))
    np.random.default_rng(7).shuffle(pool)
    sketches = parity_join.same_width([parity_join.parity_sketch(pool[low : low + 6000]) for low in (0, 300, 2300)])
    found = parity_join.close_partners(np.full(3, 6000), np.arange(3), sketches, 0, 4, 80)
    assert [(i.tolist(), j.tolist()) for i, j, _ in found] == [([1], [0])]


def test_sketches_of_two_widths_differ_by_no_more_than_the_sets():
    pool = np.unique(np.random.default_rng(9).integers(0, 2**63, 1100, dtype=np.uint64))
    sketches = [parity_join.parity_sketch(pool[:size]) for size in (1000, 1100)]
    assert len(sketches[0]) < len(sketches[1])
    rows = parity_join.same_width(sketches)
    assert 0 < np.bitwise_count(rows[0] ^ rows[1]).sum() <= 100
