"""Term statistics of sources against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from blocklake.llm import term_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain(rows, least: int, top: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {g[1]: c for g, c in counts.items() if g[0] == lang}
        groups[None] = sum(groups.values(), Counter())
        share = {}
        for name, c in groups.items():
            total = sum(c[t] for t in kept)
            share[name] = {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}
        whole = share.pop(None)
        for a in share:
            pairs = [(b, sum(abs(share[a][t] - share[b][t]) for t in kept)) for b in share if b != a]
            terms = [(t, share[a][t] - whole[t]) for t in kept if groups[a][t] and share[a][t] > whole[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda f: (-f[1], f[0].encode()))
                out |= {(lang, a, part, item, value, rank) for rank, (item, value) in enumerate(found[:limit], 1)}
    return out


def made_up_rows():
    rnd = random.Random(2)
    words = ["a", "Ab", "été", "x-y", "lengthy8", "ninebytes", "sixteenbyteslong", "seventeenbyteslo" + "n", "漢字" * 9, "z" * 40, "Z" * 40, "q" * 700]
    words += [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(6)]
    rows = [(None, None, None), ("de", "s1", ""), ("fr", "only", "rare"), ("en", "quiet", "..."), ("de", None, "a\x00b\x7fc")]
    for _ in range(300):
        source = rnd.choice(["s0", "s0", "s0", "s1", "s2", "é"])
        skew = rnd.sample(words, 20) if source == "s1" else words
        text = rnd.choice([" ", "\n", ", "]).join(rnd.choice(skew) for _ in range(rnd.randint(0, 60)))
        rows.append((rnd.choice(["en", "en", "de", None]), source, text))
    return rows + rows[5:25]


def test_equal_to_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(term_divergence, "TEXT_BYTES", 3000)
    monkeypatch.setattr(term_divergence, "BLOCK_ROWS", 100)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, b"x") for r in rows], "lang string, source string, text string, value int, term binary")
    got = term_divergence.source_divergence(docs, least_documents=12, top=7)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(rows, 12, 7)


def test_no_rows(spark):
    assert term_divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
