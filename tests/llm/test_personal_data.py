"""Strict finds against Python's regular expressions; loose ones by example.

All names, numbers and addresses here are made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest

from blocklake.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((kind, m.start(), m.end()))
    return out


@pytest.fixture(scope="module")
def made_up():
    rnd = random.Random(12)
    bits = ["a@b.c", "@", "x.y_z@d-e.f.g@h.i", "1.2.3.4", "256.1.1.1", "001.02.3.255.7", "4111 1111-1111 1111", "4111111111111112",
            "12345678901234567890", "5500005555555559", "+1 (555) 010-4477", "+49.30", "+1-", "(", " ", "😀", "ä", "\n", "9", "-", ".", "word "]
    texts = [None, "", "a@b.c" * 300, "+1 (555) 010-4477 " * 150, "a" * 5_000, "1" * 50_000, "a.b@" * 5_000, "x@" + "a." * 5_000]
    return texts + ["".join(rnd.choice(bits) for _ in range(rnd.randint(1, 40))) for _ in range(1500)]


def test_strict_finds_equal_plain_expressions(spark, made_up):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(made_up)], "doc_id long, text string, spans string")
    model = personal_data.SpanModel(0.0, {})
    for row in personal_data.with_spans(docs, model).collect():
        want = plain_spans(made_up[row.doc_id])
        assert [tuple(s) for s in row.base_spans] == want
        assert [tuple(s) for s in row.spans] == want


def corpus() -> list[tuple[int, str]]:
    rnd = random.Random(3)
    number = lambda: f"({rnd.randint(200, 999)}) {rnd.randint(200, 999)}-{rnd.randint(1000, 9999)}"
    rows = []
    for _ in range(300):
        rows += [f"Please call +1 {number()} today.", f"My email is u{rnd.randint(1, 99)}@mail.example.com now.", f"version 300.{rnd.randint(1, 9)}.1.2 is out"]
        rows += [f"order 4000 0000 0000 {rnd.randint(1000, 9999)} shipped"]
    rows += [f"Phone: {number()}." for _ in range(60)] + [f"contact jo{i} [at] example [dot] org please" for i in range(40)]
    rows += [f"total $ 10 200 30{i}" for i in range(10, 60)] + [f"we look at chapter.{i}x" for i in range(40)]
    return list(enumerate(rows))


def test_model_adds_loose_finds_and_leaves_others(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string")
    model = personal_data.fit(docs)
    added = {r.doc_id: r for r in personal_data.with_spans(docs, model).where("size(spans) > size(base_spans)").collect()}
    texts = dict(corpus())
    hits = [texts[i] for i in added]
    assert sum(t.startswith("Phone:") for t in hits) == 60
    assert sum("[at]" in t for t in hits) == 40
    assert len(hits) == 100
    one = added[next(i for i, t in texts.items() if "jo7 [at]" in t)]
    assert [tuple(s) for s in one.spans] == [("email", 8, 34)]
    hidden = {r.doc_id: r.text for r in personal_data.redact(docs, model).collect()}
    assert hidden[0] == "Please call <PHONE> today." and hidden[1] == "My email is <EMAIL> now."
    assert hidden[one.doc_id] == "contact <EMAIL> please"
    assert all(hidden[i] == t for i, t in texts.items() if "look at" in t or "$" in t or "version" in t)


def test_reliabilities_follow_the_better_labeler():
    counts = {("a", 1, 1, 1): 400, ("a", -1, -1, 1): 350, ("a", 1, 1, -1): 50, ("a", -1, -1, -1): 60, ("a", 0, 1, -1): 5}
    belief = personal_data.reliabilities(counts)
    assert belief["a", 1, 1, -1] > 0.9 and belief["a", -1, -1, 1] < 0.1 and belief["a", 0, 1, -1] > 0.5


def test_no_rows_and_redacting_null(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    model = personal_data.fit(docs)
    assert [r.text for r in personal_data.redact(docs, model).orderBy("doc_id").collect()] == [None, "", ""]
    assert personal_data.with_spans(docs.limit(0), personal_data.fit(docs.limit(0))).count() == 0
