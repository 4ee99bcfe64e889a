"""Digests, counts and joined spans of the corpus jobs, recomputed in plain Python.

All texts, addresses and pages are made up for the test.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct

import pytest
import tiktoken

from blocklake.llm import bpe, queries
from tests.llm.test_personal_data import plain_spans
from tests.llm.test_simhash import plain_fingerprint, plain_groups
from tests.llm.test_url_rules import parts

TEXTS = [
    None,
    "",
    " \n\t",
    "Write to a@b.example or +49 30 1234567, from 10.0.0.1",
    "card 4111 1111 1111 1111 é a@b.example 1.2.3.4 256.1.1.1",
    "one two three four five six",
    "One  two\nthree four five SIX",
    "😀 中文字符 " * 400,
    "a" * 20_000,
]
PAGES = [
    (1, "https://www.Example.com/en/x", "<p>same</p>"),
    (2, "http://example.com/en/?q", "<p>same</p>"),
    (3, "http://a.net/es/", None),
    (4, None, ""),
    (5, "no scheme", "é" * 3000),
    (6, "http://b.net/fr/1#x", "<p>same</p>"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(TEXTS)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{base}/pages.parquet")
    return base


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_token_ids(spark, folder):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = set()
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        want.add((i, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256((text or "").encode())))
    assert {tuple(r) for r in queries.token_ids(spark, folder).collect()} == want


def test_near_duplicates(spark, folder):
    prints = {i: plain_fingerprint(t, 3) for i, t in enumerate(TEXTS)}
    groups = plain_groups(prints, 3)
    want = {(i, f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert {tuple(r) for r in queries.near_duplicates(spark, folder).collect()} == want


def test_personal_data(spark, folder):
    rows = queries.personal_data_spans(spark, folder).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        base = plain_spans(TEXTS[row.doc_id])
        joined = [f"{kind}:{start}:{end}" for kind, start, end in base]
        assert row.base_sha256 == sha256(",".join(joined).encode())
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(kind == k for k, _, _ in base) for kind in ("email", "ip", "card", "phone")
        ]
        assert set(joined) <= set(row.spans.split(","))


def test_web_archives(spark, folder):
    last = {}
    for i, _, html in PAGES:
        last[html or ""] = max(i, last.get(html or "", 0))
    want = set()
    for i, _, html in PAGES:
        payload, first = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.add((i, len(payload), digest, *(("response", None) if first == i else ("revisit", first))))
    got = queries.web_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert {tuple(r) for r in got.collect()} == want


def test_url_verdicts(spark, folder):
    got = {r.page_id: r for r in queries.url_verdicts(spark, folder).collect()}
    assert {i: (r.host, r.path) for i, r in got.items()} == {i: parts(url) for i, url, _ in PAGES}
    rules = {1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: ("net/es/", "block"), 6: ("net/fr/", "block")}
    for i, row in got.items():
        if i in rules:
            assert (row.rule, row.verdict) == rules[i]
        else:
            assert row.rule is None and row.verdict in ("allow", "block")
