"""Token ids against the tiktoken library, and back to the texts."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from blocklake.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts(n: int) -> list[str]:
    rnd = random.Random(2)
    signs = "abcdeéßñ 's't \n\t\r\xa0　 \x1c\x85\0中文字😀123٣٤,.!*#$%ABĆaaaaaaath"
    texts = ["".join(rnd.choice(signs) for _ in range(rnd.randint(0, 60))) for _ in range(n)]
    return texts + ["", " ", "a" * 5000, " " * 3000, "ab" * 3000, "The  quick\n\n brown   fox's <|endoftext|>"]


def test_ids_equal_the_librarys(ranks, library):
    texts = made_up_texts(8000)
    codec = bpe.Codec(ranks)
    for at in range(0, len(texts), 3000):
        part = texts[at : at + 3000]
        assert [ids.tolist() for ids in codec.encode(part)] == [library.encode_ordinary(t) for t in part]


def test_merge_that_makes_a_lower_pair():
    """Merging b+c (rank 257) makes a+bc (rank 256), which goes before the next b+c."""
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"bc": 257, b"bcb": 258}
    made_up = tiktoken.Encoding("made-up", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["abcbc", "bcbcabcbc", "abcabcbcb", "zabcbcbcz"]
    assert [i.tolist() for i in bpe.Codec(ranks).encode(texts)] == [made_up.encode_ordinary(t) for t in texts]


def test_memory_of_words_starts_afresh(ranks, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 50)
    codec = bpe.Codec(ranks)
    for t in made_up_texts(40):
        assert codec.encode([t])[0].tolist() == library.encode_ordinary(t)


def test_memory_is_bounded_for_texts_without_spaces(ranks, library):
    """Made-up texts of one part each, as in Chinese or minified code."""
    rnd = random.Random(3)
    texts = ["".join(rnd.choice("中文字符，。a(){};=0x") for _ in range(2000)) for _ in range(60)]
    codec = bpe.Codec(ranks)
    for at in range(0, len(texts), 20):
        part = texts[at : at + 20]
        assert [ids.tolist() for ids in codec.encode(part * 2)] == [library.encode_ordinary(t) for t in part * 2]
    assert max(map(len, codec.known)) <= bpe.LONGEST


def test_round_trip_through_spark(spark, ranks, library):
    texts = [None, *made_up_texts(300)]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(5, texts[5], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(got) == len(rows)
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.text_bytes) == text.encode()
    assert bpe.encode(docs.limit(0), ranks).count() == 0
