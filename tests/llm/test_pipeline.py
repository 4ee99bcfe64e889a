"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random
from collections import Counter

import corpus_pipeline
from blocklake.llm import bpe
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_low_quality_goes(spark):
    base = data_dir("sf0.001")
    given = spark.read.parquet(f"{base}/documents.parquet")
    poor = [(-1, "too few words", "en", "x", 13), (-2, "again and " * 60, "en", "x", 600), (-3, None, None, None, None)]
    kept = corpus_pipeline.drop_low_quality(spark, given.unionByName(spark.createDataFrame(poor, SCHEMA)), base)
    assert kept.columns == given.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert min(ids) >= 0 and len(ids) == len(set(ids))
    assert len(ids) > given.count() / 2


def test_personal_data_is_hidden(spark):
    texts = ["mail to jo@made-up.example now", "nothing here", "", None, "from 10.1.2.3 to 10.1.2.4"]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in enumerate(texts)], SCHEMA)
    hidden = corpus_pipeline.hide_personal_data(spark, docs, "")
    assert hidden.columns == docs.columns
    got = {r.doc_id: r for r in hidden.collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    assert "jo@" not in got[0].text and got[0].text.startswith("mail to ") and got[0].text.endswith(" now")
    assert got[1].text == "nothing here" and not got[2].text and not got[3].text and "10.1" not in got[4].text
    assert all(r.n_chars == len(r.text) for r in got.values() if r.text is not None)
    assert corpus_pipeline.hide_personal_data(spark, docs.limit(0), "").collect() == []


def test_sources_are_evened_out(spark):
    rows = [(i, f"text {i}", "en", "large" if i % 20 else "small", 6) for i in range(4000)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = [tuple(r) for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    assert set(mixed) <= set(rows)
    sources = Counter(r[3] for r in mixed)
    assert sources["small"] / 200 > 1.2 * sources["large"] / 3800
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").collect() == []


def test_tokens_decode_to_the_texts(spark):
    texts = ["Grüße, 世界", "", None, "a b " * 3000]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = bpe.decode(corpus_pipeline.tokenize(spark, docs, ""), ranks).collect()
    assert {r.doc_id: bytes(r.text_bytes).decode() for r in decoded} == {i: t or "" for i, t in enumerate(texts)}


def test_one_document_of_each_group_stays(spark):
    rnd = random.Random(3)
    text = lambda: " ".join(rnd.choice("abcdefghijklmnop") + str(rnd.randrange(900)) for _ in range(200))
    twice, shared, other, alone, odd = (text() for _ in range(5))
    rows = [(7, twice), (4, twice + " end"), (None, twice), (9, shared), (9, other), (9, other), (None, alone), (None, alone), (1, odd)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    kept = sorted(((r.doc_id or -1, r.text) for r in got.collect()))
    assert kept == sorted([(4, twice + " end"), (9, shared), (9, other), (-1, alone), (1, odd)])
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").collect() == []
