"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, base_dir)``; ``base_dir`` holds ``documents``,
``pages``, ``labels``, ``embeddings`` and ``conversations`` as ``<name>.parquet``. Functions that
only add digests or counts to an operator's output say so.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklake.llm import (
    bpe,
    context_tree,
    licences,
    mixture,
    parity_join,
    permutation_index,
    personal_data,
    prefix_trie,
    quality,
    simhash,
    term_divergence,
    url_rules,
    warc,
)
from blocklake.session import new_workspace


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and give the digests of both.

    The vocabulary is ``byte_bpe_multi_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = bpe.decode(bpe.encode(_table(spark, base_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        bpe.ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, three bits."""
    groups = simhash.near_duplicate_groups(_table(spark, base_dir, "documents"), shingle_words=3, max_bits=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL under URL_RULES."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.match(_table(spark, base_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, learned from ``labels``."""
    docs = _table(spark, base_dir, "documents")
    model = quality.fit(docs, _table(spark, base_dir, "labels"))
    return quality.judge(docs.select("doc_id", "text"), model).drop("text")


CAPTURED_AT = "20240601000000"


def web_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back through their index.

    ``pages`` has no capture times, so all captures get CAPTURED_AT, and those
    of one URL are in order of their page id.
    """
    folder = new_workspace(spark, "warc")
    captures = _table(spark, base_dir, "pages").select(
        F.col("page_id").alias("capture_id"), "url", F.lit(CAPTURED_AT).alias("captured_at"), F.encode("html", "UTF-8").alias("payload")
    )
    return warc.read_archives(warc.write_archives(captures, folder), folder).withColumnRenamed("capture_id", "page_id")


MIXTURE_POWER = 0.7
MIXTURE_SEED = 42


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """One epoch of documents, with large sources held back and small ones repeated."""
    return mixture.mix(_table(spark, base_dir, "documents"), MIXTURE_POWER, MIXTURE_SEED)


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of every document; about one in seven is held out of training."""
    return context_tree.score_texts(_table(spark, base_dir, "documents"), "crc32(cast(doc_id as string)) % 7 = 2")


def licence_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents, and lines of documents, that are a known licence text or notice."""
    return licences.find(_table(spark, base_dir, "documents"), licences.known_licences(spark))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the confirmed strict
    finds, and all spans as ``kind:start:end``, comma-joined."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = personal_data.with_spans(docs, personal_data.fit(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(joined("base_spans"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest rows found for every twentieth row of ``embeddings``."""
    return permutation_index.search(_table(spark, base_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def similar_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of every document among those sharing four fifths of their five-word shingles."""
    return parity_join.similar_text_groups(_table(spark, base_dir, "documents"), shingle_words=5, percent=80)


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct beginning of the conversations, once families of 20 share their first turns."""
    turns = prefix_trie.numbered_turns(_table(spark, base_dir, "conversations"))
    return prefix_trie.prefix_nodes(prefix_trie.with_borrowed_heads(turns, family=20, most=4))


def source_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each source's use of terms differs from other sources and from its language."""
    return term_divergence.source_divergence(_table(spark, base_dir, "documents"), least_documents=30, top=50)
