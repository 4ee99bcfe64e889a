"""From raw documents to training tokens, in stages.

Each stage takes what the one before it kept. ``run`` writes every stage's
result to the shared folder and reads it again, so a lost executor costs no
more than the tasks it held.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklake.llm import bpe, mixture, personal_data, quality, simhash
from blocklake.llm.columns import spare_name
from blocklake.llm.queries import MIXTURE_POWER, MIXTURE_SEED
from blocklake.session import new_workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that the quality rules, learned from ``labels``, accept."""
    model = quality.fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return quality.judge(docs, model).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Documents are told apart by id and text together. So a document without an
    id stays if no other in its group has one, different texts under one id are
    judged apart, and of repeated rows one stays.
    """
    key = spare_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicate_groups(keyed.select(key, "text"), 3, 3, id_column=key).distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key].alias(key)
    kept = keyed.select(key, "doc_id").join(groups, key).groupBy("component_id").agg(first)
    return keyed.join(kept.select(key), key, "left_semi").dropDuplicates([key]).drop(key)


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    hidden = personal_data.redact(docs, personal_data.fit(docs))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and leave out documents until sources have their target shares."""
    return mixture.mix(docs, MIXTURE_POWER, MIXTURE_SEED).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, by the vocabulary in the folder TOKENIZER_DIR."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.encode(docs, ranks)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
