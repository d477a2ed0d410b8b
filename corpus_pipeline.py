"""Training-text pipeline: from raw documents to a weighted, sharded mix.

Each stage is a function ``(spark, docs, folder) -> DataFrame`` that works on
what the stage before it kept. ``run`` writes every stage's result to the shared
scratch folder and reads it back, so a lost executor never costs more than the
stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesladder.llm import decontaminate, mixing, quality, shard_tree, simhash
from salesladder.llm.tables import corpus_table, keep


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the folder's labels, doesn't reject."""
    return quality.good_documents(docs, corpus_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each SimHash group."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no window of words with the folder's benchmark."""
    return decontaminate.without_benchmark_text(docs, corpus_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mixing.mixed_rows(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the number of their shard."""
    return shard_tree.with_shard(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing to target weights", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
