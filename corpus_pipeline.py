"""Preparation of a text corpus for training, stage by stage.

Each stage is a function of (spark, docs, folder) that works on all documents
its predecessor kept. `run` writes every stage's result to the session's shared
checkpoint folder and reads it back, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balcao.llm import chunked_bpe, decontaminate, line_dedup, ngram_join, quality_rules
from balcao.plans.workspace import new_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed and the learned quality rules."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document or line has already."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose 5-word shingles are at least 80 % alike."""
    return ngram_join.without_near_copies(docs, ngram_join.Similarity(words=5, part=8, whole=10))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark table."""
    return decontaminate.without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each remaining document."""
    return chunked_bpe.encode_documents(docs, chunked_bpe.word_tokenizer())


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        out = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
