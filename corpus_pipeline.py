"""From raw documents to training tokens: filter, deduplicate, mix, encode.

Each stage takes (spark, docs, sf_dir), docs being what the stage before kept,
and returns the columns of `documents`; the last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelvault.llm import bpe, mixing, quality_model, relative_parse, simhash
from parcelvault.llm.tables import documents, saved, short_batches


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    short_batches(spark)
    return quality_model.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    short_batches(spark)
    return simhash.without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    short_batches(spark)
    return relative_parse.without_repeated_words(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from each source by its weight, repeating documents where a source is small."""
    return mixing.mixed_texts(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and decode them again for inspection."""
    short_batches(spark)
    return bpe.tokenized(docs)


STAGES = [
    ("good_quality", good_quality),
    ("near_copies", near_copies),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, each result written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
