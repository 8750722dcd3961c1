"""Prepare a text corpus for training: filter, deduplicate, mask, mix and tokenize.

Each stage takes the documents that the stage before it kept and returns its own; all but the last return the
columns of ``documents``.  Every result is written as Parquet below the shared checkpoint folder and read again, so
a stage never repeats its predecessors' work, whatever is lost meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetops.llm import bpe, disclosure, mixing, quality, simhash
from fleetops.llm.common import corpus_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop short, repetitive and statistically outlying documents."""
    return quality.accepted_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Mask personal data and the terms that reveal it."""
    return disclosure.masked_documents(docs)


def source_mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share, in the order of the mix."""
    return mixing.mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode each document's text."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``base``."""
    docs = corpus_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"corpus-{name.replace(' ', '-')}")
    return docs
