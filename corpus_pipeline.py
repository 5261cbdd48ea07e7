"""Training corpus from raw documents: clean, deduplicate, mix and pack.

Every stage takes the documents that the one before it kept and returns documents with
the same columns; the last returns packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.llm.common import read_table, stored
from cabflow.llm.exact_dedup import drop_copies
from cabflow.llm.mixing import mix_documents
from cabflow.llm.near_join import drop_near_copies
from cabflow.llm.packing import default_vocabulary, pack_documents
from cabflow.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain, trained on the labels, does not reject."""
    return drop_toxic(spark, docs, sf_dir)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of equal documents."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of near-duplicate documents."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out until the sources have their target weights."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 1024 tokens."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", toxicity),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
