"""From raw documents to packed training sequences, one written table per stage.

Good documents stay, then one document of each group of equal and of near
equal texts; the sources are mixed to their target weights and the result is
packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundledger.llm.corpus import read_table, staged
from fundledger.llm.exact_dedup import drop_exact_duplicates
from fundledger.llm.near_duplicates import drop_near_duplicates
from fundledger.llm.quality_classifier import keep_good_quality
from fundledger.llm.sequence_packing import pack_documents
from fundledger.llm.source_mixing import mix_sources


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_quality(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of texts that share most of their word shingles."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the sources to their target weights and shuffle."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("exact-dedup", without_copies),
    ("near-dedup", without_near_copies),
    ("source-mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each but the last is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
