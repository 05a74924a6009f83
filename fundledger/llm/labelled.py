"""Labelled documents for the classifiers to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.llm.corpus import held_out
from fundledger.llm.source_mixing import uniform


def training_texts(documents: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of about ``bound`` labelled documents at most.

    The documents are drawn by a hash of their id. Held-out documents and rows
    without an id or label never appear; an id labelled twice counts once,
    with its larger label. The drawn ids are few by construction, so they are
    broadcast and the documents are not shuffled.
    """
    known = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out("doc_id"))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    share = bound / max(known.count(), 1)
    drawn = known.filter(uniform(5, "doc_id") < share)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
