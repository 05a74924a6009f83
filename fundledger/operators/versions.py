"""Reduce landed rows to the current version of each bank transaction.

The accounting API re-sends a transaction whenever it changes (amount, coding,
deletion) and pages are sometimes landed twice. The current version of a
transaction is the row with the greatest ``updated_utc``; re-landed copies are
identical, so any of them will do.

Plan: one hash exchange on ``bank_transaction_id``, then the last version of
each key. Few versions are superseded, so nothing is sorted before the exchange
to drop them there: a task that reads a large file would have to spill.
Transaction ids are GUIDs, so the exchange cannot be skewed: a hot contact or
page does not concentrate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_versions(txns: DataFrame, *within: str) -> DataFrame:
    """One row per ``bank_transaction_id``: its version with the greatest ``updated_utc``.

    ``within`` names columns that follow from the id. Rows already dealt to
    tasks by these are not exchanged again.
    """
    w = Window.partitionBy(*within, "bank_transaction_id").orderBy("updated_utc")
    return (
        txns.withColumn("_superseded", F.lead(F.lit(True)).over(w))
        .filter(F.col("_superseded").isNull())
        .drop("_superseded")
    )


def known_at(txns: DataFrame, cutoff) -> DataFrame:
    """Landed rows already known at ``cutoff`` (a timestamp or 'yyyy-MM-dd HH:mm:ss' text).

    The filter reaches the Parquet scan, so row groups changed later are skipped.
    """
    return txns.filter(F.col("updated_utc") <= F.lit(cutoff).cast("timestamp_ntz"))


def version_intervals(txns: DataFrame) -> DataFrame:
    """Every version of each transaction once, with ``known_from`` and ``known_until``.

    A version is known from its own update until that of the next one, if there
    is one, whatever that changed. Copies share their update time, so of equal
    rows only the last has a later next version.
    """
    w = Window.partitionBy("bank_transaction_id").orderBy("updated_utc")
    until = F.lead("updated_utc").over(w)
    return (
        txns.withColumn("known_from", F.col("updated_utc"))
        .withColumn("known_until", until)
        .filter(F.col("known_until").isNull() | (F.col("known_until") > F.col("known_from")))
    )
