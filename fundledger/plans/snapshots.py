"""The ledger as it was known at each closing date, kept as stored snapshots.

Every moment has a table of its own. Only the latest moments are kept: an older
one is first taken out of the listing, so no reader starts on it, and then its
data is deleted. A run deletes only data that it wrote itself. What earlier runs
wrote is taken out of the listing and left to the owner of the storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.functions import ledger_columns as C
from fundledger.plans.ledger import LedgerInputs
from fundledger.sinks import storage

YEAR_ENDS = ("2021-12-31 00:00:00", "2022-12-31 00:00:00", "2023-12-31 00:00:00", "2024-12-31 00:00:00")


def _label(moment: str) -> str:
    """Folder name of a moment; labels sort in time order."""
    return dt.datetime.fromisoformat(moment).strftime("%Y%m%dT%H%M%S.%f")


def listed_snapshots(spark: SparkSession, base: str) -> dict[str, str]:
    """Folder of the stored ledger of each listed moment, by label in time order."""
    found = {}
    for label in sorted(storage.list_names(spark, base)):
        snapshot = storage.latest_snapshot(spark, f"{base}/{label}")
        if snapshot and snapshot.rsplit("/", 1)[1] not in storage.list_names(spark, f"{base}/{label}/_retired"):
            found[label] = snapshot
    return found


def keep_latest(spark: SparkSession, base: str, keep: int, written: set[str]) -> None:
    """Take all but the ``keep`` latest moments out of the listing; delete those that this run has ``written``."""
    listed = listed_snapshots(spark, base)
    for label in list(listed)[: max(len(listed) - keep, 0)]:
        storage.create_marker(spark, f"{base}/{label}/_retired/{listed[label].rsplit('/', 1)[1]}")
        if listed[label] in written:
            storage.delete_snapshot(spark, listed[label])


def ledger_snapshots_job(
    spark: SparkSession, root: str, moments: Sequence[str] = YEAR_ENDS, keep: int = 2
) -> DataFrame:
    """Store the ledger as known at each of ``moments``, keep the ``keep`` latest and list what is stored.

    Storing a moment again replaces its snapshot. Rows and totals come from the
    stored snapshots.
    """
    if keep < 1:
        raise ValueError("at least one snapshot must be kept")
    base = storage.keyed_dir(spark, "ledger_snapshots", root.rstrip("/"))
    written = set()
    for moment in sorted(set(moments), key=_label):
        known = LedgerInputs.at(spark, root, cutoff=moment).ledger()
        # The history's files hold their rows by date; a snapshot keeps that order without another exchange.
        written.add(storage.publish_table(known, f"{base}/{_label(moment)}"))
        keep_latest(spark, base, keep, written)

    def line(label: str) -> DataFrame:
        moment = F.lit(dt.datetime.strptime(label, "%Y%m%dT%H%M%S.%f").isoformat()).cast("timestamp_ntz")
        stored = storage.read_published(spark, f"{base}/{label}")
        sums = stored.agg(F.count(F.lit(1)).alias("ledger_rows"), C.exact_sum(F.col("directional_total")).alias("directional_total"))
        return sums.select(moment.alias("snapshot"), "ledger_rows", "directional_total")

    return reduce(DataFrame.unionByName, [line(label) for label in listed_snapshots(spark, base)])
