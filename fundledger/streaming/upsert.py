"""Incremental ingest: merge batches of whole landed pages into the ledger table.

``ledger_upsert_job`` replays the landed table in ascending page order, one
block of whole pages per batch, through the same merge the stream uses. The
blocks are read with a pushed-down page-range filter, so each batch scans
only its own row groups; the batch boundaries change nothing in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.sinks import storage
from fundledger.sources.tables import TableSource
from fundledger.streaming.state import LedgerState


def page_blocks(txns: DataFrame, batches: int) -> list[tuple[int, int]]:
    """Split the page range into ``batches`` consecutive blocks of whole pages."""
    bounds = txns.agg(F.min("page").alias("lo"), F.max("page").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return []
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    step = max(1, -(-(hi - lo + 1) // batches))
    return [(start, min(start + step - 1, hi)) for start in range(lo, hi + 1, step)]


def upsert_pages(state: LedgerState, txns: DataFrame, batches: int = 4) -> DataFrame:
    """Merge ``txns`` into ``state`` block by block in page order; return the ledger."""
    for lo, hi in page_blocks(txns, batches):
        block = txns.filter(F.col("page").between(lo, hi))
        state.apply(block, f"pages {lo}-{hi}")
    return state.ledger()


def ledger_upsert_job(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Replay the landed pages in blocks into a fresh ledger state; return the final ledger."""
    source = TableSource(spark, root)
    state = LedgerState(
        spark,
        storage.work_dir(spark, "ledger_upsert", storage.new_version()),
        source.chart_of_accounts(),
    )
    return upsert_pages(state, source.bank_txns(), batches)
