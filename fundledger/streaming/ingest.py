"""Structured Streaming ingest of landed page files into the ledger state.

Landed page files are read as a file stream with the explicit nested schema;
each micro-batch is merged into a :class:`~fundledger.streaming.state.LedgerState`
inside ``foreachBatch``. The stream's checkpoint records which files each
micro-batch covered, and the state records which micro-batches it applied,
so a restart resumes where it stopped and never counts a batch twice; the
merge itself is idempotent as a second line of defence. No watermark is set:
versions may arrive years after their business date and must still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundledger.schema import BANK_TXNS
from fundledger.streaming.state import LedgerState


def landed_page_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed Parquet page files as a stream, oldest file first."""
    return (
        spark.readStream.schema(BANK_TXNS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def start_ledger_stream(
    state: LedgerState,
    landing_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start merging landed page files into ``state``.

    With ``available_now`` the query processes every file present at start
    (in micro-batches of ``files_per_batch`` files) and stops; otherwise it
    keeps polling the landing folder.
    """
    stream = landed_page_stream(state.spark, landing_dir, files_per_batch)
    state_id = checkpoint_dir.rstrip("/")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        state.apply(batch, f"{state_id}#{epoch_id}")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
