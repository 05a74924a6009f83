"""Alerts for large payments, written as their pages land.

Trustees approve every large payment. An alert is given for each version of a
transaction that the ledger would accept and that takes more than the threshold
out of the accounts. Alerts are only ever added: a later version may give one
of its own, but takes none back.

Spark's streaming state remembers which versions were reported, so a page that
lands twice gives no second alert. Only large payments enter that state, which
therefore stays small beside the ledger; it has no time limit, since a copy may
land years later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundledger.operators import ingest
from fundledger.streaming.ingest import landed_page_stream

#: Payments are alerts when they change the balance by less than this.
THRESHOLD = -3300
VERSION = ["bank_transaction_id", "updated_utc"]
ALERT_COLUMNS = [*VERSION, "date", "name", "congregation", "account_code", "account_name", "directional_total"]


def payment_alerts(landed: DataFrame, chart: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per large payment version of ``landed``, a table or a stream of landed rows."""
    rows = ingest.ledger_rows(ingest.checked(landed, chart), more=[F.col("updated_utc")])
    return rows.filter(F.col("directional_total") < threshold).select(*ALERT_COLUMNS).dropDuplicates(VERSION)


def start_alert_stream(
    spark: SparkSession,
    landing_dir: str,
    chart: DataFrame,
    alerts_dir: str,
    checkpoint_dir: str,
    threshold: float = THRESHOLD,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Append alerts to the Parquet folder ``alerts_dir`` for every page file in ``landing_dir``.

    A query restarted with the same folders goes on where the last one stopped
    and neither loses nor repeats an alert.
    """
    alerts = payment_alerts(landed_page_stream(spark, landing_dir, files_per_batch), chart, threshold)
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(alerts_dir)
