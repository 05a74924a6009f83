"""Streamed alerts for large payments; the transactions are made up for the test."""

from __future__ import annotations

import datetime as dt

from fundledger.schema import BANK_TXNS, CHART_OF_ACCOUNTS
from fundledger.streaming.alerts import payment_alerts, start_alert_stream

from .frames import assert_same_rows
from .test_ingest_rules import CHART, _txn


def _version(id_: str, day: int, amount: int, status: str = "AUTHORISED", code: str = "320") -> tuple:
    return _txn(id_, code, status=status, amount=str(amount), updated=dt.datetime(2024, 1, day))


def test_alerts_stand_and_are_never_repeated(spark, tmp_path):
    landing, alerts, checkpoint = (str(tmp_path / name) for name in ("landing", "alerts", "checkpoint"))
    chart = spark.createDataFrame(CHART, CHART_OF_ACCOUNTS)
    files = [
        [_version("rent", 2, 5000), _version("rent", 2, 5000), _version("small", 1, 10), _version("limit", 1, 3300)],
        [_version("rent", 3, 5000, "DELETED"), _version("roof", 5, 9000), _version("unknown", 1, 9000, code="9999")],
        [_version("roof", 4, 8000), _version("rent", 2, 5000), _version("roof", 6, 9000)],
    ]
    for rows in files:
        spark.createDataFrame(rows, BANK_TXNS).coalesce(1).write.mode("append").parquet(landing)
        start_alert_stream(spark, landing, chart, alerts, checkpoint).awaitTermination()
    found = spark.read.parquet(alerts)
    versions = sorted((row["bank_transaction_id"], row["updated_utc"].day) for row in found.collect())
    assert versions == [("rent", 2), ("roof", 4), ("roof", 5), ("roof", 6)]
    at_once = payment_alerts(spark.read.schema(BANK_TXNS).parquet(landing), chart)
    assert_same_rows(at_once.toPandas(), found.toPandas())
