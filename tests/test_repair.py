"""Repair of refused transactions; the transactions are made up for the test."""

from __future__ import annotations

import datetime as dt

from fundledger.operators import ingest, versions
from fundledger.plans.ledger import transaction_quarantine_job
from fundledger.schema import BANK_TXNS, CHART_OF_ACCOUNTS

from .test_ingest_rules import CHART, _txn


def test_only_refused_versions_keep_their_columns_and_later_ones_count(spark):
    """Made-up versions: one refused and then corrected, one accepted and then refused, one refused and deleted."""
    late = dt.datetime(2030, 1, 1)
    rows = [
        _txn("corrected", "9999"), _txn("corrected", "101", updated=late),
        _txn("spoilt", "101"), _txn("spoilt", "9999", updated=late),
        _txn("deleted", "9999"), _txn("deleted", "9999", status="DELETED", updated=late),
    ]
    judged = ingest.refusals(spark.createDataFrame(rows, BANK_TXNS), spark.createDataFrame(CHART, CHART_OF_ACCOUNTS))
    assert judged.filter("reason is null and (contact is not null or _line is not null)").count() == 0
    refused = versions.current_versions(judged).filter("reason is not null").collect()
    assert [(row["bank_transaction_id"], row["reason"]) for row in refused] == [("spoilt", "unknown_account_code")]
