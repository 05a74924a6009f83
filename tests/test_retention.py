"""Erasure of names after the retention period; people and transactions are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundledger.operators import ingest
from fundledger.operators.versions import current_versions
from fundledger.plans import retention
from fundledger.schema import BANK_TXNS
from fundledger.sinks import storage
from fundledger.sources.tables import TableSource

from .frames import assert_same_rows
from .test_ingest_rules import _txn


def _named(id_: str, name: str | None, date: str) -> tuple:
    return _txn(id_, "101", date=date, contact=name and (f"contact of {name}", name))


def test_names_are_kept_until_their_last_valid_date_expires(spark):
    landed = [
        _named("long ago", "Old", "2015-01-01T00:00:00"),
        _named("no date", "Old", "someday"),
        _named("last moment", "Edge", "2018-04-05T23:59:59"),
        _named("first moment", "Kept", "2018-04-06T00:00:00"),
        _named("before", "Kept", "2001-01-01T00:00:00"),
        _named("other case", "old", "2020-01-01T00:00:00"),
        _named("unknown age", "Undated", "2015-02-30T00:00:00"),
        _named("nobody", None, "2015-01-01T00:00:00"),
    ]
    table = spark.createDataFrame([*landed, landed[0]], BANK_TXNS)
    erased = retention.erase_names(table, retention.expired_names(table)).collect()
    assert len(erased) == len(landed) + 1
    names = {row["bank_transaction_id"]: row["contact"] and row["contact"]["name"] for row in erased}
    gone = {"long ago", "no date", "last moment"}
    assert {id_ for id_, name in names.items() if name == retention.ERASED_NAME} == gone
    assert names["nobody"] is None and names["before"] == "Kept" and names["unknown age"] == "Undated"
    for row in erased:
        if row["bank_transaction_id"] in gone:
            assert row["contact"]["contact_id"] is None
            assert all(line["description"] is None for line in row["line_items"])


def test_erasure_leaves_the_accounts_alone_and_no_name_behind(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    source = TableSource(spark, root)
    landed, chart = source.bank_txns(), source.chart_of_accounts()
    expired = {row["name"] for row in retention.expired_names(landed).collect()}
    erased = retention.retention_erasure_job(spark, root)
    assert expired and erased.schema == landed.schema

    def accounts(table):
        return ingest.enrich_ledger(current_versions(table), chart).drop("name", "contact_id").toPandas()

    assert_same_rows(accounts(erased), accounts(landed))
    again = retention.erase_names(erased, retention.expired_names(erased))
    assert_same_rows(again.toPandas(), erased.toPandas())

    tables = storage.last_commit(spark, storage.keyed_dir(spark, "retention_erasure", root)).tables
    saved = tables["income_forecast_saved"].read(spark)
    before = [row["name"] for row in source.income_forecast_saved().collect()]
    assert sorted(row["name"] for row in saved.collect()) == sorted(name for name in before if name not in expired)
    assert not {row["name"] for row in erased.select("contact.name").collect()} & expired


def test_rows_of_one_name_are_spread_over_tasks(spark):
    table = spark.createDataFrame([_named(f"gift {number}", "Old", "2015-01-01T00:00:00") for number in range(200)], BANK_TXNS)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        erased = retention.erase_names(table, retention.expired_names(table))
        rows = erased.select("contact.name", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 200 and {row["name"] for row in rows} == {retention.ERASED_NAME}
    assert len({row["task"] for row in rows}) > 2
