"""Merging batches of landed rows gives the batch ledger, whatever the batches.

The transactions below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fundledger.operators import ingest, versions
from fundledger.plans import giftaid
from fundledger.schema import BANK_TXNS, CHART_OF_ACCOUNTS
from fundledger.sinks.storage import bucket_parts
from fundledger.streaming import views
from fundledger.streaming.state import LedgerState
from fundledger.streaming.upsert import upsert_pages

from .frames import assert_same_rows
from .test_ingest_rules import CHART, _txn

T0 = dt.datetime(2024, 1, 1)
LATER = T0 + dt.timedelta(days=400)


def _rows():
    return [
        _txn("a", "101", amount="10.00", updated=T0, page=1, date="2023-05-01T00:00:00"),
        _txn("b", "320", amount="50.00", updated=T0, page=1, date="2023-06-01T00:00:00",
             tracking=()),
        _txn("c", "124", amount="20.00", updated=T0, page=2, contact=("c2", "Bo & Cy Giver")),
        _txn("a", "101", amount="12.00", updated=LATER, page=3, date="2023-05-01T00:00:00"),
        _txn("c", "124", status="DELETED", updated=LATER, page=3),
        _txn("b", "9999", amount="50.00", updated=LATER, page=4, date="2023-06-01T00:00:00"),
        _txn("d", "101", amount="5.00", updated=T0, page=4),
        _txn("d", "101", amount="5.00", updated=T0, page=5),  # re-landed copy
        _txn("a", "101", amount="99.00", updated=T0 - dt.timedelta(days=1), page=5),  # an older version arriving late
        _txn("e", "125", amount="8.00", updated=LATER, page=5, date="2021-02-01T00:00:00"),
    ]


@pytest.fixture(scope="module")
def chart(spark):
    return spark.createDataFrame(CHART, CHART_OF_ACCOUNTS)


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame(_rows(), BANK_TXNS)


def _batch_ledger(landed, chart):
    return ingest.ledger_rows(ingest.checked(versions.current_versions(landed), chart))


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_page_batches_equal_batch_ingest(spark, chart, landed, batches):
    state = LedgerState(spark, tempfile.mkdtemp(prefix="state-"), chart)
    ledger = upsert_pages(state, landed, batches)
    assert_same_rows(ledger.toPandas(), _batch_ledger(landed, chart).toPandas())
    quarantine = ingest.quarantine(ingest.checked(versions.current_versions(landed), chart))
    assert_same_rows(state.quarantine().toPandas(), quarantine.toPandas())


def test_reverse_arrival_and_replay_change_nothing(spark, chart, landed):
    state = LedgerState(spark, tempfile.mkdtemp(prefix="state-"), chart, views.ALL_VIEWS)
    for page in (5, 4, 3, 2, 1):
        state.apply(landed.filter(F.col("page") == page), f"page {page}")
    first = state.ledger().toPandas()
    state.apply(landed.filter(F.col("page") == 3), "page 3")  # already applied: skipped
    state.apply(landed.filter(F.col("page") == 3), "page 3 again")  # applied twice: no change
    assert_same_rows(state.ledger().toPandas(), first)
    batch = _batch_ledger(landed, chart)
    assert_same_rows(first, batch.toPandas())

    monthly = (
        batch.withColumn("month", F.date_format("date", "yyyy-MM"))
        .groupBy("congregation", "month", "classification")
        .agg(F.sum("total").cast("double").alias("total"))
    )
    assert_same_rows(state.view("monthly_totals").toPandas(), monthly.toPandas())
    assert_same_rows(
        state.view("giftaid_claims").toPandas(), giftaid.giftaid_claim_by_tax_year(batch).toPandas()
    )
    reserves = views.reserves_by_month(state.view("month_net")).toPandas().set_index("month")
    assert list(reserves.index) == sorted(reserves.index)
    assert reserves["running_total"].iloc[-1] == pytest.approx(
        float(batch.agg(F.sum("directional_total")).first()[0])
    )


def test_deleting_every_row_of_a_bucket_empties_it(spark, chart):
    state = LedgerState(spark, tempfile.mkdtemp(prefix="state-"), chart, buckets=1)
    state.apply(spark.createDataFrame([_txn("only", "101", updated=T0)], BANK_TXNS), "first")
    assert [r["bank_transaction_id"] for r in state.ledger().collect()] == ["only"]
    gone = _txn("only", "101", status="DELETED", updated=LATER)
    state.apply(spark.createDataFrame([gone], BANK_TXNS), "second")
    assert state.ledger().count() == 0
    assert state.versions().count() == 1


def test_a_batch_rewrites_only_its_buckets(spark, chart, landed):
    root = tempfile.mkdtemp(prefix="state-")
    state = LedgerState(spark, root, chart, buckets=16)
    state.apply(landed, "all pages")
    before = {p.name: len(list(p.iterdir())) for p in (Path(root) / "ledger" / "_commits").iterdir()}
    state.apply(spark.createDataFrame([_txn("a", "101", amount="13.00", updated=LATER + dt.timedelta(days=1))], BANK_TXNS), "one id")
    after = {p.name: len(list(p.iterdir())) for p in (Path(root) / "ledger" / "_commits").iterdir()}
    changed = [b for b in after if after[b] != before.get(b, 0)]
    assert len(changed) == 1
    assert {r["bank_transaction_id"]: r["sub_total"] for r in state.ledger().collect()}["a"] == Decimal("13.00")


def test_ledger_known_at_a_cutoff(spark, chart, landed):
    cutoff = T0 + dt.timedelta(days=1)
    early = ingest.ledger_rows(ingest.checked(versions.current_versions(versions.known_at(landed, cutoff)), chart))
    got = {r["bank_transaction_id"]: r["sub_total"] for r in early.collect()}
    # Before the cutoff: a at its first amount, b still on its known code, c not yet deleted,
    # d landed twice as copies; e first landed after the cutoff.
    assert got == {"a": Decimal("10.00"), "b": Decimal("50.00"), "c": Decimal("20.00"), "d": Decimal("5.00")}
    later = versions.known_at(landed, LATER + dt.timedelta(days=1))
    assert_same_rows(
        ingest.ledger_rows(ingest.checked(versions.current_versions(later), chart)).toPandas(),
        _batch_ledger(landed, chart).toPandas(),
    )


def test_views_are_right_after_a_stop_before_their_refresh(spark, chart, landed, monkeypatch):
    root = tempfile.mkdtemp(prefix="state-")
    state = LedgerState(spark, root, chart, views.ALL_VIEWS)
    state.apply(landed.filter("page < 3"), "first")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(LedgerState, "_refresh_view", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            state.apply(landed.filter("page >= 3"), "second")
    state.apply(landed.filter("page >= 3"), "second")
    for spec in views.ALL_VIEWS:
        assert_same_rows(state.view(spec.name).toPandas(), spec.over(state.ledger()).toPandas())


def test_a_stop_between_views_counts_no_batch_twice(spark, chart, landed, monkeypatch):
    """A stop after the first view is written, then the same batch again."""
    state = LedgerState(spark, tempfile.mkdtemp(prefix="state-"), chart, views.ALL_VIEWS, buckets=4)
    state.apply(landed.filter("page < 3"), "first")
    refresh = LedgerState._refresh_view

    def stop_at_the_second(self, spec, *rest):
        if spec is views.ALL_VIEWS[1]:
            raise RuntimeError("stopped")
        refresh(self, spec, *rest)

    with monkeypatch.context() as patched:
        patched.setattr(LedgerState, "_refresh_view", stop_at_the_second)
        with pytest.raises(RuntimeError, match="stopped"):
            state.apply(landed.filter("page >= 3"), "second")
    state.apply(landed.filter("page >= 3"), "second")
    for spec in views.ALL_VIEWS:
        assert_same_rows(state.view(spec.name).toPandas(), spec.over(state.ledger()).toPandas())


def test_a_batch_with_views_reads_only_its_buckets(spark, chart, landed, monkeypatch):
    state = LedgerState(spark, tempfile.mkdtemp(prefix="state-"), chart, views.ALL_VIEWS, buckets=16)
    state.apply(landed, "all pages")
    asked = []
    read = LedgerState.ledger
    monkeypatch.setattr(LedgerState, "ledger", lambda self, buckets=None: asked.append(buckets) or read(self, buckets))
    late = _txn("a", "101", amount="1.00", updated=LATER + dt.timedelta(days=9), date="2020-01-01T00:00:00")
    state.apply(spark.createDataFrame([late], BANK_TXNS), "one id")
    assert asked and all(buckets is not None and len(buckets) == 1 for buckets in asked)
    assert_same_rows(state.view("giftaid_claims").toPandas(), giftaid.giftaid_claim_by_tax_year(read(state)).toPandas())


def test_a_state_keeps_its_number_of_buckets(spark, chart, landed):
    root = tempfile.mkdtemp(prefix="state-")
    LedgerState(spark, root, chart, buckets=8).apply(landed.filter("page < 3"), "first")
    reopened = LedgerState(spark, root, chart, buckets=16)
    reopened.apply(landed.filter("page >= 3"), "second")
    assert reopened.buckets == 8
    assert_same_rows(reopened.ledger().toPandas(), _batch_ledger(landed, chart).toPandas())


def _bytes(folder) -> int:
    return sum(file.stat().st_size for file in Path(folder).rglob("*.parquet"))


def test_a_batch_adds_its_own_rows_and_rewrites_none(spark, chart):
    """Made-up gifts: a large batch, then a small one whose ids fall into the same buckets."""
    root = tempfile.mkdtemp(prefix="state-")
    state = LedgerState(spark, root, chart, buckets=2)
    many = [_txn(f"gift {i * 7919 % 100003}", "101", amount=f"{i}.00", updated=T0) for i in range(5000)]
    state.apply(spark.createDataFrame(many, BANK_TXNS), "large")
    before = _bytes(root)
    state.apply(spark.createDataFrame([_txn(f"new {i}", "101", updated=T0) for i in range(8)], BANK_TXNS), "small")
    assert _bytes(root) - before < before / 2
    assert state.ledger().count() == 5008


def test_a_bucket_of_many_parts_is_merged(spark, chart, landed, monkeypatch):
    monkeypatch.setattr("fundledger.streaming.state.MOST_PARTS", 2)
    root = tempfile.mkdtemp(prefix="state-")
    state = LedgerState(spark, root, chart, [views.MONTHLY_TOTALS], buckets=1)
    for page in (3, 1, 2, 5, 4):
        state.apply(landed.filter(F.col("page") == page), f"page {page}")
        assert len(bucket_parts(spark, f"{root}/ledger", "id_bucket")[0]) <= 2
    assert_same_rows(state.ledger().toPandas(), _batch_ledger(landed, chart).toPandas())
    assert_same_rows(state.view("monthly_totals").toPandas(), views.MONTHLY_TOTALS.over(state.ledger()).toPandas())
