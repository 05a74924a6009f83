"""Stored ledgers of closing dates: the latest ones stay readable, older ones go."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest

from fundledger.plans import snapshots
from fundledger.plans.ledger import LedgerInputs, ledger_as_of_job
from fundledger.sinks import storage
from fundledger.sources.tables import TableSource


@pytest.fixture()
def root(data_dir, tmp_path):
    return shutil.copytree(f"{data_dir}/sf0.001", f"{tmp_path}/tables")


def test_the_latest_moments_are_kept_and_older_data_is_deleted(spark, root):
    def listing(*args):
        return {row["snapshot"].year: row["ledger_rows"] for row in snapshots.ledger_snapshots_job(spark, root, *args).collect()}

    expected = {int(moment[:4]): ledger_as_of_job(spark, root, moment).count() for moment in snapshots.YEAR_ENDS}
    assert listing() == {year: expected[year] for year in (2023, 2024)}
    base = storage.keyed_dir(spark, "ledger_snapshots", root)
    first = snapshots.listed_snapshots(spark, base)
    stored = {path.parts[-3][:4] for path in Path(base).glob("*/snapshots/*")}
    assert stored == {"2023", "2024"}

    assert listing() == {year: expected[year] for year in (2023, 2024)}
    assert all(Path(snapshot).exists() for snapshot in first.values())  # another run's data is not deleted
    assert listing(snapshots.YEAR_ENDS, 4) == expected
    assert listing(["2025-06-30 00:00:00"], 1).keys() == {2025}
    with pytest.raises(ValueError):
        listing(snapshots.YEAR_ENDS, 0)


def test_a_moment_before_all_landings_has_an_empty_snapshot(spark, root):
    row = snapshots.ledger_snapshots_job(spark, root, ["1999-12-31 00:00:00"], 1).collect()
    assert [tuple(found) for found in row] == [(dt.datetime(1999, 12, 31), 0, 0.0)]


def test_an_empty_landing_gives_an_empty_ledger(spark, root, tmp_path):
    source = TableSource(spark, root)
    source.bank_txns().limit(0).write.parquet(f"{tmp_path}/empty/bank_txns.parquet")
    source.chart_of_accounts().write.parquet(f"{tmp_path}/empty/chart_of_accounts.parquet")
    assert LedgerInputs.at(spark, f"{tmp_path}/empty").ledger().count() == 0


def test_snapshots_are_copied_from_the_history_without_an_exchange(spark, root, monkeypatch):
    layouts, publish = [], storage.publish_table
    LedgerInputs.at(spark, root).history()

    def noted(df, table, made_from=None, **layout):
        layouts.append(layout)
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
        return publish(df, table, made_from, **layout)

    monkeypatch.setattr(storage, "publish_table", noted)
    snapshots.ledger_snapshots_job(spark, root)
    assert layouts == [{}] * len(snapshots.YEAR_ENDS)
