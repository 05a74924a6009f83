"""Approximate reports against their exact versions, and reserves for every grain."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundledger.plans import approximate, summary
from fundledger.plans.ledger import LedgerInputs
from fundledger.plans.summary import SummaryParams


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return LedgerInputs.at(spark, f"{data_dir}/sf0.01").ledger()


@pytest.mark.parametrize("grain", ["Calendar Year", "Month", None])
def test_approx_giver_count_within_tolerance(ledger, grain):
    scoped = summary.summary_scope(ledger, SummaryParams(grain=grain, start="2016-01-01"))
    exact = summary.giver_count(scoped).toPandas().set_index(["time_group", "source"])["giver_count"]
    approx = approximate.approx_giver_count(scoped).toPandas().set_index(["time_group", "source"])["giver_count"]
    assert set(exact.index) == set(approx.index)
    for key, value in exact.items():
        if value < 100:
            assert approx[key] == value
        else:
            assert abs(approx[key] - value) <= 0.02 * value


@pytest.mark.parametrize("grain", ["Calendar Year", "Quarter", None])
def test_approx_threshold_fraction(ledger, grain):
    scoped = summary.summary_scope(ledger, SummaryParams(grain=grain, start="2016-01-01"))
    donors = summary.donor_totals(scoped).toPandas()
    result = approximate.approx_top_fifth_threshold(scoped).toPandas().set_index("time_group")
    flags = summary.donor_top_fifth_flags(scoped).toPandas()
    for tg, group in donors.groupby("time_group"):
        row = result.loc[tg]
        above = group[group["total"] >= row["threshold"]] if pd.notna(row["threshold"]) else group.iloc[0:0]
        assert row["donors_above"] == len(above)
        assert row["top_total"] == pytest.approx(above["total"].sum(), abs=0.01)
        if len(group) >= approximate.SMALL_BUCKET:
            assert 0.18 <= len(above) / len(group) <= 0.22
        else:
            top = flags[(flags["time_group"] == tg) & (flags["top_flag"] == "Top20")]
            assert len(above) == len(top)


def _expanding_reserves(scoped_pdf: pd.DataFrame) -> pd.Series:
    ordered = scoped_pdf.sort_values("date", kind="stable")
    ordered = ordered.assign(running=ordered["directional_total"].astype(float).cumsum())
    return ordered.groupby("time_group")["running"].last()


@pytest.mark.parametrize("grain", ["Calendar Year", "Tax Year", "Academic Year", "Quarter", "Month", "Half", None])
def test_reserves_equal_running_total_in_date_order(ledger, grain):
    scoped = summary.summary_scope(ledger, SummaryParams(grain=grain, start="2019-01-01"))
    expected = _expanding_reserves(scoped.select("date", "time_group", "directional_total").toPandas())
    got = summary.reserves(scoped, grain).toPandas().set_index("time_group")["running_total"]
    assert set(got.index) == set(expected.index)
    for tg, value in expected.items():
        assert got[tg] == pytest.approx(value, abs=0.01)


def test_all_grains_add_to_the_same_totals(ledger):
    result = summary.summary_all_grains(ledger).toPandas()
    per_grain = result.groupby(["grain", "classification"])["total"].sum().unstack()
    assert len(per_grain) == 7
    for cls in per_grain.columns:
        assert per_grain[cls].max() - per_grain[cls].min() < 0.01


def test_congregation_filter_and_audit_lists_partition_the_accounts(ledger):
    params = SummaryParams(congregations=("Riverside", "Harbour"))
    included = summary.accounts_in_scope(ledger, params, included=True).toPandas()
    excluded = summary.accounts_in_scope(ledger, params, included=False).toPandas()
    assert set(included["congregation"]) <= {"Riverside", "Harbour"}
    assert excluded["congregation"].isna().any()
    assert not set(excluded["congregation"].dropna()) & {"Riverside", "Harbour"}
    scoped = summary.summary_scope(ledger, params)
    assert scoped.filter(~F.col("congregation").isin("Riverside", "Harbour")).count() == 0
