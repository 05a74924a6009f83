"""Forecast rules against brute force on built rows, projection invariants, and the input formats.

Donor names, categories and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundledger.plans import forecast
from fundledger.plans.ledger import LedgerInputs
from fundledger.schema import EXPENSE_FORECAST_SAVED, INCOME_FORECAST_SAVED, ONE_OFF_EXPENSE, ONE_OFF_INCOME
from fundledger.sources.tables import read_chart_of_accounts, read_transaction_pages

KEYS = ["name", "congregation"]


def _history(spark):
    rows = [
        # name, congregation, month, exact amount
        ("Ann", "R", "2023-01", "10.00"),
        ("Ann", "R", "2023-03", "30.00"),
        ("Ann", "R", "2024-01", "12.00"),
        ("Bo", "R", "2022-05", "99.00"),
        ("Cy", "R", "2023-12", "7.50"),
    ]
    rows += [("Dee", "R", f"2023-{m:02d}", "1.00") for m in range(1, 13)]
    return spark.createDataFrame(
        [(n, c, m, Decimal(a)) for n, c, m, a in rows], "name string, congregation string, month string, exact decimal(22,4)"
    )


def _brute_forecast(pdf: pd.DataFrame, saved: dict | None) -> dict:
    months = sorted(pdf["month"].unique(), reverse=True)[:12]
    keep = months[:11] if saved is not None else months
    out = {}
    for key, group in pdf.groupby(KEYS):
        total = float(group[group["month"].isin(keep)]["exact"].astype(float).sum())
        if saved is not None and key in saved:
            out[key] = saved[key]
        else:
            out[key] = total / (12 if saved is not None else len(months))
    return out


@pytest.mark.parametrize("with_saved", [False, True])
def test_trailing_forecast_matches_brute_force(spark, with_saved):
    history = _history(spark)
    saved_rows = {("Cy", "R"): 50.0, ("Nobody", "R"): 5.0}
    saved = spark.createDataFrame([(*k, v) for k, v in saved_rows.items()], INCOME_FORECAST_SAVED) if with_saved else None
    got = {
        (r["name"], r["congregation"]): r["monthly_forecast"]
        for r in forecast.trailing_forecast(history, KEYS, saved).collect()
    }
    expected = _brute_forecast(history.toPandas(), saved_rows if with_saved else None)
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value)


def test_overrides_beat_saved_values(spark):
    history = _history(spark)
    saved = spark.createDataFrame([("Ann", "R", 40.0)], INCOME_FORECAST_SAVED)
    overrides = spark.createDataFrame([("Ann", "R", 45.0)], INCOME_FORECAST_SAVED)
    got = {r["name"]: r["monthly_forecast"] for r in forecast.trailing_forecast(history, KEYS, saved, overrides).collect()}
    assert got["Ann"] == 45.0


def test_balance_projection_invariant(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    inputs = LedgerInputs.at(spark, root)
    params = forecast.ForecastParams()
    ledger = inputs.ledger()
    src = inputs.source
    income = forecast.income_forecast(ledger, src.income_forecast_saved(), params)
    expense = forecast.expense_forecast(ledger, src.expense_categories(), src.expense_forecast_saved(), params)
    balance = forecast.current_balance(ledger, params)
    schedule = forecast.one_off_schedule(spark, src.one_off_income(), src.one_off_expense(), params.as_of)
    projection = forecast.balance_projection(balance, income, expense, schedule, params.as_of).toPandas()
    assert list(projection["month"]) == sorted(projection["month"])
    opening = balance.first()["balance"]
    monthly_in = income.agg(F.sum("monthly_forecast")).first()[0]
    monthly_out = expense.agg(F.sum("monthly_forecast")).first()[0]
    one_offs = schedule.agg(F.sum("amount")).first()[0]
    expected_last = opening + 12 * (monthly_in - monthly_out) + one_offs
    assert projection["balance"].iloc[-1] == pytest.approx(expected_last, abs=0.01)
    assert projection["total"].sum() == pytest.approx(expected_last, abs=0.01)


def test_placeholder_one_offs_when_tables_are_missing(spark):
    schedule = forecast.one_off_schedule(spark, None, None, "2025-01-15").collect()
    assert len(schedule) == 4
    assert {r["amount"] for r in schedule} == {0.0}
    assert {r["date"] for r in schedule} == {dt.datetime(2025, 4, 15)}


def test_one_off_signs(spark):
    income = spark.createDataFrame([("Grant", dt.datetime(2025, 3, 1), 100.0)], ONE_OFF_INCOME)
    expense = spark.createDataFrame(
        [("Roof", "R", dt.datetime(2025, 4, 1), 40.0), ("Refund", None, dt.datetime(2025, 4, 2), -5.0)],
        ONE_OFF_EXPENSE,
    )
    got = {r["label"]: r["amount"] for r in forecast.one_off_schedule(spark, income, expense).collect()}
    assert got == {"Grant": 100.0, "Roof": -40.0, "Refund": 5.0}


def test_backtest_matches_brute_force(spark, data_dir):
    ledger = LedgerInputs.at(spark, f"{data_dir}/sf0.01").ledger()
    params = forecast.ForecastParams()
    history = forecast.monthly_income_by_donor(ledger, params).toPandas()
    actual = history.groupby(["congregation", "month"])["total"].sum()
    timeline = sorted(history["month"].unique())
    expected = {}
    for cong in history["congregation"].unique():
        for i, month in enumerate(timeline):
            if i == 0:
                continue
            prior = timeline[max(0, i - 12):i]
            values = [actual.get((cong, m), 0.0) for m in prior]
            if (cong, month) not in actual and not any((cong, m) in actual for m in prior):
                continue
            expected[(cong, month)] = (actual.get((cong, month), 0.0), sum(values) / len(prior))
    got = forecast.income_forecast_backtest(ledger, params).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples():
        act, fc = expected[(r.congregation, r.month)]
        assert r.actual == pytest.approx(act, abs=0.01)
        assert r.forecast == pytest.approx(fc, abs=0.01)
        assert r.error == pytest.approx(act - fc, abs=0.01)


def test_expense_saved_table_schema(spark):
    saved = spark.createDataFrame([("Office", "R", 1.0)], EXPENSE_FORECAST_SAVED)
    assert saved.columns == ["category", "congregation", "monthly_forecast"]


def test_json_pages_and_csv_chart(spark):
    folder = Path(tempfile.mkdtemp(prefix="pages-"))
    txn = {
        "page": 1,
        "bank_transaction_id": "t-1",
        "type": "RECEIVE",
        "status": "AUTHORISED",
        "contact": {"contact_id": "c-1", "name": "Ann Donor"},
        "date_string": "2024-05-01T00:00:00",
        "sub_total": 12.5,
        "total": 12.5,
        "bank_account": {"account_id": "b-1", "name": "Main"},
        "line_items": [
            {"account_code": "101", "description": "gift", "line_amount": 12.5,
             "tracking": [{"name": "Congregation", "option": "R"}]}
        ],
        "updated_utc": "2024-05-02T10:00:00",
    }
    second = dict(txn, bank_transaction_id="t-2", page=2)
    (folder / "page-1.json").write_text(json.dumps([txn]), encoding="utf-8")
    (folder / "page-2.json").write_text(json.dumps([second]), encoding="utf-8")
    pages = read_transaction_pages(spark, str(folder), "json")
    rows = pages.orderBy("page").collect()
    assert [r["bank_transaction_id"] for r in rows] == ["t-1", "t-2"]
    assert rows[0]["sub_total"] == Decimal("12.50")
    assert rows[0]["line_items"][0]["tracking"][0]["option"] == "R"

    chart_csv = folder / "chart.csv"
    chart_csv.write_text(
        "code,name,type,tax_code,description,dashboard,expense_claims,enable_payments,balance\n"
        ",Main,Bank,No VAT,,No,No,Yes,\n"
        "101,Donations,Other Income,No VAT,\"gifts, regular\",Yes,No,No,\n"
        "992A,Fund A,Equity,No VAT,,Yes,No,No,\n",
        encoding="utf-8",
    )
    chart = read_chart_of_accounts(spark, str(chart_csv), "csv").collect()
    assert [r["code"] for r in chart] == [None, "101", "992A"]
    assert chart[1]["description"] == "gifts, regular"


def test_pivot_beside_forecast(spark, data_dir):
    from fundledger.catalog import JOBS

    root = f"{data_dir}/sf0.001"
    pivot = JOBS["income_monthly_pivot"](spark, root)
    history = JOBS["monthly_income_by_donor"](spark, root).toPandas()
    forecasts = JOBS["income_forecast"](spark, root).toPandas()
    months = sorted(history["month"].unique(), reverse=True)
    assert pivot.columns == ["name", "congregation", "monthly_forecast", *months]
    rows = pivot.toPandas()
    assert len(rows) == len(forecasts)
    assert list(rows["monthly_forecast"]) == sorted(rows["monthly_forecast"], reverse=True)
    for r in history.itertuples():
        cell = rows[(rows["name"] == r.name) & (rows["congregation"] == r.congregation)][r.month].iloc[0]
        assert cell == pytest.approx(r.total)
