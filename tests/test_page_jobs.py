"""Whole-page jobs write every table with exactly the rows of the individual report."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from fundledger.catalog import JOBS
from fundledger.plans import forecast, giftaid, summary
from fundledger.schema import INCOME_FORECAST_SAVED
from fundledger.sinks import storage
from fundledger.sources.tables import TableSource

from .frames import assert_same_rows


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_summary_page_tables(spark, root):
    params = summary.SummaryParams()
    returned = summary.summary_report_job(spark, root, params).toPandas()
    folder = storage.keyed_dir(spark, "summary_report", root.rstrip("/"), params)
    assert_same_rows(returned, JOBS["income_vs_expenses"](spark, root).toPandas())
    for name in (
        "accounts_included",
        "accounts_excluded",
        "giver_count",
        "regular_vs_oneoff",
        "internal_vs_external",
        "donor_top_fifth_share",
        "expenses_by_account",
        "expense_category_pivot_mean",
        "large_expenses",
        "category_detail",
        "category_rows",
        "non_salary_expenses",
        "regular_income_vs_expenses",
        "reserves",
    ):
        written = storage.read_published(spark, f"{folder}/{name}").toPandas()
        assert_same_rows(written, JOBS[name](spark, root).toPandas())


def test_giftaid_page_tables(spark, root):
    params = giftaid.ClaimParams()
    returned = giftaid.giftaid_report_job(spark, root, params).toPandas()
    assert_same_rows(returned, JOBS["giftaid_claim"](spark, root).toPandas())
    folder = storage.keyed_dir(spark, "giftaid_report", root.rstrip("/"), params)
    for table, name in (
        ("total", "giftaid_total"),
        ("donor_list", "giftaid_donor_list"),
        ("audit", "giftaid_audit"),
    ):
        written = storage.read_published(spark, f"{folder}/{table}").toPandas()
        assert_same_rows(written, JOBS[name](spark, root).toPandas())


def test_rerun_replaces_page_tables(spark, root):
    params = summary.SummaryParams(grain="Quarter")
    first = summary.summary_report_job(spark, root, params).toPandas()
    folder = storage.keyed_dir(spark, "summary_report", root.rstrip("/"), params)
    snapshot = storage.latest_snapshot(spark, f"{folder}/reserves")
    second = summary.summary_report_job(spark, root, params).toPandas()
    assert storage.latest_snapshot(spark, f"{folder}/reserves") != snapshot
    assert_same_rows(second, first)


def test_forecast_page_tables_and_save(spark, data_dir):
    root = f"{data_dir}/odd"
    params = forecast.ForecastParams()
    first = forecast.forecast_report_job(spark, root, params, save=True).toPandas()
    assert_same_rows(first, JOBS["balance_projection"](spark, root).toPandas())
    folder = storage.keyed_dir(spark, "forecast_report", root.rstrip("/"), params)
    for table, name in (
        ("income_forecast", "income_forecast"),
        ("expense_forecast", "expense_forecast"),
        ("current_balance", "current_balance"),
        ("projection", "income_expense_projection"),
    ):
        written = storage.read_published(spark, f"{folder}/{table}").toPandas()
        assert_same_rows(written, JOBS[name](spark, root).toPandas())
    # The saved tables now hold this run's forecasts; a second run reads them and agrees.
    second = forecast.forecast_report_job(spark, root, params).toPandas()
    assert_same_rows(second, first)


def test_edits_saved_in_one_run_are_read_by_every_later_one(spark, data_dir, tmp_path):
    root = f"{tmp_path}/tables"
    shutil.copytree(f"{data_dir}/sf0.001", root)
    income = TableSource(spark, root).one_off_income()
    # A grant and a forecast made up for the test.
    grant = spark.createDataFrame([("Grant", dt.datetime(2025, 9, 1), 5000.0)], income.schema)
    donor = forecast.income_forecast_job(spark, root).first()
    typed = spark.createDataFrame([(donor["name"], donor["congregation"], 123.0), ("Nobody", "Riverside", 9.0)], INCOME_FORECAST_SAVED)
    before = forecast.balance_projection_job(spark, root).toPandas()

    first = forecast.forecast_report_job(spark, root, save=True, income_overrides=typed, one_off_income=income.unionByName(grant)).toPandas()
    assert_same_rows(forecast.balance_projection_job(spark, root).toPandas(), first)
    assert_same_rows(forecast.forecast_report_job(spark, root).toPandas(), first)
    gained = 5000.0 + 12 * (123.0 - donor["monthly_forecast"])
    assert first.sort_values("month")["balance"].iloc[-1] == pytest.approx(before.sort_values("month")["balance"].iloc[-1] + gained)
    assert {row["name"]: row["monthly_forecast"] for row in forecast.income_forecast_job(spark, root).collect()}[donor["name"]] == 123.0
    assert forecast.one_off_schedule_job(spark, root).filter("label = 'Grant'").count() == 1
    assert TableSource(spark, root).one_off_income().filter("name = 'Grant'").count() == 0
