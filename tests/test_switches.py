"""Report helpers and the switches that replace a literal page rule with the corrected one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundledger.functions import ledger_columns as C
from fundledger.plans import forecast

from .test_forecast_and_sources import KEYS, _history


def test_display_helpers(spark):
    df = spark.createDataFrame([("Expenses", Decimal("-1234.5")), ("Income", Decimal("98765.432"))], "c string, a decimal(12,3)")
    got = df.select(C.classification_order(F.col("c")), C.format_pounds(F.col("a"))).collect()
    assert [tuple(r) for r in got] == [(1, "£-1,234.50"), (0, "£98,765.43")]


def test_forecast_fallback_switch(spark):
    history = _history(spark)
    saved = spark.createDataFrame([("Cy", "R", 50.0)], "name string, congregation string, monthly_forecast double")
    literal = {r["name"]: r["monthly_forecast"] for r in forecast.trailing_forecast(history, KEYS, saved).collect()}
    mean = {
        r["name"]: r["monthly_forecast"]
        for r in forecast.trailing_forecast(history, KEYS, saved, fallback="mean").collect()
    }
    # The twelve latest months present are 2023-02 .. 2024-01; Dee gave 1.00 in eleven
    # of them (2023-02 .. 2023-12), ten of which are among the eleven latest.
    assert literal["Dee"] == pytest.approx(10 / 12)
    assert mean["Dee"] == pytest.approx(11 / 12)
    assert literal["Cy"] == mean["Cy"] == 50.0
