"""The published ledger and the tables made from it: when they are built, what they hold, what reports read."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fundledger.plans import forecast, summary
from fundledger.plans.ledger import LEDGER_LAYOUT, LedgerInputs, known_at, sums_by_day
from fundledger.sinks import storage
from tests.frames import assert_same_rows
from tests.test_plans import plan_text

MOMENTS = ("2017-03-01 00:00:00", "2021-06-30 12:00:00", "2030-01-01 00:00:00")


@pytest.fixture()
def root(data_dir, tmp_path):
    copy = Path(shutil.copytree(f"{data_dir}/sf0.001", f"{tmp_path}/tables"))
    copy.chmod(0o755)  # the copy of a read-only folder is read-only, too
    return str(copy)


def test_reports_on_a_published_ledger_plan_no_ingest(spark, root, monkeypatch):
    expected = summary.income_vs_expenses_job(spark, root).toPandas()

    def never(*args, **kwargs):
        raise AssertionError("a report planned the ingest")

    for name in ("build_ledger", "build_history", "checked"):
        monkeypatch.setattr(LedgerInputs, name, never)
    assert_same_rows(summary.income_vs_expenses_job(spark, root).toPandas(), expected)
    assert LedgerInputs.at(spark, root).ledger().count() > 0


def test_changed_inputs_make_a_new_ledger(spark, root):
    before = LedgerInputs.at(spark, root).ledger().count()
    landed = spark.read.parquet(f"{root}/bank_txns.parquet").limit(0)
    shutil.move(f"{root}/bank_txns.parquet", f"{root}/earlier")
    landed.write.parquet(f"{root}/bank_txns.parquet")
    assert before > 0 and LedgerInputs.at(spark, root).ledger().count() == 0
    assert summary.income_vs_expenses_job(spark, root).count() == 0


def test_history_holds_every_past_ledger(spark, data_dir):
    inputs = LedgerInputs.at(spark, f"{data_dir}/odd")
    history = inputs.history()
    assert_same_rows(
        history.filter("known_until is null").drop("known_from", "known_until").toPandas(), inputs.build_ledger().toPandas()
    )
    for moment in MOMENTS:
        rebuilt = LedgerInputs.at(spark, f"{data_dir}/odd", cutoff=moment).build_ledger()
        assert_same_rows(known_at(history, moment).toPandas(), rebuilt.toPandas())


def test_day_sums_give_the_same_totals_as_the_rows(spark, data_dir):
    ledger = LedgerInputs.at(spark, f"{data_dir}/odd").build_ledger()
    sums = sums_by_day(ledger)
    for end in (None, "2023-12-31"):
        params = summary.SummaryParams(start="2018-01-01", end=end)
        rows, days = summary.summary_scope(ledger, params), summary.summary_scope(sums, params)
        for report in (summary.income_vs_expenses, summary.internal_vs_external, summary.reserves):
            assert_same_rows(report(days).toPandas(), report(rows).toPandas())


def test_total_reports_read_only_the_day_sums(spark, data_dir):
    text = plan_text(summary.income_vs_expenses_job(spark, f"{data_dir}/sf0.001"))
    assert "day_sums" in text and text.count("Location: InMemoryFileIndex") == 1


def test_rows_of_a_month_lie_together(spark, tmp_path):
    days = spark.range(0, 200_000).select(F.col("id"), F.make_date(F.lit(2023), F.lit(1), F.lit(1)).alias("day"))
    dates = days.select("id", F.date_add("day", F.pmod(F.hash("id"), F.lit(365))).cast("timestamp_ntz").alias("date"))
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        stored = storage.store(dates.withColumn("year", F.year("date")).repartition(7), f"{tmp_path}/t", **LEDGER_LAYOUT)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert stored.noted == {"first_date": "2023-01-01 00:00:00", "last_date": "2023-12-31 00:00:00"}
    touched = rows = 0
    for file in Path(stored.path).rglob("*.parquet"):
        dates = pq.read_table(file, columns=["date"])["date"].to_pylist()
        assert dates == sorted(dates)
        if any(date.month == 5 for date in dates):
            touched += len(dates)
        rows += len(dates)
    assert rows == 200_000 and touched < rows / 6


def test_a_plan_changes_as_a_whole_or_not_at_all(spark, root):
    inputs = forecast.ForecastInputs.at(spark, root, forecast.ForecastParams(), "trial")
    tables = ("one_off_income", "one_off_expense", "income_forecast_saved", "expense_forecast_saved")
    before = {table: inputs.plan.read(table).count() for table in tables}
    broken = inputs.plan.read("expense_forecast_saved").withColumn("monthly_forecast", F.raise_error(F.lit("stopped")).cast("double"))
    new = {table: inputs.plan.read(table).limit(1) for table in tables[:3]}
    with pytest.raises(Exception, match="stopped"):
        inputs.plan.save(new | {"expense_forecast_saved": broken})
    assert {table: inputs.plan.read(table).count() for table in tables} == before
    inputs.plan.save(new)
    assert [inputs.plan.read(table).count() for table in tables] == [1, 1, 1, before["expense_forecast_saved"]]


def test_congregations_add_up_to_the_whole_charity(spark, data_dir):
    everyone = forecast.ForecastParams(congregations=None)
    for folder in ("sf0.001", "odd"):
        whole = forecast.balance_projection_job(spark, f"{data_dir}/{folder}", everyone)
        parts = forecast.congregation_balance_projection_job(spark, f"{data_dir}/{folder}")
        added = parts.groupBy("month").agg(F.sum("total").alias("total"), F.sum("balance").alias("balance"))
        assert_same_rows(added.toPandas(), whole.toPandas())
        opening = LedgerInputs.at(spark, f"{data_dir}/{folder}").ledger().filter("congregation is not null")
        balance = forecast.current_balance_job(spark, f"{data_dir}/{folder}", everyone).first()[0]
        assert balance == pytest.approx(float(opening.agg(F.sum("directional_total")).first()[0]))
