"""Forecast page: monthly forecasts, one-off items, current balance and projection.

Monthly income per donor and monthly expenses per category are forecast as a
trailing mean of the latest twelve months of history, unless a saved forecast
exists for the same key (a user's saved or typed value), and optional
overrides beat both. When a saved table exists the page counts the saved
value as one of its twelve trailing columns, so a key without a saved value
gets (sum of the eleven latest months) / 12; without a saved table it is the
plain mean over the latest months present. Both are kept literally.

The projection starts at the current balance on the last day of the current
month (``as_of``), adds forecast income and subtracts forecast expenses for
each of the next twelve month-ends, adds one-off items at their dates and
cumulates by month. Totals enter the spine as scalar subqueries; the running
balance is a window over one row per month.

Every job reads saved forecasts and one-off items through :class:`PlanTables`,
so they all see what an earlier run saved.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.functions import ledger_columns as C
from fundledger.functions import periods as P
from fundledger.operators import trailing
from fundledger.plans.ledger import LedgerInputs, expense_category_dim
from fundledger.schema import GROSSED, ONE_OFF_EXPENSE, ONE_OFF_INCOME
from fundledger.sinks import storage
from fundledger.sources.tables import TableSource

# Income codes the forecast uses (giving and other income), and the retreat-weekend cost left out.
INCOME_CODES = (100, 259)
WEEKEND_AWAY_COST = 4105

# The page's placeholder one-off rows, used when no one-off table exists yet.
PLACEHOLDER_INCOME_NAMES = ("Joe Bloggs", "Joe Dane")
PLACEHOLDER_EXPENSE_CATEGORIES = ("Venue Hire", "Christmas Event")
PLACEHOLDER_CONGREGATION = "International"
PLACEHOLDER_DAYS_AHEAD = 90

INCOME_KEYS = ["name", "congregation"]
EXPENSE_KEYS = ["category", "congregation"]

#: Tables that a forecast run may save for later runs.
PLAN_TABLES = ("income_forecast_saved", "expense_forecast_saved", "one_off_income", "one_off_expense")


@dataclass(frozen=True)
class ForecastParams:
    """Choices of the forecast page; ``congregations=None`` means every named one.

    ``months`` is the length of the trailing mean and ``projection_months`` the
    number of months projected.
    """

    congregations: tuple[str, ...] | None = ("Riverside",)
    giftaid: bool = True
    as_of: str = "2025-01-15"
    balance_override: float | None = None
    months: int = 12
    projection_months: int = 12


def _chosen(params: ForecastParams) -> Column:
    """Whether a row belongs to the chosen congregations: by default to any named one."""
    if params.congregations is None:
        return F.col("congregation").isNotNull()
    return F.coalesce(F.col("congregation").isin(*params.congregations), F.lit(False))


def _scoped(ledger: DataFrame, params: ForecastParams) -> DataFrame:
    amount = (
        C.grossed(F.col("sub_total"), F.col("giftaid_multiplier"))
        if params.giftaid
        else F.col("sub_total").cast(GROSSED)
    )
    return (
        ledger.filter(_chosen(params))
        .withColumn("amount", amount)
        .withColumn("month", P.month_key(F.col("date")))
    )


def monthly_income_exact(ledger: DataFrame, params: ForecastParams = ForecastParams()) -> DataFrame:
    rows = _scoped(ledger, params).filter(
        F.col("account_code").between(*INCOME_CODES) & F.col("name").isNotNull()
    )
    return rows.groupBy("name", "congregation", "month").agg(F.sum("amount").alias("exact"))


def monthly_expense_exact(
    ledger: DataFrame, categories: DataFrame, params: ForecastParams = ForecastParams()
) -> DataFrame:
    rows = _scoped(ledger, params).filter(
        (F.col("account_code") > 300) & (F.col("account_code") != WEEKEND_AWAY_COST)
    )
    dim = expense_category_dim(categories).select("account_code", F.col("category1").alias("category"))
    return (
        rows.join(dim, "account_code")
        .groupBy("category", "congregation", "month")
        .agg(F.sum("amount").alias("exact"))
    )


def _as_totals(exact: DataFrame, keys: list[str]) -> DataFrame:
    return exact.select(*keys, "month", F.col("exact").cast("double").alias("total"))


def monthly_income_by_donor(ledger: DataFrame, params: ForecastParams = ForecastParams()) -> DataFrame:
    return _as_totals(monthly_income_exact(ledger, params), ["name", "congregation"])


def monthly_expense_by_category(
    ledger: DataFrame, categories: DataFrame, params: ForecastParams = ForecastParams()
) -> DataFrame:
    return _as_totals(monthly_expense_exact(ledger, categories, params), ["category", "congregation"])


def trailing_forecast(
    exact: DataFrame,
    keys: list[str],
    saved: DataFrame | None,
    overrides: DataFrame | None = None,
    months: int = 12,
    fallback: str = "literal",
) -> DataFrame:
    """Forecast per key: override, else saved value, else the page's trailing mean.

    ``saved`` and ``overrides`` carry ``keys`` and ``monthly_forecast``; keys
    are matched exactly and rows matching no history key are ignored. With a
    saved table, keys without a saved value get the page's literal
    (eleven latest months) / 12; ``fallback="mean"`` gives them the plain mean
    of the latest months instead.
    """
    sums = trailing.recent_sums(exact, keys, "exact", months)
    plain_mean = F.col("sum_latest").cast("double") / trailing.count_latest(exact, months)
    if saved is None:
        result = sums.select(*keys, plain_mean.alias("monthly_forecast"))
    else:
        mean = (
            F.col("sum_but_oldest").cast("double") / F.lit(float(months))
            if fallback == "literal"
            else plain_mean
        )
        keep = saved.select(*keys, F.col("monthly_forecast").alias("_saved")).dropDuplicates(keys)
        result = sums.join(keep, keys, "left").select(
            *keys, F.coalesce(F.col("_saved"), mean).alias("monthly_forecast")
        )
    if overrides is not None:
        typed = overrides.select(*keys, F.col("monthly_forecast").alias("_typed")).dropDuplicates(keys)
        result = result.join(typed, keys, "left").select(
            *keys, F.coalesce(F.col("_typed"), F.col("monthly_forecast")).alias("monthly_forecast")
        )
    return result


def income_forecast(
    ledger: DataFrame,
    saved: DataFrame | None,
    params: ForecastParams = ForecastParams(),
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Monthly forecast per donor, in no order."""
    return trailing_forecast(monthly_income_exact(ledger, params), INCOME_KEYS, saved, overrides, params.months)


def expense_forecast(
    ledger: DataFrame,
    categories: DataFrame,
    saved: DataFrame | None,
    params: ForecastParams = ForecastParams(),
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Monthly forecast per expense category, in no order."""
    exact = monthly_expense_exact(ledger, categories, params)
    return trailing_forecast(exact, EXPENSE_KEYS, saved, overrides, params.months)


def largest_first(forecasts: DataFrame, keys: list[str]) -> DataFrame:
    return forecasts.orderBy(F.col("monthly_forecast").desc(), *keys)


def monthly_pivot(history: DataFrame, keys: list[str], months_newest_first: list[str]) -> DataFrame:
    """Key by month table of ``total``, one column per month in the given order (null when absent)."""
    return history.groupBy(*keys).pivot("month", months_newest_first).agg(F.first("total"))


def months_newest_first(history: DataFrame) -> list[str]:
    """The month columns of a pivot: distinct months of the history (a calendar-bounded list)."""
    return [r["month"] for r in history.select("month").distinct().orderBy(F.col("month").desc()).collect()]


def one_off_schedule(
    spark: SparkSession,
    one_off_income: DataFrame | None = None,
    one_off_expense: DataFrame | None = None,
    as_of: str = "2025-01-15",
) -> DataFrame:
    """Planned one-off items as signed cash amounts: receipts positive, costs negative."""
    placeholder_date = dt.datetime.combine(
        dt.date.fromisoformat(as_of) + dt.timedelta(days=PLACEHOLDER_DAYS_AHEAD), dt.time()
    )
    if one_off_income is None:
        one_off_income = spark.createDataFrame(
            [(n, placeholder_date, 0.0) for n in PLACEHOLDER_INCOME_NAMES], ONE_OFF_INCOME
        )
    if one_off_expense is None:
        one_off_expense = spark.createDataFrame(
            [(c, PLACEHOLDER_CONGREGATION, placeholder_date, 0.0) for c in PLACEHOLDER_EXPENSE_CATEGORIES],
            ONE_OFF_EXPENSE,
        )
    income = one_off_income.select(
        F.lit("income").alias("kind"),
        F.col("name").alias("label"),
        F.lit(None).cast("string").alias("congregation"),
        "date",
        F.col("total").cast("double").alias("amount"),
    )
    expense = one_off_expense.select(
        F.lit("expense").alias("kind"),
        F.col("category").alias("label"),
        "congregation",
        "date",
        (-F.col("total")).cast("double").alias("amount"),
    )
    return income.unionByName(expense)


def current_balance(ledger: DataFrame, params: ForecastParams = ForecastParams()) -> DataFrame:
    if params.balance_override is not None:
        return ledger.sparkSession.createDataFrame([(float(params.balance_override),)], "balance double")
    return ledger.filter(_chosen(params)).agg(C.exact_sum(F.col("directional_total")).alias("balance"))


def _month_ends(spark: SparkSession, as_of: str, first: int, last: int) -> DataFrame:
    """Month-end dates m_first..m_last after ``as_of`` (m0 = the last day of its month)."""
    start = F.last_day(F.to_date(F.lit(as_of)))
    return spark.range(first, last + 1).select(
        F.col("id").cast("int").alias("_i"),
        F.last_day(F.add_months(start, F.col("id").cast("int"))).alias("_month_end"),
    )


def income_expense_projection(
    income_fc: DataFrame, expense_fc: DataFrame, as_of: str = "2025-01-15", months: int = 12
) -> DataFrame:
    spark = income_fc.sparkSession
    income = income_fc.agg(F.coalesce(F.sum("monthly_forecast"), F.lit(0.0))).scalar()
    expenses = expense_fc.agg(F.coalesce(F.sum("monthly_forecast"), F.lit(0.0))).scalar()
    return _month_ends(spark, as_of, 1, months).select(
        P.month_key(F.col("_month_end")).alias("month"),
        income.cast("double").alias("income"),
        expenses.cast("double").alias("expenses"),
    )


def balance_projection(
    balance: DataFrame,
    income_fc: DataFrame,
    expense_fc: DataFrame,
    schedule: DataFrame,
    as_of: str = "2025-01-15",
    months: int = 12,
) -> DataFrame:
    """Month-end balance: opening balance at m0, monthly net at m1..m12, one-offs at their dates."""
    spark = balance.sparkSession
    opening = balance.agg(F.sum("balance")).scalar()
    net = (
        income_fc.agg(F.coalesce(F.sum("monthly_forecast"), F.lit(0.0))).scalar()
        - expense_fc.agg(F.coalesce(F.sum("monthly_forecast"), F.lit(0.0))).scalar()
    )
    spine = _month_ends(spark, as_of, 0, months).select(
        P.month_key(F.col("_month_end")).alias("month"),
        F.when(F.col("_i") == 0, opening).otherwise(net).cast("double").alias("amount"),
    )
    items = spine.unionByName(schedule.select(P.month_key(F.col("date")).alias("month"), "amount"))
    by_month = items.groupBy("month").agg(F.sum("amount").alias("total"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return by_month.select("month", "total", F.sum("total").over(running).alias("balance"))


def congregation_balance_projection(
    ledger: DataFrame, income_fc: DataFrame, expense_fc: DataFrame, schedule: DataFrame, as_of: str = "2025-01-15", months: int = 12
) -> DataFrame:
    """Month-end balance of each named congregation; what belongs to none of them has a null congregation.

    The forecasts are those of all congregations at once. Every congregation has
    a row for each month in which any of them has an item, so the rows of a
    month add up to :func:`balance_projection` over all congregations.
    """
    spark = ledger.sparkSession

    def month(ahead: Column) -> Column:
        return P.month_key(F.last_day(F.add_months(F.last_day(F.to_date(F.lit(as_of))), ahead)))

    opening = ledger.filter(F.col("congregation").isNotNull()).groupBy("congregation").agg(
        C.exact_sum(F.col("directional_total")).alias("amount")
    )
    signed = income_fc.select("congregation", "monthly_forecast").unionByName(
        expense_fc.select("congregation", (-F.col("monthly_forecast")).alias("monthly_forecast"))
    )
    net = signed.groupBy("congregation").agg(F.sum("monthly_forecast").alias("amount"))
    items = (
        opening.select("congregation", month(F.lit(0)).alias("month"), "amount")
        .unionByName(
            net.select("congregation", "amount", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead")).select(
                "congregation", month(F.col("ahead")).alias("month"), "amount"
            )
        )
        .unionByName(schedule.select("congregation", P.month_key(F.col("date")).alias("month"), "amount"))
    )
    # A month key for each month of the plan and of its one-off items: a short list.
    planned = spark.range(0, months + 1).select(month(F.col("id").cast("int")).alias("month"))
    listed = planned.unionByName(schedule.select(P.month_key(F.col("date")).alias("month"))).agg(F.collect_set("month")).scalar()
    blank = items.select("congregation").distinct().select("congregation", F.explode(listed).alias("month"), F.lit(0.0).alias("amount"))
    totals = items.unionByName(blank).groupBy("congregation", "month").agg(F.sum("amount").alias("total"))
    running = Window.partitionBy("congregation").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select("congregation", "month", "total", F.sum("total").over(running).alias("balance"))


def income_forecast_backtest(ledger: DataFrame, params: ForecastParams = ForecastParams()) -> DataFrame:
    """For each month, the trailing-mean forecast from up to 12 earlier months against the actual.

    Each (congregation, month) actual is spread to itself and the next
    ``months`` timeline positions (a fixed 13-fold fan-out of aggregated
    rows), and one aggregate yields the actual and the prior sum of every
    (congregation, month) — no per-congregation window over the history.
    """
    n = params.months
    actual = monthly_income_exact(ledger, params).groupBy("congregation", "month").agg(
        F.sum("exact").alias("actual")
    )
    timeline = actual.select("month").distinct()
    indexed = timeline.withColumn("_i", F.row_number().over(Window.orderBy("month")))
    last_i = indexed.agg(F.max("_i")).scalar()
    fanned = (
        actual.join(indexed, "month")
        .select("congregation", "_i", "actual", F.explode(F.sequence(F.lit(0), F.lit(n))).alias("_k"))
        .withColumn("_t", F.col("_i") + F.col("_k"))
        .filter((F.col("_t") >= 2) & (F.col("_t") <= last_i))
    )
    per_target = fanned.groupBy("congregation", "_t").agg(
        F.sum(F.when(F.col("_k") == 0, F.col("actual"))).alias("_actual"),
        F.sum(F.when(F.col("_k") > 0, F.col("actual"))).alias("_prior"),
    )
    prior_months = F.least(F.col("_t") - 1, F.lit(n)).cast("double")
    forecast = F.coalesce(F.col("_prior"), F.lit(0)).cast("double") / prior_months
    actual_d = F.coalesce(F.col("_actual"), F.lit(0)).cast("double")
    return per_target.join(indexed.withColumnRenamed("_i", "_t"), "_t").select(
        "congregation",
        "month",
        actual_d.alias("actual"),
        forecast.alias("forecast"),
        (actual_d - forecast).alias("error"),
    )


# ---- saved plans --------------------------------------------------------------


@dataclass(frozen=True)
class PlanTables:
    """Saved forecasts and one-off items that belong to one folder of landed tables.

    A table that an earlier run saved is read in place of the folder's own
    one, which stays as it is. Plans of different names are independent. New
    files for these tables in the folder start every plan afresh.
    """

    source: TableSource
    base: str

    @classmethod
    def at(cls, source: TableSource, name: str = "current") -> "PlanTables":
        files = [storage.input_identity(source.spark, source.path(table)) for table in PLAN_TABLES if source.exists(table)]
        return cls(source, storage.keyed_dir(source.spark, "plans", source.root.rstrip("/"), name, *files))

    def read(self, table: str) -> DataFrame | None:
        """The saved table, else the folder's own, else None."""
        saved = storage.last_commit(self.source.spark, self.base)
        if saved and table in saved.tables:
            return saved.tables[table].read(self.source.spark)
        return getattr(self.source, table)()

    def save(self, tables: dict[str, DataFrame]) -> None:
        """Replace the named saved tables, all in one atomic step; the others stay.

        A run that stops before this step leaves the earlier plan whole. The
        new rows may come from the tables that they replace.
        """
        spark, version = self.source.spark, storage.new_version()
        stored = {name: storage.store(rows, f"{self.base}/{name}/{version}") for name, rows in tables.items()}
        before = storage.last_commit(spark, self.base)
        storage.commit(spark, self.base, (before.tables if before else {}) | stored)

    def one_offs(self, income: DataFrame | None = None, expense: DataFrame | None = None) -> dict[str, DataFrame]:
        """Both one-off tables, edited ones in place of the present ones; a table that never was is left out."""
        edited = {"one_off_income": income, "one_off_expense": expense}
        present = {table: self.read(table) if rows is None else rows for table, rows in edited.items()}
        return {table: rows for table, rows in present.items() if rows is not None}


@dataclass(frozen=True)
class ForecastInputs:
    """What one forecast run works on: the ledger's sums by day and by donor, the categories and the plan's tables."""

    ledger: DataFrame
    donors: DataFrame
    categories: DataFrame
    plan: PlanTables
    params: ForecastParams

    @classmethod
    def at(cls, spark: SparkSession, root: str, params: ForecastParams, plan: str = "current") -> "ForecastInputs":
        inputs = LedgerInputs.at(spark, root)
        sums = inputs.day_sums(), inputs.donor_sums()
        return cls(*sums, inputs.source.expense_categories(), PlanTables.at(inputs.source, plan), params)

    def income(self, overrides: DataFrame | None = None) -> DataFrame:
        return income_forecast(self.donors, self.plan.read("income_forecast_saved"), self.params, overrides)

    def expense(self, overrides: DataFrame | None = None) -> DataFrame:
        saved = self.plan.read("expense_forecast_saved")
        return expense_forecast(self.ledger, self.categories, saved, self.params, overrides)

    def balance(self) -> DataFrame:
        return current_balance(self.ledger, self.params)

    def schedule(self) -> DataFrame:
        return one_off_schedule(self.ledger.sparkSession, **self.plan.one_offs(), as_of=self.params.as_of)


def _saved_forecasts(income_fc: DataFrame, expense_fc: DataFrame) -> dict[str, DataFrame]:
    """A run's forecasts in the form of the plan's tables."""
    return {
        "income_forecast_saved": income_fc.select(*INCOME_KEYS, "monthly_forecast"),
        "expense_forecast_saved": expense_fc.select(*EXPENSE_KEYS, "monthly_forecast"),
    }


def save_forecasts(income_fc: DataFrame, expense_fc: DataFrame, plan: PlanTables) -> DataFrame:
    """Replace the plan's saved forecasts with this run's; return both read back."""
    plan.save(_saved_forecasts(income_fc, expense_fc))
    income, expense = plan.read("income_forecast_saved"), plan.read("expense_forecast_saved")
    return income.select(
        F.lit("income").alias("kind"), F.col("name").alias("label"), "congregation", "monthly_forecast"
    ).unionByName(
        expense.select(F.lit("expense").alias("kind"), F.col("category").alias("label"), "congregation", "monthly_forecast")
    )


def save_plan(
    inputs: ForecastInputs,
    one_off_income: DataFrame | None = None,
    one_off_expense: DataFrame | None = None,
    income_overrides: DataFrame | None = None,
    expense_overrides: DataFrame | None = None,
) -> None:
    """Save edited one-off tables and this run's forecasts, typed-in values included, for later runs."""
    forecasts = _saved_forecasts(inputs.income(income_overrides), inputs.expense(expense_overrides))
    inputs.plan.save(inputs.plan.one_offs(one_off_income, one_off_expense) | forecasts)


# ---- jobs over a table folder -------------------------------------------------


def monthly_income_by_donor_job(spark: SparkSession, root: str, params: ForecastParams = ForecastParams()):
    return monthly_income_by_donor(LedgerInputs.at(spark, root).donor_sums(), params)


def monthly_expense_by_category_job(spark: SparkSession, root: str, params: ForecastParams = ForecastParams()):
    inputs = LedgerInputs.at(spark, root)
    return monthly_expense_by_category(inputs.day_sums(), inputs.source.expense_categories(), params)


def forecast_beside_history(history: DataFrame, forecasts: DataFrame, keys: list[str]) -> DataFrame:
    """The page's forecast table: each key's forecast, then its months newest first.

    One row per key of the forecast, largest forecast first; a month without
    activity for the key is null. The month columns come from the history's
    distinct months, a calendar-bounded list.
    """
    wide = monthly_pivot(history, keys, months_newest_first(history))
    return largest_first(forecasts.join(wide, keys, "left"), keys)


def income_monthly_pivot_job(spark: SparkSession, root: str, params: ForecastParams = ForecastParams()):
    """Donor by month income table beside each donor's forecast, newest month first."""
    inputs = ForecastInputs.at(spark, root, params)
    return forecast_beside_history(monthly_income_by_donor(inputs.donors, params), inputs.income(), INCOME_KEYS)


def expense_monthly_pivot_job(spark: SparkSession, root: str, params: ForecastParams = ForecastParams()):
    """Category by month expense table beside each category's forecast, newest month first."""
    inputs = ForecastInputs.at(spark, root, params)
    history = monthly_expense_by_category(inputs.ledger, inputs.categories, params)
    return forecast_beside_history(history, inputs.expense(), EXPENSE_KEYS)


def income_forecast_job(spark: SparkSession, root: str, params: ForecastParams = ForecastParams()):
    return largest_first(ForecastInputs.at(spark, root, params).income(), INCOME_KEYS)


def expense_forecast_job(spark: SparkSession, root: str, params: ForecastParams = ForecastParams()):
    return largest_first(ForecastInputs.at(spark, root, params).expense(), EXPENSE_KEYS)


def one_off_schedule_job(
    spark: SparkSession,
    root: str,
    params: ForecastParams = ForecastParams(),
    one_off_income: DataFrame | None = None,
    one_off_expense: DataFrame | None = None,
):
    """Signed one-off items; the one-off tables, edited or not, are saved for later runs."""
    plan = PlanTables.at(TableSource(spark, root))
    plan.save(plan.one_offs(one_off_income, one_off_expense))
    return one_off_schedule(spark, **plan.one_offs(), as_of=params.as_of)


def current_balance_job(spark: SparkSession, root: str, params: ForecastParams = ForecastParams()):
    return current_balance(LedgerInputs.at(spark, root).day_sums(), params)


def income_expense_projection_job(spark: SparkSession, root: str, params: ForecastParams = ForecastParams()):
    inputs = ForecastInputs.at(spark, root, params)
    return income_expense_projection(inputs.income(), inputs.expense(), params.as_of, params.projection_months)


def balance_projection_job(
    spark: SparkSession, root: str, params: ForecastParams = ForecastParams(), plan: str = "current"
):
    """Projected balance from the saved forecasts and one-off items of ``plan``."""
    inputs = ForecastInputs.at(spark, root, params, plan)
    return balance_projection(
        inputs.balance(), inputs.income(), inputs.expense(), inputs.schedule(), params.as_of, params.projection_months
    )


def congregation_balance_projection_job(
    spark: SparkSession, root: str, params: ForecastParams = ForecastParams(congregations=None), plan: str = "current"
):
    """Projected balance of every congregation beside each other."""
    inputs = ForecastInputs.at(spark, root, params, plan)
    parts = inputs.ledger, inputs.income(), inputs.expense(), inputs.schedule()
    return congregation_balance_projection(*parts, params.as_of, params.projection_months)


def save_forecasts_job(spark: SparkSession, root: str, params: ForecastParams = ForecastParams()):
    inputs = ForecastInputs.at(spark, root, params)
    return save_forecasts(inputs.income(), inputs.expense(), inputs.plan)


def forecast_report_job(
    spark: SparkSession,
    root: str,
    params: ForecastParams = ForecastParams(),
    save: bool = False,
    income_overrides: DataFrame | None = None,
    expense_overrides: DataFrame | None = None,
    one_off_income: DataFrame | None = None,
    one_off_expense: DataFrame | None = None,
):
    """Whole forecast page; returns the balance projection.

    The one-off tables, edited or not, are saved every run; forecasts are saved
    with them when ``save`` is true. Later runs of every forecast job read what was saved.
    """
    inputs = ForecastInputs.at(spark, root, params)
    run = storage.keyed_dir(spark, "forecast_report", root.rstrip("/"), params)

    def written(rows: DataFrame, table: str) -> DataFrame:
        storage.publish_table(rows, f"{run}/{table}")
        return storage.read_published(spark, f"{run}/{table}")

    income_fc = written(inputs.income(income_overrides), "income_forecast")
    expense_fc = written(inputs.expense(expense_overrides), "expense_forecast")
    one_offs = inputs.plan.one_offs(one_off_income, one_off_expense)
    schedule = one_off_schedule(spark, **one_offs, as_of=params.as_of)
    balance = written(inputs.balance(), "current_balance")
    span = params.as_of, params.projection_months
    written(income_expense_projection(income_fc, expense_fc, *span), "projection")
    projected = written(balance_projection(balance, income_fc, expense_fc, schedule, *span), "balance_projection")
    inputs.plan.save(one_offs | (_saved_forecasts(income_fc, expense_fc) if save else {}))
    return projected


def income_forecast_backtest_job(spark: SparkSession, root: str, params: ForecastParams = ForecastParams()):
    return income_forecast_backtest(LedgerInputs.at(spark, root).donor_sums(), params)
