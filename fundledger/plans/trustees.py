"""Reports for the trustees: donor retention, restricted funds, claim schedule and budgets.

All sums are hash aggregates over ledger rows. The windows that follow run
over aggregated rows only: a donor's years, a fund's years, or the twelve
months of one budget line.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.functions import ledger_columns as C
from fundledger.operators import ingest
from fundledger.plans import forecast, giftaid
from fundledger.plans.ledger import LedgerInputs
from fundledger.schema import GROSSED

#: Largest single gift that a Gift Aid claim may list in one aggregated line, in pounds.
AGGREGATION_LIMIT = "30.00"


def donor_retention(ledger: DataFrame) -> DataFrame:
    """Donors per tax year who stayed, are new, came back or stopped, with their giving.

    A donor gave in a year when their gifts, tax relief included, sum to more
    than nothing. ``lapsed`` donors gave the year before but not in this one.
    """
    amount = C.grossed(F.col("sub_total"), F.col("giftaid_multiplier"))
    gave = (
        ledger.filter(C.giving_scope(F.col("account_code")) & F.col("name").isNotNull())
        .groupBy("name", "tax_year")
        .agg(F.sum(amount).alias("given"))
        .filter(F.col("given") > 0)
    )
    years = Window.partitionBy("name").orderBy("tax_year")
    year, before, after = F.col("tax_year"), F.lag("tax_year").over(years), F.lead("tax_year").over(years)
    status = F.when(before.isNull(), "new").when(before == year - 1, "retained").otherwise("returned")
    nothing = F.lit(0).cast(gave.schema["given"].dataType)
    earlier = F.when(before == year - 1, F.lag("given").over(years)).otherwise(nothing)

    def entry(tax_year: Column, status: Column, total: Column, previous: Column) -> Column:
        return F.struct(
            tax_year.alias("tax_year"), status.alias("status"), total.alias("total"), previous.alias("previous")
        )

    here = entry(year, status, F.col("given"), earlier)
    gone = entry(year + 1, F.lit("lapsed"), nothing, F.col("given"))
    entries = F.when(after == year + 1, F.array(here)).otherwise(F.array(here, gone))
    per_status = (
        gave.select(entries.alias("entries"))
        .select(F.inline("entries"))
        .groupBy("tax_year", "status")
        .agg(
            F.count(F.lit(1)).alias("donors"),
            F.sum("total").cast("double").alias("total"),
            F.sum("previous").cast("double").alias("previous_total"),
        )
    )
    # The year after the last gift would list every donor as lapsed. At most four rows a year are left here.
    last = F.max(F.when(F.col("status") != "lapsed", F.col("tax_year"))).over(Window.partitionBy())
    return per_status.withColumn("last", last).filter("tax_year <= last").drop("last")


def fund_balances(funded: DataFrame, ledger: DataFrame) -> DataFrame:
    """Income, expenses and running balance of every fund, for each tax year since its first.

    ``funded`` holds ledger rows with their ``fund``; rows without one are left
    out. Years without transactions are listed up to the last one of ``ledger``.
    """

    def total(classification: str) -> Column:
        amount = F.when(F.col("classification") == classification, F.col("total"))
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)")

    active = (
        funded.filter(F.col("fund").isNotNull())
        .groupBy("fund", "tax_year")
        .agg(total("Income").alias("income"), total("Expenses").alias("expenses"))
    )
    years = Window.partitionBy("fund").orderBy("tax_year")
    last = ledger.agg(F.max("tax_year")).scalar()
    until = F.coalesce(F.lead("tax_year").over(years) - 1, last)
    balance = F.sum(F.col("income") - F.col("expenses")).over(years)
    listed = active.select("*", balance.alias("balance"), until.alias("until")).select(
        "fund", F.explode(F.sequence("tax_year", "until")).alias("year"), "tax_year", "income", "expenses", "balance"
    )

    def in_its_year(name: str) -> Column:
        return F.when(F.col("year") == F.col("tax_year"), F.col(name)).otherwise(F.lit(0)).cast("double").alias(name)

    return listed.select(
        "fund",
        F.col("year").alias("tax_year"),
        in_its_year("income"),
        in_its_year("expenses"),
        F.col("balance").cast("double").alias("balance"),
    )


def claim_schedule(ledger: DataFrame, limit: str = AGGREGATION_LIMIT) -> DataFrame:
    """Lines of the Gift Aid schedule: first gift and small and large gifts per donor and tax year.

    Gifts of at most ``limit`` pounds are small. Refunds count towards the
    claim, which must be positive, but are no gifts.
    """
    amount = F.col("sub_total")
    small, large = (amount > 0) & (amount <= F.lit(limit).cast("decimal(18,2)")), amount > F.lit(limit).cast("decimal(18,2)")
    lines = (
        giftaid.claim_rows(ledger, whole_ledger=True)
        .filter(F.col("name").isNotNull())
        .groupBy("tax_year", "name")
        .agg(
            F.sum("giftaid_amount").alias("claim"),
            F.min(F.when(amount > 0, F.col("date"))).alias("first_claim_date"),
            F.count_if(small).alias("small_gifts"),
            C.exact_sum(F.when(small, amount)).alias("small_total"),
            F.count_if(large).alias("large_gifts"),
            C.exact_sum(F.when(large, amount)).alias("large_total"),
        )
    )
    return lines.filter(F.col("claim") > 0).drop("claim").orderBy("tax_year", "first_claim_date", "name")


def budget_variance(expenses: DataFrame, budgets: DataFrame) -> DataFrame:
    """Monthly expenses against budget per category and congregation, with the year to date.

    ``expenses`` has the exact sum ``exact`` per ``category``, ``congregation``
    and ``month``. A line found in one table only counts as 0 in the other.
    """
    keys = ["category", "congregation", "month"]
    planned = budgets.filter(F.col("month").rlike(r"^\d{4}-(0[1-9]|1[0-2])\z")).dropDuplicates(keys)
    none = F.lit(0).cast(GROSSED)
    both = expenses.select(*keys, F.col("exact").alias("actual"), none.alias("budget")).unionByName(
        planned.select(*keys, none.alias("actual"), F.col("budget").cast(GROSSED).alias("budget"))
    )
    lines = both.groupBy(*keys).agg(F.sum("actual").alias("actual"), F.sum("budget").alias("budget"))
    to_date = Window.partitionBy("category", "congregation", F.substring("month", 1, 4)).orderBy("month")
    amounts = {"actual": F.col("actual"), "budget": F.col("budget"), "variance": F.col("budget") - F.col("actual")}
    return lines.select(
        *keys,
        *(amount.cast("double").alias(name) for name, amount in amounts.items()),
        *(F.sum(amount).over(to_date).cast("double").alias(f"ytd_{name}") for name, amount in amounts.items()),
    )


# ---- jobs over a table folder -------------------------------------------------


def donor_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return donor_retention(LedgerInputs.at(spark, root).ledger())


def fund_balances_job(spark: SparkSession, root: str) -> DataFrame:
    inputs = LedgerInputs.at(spark, root)
    fund = C.tracking_option(F.col("_line.tracking"), "Fund").alias("fund")
    return fund_balances(ingest.ledger_rows(inputs.checked(), more=[fund]), inputs.ledger())


def claim_schedule_job(spark: SparkSession, root: str, limit: str = AGGREGATION_LIMIT) -> DataFrame:
    return claim_schedule(LedgerInputs.at(spark, root).ledger(), limit)


def budget_variance_job(spark: SparkSession, root: str) -> DataFrame:
    inputs = LedgerInputs.at(spark, root)
    everywhere = replace(forecast.ForecastParams(), congregations=None)
    expenses = forecast.monthly_expense_exact(inputs.ledger(), inputs.source.expense_categories(), everywhere)
    return budget_variance(expenses, inputs.source.budgets())
