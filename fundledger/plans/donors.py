"""Reports on single donors: yearly giving statements and unbroken runs of regular giving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.functions import ledger_columns as C
from fundledger.plans.ledger import LedgerInputs
from fundledger.sinks import storage


def giving_statements(ledger: DataFrame) -> DataFrame:
    """Every gift of each donor and tax year by date, with the amounts given so far.

    Running sums need the lines of a statement in order, so all of a statement
    is sorted in one task; it may spill, and nothing is held per donor.
    """
    gifts = ledger.filter(C.giving_scope(F.col("account_code")) & F.col("name").isNotNull() & (F.col("sub_total") != 0))
    lines = Window.partitionBy("tax_year", "name").orderBy("date", "bank_transaction_id")
    so_far = lines.rowsBetween(Window.unboundedPreceding, 0)
    eligible = F.when(F.col("account_code") < C.GIFTAID_BELOW, F.col("sub_total")).otherwise(0)
    return gifts.select(
        "tax_year",
        "name",
        F.row_number().over(lines).cast("long").alias("line_no"),
        "bank_transaction_id",
        "date",
        "account_name",
        "sub_total",
        F.sum("sub_total").over(so_far).cast("double").alias("given_so_far"),
        F.sum(eligible).over(so_far).cast("double").alias("eligible_so_far"),
    )


def regular_giving_runs(income: DataFrame, last_date: Column) -> DataFrame:
    """Runs of successive months in which a donor gave regularly, and the months missed after each.

    ``income`` holds ledger rows or their sums by donor. Months after the last
    run are missed up to the month of ``last_date``.
    """
    regular = C.giving_scope(F.col("account_code")) & F.col("account_name").contains("Regular") & F.col("name").isNotNull()
    number = (F.year("date") * 12 + F.month("date") - 1).cast("int")
    months = income.filter(regular).groupBy("name", number.alias("month")).agg(F.sum("sub_total").alias("given")).filter("given > 0")
    # Within a run, month and place in the donor's list of months grow together.
    place = F.row_number().over(Window.partitionBy("name").orderBy("month"))
    runs = (
        months.withColumn("run", F.col("month") - place)
        .groupBy("name", "run")
        .agg(F.min("month").alias("first"), F.max("month").alias("last"), F.sum("given").alias("given"))
    )
    after = F.lead("first").over(Window.partitionBy("name").orderBy("first"))
    end = (F.year(last_date) * 12 + F.month(last_date)).cast("int")

    def text(month: Column) -> Column:
        return F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)

    return runs.select(
        "name",
        text(F.col("first")).alias("first_month"),
        text(F.col("last")).alias("last_month"),
        (F.col("last") - F.col("first") + 1).alias("months"),
        F.col("given").cast("double").alias("total"),
        (F.coalesce(after, end) - F.col("last") - 1).alias("missed"),
        after.isNotNull().alias("resumed"),
    )


# ---- jobs over a table folder -------------------------------------------------


def giving_statements_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the statements by tax year, each whole and in order in one file; return them read back."""
    table = storage.keyed_dir(spark, "giving_statements", root.rstrip("/"))
    statements = giving_statements(LedgerInputs.at(spark, root).ledger())
    storage.publish_table(statements, table, partition_by=["tax_year"], rebalance=False)
    return storage.read_published(spark, table)


def regular_giving_runs_job(spark: SparkSession, root: str) -> DataFrame:
    inputs = LedgerInputs.at(spark, root)
    last = inputs.days()[1]
    last_date = inputs.ledger().agg(F.max("date")).scalar() if last is None else F.to_date(F.lit(last))
    return regular_giving_runs(inputs.donor_sums(), last_date)
