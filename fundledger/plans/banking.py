"""Balances of the bank accounts from all money that moved, to agree with the bank's own statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.functions import ledger_columns as C
from fundledger.functions import periods as P
from fundledger.plans.ledger import LedgerInputs
from fundledger.sinks import storage

ACCOUNT = ["bank_account_id", "bank_account_name"]


def moved_money(current: DataFrame) -> DataFrame:
    """Receipts and payments of the current transactions with their month, whatever they are coded to.

    ``month`` is null for transactions that count in no month: those without a
    valid date, and those that are neither a receipt nor a payment.
    """
    kind = F.when(F.col("type").startswith("RECEIVE"), "receipt").when(F.col("type").startswith("SPEND"), "payment")
    date = C.parse_date_text(F.col("date_string"))
    return current.filter(~F.coalesce(F.col("status") == "DELETED", F.lit(False))).select(
        "bank_transaction_id",
        F.col("bank_account.account_id").alias("bank_account_id"),
        F.col("bank_account.name").alias("bank_account_name"),
        "type",
        "date_string",
        F.when(kind.isNotNull(), P.month_key(date)).alias("month"),
        F.when(kind == "receipt", F.col("total")).alias("receipt"),
        F.when(kind == "payment", F.col("total")).alias("payment"),
    )


def statement_balances(moved: DataFrame) -> DataFrame:
    """Opening balance, receipts, payments and closing balance of each account and month.

    An account has a row for every month from its first to the last month of
    any account. The window runs over one row per account and month.
    """
    sums = moved.filter(F.col("month").isNotNull()).groupBy(*ACCOUNT, "month").agg(
        F.sum("receipt").alias("receipts"), F.sum("payment").alias("payments")
    )
    last = F.to_date(sums.agg(F.max("month")).scalar())
    first = sums.groupBy(*ACCOUNT).agg(F.to_date(F.min("month")).alias("first"))
    empty = first.select(*ACCOUNT, F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("day")).select(
        *ACCOUNT, P.month_key(F.col("day")).alias("month")
    )
    nothing = F.lit(0).cast(sums.schema["receipts"].dataType)
    complete = (
        sums.unionByName(empty.select("*", nothing.alias("receipts"), nothing.alias("payments")))
        .groupBy(*ACCOUNT, "month")
        .agg(*(F.coalesce(F.sum(name), nothing).alias(name) for name in ("receipts", "payments")))
    )
    net = F.col("receipts") - F.col("payments")
    closing = F.sum(net).over(Window.partitionBy(*ACCOUNT).orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return complete.withColumn("closing", closing).select(
        *ACCOUNT,
        "month",
        (F.col("closing") - net).cast("double").alias("opening"),
        *(F.col(name).cast("double").alias(name) for name in ("receipts", "payments", "closing")),
    )


def bank_statement_balances_job(spark: SparkSession, root: str) -> DataFrame:
    """Month-end balances; transactions that count in no month are written to a table of their own."""
    current = LedgerInputs.at(spark, root).current()
    base = storage.keyed_dir(spark, "bank_statement_balances", root.rstrip("/"))
    storage.publish_table(moved_money(current), f"{base}/moved")
    moved = storage.read_published(spark, f"{base}/moved")
    storage.publish_table(moved.filter(F.col("month").isNull()), f"{base}/in_no_month")
    return statement_balances(moved)
