"""Aggregates maintained per batch by :class:`fundledger.streaming.state.LedgerState`.

* ``monthly_totals``  income and expense totals per congregation and month
                      (a null congregation is its own group);
* ``month_net``       net cash flow per month over the whole ledger, from
                      which month-end reserves are the running sum;
* ``giftaid_claims``  the Gift Aid claim per tax year and donor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundledger.functions import ledger_columns as C
from fundledger.functions import periods as P
from fundledger.plans import giftaid
from fundledger.streaming.state import MaintainedView


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", P.month_key(F.col("date")))


def _claimable(rows: DataFrame) -> DataFrame:
    eligible = rows.filter(F.col("name").isNotNull() & (F.col("account_code") < C.GIFTAID_BELOW))
    return eligible.withColumn("gifts", (F.col("sub_total") != 0).cast("int"))


MONTHLY_TOTALS = MaintainedView(
    "monthly_totals",
    ["congregation", "month", "classification"],
    ["total"],
    _with_month,
    lambda sums: sums.select("congregation", "month", "classification", F.col("total").cast("double").alias("total")),
)
MONTH_NET = MaintainedView(
    "month_net",
    ["month"],
    ["directional_total"],
    _with_month,
    lambda sums: sums.select("month", F.col("directional_total").alias("net")),
)
# A claim names the latest gift. Sums by date let that date go back when a gift is deleted.
GIFTAID_CLAIMS = MaintainedView(
    "giftaid_claims",
    ["tax_year", "name", "account_code", "date"],
    ["sub_total", "gifts"],
    _claimable,
    giftaid.giftaid_claim_by_tax_year,
)

ALL_VIEWS = [MONTHLY_TOTALS, MONTH_NET, GIFTAID_CLAIMS]


def reserves_by_month(month_net: DataFrame) -> DataFrame:
    """Month-end reserves from the earliest to the latest month, empty months included.

    The month spine is generated between the first and last month present
    (a calendar-bounded range); the running sum is a window over one row per month.
    """
    first = month_net.agg(F.min("month")).scalar()
    last = month_net.agg(F.max("month")).scalar()
    spine = month_net.sparkSession.range(1).select(
        F.explode(
            F.sequence(
                F.to_date(F.concat(first, F.lit("-01"))),
                F.to_date(F.concat(last, F.lit("-01"))),
                F.expr("interval 1 month"),
            )
        ).alias("_d")
    ).select(P.month_key(F.col("_d")).alias("month"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        spine.join(month_net, "month", "left")
        .select("month", F.sum(F.coalesce(F.col("net"), F.lit(0))).over(running).cast("double").alias("running_total"))
    )
