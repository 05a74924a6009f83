"""Trailing means over the latest months present in a monthly history.

The forecast page predicts a monthly amount as the mean of the latest months
that appear anywhere in the history (calendar gaps are skipped, a key without
activity in a month counts 0). The set of latest months is a calendar-bounded
table of at most ``n`` rows, so it is broadcast explicitly; every key is then
summed with a single hash aggregate, without any per-key window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_months(history: DataFrame, n: int = 12, month_col: str = "month") -> DataFrame:
    """The ``n`` latest distinct months of ``history`` with their position (1 = newest).

    Months are 'yyyy-MM' text, so text order is time order. The window runs
    over distinct months only (a calendar-bounded set).
    """
    months = history.select(month_col).distinct()
    newest_first = Window.orderBy(F.col(month_col).desc())
    return months.withColumn("_pos", F.row_number().over(newest_first)).filter(F.col("_pos") <= n)


def recent_sums(
    history: DataFrame,
    keys: list[str],
    value_col: str,
    n: int = 12,
    month_col: str = "month",
) -> DataFrame:
    """Per key: ``sum_latest`` over the ``n`` latest months and ``sum_but_oldest`` over the ``n - 1`` latest.

    Keys without activity in those months get 0; every key of ``history`` appears.
    """
    recent = latest_months(history, n, month_col)
    joined = history.join(F.broadcast(recent), month_col, "left")
    pos = F.col("_pos")
    return joined.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(pos <= n, F.col(value_col))), F.lit(0)).alias("sum_latest"),
        F.coalesce(F.sum(F.when(pos <= n - 1, F.col(value_col))), F.lit(0)).alias("sum_but_oldest"),
    )


def count_latest(history: DataFrame, n: int = 12, month_col: str = "month"):
    """Number of latest months actually present (at most ``n``), as a scalar subquery."""
    return latest_months(history, n, month_col).agg(F.count(F.lit(1))).scalar()
