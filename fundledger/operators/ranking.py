"""Rank and threshold operators that stay distributed for any group size.

A window partitioned only by time bucket would send every donor of a bucket
(every donor at all for the 'All' grain) to one task. ``descending_rank``
instead computes the exact tie-averaged rank in two levels:

1. collapse equal values to one row with their multiplicity (ties become one
   row, however many donors share a total);
2. cut each group's distinct values into about ``buckets`` ranges at
   approximate quantiles, so every range holds a similar number of values;
3. count rows per range and take a running count over the ranges of a group
   (a window over at most ``buckets`` rows);
4. take a running count inside each range (a window over one range);
5. rank = rows with a greater value + (rows with the same value + 1) / 2.

Every window runs over a bounded number of rows, the small tables (range
bounds, range counts) are joined where the planner sees fit, and the result is
exact: the quantiles only decide how work is split, never the answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def descending_rank(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    buckets: int = 256,
) -> DataFrame:
    """Add ``rank_avg`` (1-based, ties averaged, largest first) and ``group_size``.

    Rows with a null value are not ranked and get null ranks; ``group_size``
    counts the ranked rows of the group, like pandas' ``rank(pct=True)``.
    """
    value = F.col(value_col)
    counts = (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cut_points = [i / buckets for i in range(1, buckets)]
    cuts = (
        F.percentile_approx(value.cast("double"), cut_points, 10 * buckets)
        if cut_points
        else F.array().cast("array<double>")
    )
    bounds = counts.groupBy(*group_cols).agg(cuts.alias("_bounds"), F.sum("_n").alias("group_size"))
    binned = counts.join(bounds, group_cols).withColumn(
        "_bin", F.size(F.filter("_bounds", lambda b: b < value.cast("double")))
    ).drop("_bounds")

    above_bins = Window.partitionBy(*group_cols).orderBy(F.col("_bin").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bin_counts = (
        binned.groupBy(*group_cols, "_bin")
        .agg(F.sum("_n").alias("_bin_n"))
        .withColumn("_above_bin", F.coalesce(F.sum("_bin_n").over(above_bins), F.lit(0)))
        .drop("_bin_n")
    )
    above_in_bin = Window.partitionBy(*group_cols, "_bin").orderBy(value.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = (
        binned.withColumn("_above_in_bin", F.coalesce(F.sum("_n").over(above_in_bin), F.lit(0)))
        .join(bin_counts, [*group_cols, "_bin"])
        .select(
            *group_cols,
            value_col,
            "group_size",
            (F.col("_above_bin") + F.col("_above_in_bin") + (F.col("_n") + 1) / 2.0).alias("rank_avg"),
        )
    )
    return df.join(ranked, [*group_cols, value_col], "left")


def pct_rank(rank_avg: Column, group_size: Column) -> Column:
    return rank_avg / group_size
