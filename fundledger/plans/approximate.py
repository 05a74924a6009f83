"""Approximate donor statistics for very large donor bases.

``approx_giver_count`` replaces the exact distinct-name count with
HyperLogLog sketches (Apache DataSketches, fixed-size per group, merged
across partitions) and recounts exactly only the groups whose estimate is
small, where an exact count is cheap and expected. ``approx_top_fifth_threshold`` finds the giving
level of the top fifth with a quantile sketch per bucket instead of ranking
every donor; buckets with few donors use the exact rank rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.functions import ledger_columns as C
from fundledger.plans import summary
from fundledger.plans.summary import SummaryParams, scoped_rows

# log2 of the HyperLogLog sketch size: 2^16 buckets, relative error about 0.4 %,
# so the 2 % tolerance is five standard errors.
SKETCH_LG_K = 16
# Groups whose estimate is below this are recounted exactly (exact below 100 is required).
EXACT_BELOW = 200
# Buckets with fewer donors than this use the exact rank rule.
SMALL_BUCKET = 50
QUANTILE_ACCURACY = 100_000


def approx_giver_count(scoped: DataFrame, lg_k: int = SKETCH_LG_K, exact_below: int = EXACT_BELOW) -> DataFrame:
    givers = (
        summary.giving(scoped)
        .filter(F.col("name").isNotNull())
        .select("time_group", C.source_of(F.col("account_name")).alias("source"), "name")
    )
    couple = F.when(F.col("name").contains("&"), F.col("name"))
    estimate = givers.groupBy("time_group", "source").agg(
        (
            F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_k))
            + F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(couple, lg_k)), F.lit(0))
        ).alias("_estimate")
    )
    small = estimate.filter(F.col("_estimate") < exact_below).select("time_group", "source")
    exact = summary.giver_count(
        scoped.withColumn("source", C.source_of(F.col("account_name"))).join(
            F.broadcast(small), ["time_group", "source"], "left_semi"
        ).drop("source")
    ).withColumnRenamed("giver_count", "_exact")
    return estimate.join(exact, ["time_group", "source"], "left").select(
        "time_group",
        "source",
        F.coalesce(F.col("_exact"), F.col("_estimate")).cast("bigint").alias("giver_count"),
    )


def approx_top_fifth_threshold(
    scoped: DataFrame, share: float = 0.2, small_bucket: int = SMALL_BUCKET
) -> DataFrame:
    donors = summary.donor_sums(scoped).withColumn("_total", F.col("exact_total").cast("double"))
    stats = donors.groupBy("time_group").agg(
        F.count(F.lit(1)).alias("_donors"),
        F.percentile_approx("_total", 1.0 - share, QUANTILE_ACCURACY).alias("_approx"),
    )
    small = stats.filter(F.col("_donors") < small_bucket).select("time_group")
    in_small = donors.join(F.broadcast(small), "time_group", "left_semi")
    # Exact rule within small buckets: a window over fewer than ``small_bucket`` rows.
    by_total = Window.partitionBy("time_group").orderBy(F.col("exact_total").desc())
    same_total = Window.partitionBy("time_group", "exact_total")
    everyone = Window.partitionBy("time_group")
    pct = (F.rank().over(by_total) + (F.count(F.lit(1)).over(same_total) - 1) / 2.0) / F.count(
        F.lit(1)
    ).over(everyone)
    exact = (
        in_small.withColumn("_pct", pct)
        .filter(F.col("_pct") <= share)
        .groupBy("time_group")
        .agg(F.min("_total").alias("_exact"))
    )
    thresholds = stats.join(exact, "time_group", "left").select(
        "time_group",
        F.when(F.col("_donors") < small_bucket, F.col("_exact")).otherwise(F.col("_approx")).alias("threshold"),
    )
    above = F.col("_total") >= F.col("threshold")
    sums = donors.join(thresholds, "time_group").groupBy("time_group", "threshold").agg(
        F.count_if(above).cast("bigint").alias("donors_above"),
        F.coalesce(F.sum(F.when(above, F.col("exact_total"))), F.lit(0)).alias("_top"),
        F.sum("exact_total").alias("_all"),
    )
    all_total = F.col("_all").cast("double")
    return sums.select(
        "time_group",
        "threshold",
        "donors_above",
        F.col("_top").cast("double").alias("top_total"),
        F.when(all_total != 0, F.col("_top").cast("double") / all_total).alias("share"),
    )


def approx_giver_count_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()):
    return approx_giver_count(scoped_rows(spark, root, params))


def approx_top_fifth_threshold_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()):
    return approx_top_fifth_threshold(scoped_rows(spark, root, params))
