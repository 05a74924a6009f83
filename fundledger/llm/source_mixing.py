"""Mixing document sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the mixture over its
share of the rows. A document is repeated as often as a Poisson variable with
that mean says, found by inverting the distribution at a uniform number that
is a hash of the seed and the document. Rates below one thin a source out,
rates above one repeat it, and fractions need no rounding. A rerun draws the
same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.llm.corpus import free_name, read_table

#: Source tables up to this many rows are broadcast; longer ones are joined by shuffling.
BROADCAST_SOURCES = 10_000


def uniform(seed: int, *columns: Column | str) -> Column:
    """A number in [0, 1) from the hash of the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """``source`` and ``steps``: cumulative Poisson probabilities of 0, 1, 2, ... up to far beyond the rate.

    Terms are summed from their logarithms, so large rates do not underflow.
    The work grows in proportion to the rate.
    """
    rate, k = F.col("rate"), F.col("k")
    last = F.when(rate > 0, F.ceil(rate + 12 * F.sqrt(rate) + 20)).otherwise(0)
    terms = rates.select("source", "rate", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("k"))
    so_far = Window.partitionBy("source").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    terms = terms.withColumn("log", F.sum(F.when(k == 0, -rate).otherwise(F.log(rate / k))).over(so_far))
    sums = terms.select("source", F.struct("k", F.sum(F.exp("log")).over(so_far).alias("sum")).alias("step"))
    return sums.groupBy("source").agg(F.sort_array(F.collect_list("step"))["sum"].alias("steps"))


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None, temperature: float, size: float) -> DataFrame:
    """Mean repetitions per source: ``source`` and ``rate``.

    Without ``weights``, a source's target is its row count to the power
    ``temperature``: 1 keeps the natural mixture, 0 makes sources equal.
    """
    counts = documents.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        target = F.pow(F.col("rows"), F.lit(temperature))
    else:
        pairs = [x for name, weight in weights.items() for x in (F.lit(name), F.lit(float(weight)))]
        listed = F.create_map(*pairs)[F.col("source")] if pairs else F.lit(None)
        target = F.coalesce(listed, F.lit(0.0))
    targets = counts.withColumn("target", target)
    total = targets.agg(F.sum("rows").alias("rows"), F.sum("target").alias("target")).first()
    if not total["target"]:
        return targets.select("source", F.lit(0.0).alias("rate"))
    scale = size * total["rows"] / total["target"]
    return targets.select("source", (F.col("target") * scale / F.col("rows")).alias("rate"))


def mix_sources(
    documents: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = 0.5,
    size: float = 1.0,
    seed: int = 17,
    copy_column: str | None = None,
) -> DataFrame:
    """``documents`` (``doc_id``, ``text``, ``source``, any others) repeated to the target mixture and shuffled.

    ``size`` is the expected number of rows over those of the input. With
    ``weights``, sources that are not listed are left out; rows without a
    source form a source of their own, which only the rule without weights
    keeps. Repeated rows draw the same count. ``copy_column`` names a column
    to add with the number of the repetition, from 0. Rows come in random
    order over all partitions. An empty table gives an empty result.
    """
    rates = repetition_rates(documents, weights, temperature, size)
    steps, source, copy = (free_name(documents, name) for name in ("steps", "mixed_source", "copy"))
    rates = poisson_steps(rates).select(F.col("source").alias(source), F.col("steps").alias(steps))
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    drawn = uniform(seed, "doc_id", F.xxhash64("text"))
    times = F.size(F.filter(F.col(steps), lambda step: step <= drawn))
    joined = documents.join(rates, documents["source"].eqNullSafe(rates[source]))
    columns = [documents[f"`{name}`"] for name in documents.columns]
    copies = F.explode(F.sequence(F.lit(0), times - 1)).alias(copy)
    repeated = joined.filter(times > 0).select(*columns, copies)
    place, order = free_name(repeated, "place"), F.xxhash64(F.lit(seed + 1), "doc_id", F.xxhash64("text"), copy)
    mixed = repeated.withColumn(place, order).repartition(place).sortWithinPartitions(place).drop(place)
    return mixed.withColumnRenamed(copy, copy_column) if copy_column else mixed.drop(copy)


def source_mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mix_sources(read_table(spark, tables_dir, "documents"), copy_column="copy")
