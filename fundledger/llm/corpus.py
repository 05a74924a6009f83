"""Shared steps of the corpus operators: reading, staging and row numbers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.sinks.storage import shared_dir

#: Rows go to Python in batches of at most so many bytes. Batches by number of rows alone hold
#: ten thousand texts, several times over while they are converted.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps start from the written rows: nothing is computed twice, and a
    lost executor costs only the tasks that read its share again.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside hand rows to Python in batches of BATCH_BYTES; then the session's own setting holds again."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores before it until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def map_with_ids(
    df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str, name: str = "doc_id"
) -> DataFrame:
    """``df.mapInPandas(function, schema)`` with the ids in column ``name`` as nullable integers.

    Without this, ids beside missing ones reach pandas as floats, which are
    exact only up to 2**53.
    """
    missing = free_name(df, "missing")

    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def exact() -> Iterator[pd.DataFrame]:
            for batch in batches:
                gone = batch.pop(missing)
                batch[name] = batch[name].astype("Int64").mask(gone)
                yield batch

        return function(exact())

    id_ = F.col(name).cast("long")
    return df.withColumns({missing: id_.isNull(), name: F.coalesce(id_, F.lit(0))}).mapInPandas(mapped, schema)


def with_row_numbers(df: DataFrame, name: str = "row") -> DataFrame:
    """``df`` as a stored table with a number for each row in the column ``name``.

    The number tells repeated rows apart. It is written with the row, because
    numbers made while reading change with the way files are dealt to tasks.
    """
    return staged(df.withColumn(name, F.monotonically_increasing_id()), "numbered")


def chosen_rows(documents: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``documents`` that ``choose`` returns, all columns unchanged.

    ``choose`` is given ``doc_id``, ``text`` and the row number ``row``; its
    result holds the numbers of the rows that stay in ``row``.
    """
    name = free_name(documents, "row_number")
    stored = with_row_numbers(documents, name)
    kept = choose(stored.select("doc_id", "text", F.col(name).alias("row")))
    return stored.join(kept.select(F.col("row").alias(name)), name, "left_semi").drop(name)


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of documents, by checksum of the id, that never teaches a model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 5 == 0, F.lit(False))
