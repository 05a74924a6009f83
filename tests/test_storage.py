"""Atomic table replacement and single-file export."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fundledger.functions.ledger_columns import parse_date_text
from fundledger.sinks import storage


def test_failed_write_leaves_the_previous_snapshot(spark):
    table = tempfile.mkdtemp(prefix="table-") + "/t"
    storage.publish_table(spark.range(3).withColumn("year", F.lit(2024)), table, partition_by=["year"])
    first = storage.latest_snapshot(spark, table)
    failing = spark.range(5).withColumn(
        "year", F.when(F.col("id") == 4, F.raise_error(F.lit("stop")).cast("int")).otherwise(F.lit(2024))
    )
    with pytest.raises(Exception, match="stop"):
        storage.publish_table(failing, table, partition_by=["year"])
    assert storage.latest_snapshot(spark, table) == first
    assert storage.read_published(spark, table).count() == 3
    storage.publish_table(spark.range(7).withColumn("year", F.lit(2025)), table, partition_by=["year"])
    assert storage.read_published(spark, table).count() == 7


def test_single_csv_file_and_no_overwrite(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    df = spark.createDataFrame([("a", 1.0), ("", 2.0)], "name string, value double").repartition(1)
    path = storage.write_single_csv(df, folder, "out.csv")
    assert Path(path).read_text(encoding="utf-8").splitlines() == ["name,value", "a,1.0", '"",2.0']
    # The local file system keeps a hidden checksum file beside the moved file.
    assert [p.name for p in Path(folder).iterdir() if not p.name.startswith(".")] == ["out.csv"]
    with pytest.raises(Exception):
        storage.write_single_csv(df, folder, "out.csv")


def test_a_named_folder_is_used_as_given(spark, tmp_path):
    before = spark.conf.get(storage.SHARED_DIR_SETTING)
    try:
        spark.conf.set(storage.SHARED_DIR_SETTING, f"{tmp_path}/shared")
        storage.publish_table(spark.range(3), storage.work_dir(spark, "numbers"))
        later = spark.newSession()
        later.conf.set(storage.SHARED_DIR_SETTING, f"{tmp_path}/shared")
        assert storage.work_dir(later, "numbers") == f"{tmp_path}/shared/fundledger/numbers"
        assert storage.read_published(later, storage.work_dir(later, "numbers")).count() == 3
    finally:
        spark.conf.set(storage.SHARED_DIR_SETTING, before)


def test_impossible_dates_are_refused(spark):
    texts = ["2023-05-01T10:15:59", "2023-05-01T10:15:60", "2023-05-01T10:15:00\n", "2023-02-30T00:00:00"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(parse_date_text(F.col("text")).isNull())
    assert [row[0] for row in rows.collect()] == [False, True, True, True]
