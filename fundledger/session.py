"""A SparkSession configured for the ledger jobs.

Jobs never depend on these settings for their results; they only size the
work: adaptive execution coalesces small shuffles and splits skewed ones,
and the session time zone is pinned so that text dates never shift.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from fundledger.sinks.storage import SHARED_DIR_SETTING


def build_session(
    master: str | None = None,
    app_name: str = "fundledger",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        settings[SHARED_DIR_SETTING] = checkpoint_dir
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
