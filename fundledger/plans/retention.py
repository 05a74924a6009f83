"""Data protection: names leave the landed tables when the retention period is over, the accounts stay.

A person's name may be kept while their transactions are recent. Once the last
one is older than the retention period, the name goes from every landed row,
old versions and deleted transactions included, and so do the free texts beside
it. Amounts, dates, accounts and congregations are unchanged, so every report
of totals made from the erased tables is the same as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.functions import ledger_columns as C
from fundledger.sinks import storage
from fundledger.sources.tables import TableSource

#: Start of the first tax year whose names may still be kept.
RETAINED_FROM = "2018-04-06"
ERASED_NAME = "Former contact"
#: Rows of one name, or without a name, are spread over this many groups, so that no task gets all of a frequent one.
SPREAD = 32


def expired_names(landed: DataFrame, retained_from: str = RETAINED_FROM) -> DataFrame:
    """Contact names whose valid transaction dates all lie before ``retained_from``.

    A name without any valid date is kept, since its age is unknown.
    """
    named = landed.select(F.col("contact.name").alias("name"), C.parse_date_text(F.col("date_string")).alias("date"))
    last = named.filter(F.col("name").isNotNull()).groupBy("name").agg(F.max("date").alias("last_date"))
    return last.filter(F.col("last_date") < F.lit(retained_from).cast("timestamp_ntz")).select("name")


def erase_names(landed: DataFrame, expired: DataFrame) -> DataFrame:
    """``landed`` with the contact replaced and line descriptions emptied in rows of expired names."""
    marks = expired.select(F.col("name").alias("_expired"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_group"))
    group = F.pmod(F.xxhash64("bank_transaction_id"), F.lit(SPREAD)).cast("int")
    rows = landed.join(marks, (F.col("contact.name") == F.col("_expired")) & (group == F.col("_group")), "left")
    gone = F.col("_expired").isNotNull()
    nothing = F.lit(None).cast("string")
    nobody = F.struct(nothing.alias("contact_id"), F.lit(ERASED_NAME).alias("name"))
    silent = F.transform("line_items", lambda line: line.withField("description", nothing))
    changed = {
        "contact": F.when(gone, nobody).otherwise(F.col("contact")),
        "line_items": F.when(gone, silent).otherwise(F.col("line_items")),
    }
    return rows.select(*[changed[name].alias(name) if name in changed else name for name in landed.columns])


def retention_erasure_job(spark: SparkSession, root: str, retained_from: str = RETAINED_FROM) -> DataFrame:
    """Write the erased transactions and the saved income forecasts without expired names, in one commit.

    The expired names themselves are never written anywhere.
    """
    source = TableSource(spark, root)
    landed, saved = source.bank_txns(), source.income_forecast_saved()
    expired = expired_names(landed, retained_from)
    base, version = storage.keyed_dir(spark, "retention_erasure", root.rstrip("/")), storage.new_version()
    tables = {"bank_txns": storage.store(erase_names(landed, expired), f"{base}/bank_txns/{version}")}
    if saved is not None:
        kept = saved.join(expired, "name", "left_anti").select(*saved.columns)
        tables["income_forecast_saved"] = storage.store(kept, f"{base}/income_forecast_saved/{version}")
    storage.commit(spark, base, tables)
    return tables["bank_txns"].read(spark)
