"""Data-quality and lookup reports over the landed pages and the ledger.

These reports tell the finance team what the ledger leaves out and why
(unknown codes, duplicate landings, donor-name variants), reconcile the
ledger with bank statements, and provide the choice lists of the report pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.functions import ledger_columns as C
from fundledger.operators import ingest
from fundledger.plans.ledger import LedgerInputs

CODE_REASONS = ("unknown_account_code", "non_numeric_account_code")


def unmapped_account_codes(checked_rows: DataFrame) -> DataFrame:
    """Per first-line code text that matches no usable chart code: reason, count, sub_total."""
    rows = ingest.quarantine_with_codes(checked_rows).filter(F.col("reason").isin(*CODE_REASONS))
    return rows.groupBy("account_code", "reason").agg(
        F.count(F.lit(1)).alias("transactions"),
        C.exact_sum(F.col("sub_total")).alias("sub_total"),
    )


def duplicate_landings(landed: DataFrame) -> DataFrame:
    """Transactions landed more than once: rows, distinct versions, copies, first/last update, status."""
    per_id = landed.groupBy("bank_transaction_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("updated_utc").alias("versions"),
        F.min("updated_utc").alias("first_updated"),
        F.max("updated_utc").alias("last_updated"),
        F.max_by("status", "updated_utc").alias("current_status"),
    )
    return per_id.filter(F.col("landed_rows") > 1).select(
        "bank_transaction_id",
        "landed_rows",
        "versions",
        (F.col("landed_rows") - F.col("versions")).alias("copies"),
        "first_updated",
        "last_updated",
        "current_status",
    )


def bank_account_activity(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("bank_account_id", "bank_account_name", "year", "classification").agg(
        F.count(F.lit(1)).alias("transactions"),
        C.exact_sum(F.col("total")).alias("total"),
    )


# Small letters of capital ones are their folded form, with these exceptions: the dotless i
# stays, there is one sigma, and Cherokee letters fold to capitals. PLACEHOLDER is a
# character that texts never hold.
DOTLESS_I, PLACEHOLDER = "\u0131", "\ufdd0"
CHEROKEE_SMALL = "".join(map(chr, [*range(0xAB70, 0xABC0), *range(0x13F8, 0x13FE)]))
CHEROKEE_CAPITAL = "".join(map(chr, range(0x13A0, 0x13F6)))


def case_folded(text: F.Column) -> F.Column:
    """``text`` in Unicode case folding, by which texts that differ in case alone are equal."""
    # Lower, upper and lower again; next to each other, Spark would take these for one.
    small = F.translate(F.lower(text), DOTLESS_I, PLACEHOLDER)
    capital = F.translate(F.upper(small), PLACEHOLDER, DOTLESS_I)
    return F.translate(F.lower(capital), "ς" + CHEROKEE_SMALL, "σ" + CHEROKEE_CAPITAL)


def normal_name(name: F.Column) -> F.Column:
    """Name with runs of white space collapsed to one space, trimmed and case-folded (accents kept)."""
    return case_folded(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def donor_name_variants(ledger: DataFrame) -> DataFrame:
    """Exact donor names that share their normal form with another exact name.

    Rows are first reduced to one per exact name (partial aggregation absorbs
    the hot names); the window then counts names per normal form over those
    few rows.
    """
    per_name = (
        ledger.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count_distinct("contact_id").alias("contacts"),
            F.count(F.lit(1)).alias("ledger_rows"),
        )
        .withColumn("normal", normal_name(F.col("name")))
    )
    names_per_normal = F.count(F.lit(1)).over(Window.partitionBy("normal"))
    return (
        per_name.withColumn("_names", names_per_normal)
        .filter(F.col("_names") >= 2)
        .select("normal", "name", "contacts", "ledger_rows")
    )


def date_bounds(ledger: DataFrame) -> DataFrame:
    return ledger.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def congregation_list(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("congregation").isNotNull()).select("congregation").distinct()


def register_ledger_view(ledger: DataFrame, name: str = "ledger") -> DataFrame:
    """Register the ledger as a temporary view for ad-hoc SQL; returns ``SELECT *`` of it."""
    ledger.createOrReplaceTempView(name)
    return ledger.sparkSession.table(name)


# ---- jobs over a table folder -------------------------------------------------


def unmapped_account_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return unmapped_account_codes(LedgerInputs.at(spark, root).checked())


def duplicate_landings_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_landings(LedgerInputs.at(spark, root).landed())


def bank_account_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return bank_account_activity(LedgerInputs.at(spark, root).ledger())


def donor_name_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return donor_name_variants(LedgerInputs.at(spark, root).ledger())


def date_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return date_bounds(LedgerInputs.at(spark, root).ledger())


def congregation_list_job(spark: SparkSession, root: str) -> DataFrame:
    return congregation_list(LedgerInputs.at(spark, root).ledger())


def ledger_sql_view_job(spark: SparkSession, root: str, name: str = "ledger") -> DataFrame:
    return register_ledger_view(LedgerInputs.at(spark, root).ledger(), name)
