"""Ingest jobs: landed tables to the current versions, the quarantine and the ledger.

``LedgerInputs`` wires the readers of one table folder to the ingest operators,
so every report job can start from ``inputs.ledger()`` without repeating the
pipeline. Writing jobs keep their output below the shared folder.

Four tables are published for each folder and made anew when its files change:

* the ledger;
* its history, in which every version of a transaction has the time from which
  and until which the ledger showed it, so that any past ledger is a filter;
* sums by day, account and congregation, from which reports of totals follow;
* sums by donor and day, bucketed by donor, for reports that add up per donor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.functions import ledger_columns as C
from fundledger.operators import ingest, versions
from fundledger.schema import LEDGER_COLUMNS
from fundledger.sinks import storage
from fundledger.sources.tables import TableSource, read_api_pages, read_chart_of_accounts

# Part of the published ledger's name: change it whenever the ingest rules change,
# so that tables built under older rules are never read again.
LEDGER_RULES_VERSION = 4

# What one bucket of donor sums holds at most, as far as names allow.
DONOR_BUCKET_BYTES, LEAST_DONOR_BUCKETS = 128 << 20, 8

#: Layout of the ledger and its history: a folder per year, files by month, rows by date.
BY_DATE = {"partition_by": ["year"], "cluster_by": "trunc(date, 'month')", "sort_by": ["date"]}
LEDGER_LAYOUT = BY_DATE | {"notes": {"first_date": "min(date)", "last_date": "max(date)"}}


@dataclass(frozen=True)
class LedgerInputs:
    """The landed tables of one folder and the ledger derived from them."""

    source: TableSource
    cutoff: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str, cutoff: str | None = None) -> "LedgerInputs":
        return cls(TableSource(spark, root), cutoff)

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def landed(self) -> DataFrame:
        txns = self.source.bank_txns()
        if self.cutoff is not None:
            txns = versions.known_at(txns, self.cutoff)
        return txns

    def current(self) -> DataFrame:
        return versions.current_versions(self.landed())

    def checked(self) -> DataFrame:
        """Checked current versions, deduplicated on the lean rows (first line only)."""
        lean_current = versions.current_versions(ingest.lean(self.landed()))
        return ingest.checked(lean_current, self.source.chart_of_accounts())

    def refused(self) -> DataFrame:
        """Checked current versions that the ledger refuses."""
        judged = ingest.refusals(self.landed(), self.source.chart_of_accounts())
        return versions.current_versions(judged).filter(F.col("reason").isNotNull())

    def build_ledger(self, strict: bool = False) -> DataFrame:
        """The ledger computed from the landed tables, as a plan (nothing written)."""
        return ingest.ledger_rows(self.checked(), strict=strict)

    def ledger(self, strict: bool = False) -> DataFrame:
        """The ledger every report reads, as it was known at the cutoff if there is one.

        When the session names a shared folder, the ledger of these input files
        is built once, published there and read back by every later report;
        changed inputs make a new one. Strict loads are always computed.
        """
        if strict or not storage.has_shared_dir(self.spark):
            return self.build_ledger(strict=strict)
        if self.cutoff is not None:
            return known_at(self.history(), self.cutoff)
        return self.published_ledger().tables[""].read(self.spark)

    def published_ledger(self) -> storage.Commit:
        """The commit of the published ledger; it also names the first and last date."""
        return storage.kept_table(self.spark, self.table("ledger"), self.fingerprint(), self.build_ledger, **LEDGER_LAYOUT)

    def days(self) -> tuple[str | None, str | None]:
        """First and last day of the ledger as text, from its commit; None without a published ledger or without rows."""
        if self.cutoff is not None or not storage.has_shared_dir(self.spark):
            return None, None
        noted = self.published_ledger().tables[""].noted
        return tuple(noted[name] and noted[name][:10] for name in ("first_date", "last_date"))

    def build_history(self) -> DataFrame:
        """Ledger rows of every version of each transaction, with the time in which they were known."""
        versions_known = versions.version_intervals(ingest.lean(self.source.bank_txns()))
        checked = ingest.checked(versions_known, self.source.chart_of_accounts())
        return ingest.ledger_rows(checked, more=[F.col("known_from"), F.col("known_until")])

    def history(self) -> DataFrame:
        """The published history of these input files."""
        if not storage.has_shared_dir(self.spark):
            return self.build_history()
        found = storage.kept_table(self.spark, self.table("history"), self.fingerprint(), self.build_history, **BY_DATE)
        return found.tables[""].read(self.spark)

    def then_and_now(self, moment: str) -> tuple[DataFrame, DataFrame]:
        """The ledger as known at ``moment`` and today's, both from the history, so that one table serves for both."""
        history = self.history()
        return known_at(history, moment), history.filter(F.col("known_until").isNull()).select(*LEDGER_COLUMNS)

    def day_sums(self) -> DataFrame:
        """The ledger added up by day, account and congregation (see :func:`sums_by_day`)."""
        return self._derived("day_sums", sums_by_day)

    def donor_sums(self) -> DataFrame:
        """The income of named donors added up by day, bucketed by name (see :func:`sums_by_donor`)."""

        def by_name(ledger: storage.Stored) -> dict:
            number = storage.stored_bytes(self.spark, ledger.path) // DONOR_BUCKET_BYTES + LEAST_DONOR_BUCKETS
            return {"write": storage.store_bucketed, "column": "name", "number": number}

        return self._derived("donor_sums", sums_by_donor, by_name)

    def _derived(
        self, name: str, rows: Callable[[DataFrame], DataFrame], layout: Callable[[storage.Stored], dict] = lambda _: {}
    ) -> DataFrame:
        """A table made from the published ledger and kept until the ledger changes."""
        if self.cutoff is not None or not storage.has_shared_dir(self.spark):
            return rows(self.ledger())
        commit = self.published_ledger()
        ledger = commit.tables[""]
        found = storage.last_commit(self.spark, self.table(name))
        if found is None or found.made_from != commit.version:
            storage.publish_table(rows(ledger.read(self.spark)), self.table(name), commit.version, **layout(ledger))
            found = storage.last_commit(self.spark, self.table(name))
        return found.tables[""].read(self.spark)

    def table(self, name: str) -> str:
        """Location of a published table of this folder."""
        return storage.keyed_dir(self.spark, name, self.source.root.rstrip("/"))

    def fingerprint(self) -> str:
        parts = [storage.input_identity(self.spark, self.source.path(name)) for name in ("bank_txns", "chart_of_accounts")]
        return "\n".join([f"ledger rules {LEDGER_RULES_VERSION}", *parts])

    def quarantine(self) -> DataFrame:
        return ingest.quarantine(self.checked())


def known_at(history: DataFrame, moment: str) -> DataFrame:
    """The ledger as ``history`` knows it at ``moment``."""
    known = F.lit(moment).cast("timestamp_ntz")
    ended = F.coalesce(F.col("known_until") <= known, F.lit(False))
    return history.filter((F.col("known_from") <= known) & ~ended).select(*LEDGER_COLUMNS)


def _sums_per_day(ledger: DataFrame, *keys: str) -> DataFrame:
    # Date ranges begin and end at midnight, so rows of the last day with a later
    # time lie outside. They are kept apart from the day's other rows, and the
    # latest date of each group stands for all of it.
    day = F.to_date("date")
    later = F.col("date") > day.cast("timestamp_ntz")
    about_account = "account_code", "account_name", "year", "tax_year", "giftaid_multiplier", "classification", "classification_sign"
    return (
        ledger.groupBy(*keys, "congregation", *about_account, day.alias("_day"), later.alias("_later"))
        .agg(
            F.max("date").alias("date"),
            F.count_if(F.col("sub_total") != 0).alias("gifts"),
            F.sum("sub_total").alias("sub_total"),
            F.sum("total").alias("total"),
            F.sum("directional_total").alias("directional_total"),
        )
        .drop("_day", "_later")
    )


def sums_by_day(ledger: DataFrame) -> DataFrame:
    """The ledger's amounts added up by day, account and congregation.

    The sums have the ledger's column names, so reports that only add up rows
    of whole days, accounts and congregations give the same result from either.
    ``gifts`` counts the rows with an amount. The size of this table depends on
    the calendar and the accounts, not on the number of transactions.
    """
    return _sums_per_day(ledger)


def sums_by_donor(ledger: DataFrame) -> DataFrame:
    """Like :func:`sums_by_day`, for each named payer of income; a frequent name has few rows for a day."""
    income = ledger.filter(F.col("name").isNotNull() & (F.col("account_code") < C.INCOME_BELOW))
    return _sums_per_day(income, "name")


def land_api_pages(
    spark: SparkSession, pages: str, table: str, read: Callable[[SparkSession, str], DataFrame] = read_api_pages
) -> DataFrame:
    """Land the API responses below ``pages`` as the transaction table ``table``; return it read back.

    ``read`` is the reader for the way they are stored: one page to a folder, or
    many to a file (``read_bundled_pages``). The table is replaced atomically. A response that holds no proper
    transactions stops the job, and the earlier table stays.
    """
    storage.publish_table(read(spark, pages), table)
    return storage.read_published(spark, table)


def current_transaction_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every landed transaction, DELETED ones included."""
    return LedgerInputs.at(spark, root).current()


def transaction_quarantine_job(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Live current transactions refused by the ledger, with the reason.

    Writes the quarantine table below the shared folder and returns it read back.
    """
    q = LedgerInputs.at(spark, root).quarantine()
    if not write:
        return q
    table = storage.keyed_dir(spark, "quarantine", root.rstrip("/"))
    storage.publish_table(q, table)
    return storage.read_published(spark, table)


def enrich_ledger_job(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Whole ingest: landed pages and chart to the enriched ledger table.

    Publishes the year-partitioned ledger of these input files (the table
    every report reads) and the quarantine of refused transactions, each
    replaced atomically below the shared folder, and returns the ledger read
    back. With ``strict`` a posting to a non-numeric chart code fails the job
    before any ledger snapshot is committed.
    """
    inputs = LedgerInputs.at(spark, root)
    table = inputs.table("ledger_strict" if strict else "ledger")
    return publish_checked(inputs.checked(), table, inputs.fingerprint(), strict)


def publish_checked(checked: DataFrame, table: str, made_from: str | None = None, strict: bool = False) -> DataFrame:
    """Publish the ledger of checked transactions at ``table`` and the refused ones beside it; return the ledger.

    The checked rows are written to shared storage first, since both tables
    come from them: the version exchange runs once and outlives executors.
    """
    spark = checked.sparkSession
    storage.publish_table(checked, f"{table}_checked")
    checked = storage.read_published(spark, f"{table}_checked")
    storage.publish_table(ingest.ledger_rows(checked, strict=strict), table, made_from, **LEDGER_LAYOUT)
    storage.publish_table(ingest.quarantine(checked), f"{table}_quarantine")
    return storage.read_published(spark, table)


def refresh_from_exports(spark: SparkSession, pages: str, chart: str, table: str) -> DataFrame:
    """From downloaded API responses and the exported chart of accounts to the published ledger ``table``.

    ``pages`` is a folder of JSON responses and ``chart`` a CSV file with a
    header. The landed transactions are kept as ``<table>_landed`` and refused
    ones as ``<table>_quarantine``. A response that holds no proper
    transactions stops the job, and the earlier ledger stays.
    """
    landed = land_api_pages(spark, pages, f"{table}_landed")
    current = versions.current_versions(ingest.lean(landed))
    return publish_checked(ingest.checked(current, read_chart_of_accounts(spark, chart, "csv")), table)


def enrich_ledger_strict_job(spark: SparkSession, root: str) -> DataFrame:
    return enrich_ledger_job(spark, root, strict=True)


def publish_ledger(ledger: DataFrame, table_root: str) -> DataFrame:
    """Replace the ledger table at ``table_root`` atomically; return it read back."""
    storage.publish_table(ledger, table_root, **LEDGER_LAYOUT)
    return storage.read_published(ledger.sparkSession, table_root)


def publish_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger once as a year-partitioned table for every report to read."""
    ledger = LedgerInputs.at(spark, root).build_ledger()
    return publish_ledger(ledger, storage.keyed_dir(spark, "published_ledger", root.rstrip("/")))


def ledger_as_of_job(spark: SparkSession, root: str, cutoff: str = "2024-06-30 00:00:00") -> DataFrame:
    """The ledger as it was known at ``cutoff``: later revisions and deletions ignored."""
    return LedgerInputs.at(spark, root, cutoff=cutoff).ledger()


def ledger_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each ledger transaction, with the time from which and until which it was shown."""
    return LedgerInputs.at(spark, root).history()


def line_item_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Every coding line of each ledger transaction."""
    inputs = LedgerInputs.at(spark, root)
    return ingest.line_items(inputs.current(), inputs.ledger(), inputs.source.chart_of_accounts())


def load_chart_of_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Chart of accounts as a clean dimension keyed by code."""
    return ingest.chart_dimension(TableSource(spark, root).chart_of_accounts())


def expense_category_dim(categories: DataFrame) -> DataFrame:
    """Expense code to level-1 and level-2 category, one row per code."""
    return categories.filter(F.col("account_code").isNotNull()).dropDuplicates(["account_code"])


def expense_category_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return expense_category_dim(TableSource(spark, root).expense_categories())
