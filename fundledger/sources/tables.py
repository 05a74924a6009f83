"""Readers for the landed tables of the ledger.

Every reader takes an explicit path and applies the explicit schema from
:mod:`fundledger.schema`. ``TableSource`` bundles the conventional layout of a
folder holding one Parquet table per name (``<root>/<name>.parquet``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger import schema as S


def read_transaction_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed bank-transaction pages, one row per transaction object.

    ``path`` may be one file, a folder of page files or a glob; many files are
    simply concatenated. ``fmt`` is ``parquet`` (the landed table) or ``json``
    (arrays of objects with the landed table's field names). Responses of the
    accounting API itself are read by :func:`read_api_pages`.
    """
    reader = spark.read.schema(S.BANK_TXNS)
    if fmt == "json":
        return reader.option("multiLine", True).json(path)
    return reader.format(fmt).load(path)


#: Small files are read in at most this many tasks per core, so that a table made of them has few files.
TASKS_PER_CORE = 16


def _required(value: Column, problem: str) -> Column:
    return F.when(value.isNotNull(), value).otherwise(F.raise_error(F.lit(problem)))


def api_time(text: Column) -> Column:
    """timestamp_ntz of the API's ``/Date(N+0000)/``, N being milliseconds since 1970 in UTC."""
    millis = F.regexp_extract(text, r"^/Date\((-?\d+)([+-]\d{4})?\)/\z", 1)
    seconds = F.when(millis != "", millis.cast("decimal(18,0)") / 1000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def read_api_pages(spark: SparkSession, path: str) -> DataFrame:
    """Responses of the accounting API as landed rows, one per transaction object.

    ``path`` holds the responses below a folder ``page=<number>`` for each
    page: one per file, laid out over any number of lines, or one per line.
    Absent fields are null and unknown ones ignored. A response without a
    transaction list, or an object without an id, fails the query that reads
    it: it is no page of transactions.
    """
    files = spark.read.schema("value string, page bigint").text(path, wholetext=True)
    files = files.coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    text = F.trim(F.col("value"), F.lit(" \t\r\n\ufeff"))
    # The first line is a whole object exactly if every line is.
    by_line = F.json_object_keys(F.substring_index(text, "\n", 1)).isNotNull()
    responses = files.select("page", F.explode(F.when(by_line, F.split(text, r"\s*\n\s*")).otherwise(F.array(text))).alias("text"))
    return _landed_rows(responses)


def read_bundled_pages(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_api_pages`, for many responses in one file.

    Each line below ``path`` is a page number, a tab and that page's response
    on one line. A store keeps few files this way, however many pages there
    are, and large files are read by several tasks.
    """
    line = F.col("value")
    page = F.substring_index(line, "\t", 1)
    responses = spark.read.text(path).select(page.cast("bigint").alias("page"), F.substr(line, F.length(page) + 2).alias("text"))
    return _landed_rows(responses)


def _landed_rows(responses: DataFrame) -> DataFrame:
    """One landed row per transaction object of the responses ``text``, each with its ``page``."""
    response = F.from_json("text", S.API_PAGE, {"mode": "FAILFAST"})
    pages = responses.select("page", response["BankTransactions"].alias("BankTransactions"))
    listed = _required(F.col("BankTransactions"), "an API page has no BankTransactions")
    # A plain explode would first filter empty lists, for which Spark parses each response again.
    rows = pages.select("page", F.posexplode_outer(listed).alias("place", "txn")).filter("place is not null")
    names = {field.name: field.dataType for field in S.BANK_TXNS}

    def renamed(api_name: str, name: str) -> Column:
        return F.col(f"txn.{api_name}").cast(names[name]).alias(name)

    return rows.select(
        "page",
        _required(F.col("txn.BankTransactionID"), "a transaction on an API page has no BankTransactionID").alias(
            "bank_transaction_id"
        ),
        renamed("Type", "type"),
        renamed("Status", "status"),
        renamed("Contact", "contact"),
        renamed("DateString", "date_string"),
        renamed("SubTotal", "sub_total"),
        renamed("Total", "total"),
        renamed("BankAccount", "bank_account"),
        renamed("LineItems", "line_items"),
        api_time(F.col("txn.UpdatedDateUTC")).alias("updated_utc"),
    )


def read_chart_of_accounts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Chart of accounts export with its all-text schema (Parquet or CSV with header).

    The columns of a CSV export are taken in order, whatever its header calls
    them. Quoted fields may hold commas, doubled quotes and line breaks; other
    text is unchanged, and an empty field is null.
    """
    reader = spark.read.schema(S.CHART_OF_ACCOUNTS)
    if fmt == "csv":
        return reader.csv(path, header=True, multiLine=True, escape='"', emptyValue="", nullValue="")
    return reader.format(fmt).load(path)


def read_expense_categories(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.EXPENSE_CATEGORIES).parquet(path)


def read_income_forecast_saved(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.INCOME_FORECAST_SAVED).parquet(path)


def read_expense_forecast_saved(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.EXPENSE_FORECAST_SAVED).parquet(path)


def read_one_off_income(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.ONE_OFF_INCOME).parquet(path)


def read_one_off_expense(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.ONE_OFF_EXPENSE).parquet(path)


@dataclass(frozen=True)
class TableSource:
    """A folder holding the landed tables as ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def exists(self, name: str) -> bool:
        from fundledger.sinks.storage import path_exists

        return path_exists(self.spark, self.path(name))

    def bank_txns(self) -> DataFrame:
        return read_transaction_pages(self.spark, self.path("bank_txns"))

    def chart_of_accounts(self) -> DataFrame:
        return read_chart_of_accounts(self.spark, self.path("chart_of_accounts"))

    def expense_categories(self) -> DataFrame:
        return read_expense_categories(self.spark, self.path("expense_categories"))

    def budgets(self) -> DataFrame:
        return self.spark.read.schema(S.BUDGETS).parquet(self.path("budgets"))

    def income_forecast_saved(self) -> DataFrame | None:
        if not self.exists("income_forecast_saved"):
            return None
        return read_income_forecast_saved(self.spark, self.path("income_forecast_saved"))

    def expense_forecast_saved(self) -> DataFrame | None:
        if not self.exists("expense_forecast_saved"):
            return None
        return read_expense_forecast_saved(self.spark, self.path("expense_forecast_saved"))

    def one_off_income(self) -> DataFrame | None:
        if not self.exists("one_off_income"):
            return None
        return read_one_off_income(self.spark, self.path("one_off_income"))

    def one_off_expense(self) -> DataFrame | None:
        if not self.exists("one_off_expense"):
            return None
        return read_one_off_expense(self.spark, self.path("one_off_expense"))

