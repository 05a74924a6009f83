"""From current transaction versions to the enriched ledger and its quarantine.

A live transaction (not DELETED, with a contact) either enters the ledger or
is quarantined with the first failing reason:

1. ``no_line_items``             the coding array is empty;
2. ``bad_date``                  the date text is missing, malformed or impossible;
3. ``unknown_account_code``      the first line's code matches no chart code as text;
4. ``non_numeric_account_code``  it matches a chart code that is not all digits.

The chart of accounts is a fixed dimension of a few hundred rows. Its join is
left to the planner: the static size estimate of the chart's file (or, under
AQE, its measured size) is below the broadcast threshold, so the join is a
broadcast hash join inside the same stage as the scan; a chart that ever grew
past the threshold would get a sort-merge join instead. Apart from removing
repeated codes from the chart's few hundred rows, the only exchange of the
whole ingest is the one that picks current versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundledger.functions import ledger_columns as C
from fundledger.functions import periods as P
from fundledger.schema import GROSSED, LEDGER_COLUMNS

#: What the check adds to a transaction, besides the reason.
CHECKED_COLUMNS = ("date", "_chart_code", "_chart_account_code", "account_name", "account_description")
REASONS = ("no_line_items", "bad_date", "unknown_account_code", "non_numeric_account_code")


def chart_dimension(chart: DataFrame) -> DataFrame:
    """Clean account dimension keyed by code text.

    Rows without a code (the bank accounts) are dropped; ``account_code`` is
    the code as int when it is all digits, else null (for example '992A').
    """
    return (
        chart.filter(F.col("code").isNotNull() & (F.trim(F.col("code")) != ""))
        .select(
            "code",
            F.when(C.is_digits(F.col("code")), F.col("code").cast("int")).alias("account_code"),
            "name",
            "type",
            "description",
        )
        .dropDuplicates(["code"])
    )


def _is_live() -> Column:
    return ~F.coalesce(F.col("status") == "DELETED", F.lit(False)) & F.col("contact").isNotNull()


def live(versions: DataFrame) -> DataFrame:
    """Versions that still count: status not DELETED (null kept) and a contact present."""
    return versions.filter(_is_live())


def lean(landed: DataFrame) -> DataFrame:
    """Landed rows with only what the ledger needs from the coding lines.

    The first line's code and tracking become ``_line`` and the number of
    lines ``_lines``; the full ``line_items`` array (descriptions, amounts,
    later lines) is dropped. Applied before the version exchange, this keeps
    the shuffle narrow, and nested-column pruning reaches the Parquet scan.
    """
    codes = F.col("line_items.account_code")
    trackings = F.col("line_items.tracking")
    return landed.select(
        *[c for c in landed.columns if c != "line_items"],
        F.struct(F.get(codes, 0).alias("account_code"), F.get(trackings, 0).alias("tracking")).alias("_line"),
        F.size(codes).alias("_lines"),
    )


def checked(versions: DataFrame, chart: DataFrame) -> DataFrame:
    """Live current versions with their first line, parsed date, chart match and reason.

    ``versions`` holds landed columns, either with ``line_items`` or already
    reduced by :func:`lean`. ``reason`` is null for a transaction that may
    enter the ledger.
    """
    if "_line" not in versions.columns:
        versions = lean(versions)
    return with_reason(live(versions), chart)


def with_reason(rows: DataFrame, chart: DataFrame) -> DataFrame:
    """Rows reduced by :func:`lean` with parsed date, chart match and the first failing reason."""
    dim = chart_dimension(chart).select(
        F.col("code").alias("_chart_code"),
        F.col("account_code").alias("_chart_account_code"),
        F.col("name").alias("account_name"),
        F.col("description").alias("account_description"),
    )
    rows = rows.withColumn("date", C.parse_date_text(F.col("date_string")))
    joined = rows.join(dim, rows["_line.account_code"] == dim["_chart_code"], "left")
    reason = (
        F.when(F.coalesce(F.col("_lines"), F.lit(0)) <= 0, F.lit(REASONS[0]))
        .when(F.col("date").isNull(), F.lit(REASONS[1]))
        .when(F.col("_chart_code").isNull(), F.lit(REASONS[2]))
        .when(F.col("_chart_account_code").isNull(), F.lit(REASONS[3]))
    )
    return joined.withColumn("reason", reason)


def refusals(landed: DataFrame, chart: DataFrame) -> DataFrame:
    """Every landed version, checked; one that is not refused keeps only its id and time.

    Such a version still supersedes earlier ones, and costs little to exchange.
    """
    judged = with_reason(lean(landed), chart)
    refused = _is_live() & F.col("reason").isNotNull()
    known = ("bank_transaction_id", "updated_utc")
    return judged.select(*(name if name in known else F.when(refused, F.col(name)).alias(name) for name in judged.columns))


def quarantine(checked_rows: DataFrame) -> DataFrame:
    """Transactions refused by the ledger, with the first failing reason."""
    return checked_rows.filter(F.col("reason").isNotNull()).select(
        "bank_transaction_id", "reason", "page", "updated_utc"
    )


def quarantine_with_codes(checked_rows: DataFrame) -> DataFrame:
    """Quarantine rows with the first-line code text and sub_total, for data-quality reports."""
    return checked_rows.filter(F.col("reason").isNotNull()).select(
        "bank_transaction_id",
        "reason",
        "page",
        "updated_utc",
        F.col("_line.account_code").alias("account_code"),
        "sub_total",
    )


def ledger_rows(checked_rows: DataFrame, strict: bool = False, more: Sequence[Column] = ()) -> DataFrame:
    """Enriched ledger rows of the transactions that pass every check.

    With ``strict`` a non-numeric chart code fails the whole job when the rows
    are computed, naming the code, as a numeric conversion of the code column
    would; nothing downstream of the failed job is written. ``more`` adds
    columns taken from the checked rows to those of the ledger.
    """
    if strict:
        rows = checked_rows.filter(
            F.col("reason").isNull() | (F.col("reason") == REASONS[3])
        )
        code = F.when(
            F.col("reason").isNull(), F.col("_chart_account_code")
        ).otherwise(
            F.raise_error(
                F.concat(F.lit("non-numeric account code in a posting: "), F.col("_line.account_code"))
            ).cast("int")
        )
    else:
        rows = checked_rows.filter(F.col("reason").isNull())
        code = F.col("_chart_account_code")
    rows = rows.withColumn("account_code", code).filter(
        ~F.col("account_code").isin(*C.EXCLUDED_CODES)
    )
    return rows.select(*_ledger_columns(), *more)


def ledger_changes(landed: DataFrame, chart: DataFrame) -> DataFrame:
    """What each landed version makes of its transaction in the ledger, deleted and refused ones included.

    The ledger's columns count where ``in_ledger`` is true; ``reason`` says why
    a live version is refused.
    """
    judged = with_reason(lean(landed), chart).withColumn("account_code", F.col("_chart_account_code"))
    accepted = _is_live() & F.col("reason").isNull() & ~F.col("account_code").isin(*C.EXCLUDED_CODES)
    return judged.select(
        *_ledger_columns(),
        "page",
        "updated_utc",
        F.when(_is_live(), F.col("reason")).alias("reason"),
        F.coalesce(accepted, F.lit(False)).alias("in_ledger"),
    )


def _ledger_columns() -> list[Column]:
    """The ledger's columns from a checked row with its ``account_code``."""
    date = F.col("date")
    account = F.col("account_code")
    multiplier = C.giftaid_multiplier(account)
    total = C.grossed(F.col("total"), multiplier)
    return [
        F.col("bank_transaction_id"),
        F.col("contact.contact_id").alias("contact_id"),
        F.col("contact.name").alias("name"),
        C.congregation_of(F.col("_line.tracking")).alias("congregation"),
        F.col("bank_account.account_id").alias("bank_account_id"),
        F.col("bank_account.name").alias("bank_account_name"),
        date,
        account,
        F.col("account_name"),
        F.col("account_description"),
        P.calendar_year(date).alias("year"),
        P.quarter_key(date).alias("quarter"),
        P.tax_year(date).alias("tax_year"),
        P.academic_year(date).alias("academic_year"),
        multiplier.alias("giftaid_multiplier"),
        F.col("sub_total"),
        total.alias("total"),
        C.classification(account).alias("classification"),
        C.classification_sign(account).alias("classification_sign"),
        (total * C.classification_sign(account)).cast(GROSSED).alias("directional_total"),
    ]


def enrich_ledger(current: DataFrame, chart: DataFrame, strict: bool = False) -> DataFrame:
    """Current transaction versions and the chart of accounts to the enriched ledger."""
    return ledger_rows(checked(current, chart), strict=strict)


def line_items(current: DataFrame, ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """One row per coding line of each ledger transaction.

    ``posexplode`` keeps the array order as ``line_no``; each line keeps its
    own code text, amount and congregation. The semi-join keeps ledger
    transactions only; both sides are keyed by transaction id.
    """
    dim = chart_dimension(chart).select(F.col("code"), F.col("name").alias("account_name"))
    keys = ledger.select("bank_transaction_id")
    lines = current.join(keys, "bank_transaction_id", "left_semi").select(
        "bank_transaction_id", F.posexplode("line_items").alias("line_no", "line")
    )
    return (
        lines.join(dim, F.col("line.account_code") == dim["code"], "left")
        .select(
            "bank_transaction_id",
            F.col("line_no").cast("int").alias("line_no"),
            F.col("line.account_code").alias("account_code"),
            "account_name",
            F.col("line.description").alias("description"),
            F.col("line.line_amount").alias("line_amount"),
            C.congregation_of(F.col("line.tracking")).alias("congregation"),
        )
    )
