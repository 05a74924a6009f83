"""Explicit schemas of every input table and of the enriched ledger.

Inputs are always read with these schemas, never inferred, so that a malformed
page can never change a column's type and every job sees the same shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRACKING = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("option", T.StringType()),
        ]
    )
)

LINE_ITEM = T.StructType(
    [
        T.StructField("account_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("line_amount", T.DecimalType(18, 2)),
        T.StructField("tracking", TRACKING),
    ]
)

CONTACT = T.StructType(
    [
        T.StructField("contact_id", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

BANK_ACCOUNT = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

# One landed bank-transaction object, as the accounting API sends it.
BANK_TXNS = T.StructType(
    [
        T.StructField("page", T.LongType()),
        T.StructField("bank_transaction_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("contact", CONTACT),
        T.StructField("date_string", T.StringType()),
        T.StructField("sub_total", T.DecimalType(18, 2)),
        T.StructField("total", T.DecimalType(18, 2)),
        T.StructField("bank_account", BANK_ACCOUNT),
        T.StructField("line_items", T.ArrayType(LINE_ITEM)),
        T.StructField("updated_utc", T.TimestampNTZType()),
    ]
)

# One response of the accounting API's bank-transaction list, under the API's own field names.
API_TRACKING = "array<struct<Name string, Option string>>"
API_LINE = f"struct<AccountCode string, Description string, LineAmount decimal(18,2), Tracking {API_TRACKING}>"
API_PAGE = f"""BankTransactions array<struct<
    BankTransactionID string, Type string, Status string, Contact struct<ContactID string, Name string>,
    DateString string, SubTotal decimal(18,2), Total decimal(18,2),
    BankAccount struct<AccountID string, Name string>, LineItems array<{API_LINE}>, UpdatedDateUTC string>>"""

# Chart of accounts as exported: every column is text.
CHART_OF_ACCOUNTS = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "code",
            "name",
            "type",
            "tax_code",
            "description",
            "dashboard",
            "expense_claims",
            "enable_payments",
            "balance",
        )
    ]
)

EXPENSE_CATEGORIES = T.StructType(
    [
        T.StructField("account_code", T.IntegerType()),
        T.StructField("category1", T.StringType()),
        T.StructField("category2", T.StringType()),
    ]
)

INCOME_FORECAST_SAVED = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("congregation", T.StringType()),
        T.StructField("monthly_forecast", T.DoubleType()),
    ]
)

EXPENSE_FORECAST_SAVED = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("congregation", T.StringType()),
        T.StructField("monthly_forecast", T.DoubleType()),
    ]
)

ONE_OFF_INCOME = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("total", T.DoubleType()),
    ]
)

ONE_OFF_EXPENSE = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("congregation", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("total", T.DoubleType()),
    ]
)

BUDGETS = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("congregation", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("budget", T.DoubleType()),
    ]
)

# Money types: landed amounts, the gift-aid multiplier and grossed-up amounts.
MONEY = T.DecimalType(18, 2)
MULTIPLIER = T.DecimalType(3, 2)
GROSSED = T.DecimalType(22, 4)

# Columns of the enriched ledger, in order.
LEDGER_COLUMNS = [
    "bank_transaction_id",
    "contact_id",
    "name",
    "congregation",
    "bank_account_id",
    "bank_account_name",
    "date",
    "account_code",
    "account_name",
    "account_description",
    "year",
    "quarter",
    "tax_year",
    "academic_year",
    "giftaid_multiplier",
    "sub_total",
    "total",
    "classification",
    "classification_sign",
    "directional_total",
]

QUARANTINE_COLUMNS = ["bank_transaction_id", "reason", "page", "updated_utc"]
