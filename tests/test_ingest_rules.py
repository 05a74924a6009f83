"""Hand-built landed rows exercising every ingest rule and boundary.

The contacts, accounts and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fundledger.operators import ingest, versions
from fundledger.schema import BANK_TXNS, CHART_OF_ACCOUNTS

CHART = [
    # code, name, type, tax_code, description, dashboard, expense_claims, enable_payments, balance
    (None, "Main bank", "Bank", "No VAT", None, "No", "No", "Yes", None),
    ("101", "Donations: Regular Internal (Gift Aid)", "Other Income", "No VAT", "d101", "Yes", "No", "No", None),
    ("124", "Donations: One-off External (Gift Aid)", "Other Income", "No VAT", None, "Yes", "No", "No", None),
    ("125", "Donations: Regular External", "Other Income", "No VAT", "", "Yes", "No", "No", None),
    ("150", "Transfers", "Other Income", "No VAT", None, "Yes", "No", "No", None),
    ("234", "Tax reclaimed", "Other Income", "No VAT", None, "Yes", "No", "No", None),
    ("299", "Other income", "Revenue", "No VAT", None, "Yes", "No", "No", None),
    ("300", "Costs start", "Direct Costs", "No VAT", None, "Yes", "No", "No", None),
    ("320", "Staff Salaries", "Overhead", "No VAT", None, "Yes", "No", "No", None),
    ("850", "Suspense", "Current Liability", "No VAT", None, "Yes", "No", "No", None),
    ("992A", "Designated Fund A", "Equity", "No VAT", None, "Yes", "No", "No", None),
]

BANK = ("acc-1", "Main bank")
T0 = dt.datetime(2024, 1, 1, 9, 0, 0)


def _txn(txn_id, code, date="2023-04-05T00:00:00", status="AUTHORISED", contact=("c1", "Ann Donor"),
         tracking=(("Congregation", "Riverside"),), amount="10.00", updated=T0, page=1, lines=None):
    if lines is None:
        lines = [(code, "line", Decimal(amount), [{"name": n, "option": o} for n, o in tracking])]
    line_items = [
        {"account_code": c, "description": d, "line_amount": a, "tracking": t} for c, d, a, t in lines
    ]
    return (
        page,
        txn_id,
        "RECEIVE",
        status,
        None if contact is None else {"contact_id": contact[0], "name": contact[1]},
        date,
        Decimal(amount),
        Decimal(amount),
        {"account_id": BANK[0], "name": BANK[1]},
        line_items,
        updated,
    )


@pytest.fixture(scope="module")
def chart(spark):
    return spark.createDataFrame(CHART, CHART_OF_ACCOUNTS)


def _run(spark, chart, rows):
    landed = spark.createDataFrame(rows, BANK_TXNS)
    checked = ingest.checked(versions.current_versions(landed), chart)
    ledger = {r["bank_transaction_id"]: r for r in ingest.ledger_rows(checked).collect()}
    quarantine = {r["bank_transaction_id"]: r["reason"] for r in ingest.quarantine(checked).collect()}
    return ledger, quarantine


def test_filters_and_reasons(spark, chart):
    rows = [
        _txn("deleted", "101", status="DELETED"),
        _txn("null-status", "101", status=None),
        _txn("no-contact", "101", contact=None),
        _txn("no-lines", None, lines=[]),
        _txn("bad-date-words", "101", date="not a date"),
        _txn("bad-date-day", "101", date="2023-02-30T00:00:00"),
        _txn("bad-date-format", "101", date="31/12/2023"),
        _txn("bad-date-null", "101", date=None),
        _txn("unknown", "9999"),
        _txn("padded", " 120"),
        _txn("decimal-text", "4105.0"),
        _txn("null-code", None),
        _txn("non-numeric", "992A"),
        _txn("transfer", "150"),
        _txn("suspense", "850"),
        _txn("time-of-day", "101", date="2023-04-05T13:45:10"),
    ]
    ledger, quarantine = _run(spark, chart, rows)
    assert set(ledger) == {"null-status", "time-of-day"}
    assert quarantine == {
        "no-lines": "no_line_items",
        "bad-date-words": "bad_date",
        "bad-date-day": "bad_date",
        "bad-date-format": "bad_date",
        "bad-date-null": "bad_date",
        "unknown": "unknown_account_code",
        "padded": "unknown_account_code",
        "decimal-text": "unknown_account_code",
        "null-code": "unknown_account_code",
        "non-numeric": "non_numeric_account_code",
    }
    assert ledger["time-of-day"]["date"] == dt.datetime(2023, 4, 5, 13, 45, 10)


def test_latest_version_wins_and_copies_count_once(spark, chart):
    later = T0 + dt.timedelta(days=30)
    rows = [
        _txn("revised", "101", amount="10.00", updated=T0, page=1),
        _txn("revised", "101", amount="25.00", updated=later, page=2),
        _txn("revised", "101", amount="25.00", updated=later, page=3),  # re-landed copy
        _txn("revised-then-old", "101", amount="7.00", updated=later, page=1),
        _txn("revised-then-old", "101", amount="99.00", updated=T0, page=5),  # older, landed later
        _txn("then-deleted", "101", updated=T0, page=1),
        _txn("then-deleted", "101", status="DELETED", updated=later, page=2),
    ]
    ledger, _ = _run(spark, chart, rows)
    assert set(ledger) == {"revised", "revised-then-old"}
    assert ledger["revised"]["sub_total"] == Decimal("25.00")
    assert ledger["revised-then-old"]["sub_total"] == Decimal("7.00")


def test_congregation_positions(spark, chart):
    rows = [
        _txn("pos0", "101", tracking=[("Congregation", "A"), ("Fund", "x")]),
        _txn("pos1", "101", tracking=[("Fund", "x"), ("Congregation", "B")]),
        _txn("pos2", "101", tracking=[("Fund", "x"), ("Team", "y"), ("Congregation", "C")]),
        _txn("pos3", "101", tracking=[("Fund", "x"), ("Team", "y"), ("Ministry", "z"), ("Congregation", "D")]),
        _txn("lower", "101", tracking=[("congregation", "E")]),
        _txn("empty", "101", tracking=[]),
        _txn("no-match", "101", tracking=[("Fund", "x")]),
    ]
    ledger, _ = _run(spark, chart, rows)
    got = {k: v["congregation"] for k, v in ledger.items()}
    assert got == {"pos0": "A", "pos1": "B", "pos2": "C", "pos3": None, "lower": None, "empty": None,
                   "no-match": None}


def test_codes_multiplier_and_classification(spark, chart):
    rows = [_txn(f"c{code}", code, amount="100.00") for code in ("101", "124", "125", "234", "299", "300", "320")]
    ledger, _ = _run(spark, chart, rows)
    expect = {
        # code: multiplier, total, classification, sign, directional
        "101": ("1.25", "125.0000", "Income", 1, "125.0000"),
        "124": ("1.25", "125.0000", "Income", 1, "125.0000"),
        "125": ("1.00", "100.0000", "Income", 1, "100.0000"),
        "234": ("0.00", "0.0000", "Income", 1, "0.0000"),
        "299": ("1.00", "100.0000", "Income", 1, "100.0000"),
        "300": ("1.00", "100.0000", "Expenses", -1, "-100.0000"),
        "320": ("1.00", "100.0000", "Expenses", -1, "-100.0000"),
    }
    for code, (mult, total, cls, sign, directional) in expect.items():
        row = ledger[f"c{code}"]
        assert row["account_code"] == int(code)
        assert row["giftaid_multiplier"] == Decimal(mult)
        assert row["total"] == Decimal(total)
        assert row["classification"] == cls
        assert row["classification_sign"] == sign
        assert row["directional_total"] == Decimal(directional)


@pytest.mark.parametrize(
    "date, year, quarter, tax_year, academic_year",
    [
        ("2023-04-05T00:00:00", 2023, "2023Q2", 2023, 2023),
        ("2023-04-06T00:00:00", 2023, "2023Q2", 2024, 2023),
        ("2023-08-31T23:59:59", 2023, "2023Q3", 2024, 2023),
        ("2023-09-01T00:00:00", 2023, "2023Q3", 2024, 2024),
        ("2023-12-31T00:00:00", 2023, "2023Q4", 2024, 2024),
        ("2024-01-01T00:00:00", 2024, "2024Q1", 2024, 2024),
    ],
)
def test_period_boundaries(spark, chart, date, year, quarter, tax_year, academic_year):
    ledger, _ = _run(spark, chart, [_txn("t", "101", date=date)])
    row = ledger["t"]
    assert (row["year"], row["quarter"], row["tax_year"], row["academic_year"]) == (
        year,
        quarter,
        tax_year,
        academic_year,
    )


def test_strict_mode_fails_on_non_numeric_code(spark, chart):
    landed = spark.createDataFrame([_txn("ok", "101"), _txn("bad", "992A")], BANK_TXNS)
    checked = ingest.checked(versions.current_versions(landed), chart)
    with pytest.raises(Exception, match="992A"):
        ingest.ledger_rows(checked, strict=True).collect()
    only_good = spark.createDataFrame([_txn("ok", "101"), _txn("gone", "9999")], BANK_TXNS)
    rows = ingest.ledger_rows(ingest.checked(versions.current_versions(only_good), chart), strict=True).collect()
    assert [r["bank_transaction_id"] for r in rows] == ["ok"]


def test_line_items_keep_order_codes_and_congregations(spark, chart):
    lines = [
        ("101", "first", Decimal("6.00"), [{"name": "Congregation", "option": "A"}]),
        (" 120", "padded", Decimal("3.00"), []),
        ("320", None, Decimal("1.50"), [{"name": "Fund", "option": "x"}, {"name": "Congregation", "option": "B"}]),
    ]
    landed = spark.createDataFrame([_txn("multi", "101", lines=lines)], BANK_TXNS)
    current = versions.current_versions(landed)
    ledger = ingest.ledger_rows(ingest.checked(current, chart))
    got = [tuple(r) for r in ingest.line_items(current, ledger, chart).orderBy("line_no").collect()]
    assert got == [
        ("multi", 0, "101", "Donations: Regular Internal (Gift Aid)", "first", Decimal("6.00"), "A"),
        ("multi", 1, " 120", None, "padded", Decimal("3.00"), None),
        ("multi", 2, "320", "Staff Salaries", None, Decimal("1.50"), "B"),
    ]
