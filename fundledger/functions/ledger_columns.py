"""Column expressions over landed transactions and ledger rows.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundledger.schema import GROSSED, MULTIPLIER

# Landed date text: yyyy-MM-ddTHH:mm:ss, nothing more, nothing less.
DATE_TEXT = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\z"

# Name of the tracking category that carries the congregation (exact, case-sensitive).
CONGREGATION_TRACKING = "Congregation"

# Codes the ledger leaves out: 150 bank transfers, 850 suspense.
EXCLUDED_CODES = (150, 850)

# Gift Aid: tax relief uplift of 25 % on qualifying gifts (codes below 125);
# code 234 records relief reclaimed from the tax office and counts as 0.
GIFTAID_UPLIFT = "1.25"
GIFTAID_BELOW = 125
TAX_RECLAIMED_CODE = 234

# Codes below this are income, the rest (costs and balance-sheet codes) expenses.
INCOME_BELOW = 300


def parse_date_text(text: Column) -> Column:
    """timestamp_ntz of a ``yyyy-MM-ddTHH:mm:ss`` text, null if malformed or impossible."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, DATE_TEXT, i).cast("int")

    return F.when(
        text.rlike(DATE_TEXT) & (part(6) < 60),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )


def congregation_of(tracking: Column) -> Column:
    """Option of the first of tracking positions 0-2 named exactly 'Congregation'."""
    return tracking_option(F.slice(tracking, 1, 3), CONGREGATION_TRACKING)


def tracking_option(tracking: Column, name: str) -> Column:
    """Option of the first tracking entry with exactly this name, at any position."""
    return F.get(F.filter(tracking, lambda t: t["name"] == F.lit(name)), 0)["option"]


def is_digits(text: Column) -> Column:
    return F.coalesce(text.rlike(r"^[0-9]+\z"), F.lit(False))


def giftaid_multiplier(account_code: Column) -> Column:
    """0 for tax reclaimed (234), 1.25 below 125, else 1."""
    return (
        F.when(account_code == TAX_RECLAIMED_CODE, F.lit(0).cast(MULTIPLIER))
        .when(account_code < GIFTAID_BELOW, F.lit(GIFTAID_UPLIFT).cast(MULTIPLIER))
        .otherwise(F.lit(1).cast(MULTIPLIER))
    )


def claim_multiplier(account_code: Column) -> Column:
    """The Gift Aid page's own multiplier: 1.25 below 125, else 1 (no 234 rule)."""
    return F.when(account_code < GIFTAID_BELOW, F.lit(GIFTAID_UPLIFT).cast(MULTIPLIER)).otherwise(
        F.lit(1).cast(MULTIPLIER)
    )


def classification(account_code: Column) -> Column:
    return F.when(account_code < INCOME_BELOW, F.lit("Income")).otherwise(F.lit("Expenses"))


def classification_sign(account_code: Column) -> Column:
    return F.when(account_code < INCOME_BELOW, F.lit(1)).otherwise(F.lit(-1))


def grossed(amount: Column, multiplier: Column) -> Column:
    """amount x multiplier, exactly, as decimal(22,4)."""
    return (amount * multiplier).cast(GROSSED)


def exact_sum(amount: Column) -> Column:
    """Sum of decimals, exact, then as double (a sum of no rows is 0)."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("double")


def giving_scope(account_code: Column) -> Column:
    """Giving codes: 100-235 inclusive, except 150 transfers and 199 recodes."""
    return account_code.between(100, 235) & ~account_code.isin(150, 199)


def source_of(account_name: Column) -> Column:
    """'Internal' when the account name says so (case-sensitive), else 'External'."""
    return F.when(account_name.contains("Internal"), F.lit("Internal")).otherwise(F.lit("External"))


def frequency_of(account_name: Column) -> Column:
    """'Regular' when the account name says so (case-sensitive), else 'One-Off'."""
    return F.when(account_name.contains("Regular"), F.lit("Regular")).otherwise(F.lit("One-Off"))


def giver_weight(name: Column) -> Column:
    """A couple written with '&' counts as two givers."""
    return F.when(name.contains("&"), F.lit(2)).otherwise(F.lit(1))


def classification_order(classification: Column) -> Column:
    """Display order of the classifications: Income first, then Expenses."""
    return F.when(classification == "Income", F.lit(0)).when(classification == "Expenses", F.lit(1)).otherwise(
        F.lit(2)
    )


def format_pounds(amount: Column) -> Column:
    """Money as report text, e.g. '£1,234.50' (negative amounts as '£-12.00')."""
    return F.concat(F.lit("£"), F.format_number(amount.cast("double"), 2))
