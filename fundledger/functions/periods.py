"""Reporting-period keys as built-in column expressions.

UK charities report by calendar year, by tax year (6 April to 5 April, named
by the year it ends in), by academic year (September to August, named by the
year it ends in), by quarter, half and month. The annual report uses its own
year rule, which is the reverse of the tax-year rule and is kept literally.
All keys depend on the calendar day only, never on the time of day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time grains offered by the summary reports; None means one bucket, 'All'.
GRAINS = ("Calendar Year", "Tax Year", "Academic Year", "Quarter", "Month", "Half", None)


def _after_april_5(date: Column) -> Column:
    return (F.month(date) > 4) | ((F.month(date) == 4) & (F.dayofmonth(date) > 5))


def calendar_year(date: Column) -> Column:
    return F.year(date)


def tax_year(date: Column) -> Column:
    """Year + 1 after 5 April, else the year: 5 April closes a tax year."""
    return F.when(_after_april_5(date), F.year(date) + 1).otherwise(F.year(date))


def academic_year(date: Column) -> Column:
    """Year + 1 from September on: 31 August closes an academic year."""
    return F.when(F.month(date) > 8, F.year(date) + 1).otherwise(F.year(date))


def annual_report_year(date: Column) -> Column:
    """The annual report's year: the year after 5 April, else year + 1."""
    return F.when(_after_april_5(date), F.year(date)).otherwise(F.year(date) + 1)


def quarter_key(date: Column) -> Column:
    """'2023Q2'."""
    return F.concat(F.year(date).cast("string"), F.lit("Q"), F.quarter(date).cast("string"))


def half_key(date: Column) -> Column:
    """'2023H1' for January to June, else '2023H2'."""
    return F.concat(
        F.year(date).cast("string"),
        F.when(F.month(date) < 7, F.lit("H1")).otherwise(F.lit("H2")),
    )


def month_key(date: Column) -> Column:
    """'2023-04'."""
    return F.date_format(date, "yyyy-MM")


def time_group(date: Column, grain: str | None) -> Column:
    """Bucket key of ``date`` for one summary grain, as text."""
    if grain == "Calendar Year":
        return calendar_year(date).cast("string")
    if grain == "Tax Year":
        return tax_year(date).cast("string")
    if grain == "Academic Year":
        return academic_year(date).cast("string")
    if grain == "Quarter":
        return quarter_key(date)
    if grain == "Month":
        return month_key(date)
    if grain == "Half":
        return half_key(date)
    if grain is None or grain == "None":
        return F.lit("All")
    raise ValueError(f"unknown time grain {grain!r}; expected one of {GRAINS}")


def bucket_start(date: Column, grain: str | None) -> Column:
    """First day of the bucket holding ``date``; orders buckets in time."""
    d = F.to_date(date)
    y = F.year(d)
    if grain == "Calendar Year":
        return F.make_date(y, F.lit(1), F.lit(1))
    if grain == "Tax Year":
        return F.make_date(tax_year(d) - 1, F.lit(4), F.lit(6))
    if grain == "Academic Year":
        return F.make_date(academic_year(d) - 1, F.lit(9), F.lit(1))
    if grain == "Quarter":
        return F.trunc(d, "quarter")
    if grain == "Month":
        return F.trunc(d, "month")
    if grain == "Half":
        return F.make_date(y, F.when(F.month(d) < 7, F.lit(1)).otherwise(F.lit(7)), F.lit(1))
    if grain is None or grain == "None":
        return F.lit(None).cast("date")
    raise ValueError(f"unknown time grain {grain!r}; expected one of {GRAINS}")
