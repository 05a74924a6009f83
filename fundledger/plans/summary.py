"""Summary page: income, giving, donors, expenses and reserves per time bucket.

Every report starts from ``summary_scope``: the ledger limited to a date range
(default 2022-01-01 to the day of the latest ledger date), bucketed by a time
grain, with the amount basis chosen by the Gift Aid switch, the retreat-weekend
codes excluded and only the chosen congregations kept.

Plans are scan -> filter -> (broadcast dimension join) -> partial aggregate ->
one exchange on the group keys -> final aggregate. Skew from the hot
collection contact is absorbed by the partial (map-side) aggregation. The only
windows run over already-aggregated rows bounded by the number of buckets, or
through the distributed rank of :mod:`fundledger.operators.ranking`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.functions import ledger_columns as C
from fundledger.functions import periods as P
from fundledger.operators import ranking
from fundledger.plans.ledger import LedgerInputs, expense_category_dim
from fundledger.schema import GROSSED
from fundledger.sinks import storage

# Retreat-weekend codes: other income 263 and the ministry cost 4105.
WEEKEND_AWAY_CODES = (263, 4105)


@dataclass(frozen=True)
class SummaryParams:
    """Parameters of the summary page, with the page's defaults."""

    grain: str | None = "Calendar Year"
    start: str = "2022-01-01"
    end: str | None = None
    giftaid: bool = True
    exclude_weekend_away: bool = True
    congregations: tuple[str, ...] | None = None
    threshold: float = -3300.0
    category1: str = "Celebrations"


def _day_start(day) -> F.Column:
    return F.to_date(F.lit(day)).cast("timestamp_ntz")


def scope_before_congregations(ledger: DataFrame, params: SummaryParams = SummaryParams()) -> DataFrame:
    """Date range, time bucket, amount basis and weekend-away rule; no congregation filter."""
    if params.end is None:
        end = ledger.select(F.to_date(F.max("date")).cast("timestamp_ntz")).scalar()
    else:
        end = _day_start(params.end)
    date = F.col("date")
    # The year predicates are implied by the date range; they let the scan skip
    # whole year partitions of the published ledger.
    rows = ledger.filter(F.col("year") >= F.year(F.to_date(F.lit(params.start))))
    if params.end is not None:
        rows = rows.filter(F.col("year") <= F.year(F.to_date(F.lit(params.end))))
    rows = rows.filter((date >= _day_start(params.start)) & (date <= end))
    if params.exclude_weekend_away:
        rows = rows.filter(~F.col("account_code").isin(*WEEKEND_AWAY_CODES))
    amount = (
        C.grossed(F.col("sub_total"), F.col("giftaid_multiplier"))
        if params.giftaid
        else F.col("sub_total").cast(GROSSED)
    )
    return rows.withColumn("time_group", P.time_group(date, params.grain)).withColumn("amount", amount)


def in_congregations(rows: DataFrame, congregations) -> F.Column:
    """Congregation filter: the chosen names, or every non-null congregation by default."""
    if congregations is None:
        return F.col("congregation").isNotNull()
    return F.coalesce(F.col("congregation").isin(*congregations), F.lit(False))


def summary_scope(ledger: DataFrame, params: SummaryParams = SummaryParams()) -> DataFrame:
    """The rows every summary report reads (the ledger plus time_group and amount)."""
    rows = scope_before_congregations(ledger, params)
    return rows.filter(in_congregations(rows, params.congregations))


def accounts_in_scope(ledger: DataFrame, params: SummaryParams = SummaryParams(), included: bool = True) -> DataFrame:
    """Distinct (account, congregation) pairs the congregation filter keeps, or removes."""
    rows = scope_before_congregations(ledger, params)
    keep = in_congregations(rows, params.congregations)
    return (
        rows.filter(keep if included else ~keep)
        .select("account_code", "account_name", "congregation")
        .distinct()
        .orderBy("account_code", "account_name", "congregation")
    )


def _sum_by(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(C.exact_sum(F.col("amount")).alias("total"))


def giving(rows: DataFrame) -> DataFrame:
    return rows.filter(C.giving_scope(F.col("account_code")))


def income_vs_expenses(scoped: DataFrame) -> DataFrame:
    return _sum_by(scoped, "time_group", "classification")


def giver_count(scoped: DataFrame) -> DataFrame:
    """Distinct named givers per bucket and source; a couple ('&') counts twice."""
    givers = (
        giving(scoped)
        .filter(F.col("name").isNotNull())
        .select("time_group", C.source_of(F.col("account_name")).alias("source"), "name")
        .distinct()
    )
    return givers.groupBy("time_group", "source").agg(
        F.sum(C.giver_weight(F.col("name"))).cast("bigint").alias("giver_count")
    )


def regular_vs_oneoff(scoped: DataFrame) -> DataFrame:
    rows = giving(scoped).withColumn("frequency", C.frequency_of(F.col("account_name")))
    return _sum_by(rows, "time_group", "frequency")


def internal_vs_external(scoped: DataFrame) -> DataFrame:
    rows = giving(scoped).withColumn("source", C.source_of(F.col("account_name")))
    return _sum_by(rows, "time_group", "source")


def donor_sums(scoped: DataFrame) -> DataFrame:
    """Exact (decimal) giving per named donor and bucket."""
    return (
        giving(scoped)
        .filter(F.col("name").isNotNull())
        .groupBy("time_group", "name")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("exact_total"))
    )


def donor_totals(scoped: DataFrame) -> DataFrame:
    return donor_sums(scoped).select("time_group", "name", F.col("exact_total").cast("double").alias("total"))


def donor_top_fifth_flags(scoped: DataFrame, share: float = 0.2) -> DataFrame:
    """Flag donors whose tie-averaged descending percent rank is within ``share``.

    Ranks are taken on exact decimal sums, so equal totals are true ties.
    """
    ranked = ranking.descending_rank(donor_sums(scoped), ["time_group"], "exact_total")
    pct = ranking.pct_rank(F.col("rank_avg"), F.col("group_size"))
    return ranked.select(
        "time_group",
        "name",
        F.col("exact_total").cast("double").alias("total"),
        pct.alias("pct_rank"),
        F.when(pct <= share, F.lit("Top20")).otherwise(F.lit("Other")).alias("top_flag"),
        "exact_total",
    )


def donor_top_fifth_share(scoped: DataFrame, share: float = 0.2) -> DataFrame:
    """Giving of top-fifth donors against the rest, and each side's share of the bucket."""
    flags = donor_top_fifth_flags(scoped, share)
    sums = flags.groupBy("time_group", "top_flag").agg(F.sum("exact_total").alias("_exact"))
    bucket = Window.partitionBy("time_group")
    bucket_total = F.sum("_exact").over(bucket).cast("double")
    return sums.select(
        "time_group",
        "top_flag",
        F.col("_exact").cast("double").alias("total"),
        F.when(bucket_total != 0, F.col("_exact").cast("double") / bucket_total).alias("share"),
    )


def with_categories(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach category1/category2 of the expense dimension (null when uncategorised)."""
    dim = expense_category_dim(categories)
    return rows.join(dim, "account_code", "left")


def expenses(scoped: DataFrame, categories: DataFrame) -> DataFrame:
    return with_categories(scoped.filter(F.col("account_code") > 300), categories)


def expenses_by_account(scoped: DataFrame, categories: DataFrame) -> DataFrame:
    rows = expenses(scoped, categories).withColumn(
        "category", F.coalesce(F.col("category1"), F.lit("Uncategorised"))
    )
    return _sum_by(rows, "time_group", "account_code", "account_name", "category")


def expense_category_pivot_mean(scoped: DataFrame, categories: DataFrame, agg: str = "avg") -> DataFrame:
    """Account totals per category and bucket, averaged as the page's table shows them.

    ``agg="sum"`` gives the category totals instead of the mean account total.
    """
    column = "mean_total" if agg == "avg" else "total"
    return (
        expenses_by_account(scoped, categories)
        .groupBy("category", "time_group")
        .agg(F.avg("total").alias(column) if agg == "avg" else F.sum("total").alias(column))
    )


def expense_category_pivot(
    scoped: DataFrame, categories: DataFrame, buckets: list[str], agg: str = "avg"
) -> DataFrame:
    """Category by bucket table, one column per bucket in ``buckets`` (mean account total by default)."""
    func = F.avg if agg == "avg" else F.sum
    return (
        expenses_by_account(scoped, categories)
        .groupBy("category")
        .pivot("time_group", buckets)
        .agg(func("total"))
    )


LISTING_COLUMNS = [
    "bank_transaction_id",
    "date",
    "time_group",
    "name",
    "congregation",
    "account_code",
    "account_name",
    "account_description",
    "sub_total",
    "giftaid_multiplier",
    "directional_total",
]


#: What the reports on single rows read of the scoped ledger.
SCOPED_COLUMNS = [*LISTING_COLUMNS, "classification", "amount"]


def large_expenses(scoped: DataFrame, threshold: float = -3300.0) -> DataFrame:
    """Rows whose signed ledger amount is below ``threshold``, largest outflow first."""
    return (
        scoped.filter(F.col("directional_total") < F.lit(threshold))
        .select(*LISTING_COLUMNS)
        .orderBy("directional_total", "bank_transaction_id")
    )


def category_detail(scoped: DataFrame, categories: DataFrame, category1: str = "Celebrations") -> DataFrame:
    rows = (
        expenses(scoped, categories)
        .filter(F.col("category1") == category1)
        .filter(F.col("category2").isNotNull())
        .withColumn("category", F.col("category2"))
    )
    return _sum_by(rows, "time_group", "category")


def category_rows(scoped: DataFrame, categories: DataFrame, category1: str = "Celebrations") -> DataFrame:
    return (
        expenses(scoped, categories)
        .filter(F.col("category1") == category1)
        .select(
            "bank_transaction_id",
            "date",
            "time_group",
            "congregation",
            "name",
            "account_code",
            "account_name",
            "classification",
            F.col("category2").alias("category"),
            F.col("amount").alias("total"),
        )
    )


def non_salary_expenses(scoped: DataFrame, categories: DataFrame, excluded: str = "Salaries") -> DataFrame:
    rows = (
        expenses(scoped, categories)
        .filter(F.col("category1").isNotNull() & (F.col("category1") != excluded))
        .withColumn("category", F.col("category1"))
    )
    return _sum_by(rows, "time_group", "category")


def regular_income_vs_expenses(scoped: DataFrame) -> DataFrame:
    rows = scoped.filter(
        F.col("account_name").contains("Regular") | (F.col("classification") == "Expenses")
    )
    return _sum_by(rows, "time_group", "classification")


def reserves(scoped: DataFrame, grain: str | None = "Calendar Year") -> DataFrame:
    """Running net cash flow at the end of each bucket, from the start of the range.

    Buckets are disjoint date intervals, so the running total after a bucket's
    last row is the cumulative sum of bucket sums in bucket order. The window
    runs over one row per bucket.
    """
    sums = scoped.groupBy("time_group").agg(
        F.sum("directional_total").alias("_net"),
        F.min(P.bucket_start(F.col("date"), grain)).alias("_start"),
    )
    running = Window.orderBy("_start", "time_group").rowsBetween(Window.unboundedPreceding, 0)
    return sums.select(
        "time_group", F.sum("_net").over(running).cast("double").alias("running_total")
    )


def all_rows_listing(scoped: DataFrame) -> DataFrame:
    return scoped.select(*LISTING_COLUMNS).orderBy("date", "bank_transaction_id")


def congregation_income_vs_expenses(scoped: DataFrame) -> DataFrame:
    return _sum_by(scoped, "congregation", "time_group", "classification")


def summary_all_grains(ledger: DataFrame, params: SummaryParams = SummaryParams()) -> DataFrame:
    """Income and expenses for every grain from one scan of the scoped rows.

    The rows are scoped once; each grain's bucket key is computed on the same
    rows by ``explode`` of a seven-element array, so one partial aggregate and
    one exchange serve every grain. Sums by day in place of the ledger's rows
    keep the exploded rows few.
    """
    rows = summary_scope(ledger, replace(params, grain=None))
    grains = [g for g in P.GRAINS if g is not None] + ["None"]
    keys = F.array(
        *[
            F.struct(F.lit(g).alias("grain"), P.time_group(F.col("date"), g).alias("time_group"))
            for g in grains
        ]
    )
    exploded = rows.select(F.explode(keys).alias("_k"), "classification", "amount").select(
        "_k.grain", "_k.time_group", "classification", "amount"
    )
    return _sum_by(exploded, "grain", "time_group", "classification")


# ---- jobs over a table folder -------------------------------------------------


def _until_last_day(inputs: LedgerInputs, params: SummaryParams) -> SummaryParams:
    """``params`` with the day of the latest ledger date where no end is given."""
    return params if params.end is not None else replace(params, end=inputs.days()[1])


def scoped_rows(spark: SparkSession, root: str, params: SummaryParams) -> DataFrame:
    inputs = LedgerInputs.at(spark, root)
    return summary_scope(inputs.ledger(), _until_last_day(inputs, params))


def scoped_sums(spark: SparkSession, root: str, params: SummaryParams) -> DataFrame:
    """What :func:`scoped_rows` gives, added up by day, account and congregation.

    Reports of totals need no more than these sums and never scan the ledger.
    """
    inputs = LedgerInputs.at(spark, root)
    return summary_scope(inputs.day_sums(), _until_last_day(inputs, params))


def scoped_donors(spark: SparkSession, root: str, params: SummaryParams) -> DataFrame:
    """The income in scope added up by donor and day, bucketed by donor."""
    inputs = LedgerInputs.at(spark, root)
    return summary_scope(inputs.donor_sums(), _until_last_day(inputs, params))


def _categories(spark: SparkSession, root: str) -> DataFrame:
    return LedgerInputs.at(spark, root).source.expense_categories()


def summary_scope_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    return scoped_rows(spark, root, params)


def accounts_included_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    inputs = LedgerInputs.at(spark, root)
    return accounts_in_scope(inputs.day_sums(), _until_last_day(inputs, params), included=True)


def accounts_excluded_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    inputs = LedgerInputs.at(spark, root)
    return accounts_in_scope(inputs.day_sums(), _until_last_day(inputs, params), included=False)


def income_vs_expenses_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    return income_vs_expenses(scoped_sums(spark, root, params))


def giver_count_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    return giver_count(scoped_donors(spark, root, params))


def regular_vs_oneoff_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    return regular_vs_oneoff(scoped_sums(spark, root, params))


def internal_vs_external_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    return internal_vs_external(scoped_sums(spark, root, params))


def donor_totals_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    return donor_totals(scoped_donors(spark, root, params))


def donor_top_fifth_flags_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    return donor_top_fifth_flags(scoped_donors(spark, root, params)).drop("exact_total")


def donor_top_fifth_share_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    return donor_top_fifth_share(scoped_donors(spark, root, params))


def expenses_by_account_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    return expenses_by_account(scoped_sums(spark, root, params), _categories(spark, root))


def expense_category_pivot_mean_job(
    spark: SparkSession, root: str, params: SummaryParams = SummaryParams()
) -> DataFrame:
    return expense_category_pivot_mean(scoped_sums(spark, root, params), _categories(spark, root))


def large_expenses_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    return large_expenses(scoped_rows(spark, root, params), params.threshold)


def category_detail_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    return category_detail(scoped_sums(spark, root, params), _categories(spark, root), params.category1)


def category_rows_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    return category_rows(scoped_rows(spark, root, params), _categories(spark, root), params.category1)


def non_salary_expenses_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    return non_salary_expenses(scoped_sums(spark, root, params), _categories(spark, root))


def regular_income_vs_expenses_job(
    spark: SparkSession, root: str, params: SummaryParams = SummaryParams()
) -> DataFrame:
    return regular_income_vs_expenses(scoped_sums(spark, root, params))


def reserves_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    return reserves(scoped_sums(spark, root, params), params.grain)


def all_rows_listing_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    return all_rows_listing(scoped_rows(spark, root, params))


def summary_all_grains_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    inputs = LedgerInputs.at(spark, root)
    return summary_all_grains(inputs.day_sums(), _until_last_day(inputs, params))


def congregation_income_vs_expenses_job(
    spark: SparkSession, root: str, params: SummaryParams = SummaryParams()
) -> DataFrame:
    return congregation_income_vs_expenses(scoped_sums(spark, root, params))


def ledger_periods(ledger: DataFrame) -> DataFrame:
    """Every reporting-period key of each ledger transaction."""
    date = F.col("date")
    return ledger.select(
        "bank_transaction_id",
        "date",
        P.calendar_year(date).alias("year"),
        P.quarter_key(date).alias("quarter"),
        P.tax_year(date).alias("tax_year"),
        P.academic_year(date).alias("academic_year"),
        P.half_key(date).alias("half"),
        P.month_key(date).alias("month"),
        P.annual_report_year(date).alias("annual_report_year"),
    )


def ledger_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger_periods(LedgerInputs.at(spark, root).ledger())


def summary_report_job(spark: SparkSession, root: str, params: SummaryParams = SummaryParams()) -> DataFrame:
    """Whole summary page: write every summary table for one set of parameters.

    Tables live in a folder named by the input and the parameters; a rerun
    replaces each of them atomically with a new snapshot. Reports of totals
    come from the ledger's sums by day and by donor. The others share one copy of the scoped
    rows, written once with only the columns that they read. The returned rows are those of income_vs_expenses.
    """
    inputs = LedgerInputs.at(spark, root)
    categories = inputs.source.expense_categories()
    run = storage.keyed_dir(spark, "summary_report", root.rstrip("/"), params)
    dated = _until_last_day(inputs, params)
    sums, donors = (summary_scope(table, dated) for table in (inputs.day_sums(), inputs.donor_sums()))
    storage.publish_table(summary_scope(inputs.ledger(), dated).select(*SCOPED_COLUMNS), f"{run}/_scoped")
    scoped = storage.read_published(spark, f"{run}/_scoped")
    tables = {
        "accounts_included": accounts_in_scope(inputs.day_sums(), dated, included=True),
        "accounts_excluded": accounts_in_scope(inputs.day_sums(), dated, included=False),
        "income_vs_expenses": income_vs_expenses(sums),
        "giver_count": giver_count(donors),
        "regular_vs_oneoff": regular_vs_oneoff(sums),
        "internal_vs_external": internal_vs_external(sums),
        "donor_top_fifth_share": donor_top_fifth_share(donors),
        "expenses_by_account": expenses_by_account(sums, categories),
        "expense_category_pivot_mean": expense_category_pivot_mean(sums, categories),
        "large_expenses": large_expenses(scoped, params.threshold),
        "category_detail": category_detail(sums, categories, params.category1),
        "category_rows": category_rows(scoped, categories, params.category1),
        "non_salary_expenses": non_salary_expenses(sums, categories),
        "regular_income_vs_expenses": regular_income_vs_expenses(sums),
        "reserves": reserves(sums, params.grain),
    }
    for name, table in tables.items():
        storage.publish_table(table, f"{run}/{name}")
    return storage.read_published(spark, f"{run}/income_vs_expenses")
