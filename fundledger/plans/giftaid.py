"""Gift Aid: the UK tax relief a charity reclaims on qualifying gifts.

Qualifying gifts are those coded below 125; the charity reclaims 25 % of the
gift (``giftaid_amount``) and the gift is worth 125 % overall. The Gift Aid
page applies this rule itself, without the ledger's special case for code 234.
Donors are keyed by their exact contact name, as the claim is filed.

Per-donor sums are hash aggregates with partial aggregation, so a donor who
holds a large share of the rows (the collection contact) is combined on the
map side before the exchange.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.functions import ledger_columns as C
from fundledger.plans.ledger import LedgerInputs
from fundledger.sinks import storage

RECLAIM_RATE = "0.25"


@dataclass(frozen=True)
class ClaimParams:
    """Date range of a claim; None means the earliest / latest ledger day."""

    start: str | None = None
    end: str | None = None
    name: str | None = None


def _day(ledger: DataFrame, day, agg) -> F.Column:
    if day is None:
        return ledger.select(F.to_date(agg(F.col("date"))).cast("timestamp_ntz")).scalar()
    return F.to_date(F.lit(day)).cast("timestamp_ntz")


def claim_rows(ledger: DataFrame, params: ClaimParams = ClaimParams(), whole_ledger: bool = False) -> DataFrame:
    """Ledger rows that qualify for Gift Aid in the range, with the claim amounts."""
    rows = ledger
    if not whole_ledger:
        start = _day(ledger, params.start, F.min)
        end = _day(ledger, params.end, F.max)
        # Implied year bounds of an explicit range prune the ledger's year partitions.
        if params.start is not None:
            rows = rows.filter(F.col("year") >= F.year(F.to_date(F.lit(params.start))))
        if params.end is not None:
            rows = rows.filter(F.col("year") <= F.year(F.to_date(F.lit(params.end))))
        rows = rows.filter((F.col("date") >= start) & (F.col("date") <= end))
    multiplier = C.claim_multiplier(F.col("account_code"))
    return (
        rows.withColumn("claim_multiplier", multiplier)
        .filter(F.col("claim_multiplier") == F.lit(C.GIFTAID_UPLIFT).cast("decimal(3,2)"))
        .withColumn("giftaid_amount", C.grossed(F.col("sub_total"), F.lit(RECLAIM_RATE).cast("decimal(3,2)")))
        .withColumn("overall", C.grossed(F.col("sub_total"), F.col("claim_multiplier")))
    )


def _claim_aggregates(rows: DataFrame) -> list[F.Column]:
    # Rows that are sums of several gifts say how many these were.
    gifts = F.sum("gifts") if "gifts" in rows.columns else F.count_if(F.col("sub_total") != 0)
    return [
        gifts.cast("bigint").alias("num_donations"),
        F.sum("sub_total").alias("_sub_total"),
        F.sum("giftaid_amount").alias("_giftaid_total"),
        F.sum("overall").alias("_overall"),
        F.max("date").alias("max_date"),
    ]


def _claim_columns(keys: list[str]) -> list:
    return [
        *keys,
        "num_donations",
        F.col("_sub_total").cast("double").alias("sub_total"),
        F.col("_giftaid_total").cast("double").alias("giftaid_total"),
        F.col("_overall").cast("double").alias("overall"),
        "max_date",
    ]


def donor_claims(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per-donor sums before the positive-claim filter (exact sums kept as ``_giftaid_total``)."""
    return rows.filter(F.col("name").isNotNull()).groupBy(*keys).agg(*_claim_aggregates(rows))


def giftaid_claim(ledger: DataFrame, params: ClaimParams = ClaimParams()) -> DataFrame:
    claims = donor_claims(claim_rows(ledger, params), ["name"])
    return (
        claims.filter(F.col("_giftaid_total") > 0)
        .orderBy(F.col("_giftaid_total").desc(), "name")
        .select(*_claim_columns(["name"]))
    )


def giftaid_total(ledger: DataFrame, params: ClaimParams = ClaimParams()) -> DataFrame:
    """Sum of every named donor's reclaimable amount, net claims of zero or less included."""
    rows = claim_rows(ledger, params).filter(F.col("name").isNotNull())
    return rows.agg(C.exact_sum(F.col("giftaid_amount")).alias("claimable"))


def top_claimant(ledger: DataFrame, params: ClaimParams = ClaimParams()) -> F.Column:
    """Name of the donor with the greatest claim (ties: smallest name), as a scalar subquery."""
    claims = donor_claims(claim_rows(ledger, params), ["name"]).filter(F.col("_giftaid_total") > 0)
    return claims.orderBy(F.col("_giftaid_total").desc(), F.col("name")).select("name").limit(1).scalar()


def giftaid_audit(ledger: DataFrame, params: ClaimParams = ClaimParams()) -> DataFrame:
    name = F.lit(params.name) if params.name is not None else top_claimant(ledger, params)
    return (
        claim_rows(ledger, params)
        .filter(F.col("name") == name)
        .select(
            "bank_transaction_id",
            "date",
            "sub_total",
            "name",
            "giftaid_amount",
            "overall",
            "account_code",
            F.col("claim_multiplier").alias("giftaid_multiplier"),
        )
    )


def giftaid_donor_list(ledger: DataFrame, params: ClaimParams = ClaimParams()) -> DataFrame:
    return (
        claim_rows(ledger, params)
        .filter(F.col("name").isNotNull() & (F.col("sub_total") > 0))
        .select("name")
        .distinct()
    )


def giftaid_claim_by_tax_year(ledger: DataFrame) -> DataFrame:
    claims = donor_claims(claim_rows(ledger, whole_ledger=True), ["tax_year", "name"])
    return claims.filter(F.col("_giftaid_total") > 0).select(*_claim_columns(["tax_year", "name"]))


def donor_giving_history(ledger: DataFrame) -> DataFrame:
    """Per donor and tax year: gifts, amount given, Gift-Aid-eligible amount, first and last gift."""
    rows = ledger.filter(C.giving_scope(F.col("account_code")) & F.col("name").isNotNull())
    return rows.groupBy("name", "tax_year").agg(
        F.count_if(F.col("sub_total") != 0).cast("bigint").alias("gifts"),
        C.exact_sum(F.col("sub_total")).alias("given"),
        C.exact_sum(F.when(F.col("account_code") < C.GIFTAID_BELOW, F.col("sub_total"))).alias("eligible"),
        F.min("date").alias("first_gift"),
        F.max("date").alias("last_gift"),
    )


# ---- jobs over a table folder -------------------------------------------------


def _dated(inputs: LedgerInputs, params: ClaimParams) -> ClaimParams:
    """``params`` with the ledger's first and last day where no others are given."""
    first, last = inputs.days()
    return replace(params, start=params.start or first, end=params.end or last)


def giftaid_claim_job(spark: SparkSession, root: str, params: ClaimParams = ClaimParams()) -> DataFrame:
    inputs = LedgerInputs.at(spark, root)
    return giftaid_claim(inputs.donor_sums(), _dated(inputs, params))


def giftaid_total_job(spark: SparkSession, root: str, params: ClaimParams = ClaimParams()) -> DataFrame:
    inputs = LedgerInputs.at(spark, root)
    return giftaid_total(inputs.donor_sums(), _dated(inputs, params))


def giftaid_audit_job(spark: SparkSession, root: str, params: ClaimParams = ClaimParams()) -> DataFrame:
    inputs = LedgerInputs.at(spark, root)
    return giftaid_audit(inputs.ledger(), _dated(inputs, params))


def giftaid_donor_list_job(spark: SparkSession, root: str, params: ClaimParams = ClaimParams()) -> DataFrame:
    inputs = LedgerInputs.at(spark, root)
    return giftaid_donor_list(inputs.ledger(), _dated(inputs, params))


def giftaid_claim_by_tax_year_job(spark: SparkSession, root: str) -> DataFrame:
    return giftaid_claim_by_tax_year(LedgerInputs.at(spark, root).donor_sums())


def donor_giving_history_job(spark: SparkSession, root: str) -> DataFrame:
    return donor_giving_history(LedgerInputs.at(spark, root).ledger())


def giftaid_report_job(spark: SparkSession, root: str, params: ClaimParams = ClaimParams()) -> DataFrame:
    """Whole Gift Aid page: claim, claimable total, donor list and audit list."""
    run = storage.keyed_dir(spark, "giftaid_report", root.rstrip("/"), params)
    inputs = LedgerInputs.at(spark, root)
    ledger, donors, params = inputs.ledger(), inputs.donor_sums(), _dated(inputs, params)
    storage.publish_table(giftaid_claim(donors, params), f"{run}/claim")
    storage.publish_table(giftaid_total(donors, params), f"{run}/total")
    storage.publish_table(giftaid_donor_list(ledger, params), f"{run}/donor_list")
    storage.publish_table(giftaid_audit(ledger, params), f"{run}/audit")
    return storage.read_published(spark, f"{run}/claim").orderBy(F.col("giftaid_total").desc(), "name")
