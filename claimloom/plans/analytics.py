"""Jobs that compare, audit and summarise claims."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from claimloom.codes import ReviewStatus, ClaimStatus
from claimloom.operators.analytics import (
    baskets,
    conflicts,
    estimates,
    facilities,
    history,
    networks,
)
from claimloom.operators.reporting.indicators import (
    current_claims_with_location_and_period,
)
from claimloom.plans.defaults import REPORT_END
from claimloom.sources.outputs import publish
from claimloom.sources.tables import Tables

_NOT_REJECTED_FILTER = f"status <> {ClaimStatus.REJECTED}"


def facility_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Compare facilities by claim volume, amounts claimed, rejected and paid, and processing time."""
    tables = Tables(spark, source)
    return facilities.build_facility_scorecard(
        tables.current("claims"), tables["claim_lines"], tables
    )


def top_rejected_billables(
    spark: SparkSession, source: str, *, limit: int = 5
) -> DataFrame:
    """Return each district's top (billable, rejection reason) pairs by rejected amount."""
    tables = Tables(spark, source)
    return facilities.top_rejected_billables(
        tables.current("claims"), tables["claim_lines"], tables, limit
    )


def overbilling_by_facility(spark: SparkSession, source: str) -> DataFrame:
    """Compute how much billed prices exceed the price list, by facility and quarter."""
    tables = Tables(spark, source)
    return facilities.compute_overbilling(
        tables.current("claims"), tables["claim_lines"], tables
    )


def feedback_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise patient feedback per facility, counting drugs that were billed but not received."""
    tables = Tables(spark, source)
    return facilities.summarise_feedback(
        tables.current("claims"), tables["claim_lines"], tables
    )


def claims_as_of(
    spark: SparkSession, source: str, *, day: date = REPORT_END
) -> DataFrame:
    """Return a point-in-time snapshot of claims as of ``day``, for audits or reproducing reports."""
    return history.claims_as_of(Tables(spark, source)["claims"], day)


def month_end_backlog(
    spark: SparkSession,
    source: str,
    *,
    first_month: date = date(2023, 1, 1),
    last_month: date = date(2025, 8, 1),
    overdue_days: int = 90,
) -> DataFrame:
    """Reconstruct month-end claim counts by status from the claim version history."""
    return history.month_end_backlog(
        Tables(spark, source)["claims"], first_month, last_month, overdue_days
    )


def status_transition_audit(spark: SparkSession, source: str) -> DataFrame:
    """Summarise observed status transitions, their durations, and whether they are allowed."""
    return history.summarise_status_transitions(Tables(spark, source)["claims"])


def duplicate_claims(spark: SparkSession, source: str) -> DataFrame:
    """Find visits that were billed more than once, and the amount at risk."""
    tables = Tables(spark, source)
    return conflicts.find_duplicate_claims(
        tables.current("claims").where(_NOT_REJECTED_FILTER), tables["claim_lines"]
    )


def overlapping_stays(spark: SparkSession, source: str) -> DataFrame:
    """Find claims for care at one facility while the patient was admitted at another."""
    return conflicts.find_overlapping_stays(
        Tables(spark, source).current("claims").where(_NOT_REJECTED_FILTER)
    )


def billing_bundles(
    spark: SparkSession,
    source: str,
    *,
    min_support: Decimal = Decimal("0.002"),
    min_claims: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of billables, which may indicate candidate packages or unbundling."""
    return baskets.find_frequent_itemsets(
        _load_baskets(spark, source), Fraction(min_support), min_claims, max_size
    )


def similar_claims(spark: SparkSession, source: str) -> DataFrame:
    """Find near-duplicate claims that a facility may have copied between patients."""
    return baskets.find_near_duplicate_claims(_load_baskets(spark, source))


def restore_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Trace each restored claim back through its rejections to the original submission."""
    return networks.trace_restore_lineage(Tables(spark, source)["claims"])


def location_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up members and their claims through the location hierarchy, by family residence."""
    tables = Tables(spark, source)
    return networks.roll_up_by_location(
        tables["locations"], tables.current("insurees"), tables.current("claims")
    )


def referral_rank(
    spark: SparkSession, source: str, *, damping: float = 0.85
) -> DataFrame:
    """Rank current facilities by PageRank in the patient referral graph."""
    tables = Tables(spark, source)
    return networks.referral_rank(
        tables.current("claims"), tables.current("facilities"), damping
    )


def approx_distinct_patients(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct patients by district and period from mergeable ``patient_sketches``."""
    tables = Tables(spark, source)
    sketches = publish(
        tables,
        output,
        "patient_sketches",
        estimates.patient_sketches(current_claims_with_location_and_period(tables)),
    )
    return estimates.roll_up_sketches(sketches)


def approx_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper quantiles of billed prices per billable, for tariff negotiations."""
    tables = Tables(spark, source)
    return estimates.estimate_price_quantiles(
        tables.current("claims"), tables["claim_lines"]
    )


def sample_claims_for_review(
    spark: SparkSession,
    source: str,
    *,
    share: Decimal = Decimal("0.1"),
    always_above: Decimal = Decimal(10000),
    seed: int = 0,
) -> DataFrame:
    """Draw a seeded sample of checked, unreviewed claims per facility, always including high-value ones."""
    eligibility_filter = f"status = {ClaimStatus.CHECKED} AND coalesce(review_status, {ReviewStatus.IDLE}) = {ReviewStatus.IDLE}"
    claims = Tables(spark, source).current("claims").where(eligibility_filter)
    return estimates.sample_for_review(claims, Fraction(share), always_above, seed)


def _load_baskets(spark: SparkSession, source: str) -> DataFrame:
    tables = Tables(spark, source)
    return baskets.build_baskets(tables.current("claims"), tables["claim_lines"])
