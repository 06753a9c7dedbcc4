"""Sketches, approximate quantiles and sampling for cases where exact results are too expensive."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame

from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.sql import null_as_false, literal, aliased_exprs, switch
from claimloom.operators.adjudication.context import BILLABLE_KEY
from claimloom.operators.core.grouping import join_summary
from claimloom.operators.core.ordering import with_row_number
from claimloom.operators.reporting.indicators import LOCATION_PERIOD_KEY

# 2^13 HyperLogLog registers: at most 8 KB per sketch, for a standard error of about 1.1 percent.
_LOG_REGISTERS = 13

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def patient_sketches(claims: DataFrame) -> DataFrame:
    """Return the claim count and a mergeable HyperLogLog ``sketch`` of patients per district and period."""
    return (
        claims.where("location_id IS NOT NULL")
        .groupBy(*LOCATION_PERIOD_KEY)
        .agg(
            *aliased_exprs(
                claim_count="count(*)",
                sketch=f"hll_sketch_agg(insuree_id, {_LOG_REGISTERS})",
            )
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into claim counts and estimated distinct patients per month, year, district and overall."""
    return sketches.rollup(*LOCATION_PERIOD_KEY).agg(
        *aliased_exprs(
            grain=switch(
                "grouping_id()",
                {0: "'month'", 1: "'year'", 3: "'location'", 7: "'all'"},
            ),
            claim_count="sum(claim_count)",
            patients="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )


def estimate_price_quantiles(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the priced line count and the approximate median, 90th and 99th percentile price per billable."""
    quantiles = (
        f"percentile_approx(price_asked, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        lines.where(f"{IS_CURRENT} AND price_asked > 0")
        .join(claims, "claim_id", "left_semi")
        .groupBy(*BILLABLE_KEY)
        .agg(*aliased_exprs(line_count="count(*)", prices=quantiles))
        .selectExpr(
            *BILLABLE_KEY,
            "line_count",
            "prices[0] AS p50",
            "prices[1] AS p90",
            "prices[2] AS p99",
        )
    )


def sample_for_review(
    claims: DataFrame, fraction: Fraction, amount_threshold: Decimal, seed: int
) -> DataFrame:
    """Select all claims above ``amount_threshold``, plus a sample of the rest stratified by facility.

    Each facility contributes exactly ``fraction`` of its remaining claims, rounded up. Sampling uses a hash
    of the claim ID and the seed, so it does not depend on partitioning or row order.
    """
    is_high_value = null_as_false(f"claimed > {literal(amount_threshold)}")
    candidates = claims.where(f"NOT {is_high_value}").selectExpr(
        "claim_id", "facility_id", f"xxhash64({literal(seed)}L, claim_id) AS lot"
    )
    sampled = join_summary(
        with_row_number(candidates, ["facility_id"], ["lot", "claim_id"], "place"),
        candidates.groupBy("facility_id").count(),
        ["facility_id"],
    ).where(f"(place - 1) * {fraction.denominator} < count * {fraction.numerator}")
    return sampled.selectExpr(
        "claim_id", "facility_id", "'random' AS basis"
    ).unionByName(
        claims.where(is_high_value).selectExpr(
            "claim_id", "facility_id", "'amount' AS basis"
        )
    )
