"""Remittance advice that reconciles each facility's billed and paid amounts."""

from pyspark.sql import DataFrame

from claimloom.codes import ClaimStatus
from claimloom.functions.money import round_to_cents, total
from claimloom.functions.sql import aliased_exprs, is_in
from claimloom.functions.terms import (
    ASKED_VALUE,
    NO_REJECTION_REASON,
    PAID_QUANTITY,
    PASSED,
)

STATEMENT_KEY = ("facility_id", "month_start")

_FINAL_STATUSES = (ClaimStatus.REJECTED, ClaimStatus.VALUATED, ClaimStatus.REIMBURSED)
_ACCEPTED = (
    f"({PASSED} AND {NO_REJECTION_REASON} AND claim_status <> {ClaimStatus.REJECTED})"
)

# Components of an accepted line's billed amount. The remainder is co-insurance and any other difference.
_ACCEPTED_PARTS = {
    "quantity_cut": f"(qty_provided - {PAID_QUANTITY}) * price_asked",
    "price_cut": f"{PAID_QUANTITY} * (price_asked - coalesce(price_approved, price_adjusted, price_asked))",
    "deducted": "deducted",
    "over_ceiling": "ceiling_excess",
    "paid": "remunerated",
}
_PARTS = ("refused", *_ACCEPTED_PARTS)
_OTHER_SHARE = " - ".join(["asked", *_PARTS])


def get_finalised_claims(claims: DataFrame) -> DataFrame:
    """Return the rejected and paid claims with their ``STATEMENT_KEY`` columns."""
    return claims.where(is_in("status", _FINAL_STATUSES)).select(
        "facility_id",
        *aliased_exprs(month_start="trunc(date_claimed, 'MONTH')"),
        "claim_id",
        *aliased_exprs(
            claim_code="code",
            claim_status="status",
            claim_rejection_reason="rejection_reason",
        ),
    )


def build_remittance_lines(finalised_claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Break down each claim line's billed amount into unrounded components that sum to ``asked``."""
    component_exprs = {
        name: f"IF({_ACCEPTED}, coalesce({amount}, 0), 0)"
        for name, amount in _ACCEPTED_PARTS.items()
    }
    amount_columns = aliased_exprs(
        asked=ASKED_VALUE,
        refused=f"IF({_ACCEPTED}, 0, {ASKED_VALUE})",
        **component_exprs,
    )
    line_columns = ("kind", "line_id", "line_no", "billable_id", "rejection_reason")
    remittance_lines = lines.join(finalised_claims, "claim_id").select(
        *finalised_claims.columns, *line_columns, *amount_columns
    )
    return remittance_lines.select("*", *aliased_exprs(other_share=_OTHER_SHARE))


def compute_remittance_totals(
    finalised_claims: DataFrame, remittance_lines: DataFrame
) -> DataFrame:
    """Compute each statement's claim count and component totals, rounded to cents.

    The count includes claims without lines. ``other_share`` absorbs rounding differences.
    """
    amount_columns = ("asked", *_PARTS)
    claims = finalised_claims.select(*STATEMENT_KEY, "claim_id")
    combined = remittance_lines.select(*STATEMENT_KEY, *amount_columns).unionByName(
        claims, allowMissingColumns=True
    )
    agg_exprs = aliased_exprs(
        claim_count="count(claim_id)", **{name: total(name) for name in amount_columns}
    )
    totals = combined.groupBy(*STATEMENT_KEY).agg(*agg_exprs)
    return totals.selectExpr(
        "* EXCEPT (paid)", f"{round_to_cents(_OTHER_SHARE)} AS other_share", "paid"
    )
