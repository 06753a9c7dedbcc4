"""Build the patches to versioned rows that persist adjudication results on submit, process or review delivery."""

from pyspark.sql import DataFrame

from claimloom.codes import ReviewStatus, ClaimStatus
from claimloom.functions.sql import columns, is_in
from claimloom.functions.terms import NO_REJECTION_REASON, PASSED
from claimloom.operators.adjudication.pricing import ASSIGNMENT_COLUMNS
from claimloom.operators.adjudication.validation import VERDICT_COLUMNS
from claimloom.operators.core.versions import build_patches

ACCEPTED = "(rejection_reason IS NULL)"

# For a claim with relative pricing, the amount stays null until a payment run determines it.
REMUNERATED = "IF(relative, NULL, paid)"


def submission(decided: DataFrame) -> DataFrame:
    """Build patches that mark accepted claims as checked and set their category and the total of their passed lines."""
    return _with_new_status(decided, str(ClaimStatus.CHECKED)).select(
        "*",
        *build_patches(
            ACCEPTED,
            approved="approved_value",
            category="category",
            submit_stamp="requested_at",
        ),
    )


def processing(decided: DataFrame) -> DataFrame:
    """Build patches that set each claim's final status and amounts, and bypass any pending review or feedback."""
    return _with_new_status(
        decided, f"IF(relative, {ClaimStatus.PROCESSED}, {ClaimStatus.VALUATED})"
    ).select(
        "*",
        *build_patches(
            approved="paid",
            valuated=REMUNERATED,
            remunerated=REMUNERATED,
            process_stamp="requested_at",
            date_processed="CAST(requested_at AS DATE)",
        ),
        *build_patches(
            f"stored.review_status = {ReviewStatus.SELECTED}",
            review_status=str(ReviewStatus.BYPASSED),
        ),
        *build_patches(
            f"stored.feedback_status = {ReviewStatus.SELECTED}",
            feedback_status=str(ReviewStatus.BYPASSED),
        ),
    )


def review_delivery(decided: DataFrame) -> DataFrame:
    """Build patches that mark the review as delivered. A claim keeps its status unless it is now rejected.

    The approved total is recomputed from the lines only for accepted claims that have not been processed yet.
    """
    is_processed = is_in(
        "stored.status",
        [ClaimStatus.PROCESSED, ClaimStatus.VALUATED, ClaimStatus.REIMBURSED],
    )
    return _with_new_status(decided, "stored.status").select(
        "*",
        *build_patches(review_status=str(ReviewStatus.DELIVERED)),
        *build_patches(f"{ACCEPTED} AND NOT {is_processed}", approved="approved_value"),
    )


def build_line_changes(
    lines: DataFrame, claim_requests: DataFrame, valuation_condition: str = "false"
) -> DataFrame:
    """Build line patches for verdicts, products and adjusted prices, plus amounts where ``valuation_condition`` holds.

    ``claim_requests`` provides each claim's ``requested_at``, and its ``archive_id`` if the lines are already stored.
    """
    paid_amount = "IF(price_origin <=> 'relative', NULL, paid)"
    patches = [
        *build_patches(**{name: name for name in (*VERDICT_COLUMNS, "price_adjusted")}),
        *build_patches(
            f"{PASSED} AND {NO_REJECTION_REASON}",
            **{name: name for name in ASSIGNMENT_COLUMNS},
        ),
        *build_patches(
            valuation_condition,
            price_valuated=paid_amount,
            remunerated=paid_amount,
            deducted="deducted",
            ceiling_excess="over_ceiling",
        ),
    ]
    return lines.join(claim_requests, "claim_id").select(
        "kind", "line_id", *claim_requests.columns, *patches
    )


def _with_new_status(decided: DataFrame, accepted_status: str) -> DataFrame:
    newly_rejected = f"NOT {ACCEPTED} AND stored.status <> {ClaimStatus.REJECTED}"
    return decided.withColumns(
        columns(new_status=f"IF({ACCEPTED}, {accepted_status}, {ClaimStatus.REJECTED})")
    ).select(
        "*",
        *build_patches(status="new_status"),
        *build_patches(newly_rejected, rejection_reason="rejection_reason"),
    )
