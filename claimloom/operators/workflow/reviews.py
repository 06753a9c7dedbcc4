"""Apply medical reviews, which override the status, approved quantity and approved price of claim lines."""

from pyspark.sql import DataFrame

from claimloom.codes import LineStatus, ReviewStatus, ClaimStatus
from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.money import try_cast_amount, total, overflow_amount
from claimloom.functions.sql import columns, aliased_exprs
from claimloom.functions.terms import (
    APPROVED_VALUE,
    NO_REJECTION_REASON,
    PASSED,
    REQUEST_ORDER,
    REQUEST_SORT_KEY,
)
from claimloom.operators.core.ordering import last_of, with_running_aggregates
from claimloom.operators.core.requests import unstored_values
from claimloom.operators.core.versions import (
    LINE_KEY,
    patched_value,
    all_versions,
    build_non_null_patches,
    build_patches,
)
from claimloom.operators.intake.components import (
    QUANTITY_FIELDS,
    STORED_COMPONENTS,
    revise_components,
)
from claimloom.operators.intake.forms import normalise_components
from claimloom.sources.scratch import materialize

_REVIEW_KEY = ("claim_id", *REQUEST_ORDER, "archive_id")
_REVIEWED_LINE_COLUMNS = (
    "status",
    "rejection_reason",
    "qty_approved",
    "price_approved",
    "justification",
)


def join_review_lines(
    reviews: DataFrame, lines: DataFrame, stored_components: DataFrame
) -> DataFrame:
    """Join each review to all current lines of its claim, since every line is archived with the claim.

    Each row has the review's values (null where omitted) and the exact ``components`` if the review lists any.
    If a review has several entries for one line, the last non-null value of each column is used.
    """
    join_keys = ["request_id", "claim_id", "line_no"]
    last_non_null_exprs = {
        name: f"max_by(entry.{name}, place) FILTER (WHERE entry.{name} IS NOT NULL)"
        for name in _REVIEWED_LINE_COLUMNS
    }
    components_expr = (
        "flatten(sort_array(collect_list(struct(place, entry.components))).components)"
    )
    entries = (
        reviews.selectExpr(
            "request_id", "claim_id", "posexplode(body.lines) AS (place, entry)"
        )
        .groupBy("request_id", "claim_id", "entry.line_no")
        .agg(*aliased_exprs(**last_non_null_exprs, listed=components_expr))
        .withColumns(columns(listed=normalise_components("listed")))
    )
    current_lines = lines.where(IS_CURRENT).select("claim_id", *LINE_KEY, "line_no")
    reviewed_lines = materialize(
        current_lines.join(reviews.select(*_REVIEW_KEY), "claim_id").join(
            entries, join_keys, "left"
        )
    )
    revised_components = revise_components(
        reviewed_lines.where("listed IS NOT NULL"),
        lines,
        stored_components,
        QUANTITY_FIELDS,
        may_add=False,
    )
    return reviewed_lines.drop("line_no", "listed").join(
        revised_components, [*REQUEST_ORDER, "claim_id", *LINE_KEY], "left"
    )


def build_line_changes(reviewed_lines: DataFrame) -> DataFrame:
    """Build patches for reviewed lines. ``listed_value`` is the new claimed value of the affected components."""
    patches = build_non_null_patches(
        **{name: name for name in _REVIEWED_LINE_COLUMNS}, components=STORED_COMPONENTS
    )
    return reviewed_lines.select(*_REVIEW_KEY, *LINE_KEY, "listed_value", *patches)


def with_review_outcomes(
    reviews: DataFrame, line_changes: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add the claim's state after each review: line counts, ``new_status``, ``approved`` and any new ``claimed``."""
    replaced_lines = all_versions(lines, line_changes, LINE_KEY).where("replaced")
    patched_lines = replaced_lines.withColumns(
        columns(**{name: patched_value(name) for name in _REVIEWED_LINE_COLUMNS})
    )
    line_totals = patched_lines.groupBy("archive_id").agg(
        *aliased_exprs(
            lines_passed=f"count_if({PASSED})",
            lines_rejected=f"count_if(status = {LineStatus.REJECTED})",
            passed_value=total(
                APPROVED_VALUE, where=f"{PASSED} AND {NO_REJECTION_REASON}"
            ),
            claimed="sum(listed_value)",
        )
    )
    reviews_with_totals = materialize(
        reviews.selectExpr(
            *_REVIEW_KEY,
            "status",
            "review_status",
            "body.adjustment",
            "body.submit_review",
        )
        .join(line_totals, "archive_id", "left")
        .fillna(0, ["lines_passed", "lines_rejected", "passed_value"])
    )
    rejected_status_expr = f"IF(lines_passed = 0, {ClaimStatus.REJECTED}, NULL)"
    return (
        with_running_aggregates(
            reviews_with_totals,
            ["claim_id"],
            REQUEST_ORDER,
            rejected_before=last_of(rejected_status_expr),
        )
        .withColumns(
            columns(
                new_status=f"coalesce({rejected_status_expr}, rejected_before, status)"
            )
        )
        .withColumns(
            columns(
                approved=f"IF(new_status = {ClaimStatus.REJECTED}, 0, passed_value)"
            )
        )
    )


def build_claim_changes(review_outcomes: DataFrame) -> DataFrame:
    """Build the claim patches for each review."""
    return review_outcomes.select(
        *_REVIEW_KEY,
        *build_patches(
            status="new_status",
            approved=try_cast_amount("approved"),
            adjustment="adjustment",
        ),
        *build_patches("claimed IS NOT NULL", claimed=try_cast_amount("claimed")),
        *build_patches("submit_review", review_status=str(ReviewStatus.DELIVERED)),
    )


def find_overflowing_totals(review_outcomes: DataFrame) -> DataFrame:
    """Return the ``claimed`` and ``approved`` totals that overflow the claim's amount columns."""
    return unstored_values(
        review_outcomes,
        **{name: f"array({overflow_amount(name)})" for name in ("claimed", "approved")},
    )


def summarize_reviewed_claims(review_outcomes: DataFrame) -> DataFrame:
    """Return each reviewed claim's review count and its state after the latest review."""
    state_struct = "struct(lines_passed, lines_rejected, new_status AS status, approved, adjustment)"
    return (
        review_outcomes.groupBy("claim_id")
        .agg(
            *aliased_exprs(
                reviews="CAST(count(*) AS INT)",
                last=f"max_by({state_struct}, {REQUEST_SORT_KEY})",
                review_status=f"IF(bool_or(submit_review), {ReviewStatus.DELIVERED}, max(review_status))",
            )
        )
        .selectExpr(
            "claim_id",
            "reviews",
            "last.lines_passed",
            "last.lines_rejected",
            "last.status",
            "last.approved",
            "review_status",
            "last.adjustment",
        )
    )
