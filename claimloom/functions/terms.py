"""Shared business definitions, as SQL expressions over the claim and line table columns."""

from claimloom.codes import CATEGORIES, ALLOWED_TRANSITIONS, LINE_KINDS, LineStatus
from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.money import sum_amounts
from claimloom.functions.sql import literal, is_in, switch

# The effective date for adjudicating a claim, and whether the patient stayed overnight.
TARGET_DATE = "coalesce(date_to, date_from)"
INPATIENT = f"({TARGET_DATE} <> date_from)"

# The id shared by all versions of a claim.
ORIGINAL_CLAIM_ID = "coalesce(legacy_id, claim_id)"

# An active line is current and has no rejection reason.
NO_REJECTION_REASON = "(rejection_reason IS NULL OR rejection_reason = 0)"
IS_ACTIVE = f"({IS_CURRENT} AND {NO_REJECTION_REASON})"
PASSED = f"status = {LineStatus.PASSED}"

QUANTITY = "coalesce(qty_approved, qty_provided)"
PAID_QUANTITY = "coalesce(nullif(qty_approved, 0), qty_provided)"
BILLED_PRICE = (
    "coalesce(nullif(price_approved, 0), nullif(price_adjusted, 0), price_asked, 0)"
)
ASKED_VALUE = "(qty_provided * price_asked)"
APPROVED_VALUE = f"({QUANTITY} * coalesce(price_approved, price_adjusted, price_asked))"

KIND_RANK = switch(
    "kind", {kind: rank for rank, kind in enumerate(LINE_KINDS)}, str(len(LINE_KINDS))
)
LINE_ORDER = f"struct({KIND_RANK} AS kind_rank, kind, line_id)"

# Requests are applied in event-time order, not arrival order.
REQUEST_ORDER = ("requested_at", "request_id")
REQUEST_SORT_KEY = "struct(requested_at, request_id)"


def category_rank(category: str) -> str:
    """Return a care category's priority rank (lowest first), or null if the category is unknown."""
    return switch(category, {name: rank for rank, name in enumerate(CATEGORIES)})


def derived_category(min_service_rank: str) -> str:
    """Derive a claim's category from its ``inpatient`` column and the lowest ``category_rank`` of its services."""
    default_rank = f"IF(inpatient, {CATEGORIES.index('H')}, {CATEGORIES.index('V')})"
    return f"get(array({', '.join(map(literal, CATEGORIES))}), least({min_service_rank}, {default_rank}))"


def is_allowed_transition(from_status: str, to_status: str) -> str:
    """Check whether the workflow allows the status transition."""
    conditions = {
        status: is_in(to_status, allowed)
        for status, allowed in ALLOWED_TRANSITIONS.items()
    }
    return switch(from_status, conditions, "false")


def claimed_value(default_value: str) -> str:
    """Return a line's contribution to the claimed total. Requires ``manual_price`` and ``catalogue_price``.

    A manually priced service contributes its price once, a package contributes the sum of its components,
    and any other line contributes ``default_value``.
    """
    return f"""CASE
        WHEN kind = 'service' AND manual_price THEN catalogue_price
        WHEN kind = 'service' AND size(array_compact(components)) > 0
            THEN {sum_amounts("components", "c -> c.qty_provided * c.price_asked")}
        ELSE {default_value} END"""
