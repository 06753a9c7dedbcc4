"""Claim line validation: rule precedence and the resulting status, rejection reason and quantities."""

from itertools import product

from pyspark.sql import DataFrame

from claimloom.codes import COUNTED_CATEGORIES, LineStatus, PatientBit, RejectionReason
from claimloom.functions.dates import is_adult
from claimloom.functions.sql import (
    columns,
    first_match,
    null_as_false,
    aliased_exprs,
    is_in,
    switch,
)
from claimloom.functions.terms import QUANTITY
from claimloom.operators.adjudication.coverage import HAS_CANDIDATE, IN_WAITING_PERIOD
from claimloom.operators.adjudication.sequence import with_sequential_utilisation
from claimloom.operators.adjudication.utilisation import (
    CATEGORY_REASON,
    COUNT_CAPS,
    QUANTITY_CAPS,
    with_utilisation,
)
from claimloom.rules import Rules
from claimloom.sources.scratch import materialize

# The line columns that validation may update.
VERDICT_COLUMNS = ("status", "rejection_reason", "qty_provided", "qty_approved")

_SEX_BIT = switch("sex", {"M": PatientBit.MALE, "F": PatientBit.FEMALE}, "0")
_PATIENT_BITS = f"({_SEX_BIT} + IF({is_adult('target_date')}, {PatientBit.ADULT}, {PatientBit.CHILD}))"

# Rules that depend only on the billed line, its patient and its facility.
_LINE_RULES = {
    RejectionReason.INVALID_BILLABLE: "billable_closed",
    RejectionReason.NOT_LISTED: "NOT listed",
    RejectionReason.CARE_TYPE: switch(
        "facility_care_type",
        {"O": "inpatient OR billable_care_type = 'I'", "I": "billable_care_type = 'O'"},
    ),
    RejectionReason.PATIENT_CATEGORY: f"patient_mask <> 0 AND (~patient_mask & {_PATIENT_BITS}) <> 0",
}

FIRST_VIOLATED_RULE = first_match(_LINE_RULES)

# Additional columns that validation requires, available after ``with_rule_inputs``.
RULE_INPUTS = (
    "line_reason",
    "broken_rule",
    "billable_id",
    "frequency",
    "has_candidate",
    "waiting",
    "quantity_caps",
    "count_caps",
    "periods",
    "kept_category",
)

_EXISTING_REASON = "coalesce(line_reason, nullif(rejection_reason, 0))"
_PASSES_BASIC_RULES = (
    f"coalesce({_EXISTING_REASON}, broken_rule) IS NULL AND has_candidate"
)


def _rejection_reason_expr(
    over_frequency: str, over_count: str, over_quantity: str
) -> str:
    return f"""CASE
        WHEN {_EXISTING_REASON} IS NOT NULL THEN {_EXISTING_REASON}
        WHEN broken_rule = {RejectionReason.PATIENT_CATEGORY} AND kind = 'service' AND {over_frequency} THEN {RejectionReason.FREQUENCY}
        WHEN broken_rule IS NOT NULL THEN broken_rule
        WHEN {over_frequency} THEN {RejectionReason.FREQUENCY}
        WHEN NOT has_candidate THEN {RejectionReason.NO_PRODUCT}
        WHEN {over_count} THEN {CATEGORY_REASON}
        WHEN {over_quantity} THEN {RejectionReason.QUANTITY}
        WHEN waiting THEN {RejectionReason.WAITING_PERIOD}
        ELSE {RejectionReason.NONE} END"""


_REJECTION_REASON = _rejection_reason_expr(
    "repeated", "count_room <= 0", f"quantity_room <= 0 AND {QUANTITY} > quantity_room"
)

# The rejection reason for each combination of exceeded limits, at 4 * over_frequency + 2 * over_count + over_quantity.
POSSIBLE_REASONS = f"array({', '.join(_rejection_reason_expr(*flags) for flags in product(('false', 'true'), repeat=3))})"


def find_line_violations(billed_lines: DataFrame) -> DataFrame:
    """Return one row per line and violated catalogue, price-list, care-type or patient rule."""
    reason_exprs = ", ".join(
        f"IF({rule}, {reason}, NULL)" for reason, rule in _LINE_RULES.items()
    )
    return billed_lines.selectExpr(
        "kind", "line_id", f"explode(array({reason_exprs})) AS reason", "claim_id"
    ).where("reason IS NOT NULL")


def with_rule_inputs(billed_lines: DataFrame) -> DataFrame:
    """Add the ``RULE_INPUTS`` to priced lines that already have benefit, coverage and claim error columns."""
    check_exprs = aliased_exprs(
        broken_rule=FIRST_VIOLATED_RULE,
        has_candidate=HAS_CANDIDATE,
        waiting=IN_WAITING_PERIOD,
    )
    return billed_lines.select(
        "*",
        *check_exprs,
        *aliased_exprs(quantity_caps=QUANTITY_CAPS, count_caps=COUNT_CAPS),
    )


def validate_lines(
    billed_lines: DataFrame,
    daily_usage: DataFrame,
    memberships: DataFrame,
    rules: Rules,
    in_order: bool,
    assignable: str = "true",
    payable: str = "true",
) -> DataFrame:
    """Set the ``VERDICT_COLUMNS``, assigning one reason per line and capping quantities at the remaining limit.

    Args:
        billed_lines: All current lines of the batch, materialized with their ``RULE_INPUTS``.
        daily_usage: Usage history to check the lines against. Must exclude the batch itself.
        memberships: The memberships for the batch's visits.
        rules: The scheme's settings.
        in_order: Whether accepted claims count as prior usage for claims with a later ``turn``.
        assignable: SQL predicate. With ``in_order``, a claim is not accepted if it is false for any passing line.
        payable: SQL predicate. With ``in_order``, a claim is only accepted if it is true for some passing line.
    """
    if not rules.validate:
        return billed_lines.drop(*RULE_INPUTS)
    lines = with_utilisation(billed_lines, daily_usage, memberships)
    if in_order:
        flags = columns(
            sound=_PASSES_BASIC_RULES, assignable=assignable, payable=payable
        )
        lines = with_sequential_utilisation(
            materialize(lines.withColumns(flags)), rules.strict_category_counts
        )
    return with_verdicts(lines, rules).selectExpr(
        *(name for name in billed_lines.columns if name not in RULE_INPUTS)
    )


def with_verdicts(lines: DataFrame, rules: Rules) -> DataFrame:
    """Set the ``VERDICT_COLUMNS`` on lines that already have the ``RULE_INPUTS`` and utilisation columns."""
    lines = lines.withColumns(columns(rejection_reason=_REJECTION_REASON))
    if rules.strict_category_counts:
        count_reason = f"IF({is_in('rejection_reason', COUNTED_CATEGORIES.values())}, rejection_reason, NULL)"
        lines = lines.withColumns(
            columns(
                rejection_reason=f"coalesce(max({count_reason}) OVER (PARTITION BY claim_id), rejection_reason)"
            )
        ).withColumns(columns(qty_approved="IF(rejection_reason = 0, qty_approved, 0)"))
    needs_capping = null_as_false(
        f"rejection_reason = 0 AND {QUANTITY} > quantity_room"
    )
    remaining_qty = "CAST(quantity_room AS DECIMAL(18,2))"
    updates = columns(
        status=f"IF(rejection_reason = 0, {LineStatus.PASSED}, {LineStatus.REJECTED})",
        qty_provided=f"IF({needs_capping} AND qty_approved IS NULL, {remaining_qty}, qty_provided)",
        qty_approved=f"IF({needs_capping} AND qty_approved IS NOT NULL, {remaining_qty}, qty_approved)",
    )
    return lines.withColumns(updates)
