"""Claim line valuation: apply the fixed limit, deductible, co-insurance, category cap and ceiling.

Each limit is allocated to a claim's lines in line order, using a running sum within the claim.
Amounts stay exact throughout; callers round them.
"""

from pyspark.sql import DataFrame

from claimloom.functions.money import to_precise_decimal
from claimloom.functions.sql import null_as_false
from claimloom.functions.terms import APPROVED_VALUE, KIND_RANK, PAID_QUANTITY
from claimloom.operators.adjudication.coverage import (
    product_benefit,
    benefit_term_by_age,
)
from claimloom.operators.adjudication.limits import (
    CATEGORY_CAP,
    GROUP_ATTRIBUTES,
    GROUP_KEY,
    LIMITS,
    with_limits,
    with_prior_usage,
    with_product_version,
)
from claimloom.sources.tables import Tables

CHARGE_COLUMNS = [
    "kind",
    "line_id",
    *GROUP_KEY,
    *GROUP_ATTRIBUTES,
    "turn",
    "category",
    "category_cap",
    "exempt",
    "kind_rank",
    "charged",
    "covered_percent",
]

MAX_COVERAGE_SHARE = "greatest(IF(limitation = 'C', limitation_value / 100, 1), 1)"

# An upper bound on any amount computed for a line with a ``unit_price``, and the largest amount tables can store.
MAGNITUDE = f"""greatest(abs(DOUBLE({APPROVED_VALUE})),
    abs(DOUBLE({PAID_QUANTITY}) * unit_price) * {MAX_COVERAGE_SHARE})"""
MAX_MAGNITUDE = "9.999999999999E15"

_AMOUNT_SUBJECT_TO_CEILING = "IF(exempt, 0, within_category)"


def with_product_terms(billed_lines: DataFrame, tables: Tables) -> DataFrame:
    """Add the product version, ``category_cap`` and ``exempt`` to lines that have a category and benefits.

    Exempt lines are not subject to the ceiling.
    """
    exclusion = benefit_term_by_age(
        product_benefit("product_id"), "exclusion_{age}", "target_date"
    )
    is_exempt = null_as_false("exclusion IN ('B', IF(hospital_visit, 'H', 'N'))")
    lines = billed_lines.selectExpr(
        "* EXCEPT (benefits, benefit_products)", f"{exclusion} AS exclusion"
    )
    return with_product_version(lines, tables).selectExpr(
        "* EXCEPT (exclusion, category_caps)",
        f"{CATEGORY_CAP} AS category_cap",
        f"{is_exempt} AS exempt",
    )


def with_charges(lines: DataFrame) -> DataFrame:
    """Add the ``gross`` value, rounded down to whole units, and the ``charged`` amount after any fixed limit.

    Lines must have a ``unit_price``. Values that exceed twenty digits become null.
    """
    gross = to_precise_decimal(
        f"greatest(floor({PAID_QUANTITY} * unit_price), 0)", cast="try_cast"
    )
    fixed_limit = to_precise_decimal(
        f"greatest({PAID_QUANTITY} * limitation_value, 0)", cast="try_cast"
    )
    return lines.selectExpr("*", f"{gross} AS gross").selectExpr(
        "*",
        f"IF(limitation = 'F' AND limitation_value > 0, least(gross, {fixed_limit}), gross) AS charged",
        "IF(limitation = 'C' AND limitation_value > 0, limitation_value, 100) AS covered_percent",
        f"{KIND_RANK} AS kind_rank",
    )


def get_remaining_limits(
    charges: DataFrame, ledger: DataFrame, tables: Tables
) -> DataFrame:
    """Return each payable line group's limits net of ledger usage, as ``<limit>_room``; null if no limit is set."""
    groups = charges.selectExpr(*GROUP_KEY, *GROUP_ATTRIBUTES).distinct()
    remaining_exprs = (
        f"IF({limit} > 0, {limit} - {limit}_used, NULL) AS {limit}_room"
        for limit in LIMITS
    )
    return with_prior_usage(with_limits(groups, tables), ledger).selectExpr(
        *GROUP_KEY, *remaining_exprs
    )


def value_lines(charges: DataFrame, remaining_limits: DataFrame) -> DataFrame:
    """Apply all valuation steps to lines with the ``CHARGE_COLUMNS``, given each group's remaining limits."""
    return apply_ceiling(
        apply_category_cap(
            apply_cost_sharing(charges.join(remaining_limits, GROUP_KEY, "left"))
        )
    )


def apply_cost_sharing(charges: DataFrame) -> DataFrame:
    """Add the ``deducted`` amount, up to ``deductible_room``, and the ``covered`` amount after co-insurance."""
    deducted = f"IF(deductible_room > 0, {_allocate_within_limit('charged', 'deductible_room')}, 0)"
    covered = "CAST(CAST(charged - deducted AS DECIMAL(24,4)) * covered_percent AS DECIMAL(30,6)) * 0.01"
    return charges.selectExpr("*", f"{deducted} AS deducted").selectExpr(
        "*", f"{to_precise_decimal(covered)} AS covered"
    )


def apply_category_cap(lines: DataFrame) -> DataFrame:
    """Split the covered amount at the category cap into ``within_category`` and ``over_category``."""
    capped = lines.selectExpr(
        "*",
        f"IF(category_cap > 0, {_allocate_within_limit('covered', 'category_cap')}, covered) AS within_category",
    )
    return capped.selectExpr("*", "covered - within_category AS over_category")


def apply_ceiling(lines: DataFrame) -> DataFrame:
    """Add the ``paid`` amount, capped by ``ceiling_room`` unless exempt, and the excess as ``over_ceiling``."""
    paid = f"IF(exempt OR ceiling_room IS NULL, within_category, {_allocate_within_limit(_AMOUNT_SUBJECT_TO_CEILING, 'ceiling_room')})"
    return lines.selectExpr("*", f"{paid} AS paid").selectExpr(
        "*", "within_category - paid AS over_ceiling"
    )


def _allocate_within_limit(amount: str, limit: str) -> str:
    """Build SQL that caps a line's amount at the limit remaining after the preceding lines in its group."""
    prior_total = f"""coalesce(sum({amount}) OVER (PARTITION BY {", ".join(GROUP_KEY)} ORDER BY kind_rank, kind, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"""
    return to_precise_decimal(
        f"least({amount}, greatest({to_precise_decimal(limit)} - {to_precise_decimal(prior_total)}, 0))"
    )
