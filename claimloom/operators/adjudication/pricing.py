"""Pricing and product assignment for claim lines."""

from collections.abc import Callable
from enum import IntEnum

from pyspark.sql import DataFrame

from claimloom.codes import RejectionReason
from claimloom.functions.sql import columns, aliased_exprs, switch
from claimloom.functions.terms import BILLED_PRICE
from claimloom.operators.adjudication.context import BILLABLE_KEY
from claimloom.operators.adjudication.coverage import (
    product_benefit,
    benefit_term_by_age,
)
from claimloom.operators.core.temporal import CLOSED_FIRST, join_as_of
from claimloom.sources.tables import Tables

# Columns that identify the product and terms under which a line is paid.
ASSIGNMENT_COLUMNS = (
    "product_id",
    "policy_id",
    "price_origin",
    "limitation",
    "limitation_value",
)

_PRICELIST = switch(
    "kind",
    {
        "item": "item_pricelist",
        "service": "service_pricelist",
        "lab": "coalesce(lab_pricelist, service_pricelist)",
    },
)


class PricingBasis(IntEnum):
    """How a line's product is selected: keep the stored product, or pick the best offer at a given adjusted price."""

    AS_STORED = 0
    STORED_PRICE = 1
    CLAIM_PRICE = 2
    LIST_PRICE = 3


def _component_difference_expr(kind: str) -> str:
    actual_count, expected_count = (
        f"coalesce(array_size(filter({array_col}, part -> part.kind = '{kind}')), 0)"
        for array_col in ("components", "contents")
    )
    return f"({actual_count} - {expected_count})"


# Differences between a package line and its billable's definition. The line is verified if all are 0.
_PACKAGE_CHECKS = {
    "item_difference": _component_difference_expr("item"),
    "service_difference": _component_difference_expr("service"),
    "wrong_quantities": """coalesce(aggregate(components, 0, (wrong, held) -> wrong + array_size(filter(
        contents, part -> part.kind IN ('item', 'service') AND part.kind = held.kind AND part.code = held.code
            AND NOT part.quantity <=> held.qty_displayed))), 0)""",
}

UNIT_PRICE = (
    "coalesce(price_approved, IF(price_origin = 'claim', price_asked, list_price))"
)


def verified_price(comparison_price: str) -> str:
    """Build the SQL expression for the unit price after package verification.

    A flat-fee package priced from the claim uses its catalogue price if that is below ``comparison_price``.
    An itemised package priced from the list is priced at 0 unless its components match its definition.
    """
    has_mismatch = " OR ".join(
        f"{check_expr} <> 0" for check_expr in _PACKAGE_CHECKS.values()
    )
    return f"""CASE
        WHEN kind <> 'service' OR price_approved IS NOT NULL THEN {UNIT_PRICE}
        WHEN price_origin = 'claim'
            THEN IF(package_type = 'F' AND nullif(catalogue_price, 0) < {comparison_price}, catalogue_price, price_asked)
        WHEN package_type = 'P' AND ({has_mismatch}) THEN 0
        ELSE list_price END"""


def with_list_price(billed_lines: DataFrame, tables: Tables) -> DataFrame:
    """Add ``listed`` and ``list_price`` as of the target date to billed lines that have facility columns.

    ``list_price`` falls back to the catalogue price if the price list does not provide one.
    """
    pricelist_entries = (
        tables.lookup("medical_codes")
        .selectExpr(
            "kind",
            "code_id AS billable_id",
            "posexplode(prices) AS (list_position, entry)",
        )
        .where("entry.list_closed IS NOT TRUE")
        .selectExpr(*BILLABLE_KEY, "list_position", "entry.*")
        .drop("list_closed")
    )
    priced = join_as_of(
        billed_lines.withColumns(columns(pricelist=_PRICELIST)),
        pricelist_entries,
        [*BILLABLE_KEY, "pricelist"],
        "target_date",
        f"{CLOSED_FIRST}, list_position",
    )
    return priced.selectExpr(
        "* EXCEPT (pricelist, list_position, price_override)",
        "list_position IS NOT NULL AS listed",
        "coalesce(nullif(price_override, 0), catalogue_price, 0) AS list_price",
    )


def verify_packages(billed_lines: DataFrame) -> DataFrame:
    """Compare the components of each itemised package line with the package definition."""
    return (
        billed_lines.where("kind = 'service' AND package_type = 'P'")
        .select("line_id", *aliased_exprs(**_PACKAGE_CHECKS))
        .withColumns(
            columns(verified=" AND ".join(f"{name} = 0" for name in _PACKAGE_CHECKS))
        )
    )


def assign_products(billed_lines: DataFrame) -> DataFrame:
    """Set each line's ``ASSIGNMENT_COLUMNS`` from the highest-paying offer.

    Requires patient, coverage and benefit columns. The best co-insurance offer (C) is compared with the best
    fixed amount per unit (F), with ties going to co-insurance. The columns are null if a line has neither.
    """
    benefit = product_benefit("offer.product_id")
    limitation = _term_for_visit_type(
        lambda visit_type: f"{benefit}.limitation_{visit_type}"
    )
    limit = _term_for_visit_type(
        lambda visit_type: benefit_term_by_age(
            benefit, f"limit_{{age}}_{visit_type}", "target_date"
        )
    )
    ranked_offers = f"""sort_array(transform(filter(offers, offer -> {benefit}.product_current), offer -> struct(
        -coalesce({limit}, 0) AS negated_limit, offer.product_id, offer.policy_id,
        {benefit}.price_origin AS price_origin, {limitation} AS limitation)))"""
    prefer_fixed = f"""fixed.negated_limit = 0 OR -fixed.negated_limit > {BILLED_PRICE}
        OR -fixed.negated_limit * 100 > {BILLED_PRICE} * -shared.negated_limit"""

    def best_offer_expr(limitation_type: str) -> str:
        return f"get(ranked, INT(array_position(ranked.limitation, '{limitation_type}')) - 1)"

    return (
        billed_lines.drop(*ASSIGNMENT_COLUMNS)
        .selectExpr("*", f"{ranked_offers} AS ranked")
        .selectExpr(
            "* EXCEPT (ranked)",
            f"{best_offer_expr('C')} AS shared",
            f"{best_offer_expr('F')} AS fixed",
        )
        .selectExpr(
            "* EXCEPT (shared, fixed)",
            f"IF({prefer_fixed}, fixed, coalesce(shared, fixed)) AS winner",
        )
        .selectExpr(
            "* EXCEPT (winner)",
            "winner.* EXCEPT (negated_limit)",
            "-winner.negated_limit AS limitation_value",
        )
    )


def assign_products_per_basis(billed_lines: DataFrame, unit_price: str) -> DataFrame:
    """Explode ``bases`` into one row per line and ``basis``, with the ``ASSIGNMENT_COLUMNS`` for that basis.

    Pricing sets a line's adjusted price to the SQL expression ``unit_price``, which can change the best offer
    when the line is reprocessed.
    """
    preserved_cols = (*ASSIGNMENT_COLUMNS, "price_adjusted")
    repriced = (
        billed_lines.selectExpr(
            "* EXCEPT (bases)",
            f"struct({', '.join(preserved_cols)}) AS kept",
            "explode(bases) AS basis",
        )
        .withColumns(
            columns(
                price_origin=f"IF(basis = {PricingBasis.CLAIM_PRICE}, 'claim', 'list')"
            )
        )
        .withColumns(
            columns(
                price_adjusted=f"IF(basis > {PricingBasis.STORED_PRICE}, {unit_price}, price_adjusted)"
            )
        )
    )
    assignments = {
        name: f"IF(basis = {PricingBasis.AS_STORED}, kept.{name}, {name})"
        for name in ASSIGNMENT_COLUMNS
    }
    return (
        assign_products(repriced)
        .withColumns(columns(price_adjusted="kept.price_adjusted", **assignments))
        .drop("kept")
    )


def get_product_assignments(billed_lines: DataFrame) -> DataFrame:
    """Return each line's ``assign_products`` result, with a rejection reason if no product matches."""
    reason_expr = f"IF(policy_id IS NULL, {RejectionReason.NO_PRODUCT}, {RejectionReason.NONE}) AS reason"
    return assign_products(billed_lines).selectExpr(
        "kind", "line_id", *ASSIGNMENT_COLUMNS, reason_expr
    )


def _term_for_visit_type(build_term: Callable[[str], str]) -> str:
    """Build a SQL expression that selects a benefit term by visit type: emergency, referral or other."""
    return switch(
        "visit_type", {"E": build_term("e"), "R": build_term("r")}, build_term("o")
    )
