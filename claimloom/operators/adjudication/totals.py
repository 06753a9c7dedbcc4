"""Recompute claim totals from claim lines."""

from decimal import Decimal

from pyspark.sql import DataFrame

from claimloom.codes import LineStatus, ClaimStatus
from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.money import round_to_cents, total
from claimloom.functions.sql import columns, literal, aliased_exprs
from claimloom.functions.terms import (
    APPROVED_VALUE,
    ASKED_VALUE,
    BILLED_PRICE,
    IS_ACTIVE,
    NO_REJECTION_REASON,
    PAID_QUANTITY,
    claimed_value,
)
from claimloom.operators.adjudication.context import with_billable
from claimloom.sources.tables import Tables


def compute_claim_totals(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each claim's adjusted, approved and valuated totals from its current lines."""
    line_totals = (
        lines.where(IS_CURRENT)
        .groupBy("claim_id")
        .agg(
            *aliased_exprs(
                adjusted=total("qty_provided * coalesce(price_adjusted, price_asked)"),
                approved=total(
                    APPROVED_VALUE,
                    where=f"{NO_REJECTION_REASON} AND status <> {LineStatus.REJECTED}",
                ),
                valuated=total("price_valuated"),
            )
        )
    )
    return (
        claims.select("claim_id", "status")
        .join(line_totals, "claim_id", "left")
        .selectExpr(
            "claim_id",
            "adjusted",
            f"IF(status = {ClaimStatus.REJECTED}, 0, approved) AS approved",
            "valuated",
        )
        .fillna(0)
    )


def audit_claimed_amounts(
    claims: DataFrame,
    lines: DataFrame,
    tables: Tables,
    tolerance: Decimal,
    use_asked_value: bool,
) -> DataFrame:
    """Return claims whose claimed total is null or differs from the sum of their lines by more than ``tolerance``.

    With ``use_asked_value``, every line is valued at provided quantity times asked price, including packages.
    """
    line_value = (
        ASKED_VALUE
        if use_asked_value
        else claimed_value(f"{PAID_QUANTITY} * {BILLED_PRICE}")
    )
    lines = (
        lines.where(IS_CURRENT)
        if use_asked_value
        else with_billable(lines.where(IS_CURRENT), tables)
    )
    return (
        claims.select("claim_id", "claimed")
        .join(
            lines.groupBy("claim_id").agg(*aliased_exprs(recomputed=total(line_value))),
            "claim_id",
            "left",
        )
        .fillna(0, "recomputed")
        .withColumns(columns(difference=round_to_cents("claimed - recomputed")))
        .where(f"claimed IS NULL OR abs(difference) > {literal(tolerance)}")
    )


def settle_lines(claims: DataFrame, lines: DataFrame, ratio: Decimal) -> DataFrame:
    """Return the claims' active lines with ``approved_value``, and that value times ``ratio`` as ``remunerated``."""
    return (
        lines.where(IS_ACTIVE)
        .join(claims, "claim_id", "left_semi")
        .withColumns(
            columns(
                approved_value=APPROVED_VALUE,
                remunerated=_scale_amount(APPROVED_VALUE, ratio),
            )
        )
        .select(
            "claim_id",
            "kind",
            "line_id",
            "price_valuated",
            "approved_value",
            "remunerated",
        )
    )


def settle_claims(
    claims: DataFrame, lines: DataFrame, ratio: Decimal, extra: Decimal | DataFrame
) -> DataFrame:
    """Aggregate settled lines into claim totals, adding ``extra`` to the valuated and remunerated amounts."""
    if isinstance(extra, DataFrame):
        claims = claims.join(
            extra.groupBy("claim_id").agg(*aliased_exprs(extra=total("extra"))),
            "claim_id",
            "left",
        )
    else:
        claims = claims.withColumns(columns(extra=literal(extra)))
    line_totals = lines.groupBy("claim_id").agg(
        *aliased_exprs(
            line_count="count(*)",
            lines_remunerated=total("remunerated"),
            approved_value="sum(approved_value)",
            valuated=total("price_valuated"),
        )
    )
    settlement_columns = aliased_exprs(
        approved=_scale_amount("approved_value", ratio),
        valuated=round_to_cents("valuated + extra"),
        remunerated=round_to_cents("approved_value + extra"),
        status=str(ClaimStatus.VALUATED),
    )
    return (
        claims.select("claim_id", "extra")
        .join(line_totals, "claim_id", "left")
        .fillna(0)
        .select("claim_id", "line_count", "lines_remunerated", *settlement_columns)
    )


def _scale_amount(amount: str, ratio: Decimal) -> str:
    return round_to_cents(f"CAST({amount} AS DECIMAL(24,4)) * {literal(ratio)}")
