"""Point-in-time snapshots, backlogs and status transitions derived from claim version history."""

from datetime import date

from pyspark.sql import DataFrame

from claimloom.functions.dates import FIRST_VALID_DAY, LAST_VALID_DAY
from claimloom.functions.money import total
from claimloom.functions.sql import columns, literal, aliased_exprs
from claimloom.functions.terms import ORIGINAL_CLAIM_ID, is_allowed_transition
from claimloom.operators.core.grouping import first_row_per_key
from claimloom.operators.core.ordering import (
    bit_or_of,
    last_of,
    with_running_aggregates,
)
from claimloom.operators.core.temporal import valid_rows
from claimloom.sources.scratch import materialize

# Order versions by end of validity, with the current version last.
_VERSION_ORDER = ("is_open", "validity_to", "claim_id")
_MASK_MONTHS = 60


def claims_as_of(claims: DataFrame, as_of: date) -> DataFrame:
    """Return the version of each claim valid at the start of the given day, keyed by its original claim ID."""
    output_cols = ("code", "facility_id", "date_claimed", "claimed", "approved")
    snapshot = first_row_per_key(
        _select_claim_versions(valid_rows(claims, as_of), *output_cols),
        ["lasting_id"],
        ", ".join(_VERSION_ORDER),
    )
    return snapshot.selectExpr(
        "lasting_id AS claim_id", "claim_id AS version_id", "status", *output_cols
    )


def month_end_backlog(
    claims: DataFrame, first_month: date, last_month: date, overdue_days: int
) -> DataFrame:
    """Return the claim count, claimed amount and overdue count per month end and status.

    Each version encodes the month ends on which it is valid in a bitmask, and skips those already covered
    by an earlier version. This shuffles each version once instead of once per month.
    """

    def month_index(date_expr: str) -> str:
        return f"((year({date_expr}) - {first_month.year}) * 12 + month({date_expr}) - {first_month.month})"

    first_index = f"greatest({month_index(FIRST_VALID_DAY)}, 0)"
    last_index = f"least({month_index(f'date_add({LAST_VALID_DAY}, 1)')} - 1, {month_index(literal(last_month))})"
    versions = (
        _select_claim_versions(claims, "date_claimed", "claimed")
        .withColumns(columns(first=first_index, last=last_index))
        .where("first <= last")
        .withColumns(
            columns(
                base=f"explode(sequence(first - first % {_MASK_MONTHS}, last, {_MASK_MONTHS}))"
            )
        )
        .withColumns(
            columns(
                low="greatest(first - base, 0)",
                high=f"least(last - base, {_MASK_MONTHS - 1})",
            )
        )
    )
    mask = "shiftleft(1L, high + 1) - shiftleft(1L, low)"
    overdue_agg = {
        f"over_{overdue_days}_days": f"count_if(datediff(month_end, date_claimed) > {overdue_days})"
    }
    return (
        with_running_aggregates(
            versions, ["lasting_id", "base"], _VERSION_ORDER, taken=bit_or_of(mask)
        )
        .withColumns(columns(bit="explode(sequence(low, high))"))
        .where("getbit(coalesce(taken, 0L), bit) = 0")
        .withColumns(
            columns(
                month_end=f"last_day(add_months({literal(first_month)}, base + bit))"
            )
        )
        .groupBy("month_end", "status")
        .agg(
            *aliased_exprs(
                claim_count="count(*)", claimed=total("claimed"), **overdue_agg
            )
        )
    )


def summarise_status_transitions(claims: DataFrame) -> DataFrame:
    """Return counts and durations for each observed status transition, and whether it is allowed."""
    versions = with_running_aggregates(
        _select_claim_versions(claims),
        ["lasting_id"],
        _VERSION_ORDER,
        previous=last_of("struct(status, validity_to)"),
    )
    status_changes = materialize(
        versions.where("previous IS NULL OR previous.status <> status")
    )
    hours = "timestampdiff(MICROSECOND, since, previous.validity_to) / 3.6E9"
    return (
        with_running_aggregates(
            status_changes,
            ["lasting_id"],
            _VERSION_ORDER,
            since=last_of("validity_from"),
        )
        .where("previous IS NOT NULL")
        .select(
            "lasting_id",
            *aliased_exprs(
                from_status="previous.status", to_status="status", hours=hours
            ),
        )
        .groupBy("from_status", "to_status")
        .agg(
            *aliased_exprs(
                moves="count(*)",
                claim_count="count(DISTINCT lasting_id)",
                legal=is_allowed_transition("from_status", "to_status"),
                mean_hours="avg(hours)",
                max_hours="max(hours)",
            )
        )
    )


def _select_claim_versions(claims: DataFrame, *extra_cols: str) -> DataFrame:
    selected_cols = ("claim_id", "status", "validity_from", "validity_to", *extra_cols)
    return claims.selectExpr(
        f"{ORIGINAL_CLAIM_ID} AS lasting_id",
        "validity_to IS NULL AS is_open",
        *selected_cols,
    )
