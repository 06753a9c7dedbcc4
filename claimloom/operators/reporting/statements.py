"""Itemised claim statements: the claims overview and per-insuree claim history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.money import round_to_cents, total
from claimloom.functions.sql import aliased_exprs
from claimloom.functions.terms import ASKED_VALUE, QUANTITY
from claimloom.operators.adjudication.context import with_billable
from claimloom.operators.core.grouping import first_row_per_key
from claimloom.operators.reporting.labels import with_labels
from claimloom.operators.reporting.scope import REPORTED_LINE, Scope, between
from claimloom.sources.tables import Tables

_HEADER_COLUMNS = (
    "claim_id",
    "code",
    "date_claimed",
    "insuree_id",
    "insuree_number",
    "facility_code",
    "admin_name",
)
_CLAIM_TOTALS = ("claimed", "approved", "valuated")


def get_statement_claims(
    tables: Tables, start: date, end: date, scope: Scope, patient: str
) -> DataFrame:
    """Return current claims with a visit date in the period, a current facility and no closed administrator.

    Claims are deduplicated by the ``patient`` column, filing date and code, keeping the lowest ``claim_id``.
    """
    scope.check(tables)
    visit_in_period = (
        f"{between('date_from', start, end)} OR {between('date_to', start, end)}"
    )
    labelled_claims = (
        with_labels(
            scope.keep_claims(tables.current("claims").where(visit_in_period), tables),
            tables,
        )
        .where("facility_current AND admin_closed IS NOT TRUE")
        .select(*_HEADER_COLUMNS, *_CLAIM_TOTALS, "insuree_current")
    )
    return first_row_per_key(
        labelled_claims, [patient, "date_claimed", "code"], "claim_id"
    )


def get_statement_lines(claims: DataFrame, tables: Tables) -> DataFrame:
    """Return the claims' current items and services, including rejected ones, with claimed, approved and paid amounts."""
    lines = (
        tables.current("claim_lines")
        .where(REPORTED_LINE)
        .join(claims.select(*_HEADER_COLUMNS), "claim_id")
    )
    return with_billable(lines, tables).select(
        "kind",
        "line_id",
        *_HEADER_COLUMNS,
        "billable_code",
        *aliased_exprs(
            line_claimed=round_to_cents(ASKED_VALUE),
            line_approved=round_to_cents(
                f"{QUANTITY} * coalesce(price_approved, price_asked)"
            ),
            line_paid="remunerated",
        ),
    )


def statement_sort_order(*claim_order: str) -> list[Column]:
    """Build sort keys: ``claim_order``, then items before services, then billable code and line id."""
    return [
        F.asc_nulls_last(name)
        for name in (*claim_order, "kind", "billable_code", "line_id")
    ]


def compute_statement_totals(
    claims: DataFrame, tables: Tables, keys: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Compute the statement footer per key: ``extra_aggs``, claim count, stored claim totals and line payments."""
    paid_by_claim = (
        tables["claim_lines"]
        .where(f"{IS_CURRENT} AND {REPORTED_LINE} AND remunerated IS NOT NULL")
        .join(claims, "claim_id", "left_semi")
        .groupBy("claim_id")
        .agg(*aliased_exprs(paid="sum(remunerated)"))
    )
    sum_exprs = {name: total(name) for name in (*_CLAIM_TOTALS, "paid")}
    agg_exprs = aliased_exprs(**extra_aggs, claim_count="count(*)", **sum_exprs)
    return claims.join(paid_by_claim, "claim_id", "left").groupBy(*keys).agg(*agg_exprs)
