"""Facility activity reports: approvals, referrals, and monthly claims and payments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from claimloom.codes import ClaimStatus
from claimloom.functions.dates import IS_CLOSED, IS_CURRENT
from claimloom.functions.money import total
from claimloom.functions.sql import literal, aliased_exprs, is_in, switch
from claimloom.functions.terms import INPATIENT, LINE_ORDER, PASSED
from claimloom.operators.reporting.scope import REPORTED_LINE, Scope, between
from claimloom.sources.tables import Tables

_VALID_YEARS = range(2010, 2100)


def approved_by_facility(claims: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return the count and approved total of valuated claims per facility, defaulting to zero."""
    valuated_totals = (
        claims.where(f"status = {ClaimStatus.VALUATED}")
        .groupBy("facility_id")
        .agg(*aliased_exprs(claim_count="count(*)", total_approved=total("approved")))
    )
    return (
        facilities.select("facility_id")
        .join(valuated_totals, "facility_id", "left")
        .fillna(0)
    )


def referral_report(tables: Tables, start: date, end: date, scope: Scope) -> DataFrame:
    """For each health centre and dispensary, count its claims and its insurees' referrals to other facilities.

    Both the home facility and the visited facility must be in scope. Zero counts are reported as null.
    """
    scope.check(tables)
    facilities = scope.keep_places(tables.current("facilities"), tables).join(
        tables["locations"], "location_id", "left_semi"
    )
    claims = scope.keep_claims(tables.current("claims"), tables).where(
        between("date_claimed", start, end)
    )
    claim_counts = claims.groupBy("facility_id").agg(
        *aliased_exprs(total_claims="count(*)")
    )
    referral_counts = (
        claims.where("visit_type = 'R'")
        .join(facilities, "facility_id", "left_semi")
        .join(
            tables.current("insurees").select("insuree_id", "home_facility_id"),
            "insuree_id",
        )
        .where("home_facility_id <> facility_id")
        .groupBy(*aliased_exprs(facility_id="home_facility_id"))
        .agg(
            *aliased_exprs(
                referrals_op=f"nullif(count_if(NOT {INPATIENT}), 0)",
                referrals_ip=f"nullif(count_if({INPATIENT}), 0)",
            )
        )
    )
    label_expr = "concat(coalesce(code, ''), ' - ', coalesce(facility_name, ''))"
    return (
        facilities.where("facility_level IN ('D', 'C')")
        .selectExpr("facility_id", f"{label_expr} AS facility")
        .join(claim_counts, "facility_id", "left")
        .join(referral_counts, "facility_id", "left")
    )


def reporting_months(
    year: int, month: int | None, quarter: int | None
) -> Sequence[int]:
    """Validate the period and return its months. ``quarter`` overrides ``month``; the default is all twelve."""
    if year not in _VALID_YEARS:
        raise ValueError(f"invalid year {year}")
    if month is not None and month not in range(1, 13):
        raise ValueError(f"invalid month {month}")
    if quarter is None:
        return range(1, 13) if month is None else [month]
    if quarter not in range(1, 5):
        raise ValueError(f"invalid quarter {quarter}")
    return range(3 * quarter - 2, 3 * quarter + 1)


def compute_operational_indicators(
    tables: Tables, year: int, months: Sequence[int], scope: Scope
) -> DataFrame:
    """Roll up claim counts, rejections and payments by region, month, facility and product.

    ``grain`` identifies the rollup level. Every selected region and month has a row, even without claims.
    Claims without a product are only included in the subtotals.
    """
    scope.check(tables)
    regions = (
        tables.current("locations")
        .where("location_type = 'R'")
        .selectExpr("location_id AS region_id")
    )
    if scope.region_id is not None:
        regions = regions.where(f"region_id = {literal(scope.region_id)}")
    month_spine = regions.selectExpr(
        "*", f"explode(array({', '.join(map(literal, months))})) AS month_no"
    )
    grain_key_expr = switch(
        "grain",
        {"product": "product_id", "facility": "facility_id"},
        otherwise="region_id",
    )
    return (
        _get_reportable_claims(tables, year, months, scope)
        .join(regions, "region_id")
        .unionByName(month_spine, allowMissingColumns=True)
        .rollup("region_id", "month_no", "facility_id", "product_id")
        .agg(
            *aliased_exprs(
                grain=switch(
                    "grouping_id()",
                    {0: "'product'", 1: "'facility'", 3: "'month'", 7: "'region'"},
                ),
                claim_count="count(claim_id)",
                rejected=f"count_if(status = {ClaimStatus.REJECTED})",
                paid=total("paid", where=f"status = {ClaimStatus.VALUATED}"),
            )
        )
        .where(f"{grain_key_expr} IS NOT NULL")
    )


def _get_reportable_claims(
    tables: Tables, year: int, months: Sequence[int], scope: Scope
) -> DataFrame:
    """Return the period's current claims with current related records, adding region, month, product and payment."""
    products = tables.lookup("products").selectExpr(
        "product_id", f"{IS_CLOSED} AS product_closed"
    )
    has_usable_line = f"bool_or({IS_CURRENT} AND product_closed IS NOT TRUE)"
    in_period = f"{between('date_from', date(year, 1, 1), date(year, 12, 31))} AND {is_in('month(date_from)', months)}"
    claims = scope.keep_claims(tables.current("claims").where(in_period), tables)
    line_summary = (
        tables["claim_lines"]
        .where(REPORTED_LINE)
        .join(claims, "claim_id", "left_semi")
        .join(products, "product_id", "left")
        .groupBy("claim_id")
        .agg(
            *aliased_exprs(
                product_id=f"min_by(product_id, {LINE_ORDER}) FILTER (WHERE product_id IS NOT NULL)",
                paid=total("remunerated", where=PASSED),
                usable_items=f"{has_usable_line} FILTER (WHERE kind = 'item')",
                usable_services=f"{has_usable_line} FILTER (WHERE kind = 'service')",
            )
        )
    )
    districts = (
        tables.lookup("locations")
        .where(IS_CURRENT)
        .selectExpr("location_id", "parent_id AS region_id")
    )
    return (
        claims.join(
            tables.lookup("facilities")
            .where(IS_CURRENT)
            .select("facility_id", "location_id"),
            "facility_id",
        )
        .join(districts, "location_id")
        .join(tables.current("insurees"), "insuree_id", "left_semi")
        .selectExpr(
            "claim_id",
            "status",
            "region_id",
            "month(date_from) AS month_no",
            "facility_id",
        )
        .join(line_summary, "claim_id", "left")
        .where("usable_items IS NOT FALSE AND usable_services IS NOT FALSE")
    )
