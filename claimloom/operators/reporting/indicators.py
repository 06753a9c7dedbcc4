"""Dashboard indicators. A claim's period is the Ethiopian month of its current version's ``validity_from``."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.codes import ClaimStatus
from claimloom.functions.dates import IS_CURRENT, ethiopian_period
from claimloom.functions.money import percent, ratio, total
from claimloom.functions.sql import columns, literal, aliased_exprs, is_in
from claimloom.functions.terms import ASKED_VALUE
from claimloom.operators.adjudication.context import BILLABLE_KEY, billables
from claimloom.operators.core.grouping import join_summary
from claimloom.sources.tables import Tables

LOCATION_PERIOD_KEY = ["location_id", "period_year", "period_month"]

# Grouping columns for each time grain. The timestamp grain splits each month by distinct validity_from.
_GRAINS = {
    "month": ["period_year", "period_month"],
    "timestamp": ["period_year", "period_month", "validity_from"],
}


def with_location_and_period(claims: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``LOCATION_PERIOD_KEY`` columns and ``facility_level``, keeping only claims at current facilities."""
    facilities = tables.lookup("facilities").where(IS_CURRENT)
    facility_locations = facilities.select(
        "facility_id", "location_id", "facility_level"
    )
    return _with_period(claims).join(facility_locations, "facility_id")


def current_claims_with_location_and_period(tables: Tables) -> DataFrame:
    """Apply ``with_location_and_period`` to the current claims."""
    return with_location_and_period(tables.current("claims"), tables)


def facility_visits(tables: Tables) -> DataFrame:
    """Count the entered, checked and processed claims per district."""
    visits = current_claims_with_location_and_period(tables).where(
        is_in(
            "status", [ClaimStatus.ENTERED, ClaimStatus.CHECKED, ClaimStatus.PROCESSED]
        )
    )
    return visits.groupBy("location_id").agg(*aliased_exprs(visits="count(*)"))


def claim_outcomes(
    tables: Tables,
    grain: str,
    paid_status: int = ClaimStatus.PROCESSED,
    outstanding_status: int = ClaimStatus.VALUATED,
) -> DataFrame:
    """Return the count and amount of paid, outstanding and rejected claims by district, facility level and period."""
    outcomes = {
        "paid": (
            f"status = {literal(paid_status)} AND remunerated IS NOT NULL",
            "remunerated",
        ),
        "outstanding": (
            f"status = {literal(outstanding_status)} AND remunerated IS NULL",
            "approved",
        ),
        "rejected": (f"status = {ClaimStatus.REJECTED}", "claimed"),
    }
    measures = {}
    for outcome, (condition, amount_column) in outcomes.items():
        measures[f"{outcome}_count"] = f"count_if({condition})"
        measures[f"{outcome}_amount"] = total(amount_column, where=condition)
    return (
        current_claims_with_location_and_period(tables)
        .groupBy("location_id", "facility_level", *_period_columns(grain))
        .agg(*aliased_exprs(**measures))
    )


def referred_patients(tables: Tables, grain: str) -> DataFrame:
    """Compute the percentage of referred patients per district and period, using only claims with an end date."""
    return (
        current_claims_with_location_and_period(tables)
        .where("date_to IS NOT NULL")
        .groupBy("location_id", *_period_columns(grain), "insuree_id")
        .agg(*aliased_exprs(was_referred="bool_or(refer_from_id IS NOT NULL)"))
        .groupBy("location_id", *_period_columns(grain))
        .agg(*aliased_exprs(patients="count(*)", referred="count_if(was_referred)"))
        .withColumns(columns(referred_pct=percent("referred", "patients")))
    )


def medicines_per_encounter(tables: Tables, grain: str) -> DataFrame:
    """Count claims with drugs and their drug lines per district and period, and compute average lines per claim."""
    drugs = _current_billables(tables).where("kind = 'item' AND item_type = 'D'")
    return (
        tables.current("claim_lines")
        .join(drugs, BILLABLE_KEY, "left_semi")
        .groupBy("claim_id")
        .count()
        .join(current_claims_with_location_and_period(tables), "claim_id")
        .groupBy("location_id", *_period_columns(grain))
        .agg(
            *aliased_exprs(
                encounters="count(*)",
                medicines="sum(count)",
                average=ratio("sum(count)", "count(*)"),
            )
        )
        .join(_location_names(tables), "location_id")
        .select(
            "location_id",
            *_period_columns(grain),
            "location_name",
            "encounters",
            "medicines",
            "average",
        )
    )


def top_billables(
    tables: Tables, grain: str, limit: int = 10, per_location: bool = False
) -> DataFrame:
    """Rank per-period item and service totals by district name, then by descending cost.

    Return the first ``limit`` rows overall, or per district if ``per_location`` is set.
    """
    items_and_services = _current_billables(tables).where("kind IN ('item', 'service')")
    measures = {
        "frequency": "count(*)",
        "total_quantity": total("qty_provided"),
        "total_price": total("price_asked"),
        "total_cost": total(ASKED_VALUE),
    }
    totals = (
        tables.current("claim_lines")
        .drop("validity_from")
        .join(
            current_claims_with_location_and_period(tables).select(
                "claim_id", "location_id", *_period_columns(grain)
            ),
            "claim_id",
        )
        .groupBy("location_id", *_period_columns(grain), *BILLABLE_KEY)
        .agg(*aliased_exprs(**measures))
        .join(items_and_services.select(*BILLABLE_KEY, "billable_name"), BILLABLE_KEY)
        .join(_location_names(tables), "location_id")
    )
    sort_keys = [
        F.asc_nulls_last("location_name"),
        F.desc("total_cost"),
        "location_id",
        *_period_columns(grain),
        *BILLABLE_KEY,
    ]
    if per_location:
        window = Window.partitionBy("location_id").orderBy(*sort_keys)
    else:
        totals = totals.orderBy(*sort_keys).limit(limit)
        window = Window.orderBy(*sort_keys)
    dimensions = (
        "location_id",
        "location_name",
        *_period_columns(grain),
        *BILLABLE_KEY,
        "billable_name",
    )
    ranked = totals.select(
        F.row_number().over(window).alias("row_no"), *dimensions, *measures
    )
    return ranked.where(F.col("row_no") <= limit)


def member_utilization_rate(tables: Tables, grain: str) -> DataFrame:
    """Compute active insurees with a claim as a percentage of insured members, per family village and period.

    Each member is counted once per active family policy in the denominator.
    """
    active_insurees = (
        tables.current("insurees")
        .where("status = 'AC' AND family_closed IS NOT TRUE")
        .selectExpr("insuree_id", "family_id", "family_village_id AS location_id")
        .dropna()
    )
    policy_counts = (
        tables.current("policy_members")
        .where("policy_status = 2")
        .groupBy("family_id")
        .agg(*aliased_exprs(policies="count(DISTINCT policy_id)"))
    )
    insured_members = join_summary(
        active_insurees, policy_counts, ["family_id"], "inner"
    )
    return (
        _with_period(tables.current("claims"))
        .join(active_insurees, "insuree_id")
        .groupBy("location_id", *_period_columns(grain))
        .agg(*aliased_exprs(visitors="count(DISTINCT insuree_id)"))
        .join(
            insured_members.groupBy("location_id").agg(
                *aliased_exprs(members="sum(policies)")
            ),
            "location_id",
        )
        .withColumns(columns(utilization_pct=percent("visitors", "members")))
    )


def contracted_facilities(tables: Tables, as_of: date) -> DataFrame:
    """Count current facilities with a contract ending on or after ``as_of``, per contracting location."""
    locations = (
        tables.lookup("locations")
        .groupBy(*aliased_exprs(location_code="code"))
        .agg(*aliased_exprs(location_name="min_by(location_name, location_id)"))
    )
    return (
        tables.current("facilities")
        .selectExpr("facility_id", "inline(contracts)")
        .where(f"end_date >= {literal(as_of)}")
        .join(locations, "location_code")
        .groupBy("location_code", "location_name")
        .agg(*aliased_exprs(facility_count="count(DISTINCT facility_id)"))
    )


def _period_columns(grain: str) -> list[str]:
    if grain not in _GRAINS:
        raise ValueError(f"unknown grain {grain}; use one of {', '.join(_GRAINS)}")
    return _GRAINS[grain]


def _with_period(claims: DataFrame) -> DataFrame:
    return claims.withColumns(columns(**ethiopian_period("validity_from")))


def _current_billables(tables: Tables) -> DataFrame:
    return billables(tables.lookup("medical_codes").where(IS_CURRENT))


def _location_names(tables: Tables) -> DataFrame:
    return tables.lookup("locations").select("location_id", "location_name")
