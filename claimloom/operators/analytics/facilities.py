"""Facility comparisons by volume, rejections, prices and patient feedback."""

from pyspark.sql import DataFrame

from claimloom.codes import ClaimStatus
from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.money import percent, ratio, total
from claimloom.functions.sql import columns, aliased_exprs, is_in
from claimloom.functions.terms import ASKED_VALUE, IS_ACTIVE, PASSED
from claimloom.operators.adjudication.context import (
    BILLABLE_KEY,
    get_billed_lines,
    build_visits,
    with_billable,
    with_facility,
)
from claimloom.operators.adjudication.pricing import with_list_price
from claimloom.sources.tables import Tables


def build_facility_scorecard(
    claims: DataFrame, lines: DataFrame, tables: Tables
) -> DataFrame:
    """Return volume, amounts, median processing days and regional payment rank for each current facility."""
    # The median is computed from a frequency table of processing days, so it is exact without sorting claims.
    rejected_count = f"count_if(status = {ClaimStatus.REJECTED})"
    claim_stats = (
        claims.groupBy(
            "facility_id", *aliased_exprs(days="datediff(date_processed, date_claimed)")
        )
        .agg(
            *aliased_exprs(
                claims="count(*)", rejected=rejected_count, claimed="sum(claimed)"
            )
        )
        .groupBy("facility_id")
        .agg(
            *aliased_exprs(
                claim_count="sum(claims)",
                claimed=total("claimed"),
                rejected_pct=percent("sum(rejected)", "sum(claims)"),
                median_days="percentile(days, 0.5, claims)",
            )
        )
    )
    patient_counts = claims.groupBy("facility_id").agg(
        *aliased_exprs(patients="count(DISTINCT insuree_id)")
    )
    paid_claims = claims.where(
        is_in("status", [ClaimStatus.VALUATED, ClaimStatus.REIMBURSED])
    )
    payments = (
        lines.where(f"{PASSED} AND {IS_ACTIVE} AND remunerated IS NOT NULL")
        .join(paid_claims.select("claim_id", "facility_id"), "claim_id")
        .groupBy("facility_id")
        .agg(*aliased_exprs(paid=total("remunerated")))
    )
    regions = tables.lookup("locations").selectExpr(
        "location_id", "parent_id AS region_id"
    )
    measures = (
        "claim_count",
        "patients",
        "claimed",
        "rejected_pct",
        "paid",
        "median_days",
    )
    rank = "rank() OVER (PARTITION BY region_id ORDER BY paid DESC)"
    return (
        claim_stats.join(patient_counts, "facility_id")
        .join(payments, "facility_id", "left")
        .fillna(0, "paid")
        .join(
            tables.lookup("facilities")
            .where(IS_CURRENT)
            .select("facility_id", "location_id"),
            "facility_id",
        )
        .join(regions, "location_id", "left")
        .selectExpr("facility_id", "region_id", *measures, f"{rank} AS paid_rank")
    )


def top_rejected_billables(
    claims: DataFrame, lines: DataFrame, tables: Tables, limit: int
) -> DataFrame:
    """Return each district's top (billable, reason) pairs by rejected amount, with their share of its total."""
    facility_locations = (
        tables.lookup("facilities").select("facility_id", "location_id").dropna()
    )
    rank = "row_number() OVER (PARTITION BY location_id ORDER BY refused DESC, kind, billable_id, reason)"
    return (
        lines.where(f"{IS_CURRENT} AND rejection_reason <> 0")
        .join(claims.select("claim_id", "facility_id"), "claim_id")
        .join(facility_locations, "facility_id")
        .groupBy(
            "location_id", *BILLABLE_KEY, *aliased_exprs(reason="rejection_reason")
        )
        .agg(
            *aliased_exprs(
                line_count="count(*)",
                claim_count="count(DISTINCT claim_id)",
                refused=total(ASKED_VALUE),
            )
        )
        .withColumns(
            columns(
                row_no=rank, all_refused="sum(refused) OVER (PARTITION BY location_id)"
            )
        )
        .where(f"row_no <= {int(limit)}")
        .selectExpr(
            "location_id",
            "row_no",
            *BILLABLE_KEY,
            "reason",
            "line_count",
            "claim_count",
            "refused",
            f"{percent('refused', 'all_refused')} AS share_pct",
        )
    )


def compute_overbilling(
    claims: DataFrame, lines: DataFrame, tables: Tables
) -> DataFrame:
    """Compute how far billed prices exceed list prices as of the visit date, per facility and quarter."""
    billed_lines = with_facility(
        get_billed_lines(build_visits(claims), lines.where(IS_CURRENT), tables), tables
    )
    return (
        with_list_price(billed_lines, tables)
        .where("listed AND list_price > 0")
        .groupBy(
            "facility_id", *aliased_exprs(quarter_start="trunc(target_date, 'quarter')")
        )
        .agg(
            *aliased_exprs(
                line_count="count(*)",
                overpriced_lines="count_if(price_asked > list_price)",
                excess=total(
                    "qty_provided * (price_asked - list_price)",
                    where="price_asked > list_price",
                ),
                price_index=percent(
                    f"sum({ASKED_VALUE})", "sum(qty_provided * list_price)"
                ),
            )
        )
    )


def summarise_feedback(
    claims: DataFrame, lines: DataFrame, tables: Tables
) -> DataFrame:
    """Aggregate patient feedback per facility and count claims for drugs that the patient did not receive."""
    responses = claims.where("feedback IS NOT NULL").selectExpr(
        "claim_id", "facility_id", "feedback.*"
    )
    undelivered_drug_claims = (
        with_billable(lines.where(f"{IS_ACTIVE} AND kind = 'item'"), tables)
        .where("item_type = 'D'")
        .join(responses.where("NOT drug_received"), "claim_id", "left_semi")
        .selectExpr("claim_id", "true AS undelivered")
        .distinct()
    )
    return (
        responses.join(undelivered_drug_claims, "claim_id", "left")
        .groupBy("facility_id")
        .agg(
            *aliased_exprs(
                responses="count(*)",
                mean_assessment=ratio("sum(assessment)", "count(assessment)"),
                care_rendered_pct=percent(
                    "count_if(care_rendered)", "count(care_rendered)"
                ),
                payment_asked_pct=percent(
                    "count_if(payment_asked)", "count(payment_asked)"
                ),
                drugs_not_received="count(undelivered)",
            )
        )
    )
