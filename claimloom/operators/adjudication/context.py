"""Enrich claims and claim lines with the reference data needed by the adjudication rules.

A *visit* is a narrow projection of a claim that is joined to its lines. A *billed line* is a claim line
enriched with the columns of its visit and its billable (its entry in the medical code catalogue).
"""

from pyspark.sql import DataFrame

from claimloom.functions.dates import IS_CLOSED, IS_CURRENT
from claimloom.functions.sql import columns, aliased_exprs
from claimloom.functions.terms import (
    INPATIENT,
    TARGET_DATE,
    category_rank,
    derived_category,
)
from claimloom.sources.tables import Tables

BILLABLE_KEY = ["kind", "billable_id"]

_SERVICE_RANK = f"IF(kind = 'service' AND NOT billable_closed, {category_rank('billable_category')}, NULL)"


def build_visits(claims: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the visit columns from the claims, plus any SQL expressions in ``extra_exprs``."""
    return claims.selectExpr(
        "claim_id",
        "insuree_id",
        "facility_id",
        "visit_type",
        "date_from",
        "date_claimed",
        f"{TARGET_DATE} AS target_date",
        f"{INPATIENT} AS inpatient",
        *extra_exprs,
    )


def with_patient(visits: DataFrame, insurees: DataFrame) -> DataFrame:
    """Add ``dob``, ``sex`` and ``insuree_closed``, which are null if the insuree is missing."""
    patients = insurees.selectExpr(
        "insuree_id", "dob", "sex", f"{IS_CLOSED} AS insuree_closed"
    )
    return visits.join(patients, "insuree_id", "left")


def with_facility(visits: DataFrame, tables: Tables) -> DataFrame:
    """Add the facility's level, care type and price lists, even if its record is closed."""
    facilities = tables.lookup("facilities").selectExpr(
        "facility_id",
        "facility_level",
        "care_type AS facility_care_type",
        "item_pricelist",
        "service_pricelist",
        "lab_pricelist",
    )
    return visits.join(facilities, "facility_id", "left")


def billables(medical_codes: DataFrame) -> DataFrame:
    """Select the catalogue columns, aliased to avoid name collisions with line and claim columns."""
    return medical_codes.selectExpr(
        "kind",
        "code_id AS billable_id",
        "code AS billable_code",
        "code_name AS billable_name",
        "category AS billable_category",
        "care_type AS billable_care_type",
        f"{IS_CLOSED} AS billable_closed",
        "price AS catalogue_price",
        "item_type",
        "package_type",
        "contents",
        "manual_price",
        "maximum_qty",
        "frequency",
        "patient_mask",
    )


def with_billable(lines: DataFrame, tables: Tables) -> DataFrame:
    """Left join each line to its billable, including closed records. Unmatched lines get nulls."""
    return lines.join(billables(tables.lookup("medical_codes")), BILLABLE_KEY, "left")


def get_billed_lines(visits: DataFrame, lines: DataFrame, tables: Tables) -> DataFrame:
    """Join claim lines to their visits and billables."""
    return with_billable(lines.join(visits, "claim_id"), tables)


def with_category(billed_lines: DataFrame) -> DataFrame:
    """Add the claim's derived ``category``. ``billed_lines`` must contain all current lines of each claim."""
    best_rank = f"min({_SERVICE_RANK}) OVER (PARTITION BY claim_id)"
    return billed_lines.withColumns(columns(category=derived_category(best_rank)))


def classify_claims(claims: DataFrame, lines: DataFrame, tables: Tables) -> DataFrame:
    """Derive each claim's care category from its billed services and length of stay."""
    services = with_billable(lines.where(f"{IS_CURRENT} AND kind = 'service'"), tables)
    ranks = services.groupBy("claim_id").agg(
        *aliased_exprs(best_rank=f"min({_SERVICE_RANK})")
    )
    return (
        build_visits(claims)
        .join(ranks, "claim_id", "left")
        .selectExpr(
            "claim_id",
            "target_date",
            "inpatient",
            f"{derived_category('best_rank')} AS category",
        )
    )
