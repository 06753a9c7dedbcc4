"""Lookups that resolve a claim's foreign keys to codes and names, including those of closed records."""

from pyspark.sql import DataFrame

from claimloom.functions.dates import IS_CLOSED, IS_CURRENT
from claimloom.functions.text import FULL_NAME
from claimloom.sources.tables import Tables

DIAGNOSIS_PREFIXES = (
    "diagnosis",
    "diagnosis_1",
    "diagnosis_2",
    "diagnosis_3",
    "diagnosis_4",
)


def with_labels(claims: DataFrame, tables: Tables) -> DataFrame:
    """Add the code, name and validity flag of each claim's facility, administrator and insuree."""
    facilities = tables.lookup("facilities").selectExpr(
        "facility_id",
        "code AS facility_code",
        "facility_name",
        f"{IS_CURRENT} AS facility_current",
    )
    admins = tables.lookup("staff").selectExpr(
        "staff_id AS admin_id",
        "code AS admin_code",
        "last_name AS admin_name",
        f"{IS_CLOSED} AS admin_closed",
    )
    insurees = tables["insurees"].selectExpr(
        "insuree_id",
        "insuree_number",
        f"{FULL_NAME} AS insuree_name",
        f"{IS_CURRENT} AS insuree_current",
    )
    return (
        claims.join(insurees, "insuree_id", "left")
        .join(facilities, "facility_id", "left")
        .join(admins, "admin_id", "left")
    )


def build_diagnosis_lookup(tables: Tables) -> DataFrame:
    """Return ``diagnosis_id``, ``diagnosis_code`` and ``diagnosis_current`` for every diagnosis."""
    return (
        tables.lookup("medical_codes")
        .where("kind = 'diagnosis'")
        .selectExpr(
            "code_id AS diagnosis_id",
            "code AS diagnosis_code",
            f"{IS_CURRENT} AS diagnosis_current",
        )
    )


def with_diagnosis_codes(claims: DataFrame, tables: Tables) -> DataFrame:
    """Add a ``<prefix>_code`` column for each prefix in ``DIAGNOSIS_PREFIXES``."""
    diagnoses = build_diagnosis_lookup(tables).drop("diagnosis_current")
    for prefix in DIAGNOSIS_PREFIXES:
        claims = claims.join(
            diagnoses.toDF(f"{prefix}_id", f"{prefix}_code"), f"{prefix}_id", "left"
        )
    return claims
