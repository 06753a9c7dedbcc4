"""Batch versions of the claim entry form's lookups: previous claims, insurees and officers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import IS_CURRENT, FIRST_VALID_DAY, LAST_VALID_DAY
from claimloom.functions.sql import aliased_exprs
from claimloom.functions.text import FULL_NAME
from claimloom.operators.core.grouping import semi_join, join_summary, first_row_per_key
from claimloom.operators.core.ordering import with_row_number
from claimloom.operators.core.temporal import join_as_of
from claimloom.operators.reporting.labels import build_diagnosis_lookup
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables

INSUREE_DIAGNOSIS_KEY = ["insuree_number", "diagnosis_code"]


def with_insuree_diagnosis_key(claims: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``INSUREE_DIAGNOSIS_KEY`` columns.

    Only claims with a current insuree, a non-null insuree number and a current main diagnosis are kept.
    """
    insuree_numbers = (
        tables.current("insurees").select("insuree_id", "insuree_number").dropna()
    )
    diagnoses = build_diagnosis_lookup(tables).where("diagnosis_current")
    return claims.join(insuree_numbers, "insuree_id").join(diagnoses, "diagnosis_id")


def same_diagnosis_claims(keyed_claims: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the claims matching ``lookup_keys`` on ``INSUREE_DIAGNOSIS_KEY``, numbered oldest first per key."""
    claims = keyed_claims.select("claim_id", "date_claimed", *INSUREE_DIAGNOSIS_KEY)
    matched = materialize(semi_join(claims, lookup_keys, *INSUREE_DIAGNOSIS_KEY))
    numbered = with_row_number(
        matched, INSUREE_DIAGNOSIS_KEY, ["date_claimed", "claim_id"], "number"
    )
    return join_summary(
        numbered, matched.groupBy(*INSUREE_DIAGNOSIS_KEY).count(), INSUREE_DIAGNOSIS_KEY
    ).selectExpr(
        "claim_id",
        *INSUREE_DIAGNOSIS_KEY,
        "CAST(number AS INT) AS visit_no",
        "number = count AS is_latest",
    )


def lookup_insurees(
    lookup_keys: DataFrame, insurees: DataFrame, date_expr: str
) -> DataFrame:
    """Add the current ``full_name`` and the ``home_facility_id`` as of ``date_expr`` for each ``insuree_number``."""
    join_key = ["insuree_number"]
    insurees = insurees.dropna(subset=join_key)
    names = (
        insurees.where(IS_CURRENT)
        .groupBy(*join_key)
        .agg(*aliased_exprs(name=f"min_by({FULL_NAME}, insuree_id)"))
    )
    versions = insurees.selectExpr(
        *join_key,
        "insuree_id",
        "home_facility_id",
        "validity_from",
        "validity_to",
        f"struct({FIRST_VALID_DAY}, {LAST_VALID_DAY}) AS days",
    )
    # Many insurees can share a placeholder number. Deduplicate by number and validity range,
    # since the as-of join can only select the lowest insuree_id in each such group.
    deduplicated = first_row_per_key(versions, [*join_key, "days"], "insuree_id").drop(
        "days"
    )
    return join_summary(
        join_as_of(
            lookup_keys, deduplicated, join_key, date_expr, preference="insuree_id"
        ),
        names,
        join_key,
    ).selectExpr(
        *lookup_keys.columns, "coalesce(name, '') AS full_name", "home_facility_id"
    )


def search_officers(staff: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Search officer codes and names by case-insensitive literal substring, returning one row per term and match."""
    search_columns = ("code", "last_name", "other_names")
    term = F.explode(F.lit(list(dict.fromkeys(terms))).cast("array<string>")).alias(
        "term"
    )
    return (
        staff.where("staff_role = 'officer'")
        .select(term, "staff_id", *search_columns)
        .where(
            " OR ".join(
                f"contains(lower({name}), lower(term))" for name in search_columns
            )
        )
    )
