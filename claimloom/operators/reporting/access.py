"""Row-level access control for claims.

Each claim belongs to three *scopes*: global (``everywhere``), its facility and its district. Logins are granted
scopes and statuses, so access is resolved with an equi-join instead of a cross join of logins and claims.
"""

from pyspark.sql import DataFrame

from claimloom.codes import ClaimStatus
from claimloom.functions.money import total
from claimloom.functions.sql import aliased_exprs
from claimloom.sources.tables import Tables

_GRANTED_SCOPES = """CASE
    WHEN staff_role = 'technical' THEN array('everywhere')
    WHEN staff_role = 'user' AND facility_id IS NOT NULL THEN array(concat('facility ', facility_id))
    WHEN staff_role = 'user' THEN transform(array_distinct(location_codes), code -> concat('district ', code))
    END"""


def get_active_logins(tables: Tables) -> DataFrame:
    """Return the current staff records whose role can log in."""
    return tables.current("staff").where(
        "staff_role IN ('user', 'technical', 'anonymous')"
    )


def claims_visible_to(claims: DataFrame, login: DataFrame, tables: Tables) -> DataFrame:
    """Return the claims that a single login is authorised to view."""
    visible_claims = _with_scopes(claims, tables).join(
        _expand_grants(login), ["scope", "status"], "left_semi"
    )
    return visible_claims.select(claims.columns)


def summarise_visibility(claims: DataFrame, tables: Tables) -> DataFrame:
    """Return the claim count, facility count and total claimed amount visible to each login."""
    facility_status_totals = claims.groupBy("facility_id", "status").agg(
        *aliased_exprs(claims="count(*)", claimed="sum(claimed)")
    )
    return (
        _expand_grants(get_active_logins(tables))
        .join(_with_scopes(facility_status_totals, tables), ["scope", "status"], "left")
        .groupBy("staff_id")
        .agg(
            *aliased_exprs(
                claim_count="coalesce(sum(claims), 0)",
                facility_count="count(DISTINCT facility_id)",
                claimed=total("claimed"),
            )
        )
    )


def _expand_grants(staff: DataFrame) -> DataFrame:
    """Explode grants into one row per login, scope and status. The reimbursed status is never granted."""
    statuses_expr = f"array_except(statuses, array({ClaimStatus.REIMBURSED}))"
    return staff.selectExpr(
        "staff_id", "statuses", f"explode_outer({_GRANTED_SCOPES}) AS scope"
    ).selectExpr("staff_id", "scope", f"explode_outer({statuses_expr}) AS status")


def _with_scopes(df: DataFrame, tables: Tables) -> DataFrame:
    districts = tables.lookup("locations").where("location_type = 'D'")
    scopes_expr = "array('everywhere', concat('facility ', facility_id), concat('district ', district))"
    return (
        df.join(
            tables.lookup("facilities").select("facility_id", "location_id"),
            "facility_id",
            "left",
        )
        .join(
            districts.selectExpr("location_id", "code AS district"),
            "location_id",
            "left",
        )
        .selectExpr(*df.columns, f"explode({scopes_expr}) AS scope")
    )
