"""Authorize requests against the sender's facility scope and claim status permissions."""

from pyspark.sql import DataFrame

from claimloom.codes import ClaimStatus
from claimloom.functions.sql import (
    columns,
    first_match,
    null_as_false,
    aliased_exprs,
    is_in,
)
from claimloom.operators.core.grouping import join_summary
from claimloom.operators.core.requests import (
    REQUESTED_UUIDS,
    claims_by_uuid,
    read_requests,
)
from claimloom.sources import payloads
from claimloom.sources.tables import Tables

_WORKFLOW_REQUEST_TYPES = ("submit", "process", "change_status", "return", "resubmit")
_CLAIM_REQUEST_TYPES = (
    *_WORKFLOW_REQUEST_TYPES,
    "attach",
    "update_attachment",
    "delete_attachment",
)
_FORM_REQUEST_TYPES = ("xml", "enter")

# No permission exists for the reimbursed status, so it is exempt from the check.
_GUARDED_STATUSES = [
    status for status in ClaimStatus if status != ClaimStatus.REIMBURSED
]


def judge_senders(
    raw_requests: DataFrame, claims: DataFrame, tables: Tables
) -> DataFrame:
    """Return the facility and authorization ``outcome`` for each request and claim UUID.

    ``claim_uuid`` is an empty string for requests that reference no claim.
    """
    requested_claims = read_requests(raw_requests).selectExpr(
        "request_id",
        "request_type",
        "staff_id",
        f"explode_outer({REQUESTED_UUIDS}) AS claim_uuid",
    )
    requests_with_facility = (
        join_summary(
            requested_claims,
            claims_by_uuid(claims, "facility_id", "status"),
            ["claim_uuid"],
        )
        .join(_extract_facility_and_status(raw_requests, tables), "request_id", "left")
        .withColumns(
            columns(
                facility_id=f"IF({is_in('request_type', _CLAIM_REQUEST_TYPES)}, facility_id, stated_facility_id)"
            )
        )
    )
    logins = tables.current("staff").where("staff_role IN ('user', 'technical')")
    districts = (
        tables.lookup("locations")
        .where("location_type = 'D'")
        .selectExpr("location_id", "code AS district")
    )

    in_scope = "coalesce(login.facility_id = facility_id, array_contains(login.location_codes, district))"
    denial_conditions = (
        f"{is_in(status_col, _GUARDED_STATUSES)} AND NOT {null_as_false(f'array_contains(login.statuses, {status_col})')}"
        for status_col in ("status", "asked_status")
    )
    outcome_conditions = {
        "no_login": "login IS NULL",
        "allowed": f"NOT {is_in('request_type', _CLAIM_REQUEST_TYPES + _FORM_REQUEST_TYPES)}",
        "unknown": "facility_id IS NULL",
        "out_of_scope": f"login.staff_role = 'user' AND NOT {null_as_false(in_scope)}",
        "status_denied": f"{is_in('request_type', _WORKFLOW_REQUEST_TYPES)} AND ({' OR '.join(denial_conditions)})",
    }
    return (
        requests_with_facility.join(
            logins.selectExpr("staff_id", "struct(*) AS login"), "staff_id", "left"
        )
        .join(
            tables.lookup("facilities").select("facility_id", "location_id"),
            "facility_id",
            "left",
        )
        .join(districts, "location_id", "left")
        .selectExpr(
            "request_id",
            "coalesce(claim_uuid, '') AS claim_uuid",
            "staff_id",
            "facility_id",
            f"{first_match(outcome_conditions, 'allowed')} AS outcome",
        )
    )


def filter_authorized_requests(
    raw_requests: DataFrame, auth_results: DataFrame
) -> DataFrame:
    """Return deduplicated requests that are at least partly authorized.

    Unauthorized claim UUIDs are removed; the remaining UUIDs keep their order.
    """
    allowed_uuids = (
        auth_results.where("outcome = 'allowed'")
        .groupBy("request_id")
        .agg(*aliased_exprs(allowed="collect_list(claim_uuid)"))
    )
    requests = raw_requests.dropDuplicates(["request_id"]).join(
        allowed_uuids, "request_id"
    )
    return requests.withColumns(
        columns(claim_uuids=f"array_intersect({REQUESTED_UUIDS}, allowed)")
    ).drop("allowed")


def _extract_facility_and_status(raw_requests: DataFrame, tables: Tables) -> DataFrame:
    """Extract the facility from parseable claim forms and the target status from parseable status changes."""

    def parse_requests(request_type: str, *parse_args: object) -> DataFrame:
        return read_requests(
            raw_requests.where(is_in("request_type", [request_type])), *parse_args
        )

    status_requests = parse_requests("change_status", payloads.STATUS_CHANGE)
    forms = parse_requests("enter", payloads.CLAIM_FORM)
    xml_claims = parse_requests("xml", payloads.XML_CLAIM, payloads.XML_ROOT)
    payload_values = (
        status_requests.selectExpr(
            "request_id", "STRING(NULL) AS code", "body.status AS asked_status"
        )
        .union(forms.selectExpr("request_id", "body.facility_code", "NULL"))
        .union(xml_claims.selectExpr("request_id", "body.Details.HFCode", "NULL"))
    )
    facilities = (
        tables.current("facilities")
        .groupBy("code")
        .agg(*aliased_exprs(stated_facility_id="min(facility_id)"))
    )
    return join_summary(payload_values, facilities.dropna(), ["code"]).drop("code")
