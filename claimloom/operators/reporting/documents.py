"""Denormalised claim documents for printing or search indexing."""

from pyspark.sql import DataFrame

from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.sql import columns, aliased_exprs
from claimloom.functions.terms import LINE_ORDER, REQUEST_SORT_KEY
from claimloom.operators.adjudication.context import with_billable
from claimloom.operators.core.grouping import join_summary
from claimloom.operators.core.requests import REQUESTED_UUIDS
from claimloom.operators.reporting.labels import (
    DIAGNOSIS_PREFIXES,
    with_diagnosis_codes,
    with_labels,
)
from claimloom.sources.tables import Tables

_LINE_STRUCT = (
    "struct(kind, billable_code AS code, qty_provided, price_asked, explanation, lab)"
)
_RETURN_TYPES = """array_compact(sort_array(transform(return_log, (entry, place) ->
    struct(entry.returned_at IS NULL AS undated, entry.returned_at, place, entry.return_type))).return_type)"""


def claim_documents(
    claims: DataFrame, lines: DataFrame, pending_requests: DataFrame, tables: Tables
) -> DataFrame:
    """Build a nested document per claim: labels, diagnoses, current lines, return history and first pending request."""
    lines_by_claim = (
        with_billable(lines.where(IS_CURRENT).repartition("claim_id"), tables)
        .groupBy("claim_id")
        .agg(
            *aliased_exprs(
                billed=f"sort_array(collect_list(struct({LINE_ORDER}, {_LINE_STRUCT} AS line))).line"
            )
        )
    )
    earliest_requests = (
        pending_requests.selectExpr(
            "requested_at", "request_id", f"explode({REQUESTED_UUIDS}) AS uuid"
        )
        .groupBy("uuid")
        .agg(*aliased_exprs(pending_request_id=f"min({REQUEST_SORT_KEY}).request_id"))
    )
    claims_with_request = join_summary(
        claims.withColumns(columns(uuid="lower(claim_uuid)")),
        earliest_requests,
        ["uuid"],
    )
    return (
        with_diagnosis_codes(with_labels(claims_with_request, tables), tables)
        .join(lines_by_claim, "claim_id", "left")
        .selectExpr(
            "claim_id",
            "claim_uuid",
            "code",
            "status",
            "facility_code",
            "facility_name",
            "admin_name",
            "date_from",
            "date_to",
            "date_claimed",
            "visit_type",
            "guarantee",
            "claimed",
            "explanation",
            "insuree_number",
            "coalesce(insuree_name, '') AS insuree_name",
            f"array_compact(array({', '.join(f'{prefix}_code' for prefix in DIAGNOSIS_PREFIXES)})) AS diagnoses",
            "coalesce(billed, array()) AS billed",
            f"coalesce({_RETURN_TYPES}, array()) AS return_types",
            "pending_request_id",
        )
    )
