"""Deduplicate and parse request deliveries, and resolve the claims they reference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.documents import DocumentSchema, with_parsed_document
from claimloom.functions.sql import is_in
from claimloom.operators.core.grouping import join_summary, first_row_per_key
from claimloom.sources.tables import Tables

REQUESTED_UUIDS = (
    "array_distinct(transform(array_compact(claim_uuids), uuid -> lower(uuid)))"
)


def get_pending_deliveries(tables: Tables, *request_types: str) -> DataFrame:
    """Return deliveries of requests that no earlier job has handled, optionally filtered by request type."""
    deliveries = tables["claim_requests"]
    if request_types:
        deliveries = deliveries.where(is_in("request_type", request_types))
    if "handled_requests" in tables:
        deliveries = deliveries.join(
            tables["handled_requests"], "request_id", "left_anti"
        )
    return deliveries


def read_requests(
    deliveries: DataFrame,
    schema: dict[str, DocumentSchema] | None = None,
    xml_root: str | None = None,
) -> DataFrame:
    """Deduplicate deliveries by request ID. Given a schema, parse the payload into ``body`` (null if malformed)."""
    requests = deliveries.drop("received_at").dropDuplicates(["request_id"])
    if schema is not None:
        requests = with_parsed_document(requests, "payload", schema, "body", xml_root)
    return requests.drop("payload")


def filter_requested_claims(deliveries: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the claims referenced by any delivery. For a small batch, this avoids shuffling the claims."""
    uuids = deliveries.selectExpr(
        f"explode({REQUESTED_UUIDS}) AS named_uuid"
    ).distinct()
    return claims.join(uuids, F.expr("lower(claim_uuid) = named_uuid"), "left_semi")


def claims_by_uuid(claims: DataFrame, *exprs: str) -> DataFrame:
    """Return the lowest ``claim_id`` per lowercased ``claim_uuid``, with the SQL ``exprs`` for that claim."""
    normalized = claims.selectExpr(
        "lower(claim_uuid) AS claim_uuid", "claim_id", *exprs
    )
    return first_row_per_key(normalized, ["claim_uuid"], "claim_id")


def resolve_requested_claims(
    requests: DataFrame, claims: DataFrame, *exprs: str
) -> DataFrame:
    """Return one row per request and referenced UUID, with the claim's ID and ``exprs`` (null if unmatched)."""
    requested_uuids = requests.selectExpr(
        "*", f"explode({REQUESTED_UUIDS}) AS claim_uuid"
    ).drop("claim_uuids")
    return join_summary(requested_uuids, claims_by_uuid(claims, *exprs), ["claim_uuid"])


def with_raw_request(rejections: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add the request type, sender and raw payload to each rejected request."""
    raw_requests = deliveries.select(
        "request_id", "request_type", "staff_id", "payload"
    )
    rejected_requests = raw_requests.join(
        rejections, "request_id", "left_semi"
    ).dropDuplicates(["request_id"])
    return rejections.drop("staff_id").join(rejected_requests, "request_id")


def unstored_values(requests: DataFrame, **array_exprs: str) -> DataFrame:
    """Build ``unstored_values`` rows: one per applied request, field and non-null element of the field's SQL array."""
    map_entries = ", ".join(
        f"'{field}', CAST({expr} AS ARRAY<STRING>)"
        for field, expr in array_exprs.items()
    )
    return (
        requests.selectExpr(
            "request_id", "claim_id", f"explode(map({map_entries})) AS (field, values)"
        )
        .selectExpr("request_id", "claim_id", "field", "explode(values) AS value")
        .where("value IS NOT NULL")
    )
