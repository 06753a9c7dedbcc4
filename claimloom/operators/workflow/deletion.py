"""Soft-delete claims by setting ``validity_to``."""

from pyspark.sql import DataFrame

from claimloom.functions.sql import first_match, aliased_exprs
from claimloom.functions.terms import REQUEST_SORT_KEY
from claimloom.operators.core.grouping import join_summary
from claimloom.operators.core.versions import overwrite


def validate_deletions(requested_claims: DataFrame) -> DataFrame:
    """Return ``outcome`` and ``closed_at`` per request and claim. Only the earliest request deletes a claim."""
    first_requests = requested_claims.groupBy("claim_uuid").agg(
        *aliased_exprs(first=f"min({REQUEST_SORT_KEY})")
    )
    failure_conditions = {
        "unknown": "claim_id IS NULL",
        "already_closed": "validity_to IS NOT NULL OR first.request_id <> request_id",
    }
    return join_summary(requested_claims, first_requests, ["claim_uuid"]).selectExpr(
        "request_id",
        "claim_uuid",
        "claim_id",
        f"{first_match(failure_conditions, 'deleted')} AS outcome",
        "IF(claim_id IS NULL, NULL, coalesce(validity_to, first.requested_at)) AS closed_at",
    )


def soft_delete_claims(claims: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Set ``validity_to`` on deleted claims without removing any rows."""
    deleted = outcomes.where("outcome = 'deleted'").selectExpr(
        "claim_id", "closed_at AS validity_to"
    )
    return overwrite(claims, deleted, ["claim_id"])
