"""Validation of restore requests, which replace a rejected claim with a new one."""

from pyspark.sql import DataFrame

from claimloom.codes import ClaimStatus
from claimloom.functions.sql import columns, first_match, aliased_exprs
from claimloom.functions.terms import REQUEST_ORDER
from claimloom.operators.core.grouping import join_summary
from claimloom.operators.core.ordering import sum_of, with_running_aggregates
from claimloom.operators.core.requests import claims_by_uuid
from claimloom.sources.scratch import materialize

SOURCE_UNKNOWN = "restore_uuid IS NOT NULL AND restored_from_id IS NULL"
SOURCE_NOT_REJECTED = f"source_status <> {ClaimStatus.REJECTED}"


def with_restore_source(forms: DataFrame, claims: DataFrame) -> DataFrame:
    """Add each form's ``restore_uuid``, plus ``restored_from_id`` and ``source_status`` for the matching claim."""
    source_claims = claims_by_uuid(claims, "status").toDF(
        "restore_uuid", "restored_from_id", "source_status"
    )
    return join_summary(
        forms.withColumns(columns(restore_uuid="lower(nullif(body.restore, ''))")),
        source_claims,
        ["restore_uuid"],
    )


def with_prior_restore_count(
    forms: DataFrame, claims: DataFrame, limit: int, valid_condition: str
) -> DataFrame:
    """Add ``earlier_restores``, the number of stored claims and earlier forms that restore the same source claim.

    Forms that satisfy ``valid_condition`` succeed in request order until ``limit`` is reached.
    """
    source_key = ["restored_from_id"]
    stored_counts = (
        claims.dropna(subset=source_key)
        .groupBy(*source_key)
        .agg(*aliased_exprs(stored="count(*)"))
    )
    attempts = forms.dropna(subset=source_key).select(
        *source_key,
        *REQUEST_ORDER,
        *aliased_exprs(counts=f"IF({valid_condition}, 1, 0)"),
    )
    restore_counts = (
        join_summary(
            with_running_aggregates(
                attempts, source_key, REQUEST_ORDER, tried=sum_of("counts")
            ),
            stored_counts,
            source_key,
        )
        .fillna(0, ["stored", "tried"])
        .selectExpr(
            "request_id",
            f"greatest(stored, least(stored + tried, {int(limit)})) AS earlier_restores",
        )
    )
    return forms.join(restore_counts, "request_id", "left")


def check_restores(forms: DataFrame, claims: DataFrame, limit: int) -> DataFrame:
    """Return the outcome of each restore request, ignoring all other claim entry rules."""
    restore_forms = with_restore_source(forms, claims).where("restore_uuid IS NOT NULL")
    staged = materialize(
        restore_forms.select(
            *REQUEST_ORDER, "restore_uuid", "restored_from_id", "source_status"
        )
    )
    outcome = first_match(
        {
            "unknown": SOURCE_UNKNOWN,
            "not_rejected": SOURCE_NOT_REJECTED,
            "limit_reached": f"earlier_restores >= {int(limit)}",
        },
        "allowed",
    )
    return with_prior_restore_count(
        staged, claims, limit, f"NOT {SOURCE_NOT_REJECTED}"
    ).selectExpr(
        "request_id",
        "restored_from_id AS source_id",
        "earlier_restores",
        f"{outcome} AS outcome",
    )
