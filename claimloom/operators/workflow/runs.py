"""Run statistics: claim and line counts by outcome."""

from pyspark.sql import DataFrame

from claimloom.codes import LINE_KINDS, LineStatus, ClaimStatus
from claimloom.functions.sql import aliased_exprs
from claimloom.operators.core.grouping import join_summary

_OUTCOME_STATUSES = (
    ClaimStatus.CHECKED,
    ClaimStatus.PROCESSED,
    ClaimStatus.VALUATED,
    ClaimStatus.REJECTED,
    ClaimStatus.FLAGGED,
)
_LINE_COUNT_EXPRS = {
    f"{kind}s_{line_status.name.lower()}": f"count_if(kind = '{kind}' AND status = {line_status})"
    for kind in LINE_KINDS
    for line_status in LineStatus
}


def run_statistics(run_claims: DataFrame, lines: DataFrame, *run_key: str) -> DataFrame:
    """Count claims by ``status`` and their lines by kind and status, per run or overall if no key is given."""
    return aggregate_run_counts(
        join_summary(run_claims, count_lines_per_claim(lines), ["claim_id"]), *run_key
    )


def count_lines_per_claim(lines: DataFrame) -> DataFrame:
    """Count each claim's lines by kind and status."""
    return lines.groupBy("claim_id").agg(*aliased_exprs(**_LINE_COUNT_EXPRS))


def aggregate_run_counts(claims_with_counts: DataFrame, *run_key: str) -> DataFrame:
    """Aggregate run statistics from claims that already have the ``count_lines_per_claim`` columns."""
    return claims_with_counts.groupBy(*run_key).agg(
        *aliased_exprs(
            submitted="count(claim_id)",
            **{
                status.name.lower(): f"count_if(status = {status})"
                for status in _OUTCOME_STATUSES
            },
            **{name: f"coalesce(sum({name}), 0)" for name in _LINE_COUNT_EXPRS},
        )
    )


def compute_transition_statistics(transitions: DataFrame) -> DataFrame:
    """Count total, accepted and refused transitions per request, with accepted ones broken down by target status."""
    is_accepted = "outcome = 'moved'"
    status_count_exprs = {
        status.name.lower(): f"count_if({is_accepted} AND to_status = {status})"
        for status in _OUTCOME_STATUSES
    }
    return transitions.groupBy("request_id").agg(
        *aliased_exprs(
            named="count(*)",
            moved=f"count_if({is_accepted})",
            refused=f"count_if(NOT {is_accepted})",
            **status_count_exprs,
        )
    )
