"""Jobs that apply workflow requests: status transitions, returns, deletions, marks, feedback and reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from claimloom.codes import ClaimStatus
from claimloom.functions.sql import columns, first_match, aliased_exprs, is_in
from claimloom.operators.core.identifiers import highest_id
from claimloom.operators.core.requests import (
    resolve_requested_claims,
    filter_requested_claims,
    get_pending_deliveries,
    read_requests,
    with_raw_request,
)
from claimloom.operators.core.versions import (
    revise_claims,
    revise_lines,
    with_archive_ids,
)
from claimloom.operators.intake.components import upsert_components
from claimloom.operators.workflow import authorization, feedback, moves, reviews, runs
from claimloom.operators.workflow.deletion import soft_delete_claims, validate_deletions
from claimloom.plans.requests import RequestJob
from claimloom.rules import DEFAULT_RULES, Rules
from claimloom.sources import payloads
from claimloom.sources.outputs import JobOutput
from claimloom.sources.schemas import conform_to_schema
from claimloom.sources.scratch import materialize
from claimloom.sources.splitting import ClaimSplitter
from claimloom.sources.tables import Tables


def authorize_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Check each pending request against its sender's facility, districts and status permissions.

    Writes authorized requests to ``claim_requests``, so that downstream jobs process only those,
    and the rest to ``quarantine``. Writes and returns the ``verdicts`` per request and UUID.
    """
    tables = Tables(spark, source)
    with JobOutput(tables, output, "authorize_requests") as job:
        deliveries = get_pending_deliveries(tables)
        claims = filter_requested_claims(deliveries, tables.current("claims"))
        job.replace("verdicts", authorization.judge_senders(deliveries, claims, tables))
        job.replace(
            "claim_requests",
            authorization.filter_authorized_requests(deliveries, job.read("verdicts")),
        )
        job.replace(
            "quarantine",
            with_raw_request(
                job.read("verdicts").where("outcome <> 'allowed'"), deliveries
            ),
        )
    return job.read("verdicts")


def change_claim_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    diversions: Sequence[Column] = (),
) -> DataFrame:
    """Apply claim status transitions, rejecting invalid ones and flagging suspicious claims.

    Writes ``claims`` and per-request ``run_statistics``. Returns the outcome per request and claim.
    """
    with RequestJob(
        spark, source, output, "change_claim_status", "change_status"
    ) as job:
        tables = job.tables
        claims = job.take_out_named_claims()
        requests = job.requests(payloads.STATUS_CHANGE)
        transitions = materialize(
            moves.build_status_transitions(
                requests, claims, tables["checkins"], rules, diversions
            )
        )
        outcomes = materialize(moves.replay_transitions(transitions))
        job.put_back(
            "claims",
            revise_claims(
                claims,
                moves.build_status_changes(outcomes.where("outcome = 'moved'")),
                tables,
            ),
        )
        job.quarantine(outcomes.where("outcome <> 'moved'"))
        job.replace("run_statistics", runs.compute_transition_statistics(outcomes))
    return outcomes.select(
        "request_id", "claim_uuid", "outcome", "from_status", "to_status"
    )


def return_claims(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply return and resubmit requests, logging every accepted transition.

    Writes ``claims`` and ``return_log``. Returns the outcome per request and claim, with its log entry.
    """
    with RequestJob(
        spark, source, output, "return_claims", "return", "resubmit"
    ) as job:
        tables = job.tables
        claims = job.take_out_named_claims()
        requests = job.requests(payloads.RETURN)
        transitions = materialize(moves.build_return_transitions(requests, claims))
        outcomes = materialize(moves.replay_transitions(transitions))
        job.quarantine(outcomes.where("outcome <> 'moved'"))
        log_entries = materialize(
            moves.with_log_entries(outcomes.where("outcome = 'moved'"))
        )
        job.replace("return_log", moves.return_log(tables["claims"], log_entries))
        job.put_back(
            "claims",
            revise_claims(claims, moves.build_return_changes(log_entries), tables),
        )
    outcome_cols = ("request_id", "claim_uuid", "outcome")
    rejected = outcomes.where("outcome <> 'moved'").select(*outcome_cols)
    return log_entries.select(
        *outcome_cols, *moves.RETURN_LOG_FIELDS, "log_length"
    ).unionByName(rejected, allowMissingColumns=True)


def flag_claims(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Preview which claims awaiting the facility head would be flagged instead of checked."""
    tables = Tables(spark, source)
    is_awaiting_head = is_in(
        "status", [ClaimStatus.SUBMITTED_TO_HEAD, ClaimStatus.RESUBMITTED_TO_HEAD]
    )
    claims_with_flags = moves.with_flags(
        tables.current("claims").where(is_awaiting_head), tables["checkins"], rules
    )
    return claims_with_flags.select(
        "claim_id", "checkin_count", "over_amount", "next_status"
    )


def delete_claims(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Soft-delete the requested rows in ``claims``, leaving their lines and ledger rows unchanged.

    Returns the outcome per request and UUID.
    """
    with RequestJob(spark, source, output, "delete_claims", "delete") as job:
        claims = job.take_out_named_claims(closed_too=True)
        outcomes = materialize(
            validate_deletions(
                resolve_requested_claims(job.requests(), claims, "validity_to")
            )
        )
        job.put_back("claims", soft_delete_claims(claims, outcomes))
        job.quarantine(outcomes.where("outcome <> 'deleted'"))
    return outcomes


def mark_claims(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Select, skip or bypass claims for review, and skip or bypass their patient feedback.

    Writes ``claims`` and closes ``prompts``. Returns each marked claim with its final statuses.
    """
    with RequestJob(
        spark,
        source,
        output,
        "mark_claims",
        *feedback.REVIEW_MARKS,
        *feedback.FEEDBACK_MARKS,
    ) as job:
        claims = job.take_out_named_claims()
        marks = _quarantine_invalid_requests(
            job, feedback.resolve_mark_requests(job.requests(), claims)
        )
        job.put_back(
            "claims",
            revise_claims(claims, feedback.build_mark_changes(marks), job.tables),
        )
        _close_prompts(job, marks.where("new_feedback IS NOT NULL"))
    return feedback.summarise_marks(marks)


def assign_feedback_officers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Select claims for patient feedback and prompt an officer who serves the patient's village.

    Writes ``claims`` and appends to ``prompts``. Returns the outcome per request and claim.
    """
    with RequestJob(
        spark, source, output, "assign_feedback_officers", "select_feedback"
    ) as job:
        claims = job.take_out_named_claims()
        outcomes = materialize(
            feedback.find_officers(job.requests(), claims, job.tables)
        )
        prompts = outcomes.where("outcome = 'prompted'").drop("outcome")
        job.put_back(
            "claims",
            revise_claims(claims, feedback.build_prompt_changes(prompts), job.tables),
        )
        job.extend(
            "prompts",
            conform_to_schema(prompts, "prompts", validity_from="requested_at"),
        )
        job.quarantine(outcomes.where("outcome <> 'prompted'"))
    return outcomes.select(
        "request_id", "claim_uuid", "outcome", "officer_id", "phone", "prompt_date"
    )


def deliver_feedback(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Record patient feedback in ``claims`` and close the corresponding prompts.

    Writes and returns ``feedback``, which has one row per claim with a response.
    """
    with RequestJob(spark, source, output, "deliver_feedback", "feedback") as job:
        claims = job.take_out_named_claims()
        responses = _quarantine_invalid_requests(
            job,
            resolve_requested_claims(job.requests(payloads.FEEDBACK), claims, "prompt"),
        )
        job.replace(
            "feedback", feedback.merge_feedback(job.tables.current("claims"), responses)
        )
        job.put_back(
            "claims",
            revise_claims(
                claims, feedback.build_feedback_changes(responses), job.tables
            ),
        )
        _close_prompts(job, responses)
    return job.read("feedback")


def apply_reviews(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge medical reviews into ``claim_lines``, ``claim_components`` and ``claims``, updating approved totals.

    Submitted reviews are appended to ``submitted_reviews``, which ``deliver_reviews`` uses to rebuild their
    ledger rows. Returns each reviewed claim as of its latest review.
    """
    with RequestJob(spark, source, output, "apply_reviews", "review") as job:
        tables = job.tables
        claims = job.take_out_named_claims()
        lines, components = job.take_out_lines(claims)
        requests = resolve_requested_claims(
            job.requests(payloads.REVIEW), claims, "status", "review_status"
        )
        valid_requests = _quarantine_invalid_requests(
            job, with_archive_ids(requests, tables)
        )
        job.extend(
            "submitted_reviews",
            conform_to_schema(
                valid_requests.where("body.submit_review"), "submitted_reviews"
            ),
        )
        reviewed_lines = materialize(
            reviews.join_review_lines(valid_requests, lines, components)
        )
        job.put_back(
            "claim_components", upsert_components(components, reviewed_lines, tables)
        )
        line_changes = reviews.build_line_changes(reviewed_lines)
        job.put_back(
            "claim_lines",
            revise_lines(lines, line_changes, highest_id(tables, "claim_lines")),
        )
        outcomes = reviews.with_review_outcomes(valid_requests, line_changes, lines)
        job.extend("unstored_values", reviews.find_overflowing_totals(outcomes))
        job.put_back(
            "claims",
            revise_claims(claims, reviews.build_claim_changes(outcomes), tables),
        )
    return reviews.summarize_reviewed_claims(outcomes)


def run_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Count the stored claims and lines referenced by each submit, process or status request, by outcome."""
    tables = Tables(spark, source)
    deliveries = tables["claim_requests"].where(
        "request_type IN ('submit', 'process', 'change_status')"
    )
    claims = materialize(
        filter_requested_claims(deliveries, tables.current("claims")).select(
            "claim_id", "claim_uuid", "status"
        )
    )
    requested_claims = resolve_requested_claims(
        read_requests(deliveries), claims, "status"
    )
    all_requests = deliveries.select(
        "request_id", *aliased_exprs(claim_id="NULL", status="NULL")
    )
    run_claims = requested_claims.select(all_requests.columns).unionByName(all_requests)
    return runs.run_statistics(
        run_claims, ClaimSplitter(claims).pick(tables["claim_lines"]), "request_id"
    )


def _close_prompts(job: RequestJob, closing_requests: DataFrame) -> None:
    if "prompts" in job.tables:
        (prompts,) = job.take_out(closing_requests, "prompts")
        job.put_back("prompts", feedback.close_open_prompts(prompts, closing_requests))


def _quarantine_invalid_requests(job: RequestJob, asked: DataFrame) -> DataFrame:
    """Quarantine requests with a malformed payload or unknown claim UUID, and return the valid ones."""
    is_malformed = "body IS NULL" if "body" in asked.columns else "false"
    outcome = first_match(
        {"unreadable": is_malformed, "unknown": "claim_id IS NULL"}, "applied"
    )
    outcomes = materialize(asked.withColumns(columns(outcome=outcome)))
    job.quarantine(outcomes.where("outcome <> 'applied'"))
    return outcomes.where("outcome = 'applied'")
