"""Jobs that adjudicate claims and maintain the ledger."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from claimloom.codes import ClaimStatus
from claimloom.functions.sql import columns, first_match, literal, aliased_exprs
from claimloom.functions.terms import REQUEST_SORT_KEY
from claimloom.operators.adjudication import recording
from claimloom.operators.adjudication.decisions import (
    Batch,
    Decisions,
    Selection,
    adjudicate,
    select_batch,
    validate_batch,
)
from claimloom.operators.adjudication.ledger import (
    CORRECTION_COLUMNS,
    apply_ledger_corrections,
    find_corrections,
    build_ledger_rows,
    post_ledger,
)
from claimloom.operators.adjudication.replay import ClaimRows, replay_steps
from claimloom.operators.adjudication.totals import settle_claims, settle_lines
from claimloom.operators.core.grouping import semi_join, join_summary
from claimloom.operators.core.identifiers import highest_id
from claimloom.operators.core.requests import (
    REQUESTED_UUIDS,
    claims_by_uuid,
    resolve_requested_claims,
)
from claimloom.operators.core.versions import (
    LINE_KEY,
    build_version_history,
    overwrite,
    revise_claims,
    revise_lines,
    with_archive_ids,
)
from claimloom.operators.intake import admission
from claimloom.operators.intake.components import build_component_rows
from claimloom.operators.intake.forms import resolve_forms
from claimloom.operators.workflow.runs import run_statistics, aggregate_run_counts
from claimloom.plans.defaults import RUN_TIMESTAMP
from claimloom.plans.requests import RequestJob
from claimloom.rules import DEFAULT_RULES, Rules
from claimloom.sources import payloads
from claimloom.sources.outputs import JobOutput
from claimloom.sources.schemas import conform_to_schema
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables

ENTERED_FILTER = f"status = {ClaimStatus.ENTERED}"
CHECKED_FILTER = f"status = {ClaimStatus.CHECKED}"

_DECISION_COLUMNS = (
    "claim_id",
    "new_status AS status",
    "rejection_reason",
    "category",
    "lines_passed",
    "lines_rejected",
    f"IF({recording.ACCEPTED}, approved_value, NULL) AS approved",
    "deducted",
    "paid AS covered",
)
_REQUESTER_EXPRS = {
    "submitted_by": "IF(request_type = 'submit', staff_id, NULL)",
    "processed_by": "IF(request_type = 'process', staff_id, NULL)",
}


def validate_claims(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batch: Selection = ENTERED_FILTER,
    rules: Rules = DEFAULT_RULES,
    in_order: bool = False,
) -> DataFrame:
    """Run the rejection rules on a batch, by default against stored history only.

    Updates ``claim_lines`` and ``claims`` in place and writes ``errors``. Returns each line's rejection reason.
    """
    tables = Tables(spark, source)
    with JobOutput(tables, output, "validate_claims") as job:
        selected_batch = select_batch(tables, batch)
        claims, lines = job.take_out(selected_batch.claims, "claims", "claim_lines")
        decisions = validate_batch(
            replace(selected_batch, lines=lines), tables, rules, in_order
        )
        rejected_claims = decisions.claims.where(
            f"NOT {recording.ACCEPTED}"
        ).selectExpr(
            "claim_id", f"{ClaimStatus.REJECTED} AS status", "rejection_reason"
        )
        job.put_back("claim_lines", overwrite(lines, decisions.lines, LINE_KEY))
        job.put_back("claims", overwrite(claims, rejected_claims))
        job.replace("errors", decisions.errors())
    return decisions.lines.selectExpr(
        "kind", "line_id", "claim_id", "coalesce(rejection_reason, 0) AS reason"
    )


def validate_claims_in_order(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batch: Selection = ENTERED_FILTER,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate claims in target date order, so that each accepted claim counts as history for later ones."""
    return validate_claims(
        spark, source, output, batch=batch, rules=rules, in_order=True
    )


def submit_claims(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batch: Selection = ENTERED_FILTER,
    at: datetime = RUN_TIMESTAMP,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Submit claims in target date order: validate, assign products, price, and reserve usage against limits.

    Writes new versions to ``claims`` and ``claim_lines``, along with ``claim_ledger``, ``errors`` and
    ``run_statistics``. Returns each claim's decision, approved amount, and the portion covered by its policies.
    """
    tables = Tables(spark, source)
    with JobOutput(tables, output, "submit_claims") as job:
        changes = _adjudicate_and_write(
            job, select_batch(tables, batch), rules, at, recording.submission
        )
    return changes.selectExpr(*_DECISION_COLUMNS)


def process_claims(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batch: Selection = CHECKED_FILTER,
    at: datetime = RUN_TIMESTAMP,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Process claims in target date order: price and value their lines, post to the ledger and set the final status.

    Writes the same datasets as ``submit_claims``. Returns each claim's status and amounts.
    """
    tables = Tables(spark, source)
    with JobOutput(tables, output, "process_claims") as job:
        selected_batch = replace(select_batch(tables, batch), keeps_category="true")
        changes = _adjudicate_and_write(
            job, selected_batch, rules, at, recording.processing, with_values=True
        )
    remunerated_expr = f"{recording.REMUNERATED} AS remunerated"
    return changes.selectExpr(
        "claim_id",
        "new_status AS status",
        "deducted",
        "paid AS approved",
        remunerated_expr,
    )


def deliver_reviews(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Mark reviews as delivered, re-adjudicate the claims with their reviewed values, and replace their ledger rows.

    Covers claims referenced by ``deliver_review`` requests and claims whose review ``apply_reviews`` submitted.
    ``at`` defaults to the latest timestamp of these requests. Outputs and return value match ``submit_claims``.
    """
    with RequestJob(spark, source, output, "deliver_reviews", "deliver_review") as job:
        tables = job.tables
        requested_claims = materialize(
            resolve_requested_claims(job.requests(), job.named_claims())
        )
        job.quarantine(
            requested_claims.where("claim_id IS NULL").withColumns(
                columns(outcome="'unknown'")
            )
        )
        pending_reviews = requested_claims.select("claim_id", "requested_at")
        if "submitted_reviews" in tables:
            pending_reviews = pending_reviews.unionByName(
                tables["submitted_reviews"].select("claim_id", "requested_at")
            )
            job.replace("submitted_reviews", tables["submitted_reviews"].where("false"))
        at = (
            at
            or pending_reviews.selectExpr("max(requested_at)").first()[0]
            or RUN_TIMESTAMP
        )
        changes = _adjudicate_and_write(
            job,
            select_batch(tables, pending_reviews),
            rules,
            at,
            recording.review_delivery,
            revive=False,
        )
    return changes.selectExpr(*_DECISION_COLUMNS)


def enter_and_submit_claims(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Enter JSON claims and submit them immediately in request order, storing only their adjudicated state.

    Appends to ``claims``, ``claim_lines``, ``claim_components`` and ``claim_ledger``, and writes ``errors``
    and ``run_statistics``. Returns each request's outcome and, if its claim was entered, the claim's decision.
    """
    with RequestJob(spark, source, output, "enter_and_submit_claims", "enter") as job:
        tables = job.tables
        forms = resolve_forms(
            job.requests(payloads.get_claim_form_layout(rules)), tables
        )
        validated_forms = materialize(admission.validate_entries(forms, tables, rules))
        job.quarantine(validated_forms.where("NOT accepted"))
        job.extend(
            "unstored_values",
            admission.get_unstored_claim_values(validated_forms.where("accepted")),
        )
        entries = materialize(admission.build_new_entries(validated_forms, tables))
        job.extend("claim_components", build_component_rows(entries, tables))
        claims = admission.build_new_claims(validated_forms)
        lines = admission.to_line_rows(entries)

        request_times = validated_forms.select("claim_id", "requested_at")
        sort_keys = validated_forms.selectExpr(
            "claim_id", f"{REQUEST_SORT_KEY} AS turn"
        )
        stored_claims = tables["claims"].selectExpr("*", "false AS in_batch")
        decisions = adjudicate(
            Batch(claims.join(sort_keys, "claim_id"), lines, stored_claims),
            tables,
            rules,
        )
        decisions = replace(
            decisions,
            claims=materialize(decisions.claims.join(request_times, "claim_id")),
        )
        changes = recording.submission(decisions.claims)
        line_changes = recording.build_line_changes(decisions.lines, request_times)
        job.extend(
            "claim_lines",
            conform_to_schema(
                build_version_history(lines, line_changes, LINE_KEY), "claim_lines"
            ),
        )
        job.extend(
            "claims",
            conform_to_schema(
                build_version_history(claims, changes, ["claim_id"]), "claims"
            ),
        )
        postings = decisions.postings.join(request_times, "claim_id")
        job.extend(
            "claim_ledger",
            build_ledger_rows(
                postings, highest_id(tables, "claim_ledger"), "requested_at"
            ),
        )
        _write_run_reports(job, decisions, changes)
    outcomes = validated_forms.selectExpr(
        "request_id", "outcome", "IF(accepted, claim_id, NULL) AS claim_id"
    )
    return outcomes.join(changes, "claim_id", "left").selectExpr(
        "request_id", "outcome", *_DECISION_COLUMNS
    )


def apply_run_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply submit and process requests in order, adjudicating each referenced claim regardless of its current status.

    Writes the same datasets as ``submit_claims``, with ``errors`` and ``run_statistics`` per request, and records who
    submitted or processed each claim in ``claim_runs``. Returns the outcome per request and claim UUID.
    """
    with RequestJob(
        spark, source, output, "apply_run_requests", "submit", "process"
    ) as job:
        claims = job.named_claims(only=["claim_id", "claim_uuid", "insuree_id"])
        uuids = (
            job.requests()
            .selectExpr("*", f"posexplode({REQUESTED_UUIDS}) AS (place, claim_uuid)")
            .drop("claim_uuids")
        )
        requested_claims = materialize(
            join_summary(uuids, claims_by_uuid(claims, "insuree_id"), ["claim_uuid"])
        )
        job.quarantine(
            requested_claims.where("claim_id IS NULL").withColumns(
                columns(outcome="'unknown'")
            )
        )
        steps = requested_claims.where("claim_id IS NOT NULL").withColumns(
            columns(turn="struct(requested_at, request_id, place)")
        )

        stored_rows = ClaimRows(
            *job.take_out(claims, "claims", "claim_lines", "claim_ledger")
        )
        revised_rows, step_results, errors = replay_steps(
            steps, stored_rows, job.tables, rules
        )
        for table, rows in vars(revised_rows).items():
            job.put_back(table, rows)
        job.replace("errors", errors)
        accepted_claims = step_results.where(recording.ACCEPTED).withColumnRenamed(
            "new_status", "status"
        )
        all_requests = accepted_claims.unionByName(
            job.requests().select("request_id"), allowMissingColumns=True
        )
        job.replace("run_statistics", aggregate_run_counts(all_requests, "request_id"))
        job.extend(
            "claim_runs", conform_to_schema(steps, "claim_runs", **_REQUESTER_EXPRS)
        )
    outcome_conditions = {
        "unknown": "claim_id IS NULL",
        "rejected": f"NOT {recording.ACCEPTED}",
        "submitted": "request_type = 'submit'",
    }
    return requested_claims.join(
        step_results.drop("request_type"), ["request_id", "claim_id"], "left"
    ).select(
        "request_id",
        "claim_uuid",
        *aliased_exprs(
            outcome=first_match(outcome_conditions, "processed"),
            from_status="stored.status",
            to_status="new_status",
            reason="IF(claim_id IS NULL, NULL, coalesce(rejection_reason, 0))",
            approved=f"IF(request_type = 'submit' AND {recording.ACCEPTED}, approved_value, paid)",
            deducted="deducted",
            covered="paid",
        ),
    )


def settle_batch(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batch: Selection = f"status = {ClaimStatus.PROCESSED}",
    ratio: Decimal = Decimal("0.85"),
    extra: Decimal | DataFrame = Decimal(0),
) -> DataFrame:
    """Settle processed claims in a payment run that pays ``ratio`` of their value plus ``extra`` per claim.

    ``extra`` is either a fixed amount for every claim or a DataFrame with ``claim_id`` and ``extra`` columns.
    Updates ``claim_lines`` and ``claims`` in place. Writes and returns each claim's ``settlement``.
    """
    tables = Tables(spark, source)
    with JobOutput(tables, output, "settle_batch") as job:
        claims, lines = job.take_out(
            select_batch(tables, batch).claims, "claims", "claim_lines"
        )
        settled_lines = materialize(settle_lines(claims, lines, ratio))
        job.put_back(
            "claim_lines",
            overwrite(lines, settled_lines.select(*LINE_KEY, "remunerated"), LINE_KEY),
        )
        job.replace("settlement", settle_claims(claims, settled_lines, ratio, extra))
        totals = job.read("settlement").drop("line_count", "lines_remunerated")
        job.put_back("claims", overwrite(claims, totals))
    return job.read("settlement")


def repair_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Reconcile ``claim_ledger`` with the lines of finalized claims; write and return the ``corrections``."""
    tables = Tables(spark, source)
    with JobOutput(tables, output, "repair_ledger") as job:
        job.replace(
            "corrections",
            find_corrections(
                tables["claims"], tables["claim_lines"], tables["claim_ledger"]
            ),
        )
        corrections = job.read("corrections")
        (ledger,) = job.take_out(corrections, "claim_ledger")
        job.put_back(
            "claim_ledger", apply_ledger_corrections(ledger, corrections, tables, at)
        )
    return corrections.select(*CORRECTION_COLUMNS)


def _adjudicate_and_write(
    job: JobOutput,
    batch: Batch,
    rules: Rules,
    at: datetime,
    build_changes: Callable[[DataFrame], DataFrame],
    *,
    with_values: bool = False,
    revive: bool = True,
) -> DataFrame:
    """Adjudicate stored claims, write their new versions, and return the claim changes from ``build_changes``."""
    tables = job.tables
    claims, lines, ledger = job.take_out(
        batch.claims, "claims", "claim_lines", "claim_ledger"
    )
    eligible_lines = lines
    if not revive:
        # Exclude the lines of rejected claims. A claim without lines cannot be accepted, so they stay rejected and post nothing.
        eligible_lines = semi_join(
            lines, batch.claims.where(f"status <> {ClaimStatus.REJECTED}"), "claim_id"
        )
    decisions = adjudicate(replace(batch, lines=eligible_lines), tables, rules)
    claims_with_archive_ids = with_archive_ids(
        decisions.claims.withColumns(columns(requested_at=literal(at))), tables
    )
    decisions = replace(decisions, claims=materialize(claims_with_archive_ids))
    changes = build_changes(decisions.claims)
    version_metadata = decisions.claims.select("claim_id", "requested_at", "archive_id")
    line_changes = recording.build_line_changes(
        decisions.lines, version_metadata, str(with_values)
    )
    job.put_back(
        "claim_lines",
        revise_lines(lines, line_changes, highest_id(tables, "claim_lines")),
    )
    job.put_back("claims", revise_claims(claims, changes, tables))
    job.put_back(
        "claim_ledger",
        post_ledger(
            ledger,
            decisions.postings,
            version_metadata,
            highest_id(tables, "claim_ledger"),
        ),
    )
    _write_run_reports(job, decisions, changes)
    return changes


def _write_run_reports(
    job: JobOutput, decisions: Decisions, changes: DataFrame
) -> None:
    statuses = changes.selectExpr("claim_id", "new_status AS status")
    job.replace("errors", decisions.errors())
    job.replace("run_statistics", run_statistics(statuses, decisions.lines))
