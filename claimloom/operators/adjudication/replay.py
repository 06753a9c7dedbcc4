"""Replay submit and process requests in order, including multiple requests for the same claim.

A *step* is one request applied to one claim. All steps are adjudicated in a single batch, each as a separate claim,
and their results are then chained into successive versions of the requested claims. The number of Spark jobs is
therefore independent of the number of requests and of how often they reference the same claim or family.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.sql import columns
from claimloom.operators.adjudication import recording
from claimloom.operators.adjudication.decisions import Batch, adjudicate
from claimloom.operators.adjudication.ledger import post_ledger_by_step
from claimloom.operators.core.identifiers import highest_id
from claimloom.operators.core.ordering import last_of, sum_of, with_running_aggregates
from claimloom.operators.core.versions import (
    revise_claims,
    revise_lines,
    with_archive_ids,
)
from claimloom.operators.workflow.runs import count_lines_per_claim
from claimloom.rules import Rules
from claimloom.sources.scratch import run_concurrently, materialize
from claimloom.sources.splitting import ClaimSplitter
from claimloom.sources.tables import Tables


@dataclass(frozen=True)
class ClaimRows:
    """All versions of a set of claims, their lines and their ledger rows."""

    claims: DataFrame
    claim_lines: DataFrame
    claim_ledger: DataFrame

    def staged(self) -> "ClaimRows":
        tasks = (lambda df=df: materialize(df) for df in vars(self).values())
        return ClaimRows(*run_concurrently(self.claims.sparkSession, *tasks))


def replay_steps(
    steps: DataFrame, claim_rows: ClaimRows, tables: Tables, rules: Rules
) -> tuple[ClaimRows, DataFrame, DataFrame]:
    """Apply all steps and return the updated claim rows, each step's verdict and each step's errors.

    ``steps`` must have ``request_id``, ``request_type``, ``requested_at``, ``claim_id``, ``insuree_id`` and ``turn``.
    """
    rows, batch_steps = run_concurrently(
        tables.spark,
        claim_rows.staged,
        lambda: materialize(_to_batch_steps(steps, tables)),
    )
    first_steps = batch_steps.where("previous_step IS NULL")
    _batch_claims, other_claims = ClaimSplitter(first_steps).split(tables["claims"])
    batch = Batch(
        claims=rows.claims.join(first_steps.select("claim_id", "turn"), "claim_id"),
        lines=rows.claim_lines,
        stored=other_claims.selectExpr("*", "false AS in_batch"),
        steps=batch_steps.select(
            "claim_id", "insuree_id", "step_id", "previous_step", "turn", "finishes"
        ),
    )
    decisions = adjudicate(batch, tables, rules)
    outcomes = materialize(
        _key_by_step(decisions.claims).join(batch_steps.drop("insuree_id"), "step_id")
    )
    claim_changes = materialize(_record_outcomes(_with_previous_status(outcomes)))

    claim_requests = batch_steps.selectExpr(
        "step_id AS claim_id", "request_id", "requested_at", "archive_id", "finishes"
    )
    line_changes = recording.build_line_changes(
        decisions.lines, claim_requests, "finishes"
    )
    updated_dfs = run_concurrently(
        tables.spark,
        lambda: revise_claims(rows.claims, claim_changes, tables),
        lambda: revise_lines(
            rows.claim_lines, line_changes, highest_id(tables, "claim_lines")
        ),
        lambda: post_ledger_by_step(
            rows.claim_ledger,
            decisions.postings,
            outcomes,
            highest_id(tables, "claim_ledger"),
        ),
    )
    verdicts = claim_changes.join(
        _key_by_step(count_lines_per_claim(decisions.lines)), "step_id", "left"
    )
    errors = batch_steps.select("step_id", "claim_id", "request_id").join(
        _key_by_step(decisions.errors()), "step_id"
    )
    return ClaimRows(*updated_dfs), verdicts, errors.drop("step_id")


def _to_batch_steps(steps: DataFrame, tables: Tables) -> DataFrame:
    """Convert steps to the ``Batch`` format.

    A claim's first step is keyed by ``claim_id``. Later steps use ``archive_id``, which never collides with a claim ID.
    """
    projected = steps.select(
        "request_id", "request_type", "requested_at", "claim_id", "insuree_id", "turn"
    )
    ordered = with_running_aggregates(
        with_archive_ids(projected, tables),
        ["claim_id"],
        ["turn"],
        earlier=sum_of("1"),
        previous_step=last_of("archive_id"),
    )
    step_columns = columns(
        step_id="IF(earlier IS NULL, claim_id, archive_id)",
        previous_step="IF(earlier = 1, claim_id, previous_step)",
        finishes="request_type = 'process'",
    )
    return ordered.withColumns(step_columns).drop("earlier")


def _key_by_step(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("claim_id", "step_id")


def _with_previous_status(outcomes: DataFrame) -> DataFrame:
    """Set each step's ``stored.status`` to the claim status produced by the previous step, if any."""
    previous_statuses = _record_outcomes(outcomes).selectExpr(
        "step_id AS previous_step", "new_status AS status_left"
    )
    stored = F.col("stored").withField(
        "status", F.coalesce("status_left", "stored.status")
    )
    later_steps = (
        outcomes.join(previous_statuses, "previous_step")
        .withColumn("stored", stored)
        .drop("status_left")
    )
    return outcomes.where("previous_step IS NULL").unionByName(later_steps)


def _record_outcomes(outcomes: DataFrame) -> DataFrame:
    return recording.submission(outcomes.where("NOT finishes")).unionByName(
        recording.processing(outcomes.where("finishes")), allowMissingColumns=True
    )
