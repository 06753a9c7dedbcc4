"""Claim status transitions: status changes, returns and resubmissions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.codes import ClaimStatus
from claimloom.functions.sql import (
    columns,
    first_match,
    null_as_false,
    literal,
    aliased_exprs,
)
from claimloom.functions.terms import REQUEST_ORDER, is_allowed_transition
from claimloom.operators.core.grouping import (
    join_summary,
    get_max_group_rows,
    split_off_large_groups,
)
from claimloom.operators.core.ordering import with_row_number
from claimloom.operators.core.requests import resolve_requested_claims
from claimloom.operators.core.temporal import with_trailing_total
from claimloom.operators.core.versions import build_patches
from claimloom.rules import Rules
from claimloom.sources.scratch import materialize

# Claim columns carried on each transition, and the fields of a return log entry.
TRANSITION_CLAIM_COLUMNS = (
    "status",
    "insuree_id",
    "facility_id",
    "date_from",
    "claimed",
)
RETURN_LOG_FIELDS = ("return_type", "predefined_reason", "reason", "returned_at")

# Replaying a block copies its status array once per step, so cap the block size.
_MAX_BLOCK_STEPS = 1000

_ALL_STATUSES_EXPR = f"sequence(0, {max(ClaimStatus)})"


def with_flags(claims: DataFrame, checkins: DataFrame, rules: Rules) -> DataFrame:
    """Add ``checkin_count``, ``over_amount``, and the ``next_status`` resulting from a transition to checked."""
    checkin_events = checkins.selectExpr(
        "insuree_id", "CAST(checked_in_at AS DATE) AS day", "1L AS amount"
    )
    is_suspicious = f"over_amount OR checkin_count >= {rules.flag_checkins}"
    return (
        with_trailing_total(
            claims,
            checkin_events,
            "insuree_id",
            "date_from",
            "checkin_count",
            rules.flag_days,
        )
        .withColumns(
            columns(
                over_amount=null_as_false(f"claimed > {literal(rules.flag_amount)}")
            )
        )
        .withColumns(
            columns(
                next_status=f"IF({is_suspicious}, {ClaimStatus.FLAGGED}, {ClaimStatus.CHECKED})"
            )
        )
    )


def build_status_transitions(
    requests: DataFrame,
    claims: DataFrame,
    checkins: DataFrame,
    rules: Rules,
    status_overrides: Sequence[Column] = (),
) -> DataFrame:
    """Build one status transition per parsed request and referenced claim.

    Each row has the requested status (``asked``), the effective target status (``landing``), and a ``refusal``
    if it fails regardless of the claim's status. The first non-null value in ``status_overrides`` replaces the
    target status. Returns and resubmissions need no rejection code and are not flagged.
    """
    is_status_change = "request_type = 'change_status'"
    failure_conditions = {
        "unreadable": "body IS NULL",
        "code_required": f"{is_status_change} AND body.status = {ClaimStatus.REJECTED} AND coalesce(body.rejection_code, 0) = 0",
        "unknown": "claim_id IS NULL",
    }
    target_status = F.coalesce(
        *status_overrides,
        F.expr(
            f"IF({is_status_change} AND asked = {ClaimStatus.CHECKED}, next_status, asked)"
        ),
    )
    return (
        resolve_requested_claims(
            requests,
            with_flags(claims, checkins, rules),
            *TRANSITION_CLAIM_COLUMNS,
            "checkin_count",
            "next_status",
        )
        .withColumns(
            columns(asked="body.status", refusal=first_match(failure_conditions))
        )
        .withColumn("landing", target_status)
    )


def build_return_transitions(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Build transitions for parsed returns and resubmissions.

    Similar to ``build_status_transitions``, but the target status is never overridden.
    """
    failure_conditions = {"unreadable": "body IS NULL", "unknown": "claim_id IS NULL"}
    stored_log_expr = "coalesce(array_compact(return_log), array()) AS stored_log"
    return resolve_requested_claims(
        requests, claims, "status", stored_log_expr
    ).withColumns(
        columns(
            asked="body.status",
            landing="body.status",
            refusal=first_match(failure_conditions),
        )
    )


def replay_transitions(transitions: DataFrame) -> DataFrame:
    """Replay transitions in request order, adding ``outcome``, ``from_status`` and ``to_status``.

    Both status columns are null for transitions with a ``refusal``.
    """
    effect_expr = f"transform({_ALL_STATUSES_EXPR}, s -> IF({is_allowed_transition('s', 'asked')}, landing, s))"
    steps = transitions.where("refusal IS NULL").withColumns(
        columns(effect=effect_expr)
    )
    is_allowed = is_allowed_transition("from_status", "asked")
    replayed = _with_from_status(steps, REQUEST_ORDER).selectExpr(
        *transitions.columns,
        f"IF({is_allowed}, 'moved', 'illegal') AS outcome",
        "from_status",
        f"IF({is_allowed}, landing, from_status) AS to_status",
    )
    invalid = transitions.where("refusal IS NOT NULL").withColumns(
        columns(outcome="refusal")
    )
    return replayed.unionByName(invalid, allowMissingColumns=True)


def build_status_changes(accepted_transitions: DataFrame) -> DataFrame:
    """Build claim patches from accepted status change requests."""
    is_rejected = f"to_status = {ClaimStatus.REJECTED}"
    return accepted_transitions.select(
        "claim_id",
        *REQUEST_ORDER,
        *build_patches(status="to_status"),
        *build_patches(
            is_rejected,
            rejection_reason="body.rejection_code",
            rejection_note="body.rejection_note",
        ),
    )


def with_log_entries(accepted_transitions: DataFrame) -> DataFrame:
    """Add ``RETURN_LOG_FIELDS`` and the resulting ``log_length`` to accepted returns and resubmissions."""
    entry_cols = aliased_exprs(
        return_type="to_status",
        predefined_reason="IF(request_type = 'resubmit', 0, body.predefined_reason)",
        reason="body.reason",
        returned_at="requested_at",
        log_length="CAST(size(stored_log) + number AS INT)",
    )
    return with_row_number(
        accepted_transitions, ["claim_id"], REQUEST_ORDER, "number"
    ).select("*", *entry_cols)


def build_return_changes(log_entries: DataFrame) -> DataFrame:
    """Build patches that set each transition's status and the return log up to and including its entry."""
    sorted_entries_expr = f"sort_array(collect_list(struct(log_length, struct({', '.join(RETURN_LOG_FIELDS)}) AS entry))).entry"
    entries_by_claim = log_entries.groupBy("claim_id").agg(
        *aliased_exprs(added=sorted_entries_expr)
    )
    cumulative_log_expr = "slice(concat(stored_log, added), 1, log_length)"
    return join_summary(log_entries, entries_by_claim, ["claim_id"]).select(
        "claim_id",
        *REQUEST_ORDER,
        *build_patches(status="to_status", return_log=cumulative_log_expr),
    )


def return_log(claims: DataFrame, log_entries: DataFrame) -> DataFrame:
    """Explode the stored return logs and union them with the new entries."""
    return (
        claims.selectExpr(
            "claim_id", "posexplode(array_compact(return_log)) AS (place, entry)"
        )
        .selectExpr("claim_id", "place + 1 AS entry_no", "entry.*")
        .unionByName(
            log_entries.selectExpr(
                "claim_id", "log_length AS entry_no", *RETURN_LOG_FIELDS
            )
        )
    )


def _next_status_expr(effect: str, status: str) -> str:
    return f"coalesce(get({effect}, {status}), {status})"


def _with_from_status(steps: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``from_status``, the claim's status before each step, starting from the stored ``status``.

    A step's ``effect`` is a lookup array mapping each status to the next. These mappings compose, so a skewed
    claim's steps are split into blocks, and each block is reduced to one step of a much shorter sequence.
    """
    block_size = max(2, min(_MAX_BLOCK_STEPS, get_max_group_rows(steps.sparkSession)))
    small_groups, large_groups = split_off_large_groups(steps, ["claim_id"], block_size)
    scanned = _scan_statuses(
        small_groups, ["claim_id", "status"], order_by, start="status"
    )
    if large_groups is None:
        return scanned

    numbered_steps = with_row_number(large_groups, ["claim_id"], order_by, "number")
    block_steps = materialize(
        numbered_steps.withColumns(columns(block=f"(number - 1) DIV {block_size}"))
    )
    composed_effect = f"""aggregate(sort_array(collect_list(struct(number, effect))), {_ALL_STATUSES_EXPR},
        (so_far, step) -> transform(so_far, s -> {_next_status_expr("step.effect", "s")}))"""
    blocks = materialize(
        block_steps.groupBy("claim_id", "status", *aliased_exprs(turn="block")).agg(
            *aliased_exprs(effect=composed_effect)
        )
    )
    start_statuses = _with_from_status(blocks, ["turn"]).selectExpr(
        "claim_id", "turn AS block", "from_status AS opening"
    )
    seeded_steps = block_steps.join(start_statuses, ["claim_id", "block"])
    return scanned.union(
        _scan_statuses(
            seeded_steps, ["claim_id", "block", "opening"], order_by, "opening"
        ).select(scanned.columns)
    )


def _scan_statuses(
    steps: DataFrame, group_keys: Sequence[str], order_by: Sequence[str], start: str
) -> DataFrame:
    fields = ", ".join(
        [
            *order_by,
            *(name for name in steps.columns if name not in (*group_keys, *order_by)),
        ]
    )
    statuses = f"""slice(aggregate(steps, array({start}),
        (seen, step) -> array_append(seen, {_next_status_expr("step.effect", "element_at(seen, -1)")})), 1, size(steps))"""
    return (
        steps.groupBy(*group_keys)
        .agg(*aliased_exprs(steps=f"sort_array(collect_list(struct({fields})))"))
        .selectExpr(
            *group_keys, f"inline(arrays_zip(steps, {statuses})) AS (step, from_status)"
        )
        .selectExpr(*group_keys, "step.*", "from_status")
    )
