"""Validate the claims in a batch sequentially, so that two claims cannot consume the same allowance.

Upstream joins have already checked every line against stored history. This module subtracts the usage granted
to earlier claims in the batch. Only that step runs in Python, and only for claims that share a capped
billable or category with another claim of the same insuree.
"""

from datetime import date

from pyspark.sql import DataFrame

from claimloom.functions.money import HUNDREDTHS_TYPE, from_hundredths, to_hundredths
from claimloom.functions.sql import columns, aliased_exprs
from claimloom.functions.terms import QUANTITY
from claimloom.operators.core.folding import Balances, fold_in_order
from claimloom.operators.core.grouping import semi_join, join_summary

_UNIX_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()

LIMITS_IN_HUNDREDTHS = ", ".join(
    f"transform({name}, l -> struct(l.period, {to_hundredths('l.room')} AS room)) AS {name}"
    for name in ("quantity_limits", "count_limits")
)


def with_sequential_utilisation(lines: DataFrame, strict_counts: bool) -> DataFrame:
    """Update ``repeated``, ``quantity_room`` and ``count_room`` to account for the insuree's earlier accepted claims.

    Besides the utilisation columns, ``lines`` must have the claim's ``turn``, the coverage ``periods`` it falls in,
    and three flags: ``sound`` (passes every rule before the benefit checks), ``assignable`` (covered by a
    product) and ``payable``. A claim is accepted if at least one passed line is payable and all passed lines
    are assignable. It then counts toward its ``kept_category``, falling back to its derived category.
    """
    line_struct = f"""struct(
        kind, line_id, billable, greatest(frequency, 0) AS frequency, {to_hundredths(QUANTITY)} AS quantity,
        sound, waiting, repeated, assignable, payable, {LIMITS_IN_HUNDREDTHS})"""
    lines_to_check = lines.where("sound OR frequency > 0")
    steps = (
        semi_join(
            lines_to_check, find_claims_sharing_limits(lines_to_check), "claim_id"
        )
        .groupBy("insuree_id", "turn", "target_date", "category", "kept_category")
        .agg(
            *aliased_exprs(
                periods="any_value(periods)", lines=f"collect_list({line_struct})"
            )
        )
        .selectExpr(
            "* EXCEPT (target_date)",
            f"unix_date(target_date) + {_UNIX_EPOCH_ORDINAL} AS day",
            f"{strict_counts} AS strict_counts",
        )
    )
    state_type = f"STRUCT<repeated: BOOLEAN, quantity_room: {HUNDREDTHS_TYPE}, count_room: {HUNDREDTHS_TYPE}>"
    schema = f"kind STRING, line_id BIGINT, now {state_type}"
    state_columns = columns(
        repeated="coalesce(now.repeated, repeated)",
        quantity_room=f"coalesce({from_hundredths('now.quantity_room')}, quantity_room)",
        count_room=f"coalesce({from_hundredths('now.count_room')}, count_room)",
    )
    line_states = fold_in_order(
        steps, "insuree_id", _admit_claim, schema, sized_by=lines
    )
    return (
        lines.join(line_states, ["kind", "line_id"], "left")
        .withColumns(state_columns)
        .drop("now")
    )


def find_claims_sharing_limits(lines: DataFrame) -> DataFrame:
    """Find claims of the same insuree that share a billable or category with a limit on at least one of them."""
    claim_subjects = lines.selectExpr(
        "insuree_id",
        "claim_id",
        """stack(3, billable, frequency > 0 OR quantity_room IS NOT NULL, category, count_room IS NOT NULL,
            kept_category, false) AS (subject, limited)""",
    )
    join_keys = ["insuree_id", "subject"]
    subject_flags = claim_subjects.groupBy(*join_keys).agg(
        *aliased_exprs(shared="bool_or(limited) AND min(claim_id) < max(claim_id)")
    )
    return join_summary(
        claim_subjects, subject_flags.where("shared"), join_keys, "left_semi"
    )


def _admit_claim(claim: dict, used: Balances) -> list[dict]:
    """Return the lines' repeat flags and remaining allowances, and record the claim's usage if it will be accepted."""
    results, passed_lines, over_count = [], [], False
    for line in claim["lines"]:
        billable = line["billable"]
        is_repeated = (
            _has_recent_usage(used, billable, claim["day"], line["frequency"])
            or line["repeated"]
        )
        remaining_qty = _min_remaining_allowance(
            used, billable, line["quantity_limits"]
        )
        remaining_count = _min_remaining_allowance(
            used, claim["category"], line["count_limits"]
        )
        if is_repeated or remaining_qty is not None or remaining_count is not None:
            state = (is_repeated, remaining_qty, remaining_count)
            results.append(
                {"kind": line["kind"], "line_id": line["line_id"], "now": state}
            )
        if is_repeated or not line["sound"]:
            continue
        allowed_qty = (
            line["quantity"]
            if remaining_qty is None
            else min(line["quantity"], remaining_qty)
        )
        if remaining_count is not None and remaining_count <= 0:
            over_count = True
        elif not line["waiting"] and (
            allowed_qty == line["quantity"] or allowed_qty > 0
        ):
            passed_lines.append(line | {"quantity": allowed_qty})

    is_accepted = any(line["payable"] for line in passed_lines) and all(
        line["assignable"] for line in passed_lines
    )
    if is_accepted and not (over_count and claim["strict_counts"]):
        _record_claim_usage(used, claim, passed_lines)
    return results


def _min_remaining_allowance(
    used: Balances, subject: str, limits: list[dict]
) -> int | None:
    return (
        min(limit["room"] - used[f"{subject} {limit['period']}"] for limit in limits)
        if limits
        else None
    )


def _has_recent_usage(used: Balances, billable: str, day: int, frequency: int) -> bool:
    """Return whether the billable was used 0 to ``frequency`` days before ``day``. Claims may be out of date order.

    Days are bucketed into tumbling windows of ``frequency + 1`` days, so only the first usage in the current
    window and the last usage in the previous window need to be checked.
    """
    if not frequency:
        return False
    window = day // (frequency + 1)
    first_in_window = used[f"{billable} first {window}"]
    last_in_previous = used[f"{billable} last {window - 1}"]
    return 0 < first_in_window <= day or last_in_previous >= max(day - frequency, 1)


def _record_claim_usage(used: Balances, claim: dict, passed_lines: list[dict]) -> None:
    """Add the claim's usage to the balances. Claim counts are stored in hundredths, like quantities."""
    day = claim["day"]
    category = (
        claim["category"] if claim["kept_category"] is None else claim["kept_category"]
    )
    for period in claim["periods"]:
        used.add(f"{category} {period}", 100)
    for line in passed_lines:
        for period in claim["periods"]:
            used.add(f"{line['billable']} {period}", line["quantity"])
        if line["frequency"]:
            window = day // (line["frequency"] + 1)
            first_key = f"{line['billable']} first {window}"
            last_key = f"{line['billable']} last {window}"
            used.replace(first_key, min(used[first_key] or day, day))
            used.replace(last_key, max(used[last_key], day))
