"""Track claim state through a batch that may adjudicate the same claim more than once.

A *step* is one adjudication of one claim. Its inputs are the claim's lines after the previous step, and the insuree's
allowances net of usage by the batch's other claims at that point. Upstream joins have already evaluated and priced each
line for every possible ``PricingBasis``. A small Python fold only carries that state forward, and only for claims that
have multiple steps or share an allowance. Spark then validates and values all steps at once.
Quantities, counts and prices are represented as integer hundredths in this module.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from claimloom.codes import COUNTED_CATEGORIES, LineStatus, RejectionReason, ClaimStatus
from claimloom.functions.money import HUNDREDTHS_TYPE, from_hundredths, to_hundredths
from claimloom.functions.sql import columns, aliased_exprs
from claimloom.operators.adjudication.pricing import PricingBasis
from claimloom.operators.adjudication.sequence import (
    LIMITS_IN_HUNDREDTHS,
    find_claims_sharing_limits,
)
from claimloom.operators.adjudication.validation import POSSIBLE_REASONS
from claimloom.operators.adjudication.valuation import MAX_COVERAGE_SHARE, MAX_MAGNITUDE
from claimloom.operators.core.folding import Balances, fold_in_order
from claimloom.operators.core.grouping import join_summary
from claimloom.rules import Rules
from claimloom.sources.scratch import materialize

# Use plain ints because the fold function is serialized to executors that may not have this package installed.
_REJECTED, _ENTERED, _CHECKED, _FINAL = map(
    int,
    (
        ClaimStatus.REJECTED,
        ClaimStatus.ENTERED,
        ClaimStatus.CHECKED,
        ClaimStatus.VALUATED,
    ),
)
_LINE_PASSED, _LINE_REJECTED, _NO_PRODUCT = map(
    int, (LineStatus.PASSED, LineStatus.REJECTED, RejectionReason.NO_PRODUCT)
)
_COUNT_REASONS = frozenset(map(int, COUNTED_CATEGORIES.values()))

_STORED_AMOUNTS = ("qty_provided", "qty_approved", "price_adjusted")
_CLAIM_STATE = ("status", "reclassified")
_LINE_STATE = (
    "status",
    "rejection_reason",
    *_STORED_AMOUNTS,
    "held_basis",
    "next_basis",
)

_STEP_CODE_FIELDS = {"status": "INT", "rejection_reason": "INT", "repeated": "BOOLEAN"}
_STEP_AMOUNT_FIELDS = dict.fromkeys(
    [*_STORED_AMOUNTS, "quantity_room", "count_room"], HUNDREDTHS_TYPE
)
_STEP_FIELDS = _STEP_CODE_FIELDS | _STEP_AMOUNT_FIELDS


def get_line_states_per_step(
    priced_lines: DataFrame, steps: DataFrame, rules: Rules
) -> DataFrame:
    """Return the line states at the start of each step, with ``step_id`` as ``claim_id`` and a ``checked`` flag.

    Args:
        priced_lines: Materialized rows, one per line and ``basis``, with the product, price, rule inputs,
            utilisation by claims outside the batch, and the claim's ``stored`` statuses.
        steps: The steps, in the format used by ``Batch``.
        rules: The scheme's settings.
    """
    multi_step_ids = steps.where("previous_step IS NOT NULL").select("claim_id")
    tracked_ids = materialize(
        find_claims_sharing_limits(priced_lines)
        .select("claim_id")
        .union(multi_step_ids)
        .distinct()
    )
    # Add an opening row per claim to initialize the balances from its stored state before any step runs.
    expanded_steps = steps.selectExpr(
        "*",
        "explode(IF(previous_step IS NULL, array(true, false), array(false))) AS opening",
    )
    claims = _claims(
        join_summary(priced_lines, tracked_ids, ["claim_id"], "left_semi"), rules
    )
    fold_input = join_summary(
        expanded_steps, claims, ["claim_id"], "inner"
    ).withColumns(columns(turn="struct(NOT opening, turn)"))
    state_fields = ", ".join(f"{name}: {dtype}" for name, dtype in _STEP_FIELDS.items())
    schema = f"step_id BIGINT, kind STRING, line_id BIGINT, basis INT, checked BOOLEAN, now STRUCT<{state_fields}>"
    line_states = fold_in_order(
        fold_input, "insuree_id", _simulate_step, schema, sized_by=expanded_steps
    )

    dtypes = dict(priced_lines.dtypes)
    state_columns = columns(
        claim_id="step_id",
        **{name: f"now.{name}" for name in _STEP_CODE_FIELDS},
        **{
            name: f"CAST({from_hundredths(f'now.{name}')} AS {dtypes[name]})"
            for name in _STEP_AMOUNT_FIELDS
        },
    )
    tracked_lines = (
        join_summary(line_states, priced_lines, ["kind", "line_id", "basis"], "inner")
        .withColumns(state_columns)
        .drop("step_id", "now")
    )
    untracked_lines = join_summary(priced_lines, tracked_ids, ["claim_id"], "left_anti")
    return tracked_lines.unionByName(
        untracked_lines.selectExpr("*", f"basis = {PricingBasis.AS_STORED} AS checked")
    )


def _claims(priced_lines: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate the priced lines into one row per claim, holding its state before the first step."""
    amount_columns = (*_STORED_AMOUNTS, "price_approved", "price_asked", "unit_price")
    line_struct = f"""struct(
        kind, line_id, basis, billable, status, rejection_reason, line_reason, {POSSIBLE_REASONS} AS reasons,
        {", ".join(f"{to_hundredths(name)} AS {name}" for name in amount_columns)}, DOUBLE({MAX_COVERAGE_SHARE}) AS share,
        greatest(frequency, 0) AS frequency, repeated, {LIMITS_IN_HUNDREDTHS},
        policy_id IS NOT NULL AS assignable, policy_id IS NOT NULL AND version_id IS NOT NULL AS payable,
        {PricingBasis.AS_STORED} AS held_basis, {PricingBasis.STORED_PRICE} AS next_basis,
        IF(price_origin = 'claim', {PricingBasis.CLAIM_PRICE}, {PricingBasis.LIST_PRICE}) AS basis_once_priced)"""
    return (
        priced_lines.groupBy(
            "claim_id",
            "stored.status",
            "category",
            "kept_category",
            *aliased_exprs(day="unix_date(target_date)"),
        )
        .agg(
            *aliased_exprs(
                periods="any_value(periods)", offers=f"collect_list({line_struct})"
            )
        )
        .selectExpr(
            "*",
            "0 AS reclassified",
            f"{rules.validate} AS validate",
            f"{rules.strict_category_counts} AS strict",
        )
    )


def _simulate_step(step: dict, used: Balances) -> list[dict]:
    """Return the step's input line states and update the claim's usage to match the decision Spark will make."""
    claim = step | _load_state(used, step["claim_id"], step, _CLAIM_STATE)
    is_checked = claim["status"] == _CHECKED
    priced_lines = {
        (
            (priced_line["kind"], priced_line["line_id"]),
            priced_line["basis"],
        ): priced_line
        for priced_line in step["offers"]
    }
    states = {
        key: _load_state(used, key, priced_line, _LINE_STATE)
        for (key, _), priced_line in priced_lines.items()
    }
    lines = [
        priced_lines[key, state["held_basis" if is_checked else "next_basis"]] | state
        for key, state in states.items()
    ]
    if step["opening"]:
        _update_usage(used, claim, lines, 1)
        return []

    _update_usage(used, claim, lines, -1)
    results = []
    for line in lines:
        line["repeated"] = line["repeated"] or _has_recent_usage(
            used, line, claim["day"]
        )
        for limit_type, subject in (
            ("quantity", line["billable"]),
            ("count", claim["category"]),
        ):
            remaining = (
                limit["room"] - used[f"{subject} {limit['period']}"]
                for limit in line[f"{limit_type}_limits"]
            )
            line[f"{limit_type}_room"] = min(remaining, default=None)
        key = {name: line[name] for name in ("kind", "line_id", "basis")}
        results.append(
            key
            | {
                "step_id": step["step_id"],
                "checked": is_checked,
                "now": tuple(map(line.get, _STEP_FIELDS)),
            }
        )

    if claim["validate"] and not is_checked:
        _simulate_verdicts(lines, claim["strict"])
    _simulate_decision(claim, lines, is_checked)
    _update_usage(used, claim, lines, 1)
    _save_state(used, step["claim_id"], claim, _CLAIM_STATE)
    for key, line in zip(states, lines):
        _save_state(used, key, line, _LINE_STATE)
    return results


def _simulate_verdicts(lines: list[dict], strict_counts: bool) -> None:
    """Update the lines in place to mirror the rejection rules that Spark will apply."""
    for line in lines:
        over_count = line["count_room"] is not None and line["count_room"] <= 0
        over_quantity = _exceeds_remaining_quantity(line) and line["quantity_room"] <= 0
        reason = line["reasons"][4 * line["repeated"] + 2 * over_count + over_quantity]
        line["rejection_reason"] = (
            line["line_reason"] or line["rejection_reason"] or reason
        )
    claim_level_reason = strict_counts and max(
        _COUNT_REASONS & {line["rejection_reason"] for line in lines}, default=0
    )
    for line in lines:
        reason = claim_level_reason or line["rejection_reason"]
        line.update(
            rejection_reason=reason, status=_LINE_REJECTED if reason else _LINE_PASSED
        )
        if reason and strict_counts:
            line["qty_approved"] = 0
        elif not reason and _exceeds_remaining_quantity(line):
            line["qty_provided" if line["qty_approved"] is None else "qty_approved"] = (
                line["quantity_room"]
            )


def _simulate_decision(claim: dict, lines: list[dict], is_checked: bool) -> None:
    """Update the claim and its lines in place to mirror product assignment, pricing and recording."""
    passed_lines = [
        line
        for line in lines
        if line["status"] == _LINE_PASSED and not line["rejection_reason"]
    ]
    for line in passed_lines:
        if is_checked or line["assignable"]:
            line["held_basis"] = line["basis"]
        else:
            line.update(status=_LINE_REJECTED, rejection_reason=_NO_PRODUCT)
    payable_lines = [line for line in passed_lines if line["payable"]]
    has_unassigned = any(line["rejection_reason"] for line in passed_lines)
    if (
        has_unassigned
        or not payable_lines
        or sum(map(_compute_magnitude, passed_lines)) > float(MAX_MAGNITUDE)
    ):
        claim["status"] = _REJECTED
        return
    claim.update(
        {"status": _FINAL}
        if claim["finishes"]
        else {"status": _CHECKED, "reclassified": 1}
    )
    for line in payable_lines:
        if line["price_approved"] is None:
            line.update(
                price_adjusted=line["unit_price"], next_basis=line["basis_once_priced"]
            )


def _update_usage(used: Balances, claim: dict, lines: list[dict], sign: int) -> None:
    """Add (``sign=1``) or subtract (``sign=-1``) the claim's contribution to the usage history."""
    if (claim["status"] or 0) <= _ENTERED:
        return
    active_lines = [line for line in lines if not line["rejection_reason"]]
    for period in claim["periods"]:
        used.add(
            f"{claim['category' if claim['reclassified'] else 'kept_category']} {period}",
            sign * 100,
        )
        for line in active_lines:
            used.add(f"{line['billable']} {period}", sign * _get_quantity(line))
    for line in active_lines:
        if line["frequency"] and line["status"] == _LINE_PASSED:
            for level in range((line["frequency"] + 1).bit_length()):
                used.add(
                    f"{line['billable']} run {level} {claim['day'] >> level}", sign
                )


def _has_recent_usage(used: Balances, line: dict, day: int) -> bool:
    """Return whether the line's billable was used 0 to ``frequency`` days before ``day``.

    Usage is counted in aligned buckets of 1, 2, 4, ... days, so updates are reversible and few buckets cover any range.
    """
    level, start, end = 0, day - line["frequency"], day + 1
    while line["frequency"] and start < end:
        if any(
            used[f"{line['billable']} run {level} {bucket}"]
            for bucket in (start, end - 1)
        ):
            return True
        level, start, end = level + 1, (start + 1) // 2, end // 2
    return False


def _coalesce_amount(line: dict, *fields: str) -> int:
    return next((line[name] for name in fields if line[name] is not None), 0)


def _get_quantity(line: dict) -> int:
    return _coalesce_amount(line, "qty_approved", "qty_provided")


def _exceeds_remaining_quantity(line: dict) -> bool:
    return (
        line["quantity_room"] is not None
        and _get_quantity(line) > line["quantity_room"]
    )


def _compute_magnitude(line: dict) -> float:
    approved = (
        _get_quantity(line)
        * _coalesce_amount(line, "price_approved", "price_adjusted", "price_asked")
        / 10_000
    )
    paid_quantity = (line["qty_approved"] or line["qty_provided"] or 0) / 100
    price = (line["unit_price"] or 0) / 100
    return max(abs(approved), abs(paid_quantity * price) * line["share"])


def _save_state(
    used: Balances, row_key: object, row: dict, fields: Iterable[str]
) -> None:
    """Save fields to the balances, encoding values as odd numbers and null as 2, since 0 means "use the stored value"."""
    for name in fields:
        used.replace(
            f"{name} of {row_key}", 2 if row[name] is None else 2 * row[name] + 1
        )


def _load_state(
    used: Balances, row_key: object, stored_row: dict, fields: Iterable[str]
) -> dict:
    encoded = {name: used[f"{name} of {row_key}"] for name in fields}
    return {
        name: (code // 2 if code % 2 else None) if code else stored_row[name]
        for name, code in encoded.items()
    }
