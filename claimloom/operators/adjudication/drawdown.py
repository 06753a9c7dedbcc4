"""Running balances of each policy's deductibles and ceilings, in claim processing order.

A policy is *contested* if several claims in the batch draw on it and a limit is shared between claims. For
other policies, a join with the stored ledger gives each claim's remaining balances. Contested policies use a
stateful Python fold, initialised from the stored ledger rows. For each claim in order, it reverses the claim's
previous postings, emits the remaining balances, and records the claim's usage. Spark then values the lines
against those balances. Amounts in this module are integer cents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.money import HUNDREDTHS_TYPE, from_hundredths, to_hundredths
from claimloom.functions.sql import columns, aliased_exprs, switch
from claimloom.functions.terms import LINE_ORDER
from claimloom.operators.adjudication.limits import (
    GROUP_ATTRIBUTES,
    GROUP_KEY,
    LEDGER_AMOUNTS,
    LIMITS,
    with_limits,
)
from claimloom.operators.core.folding import Balances, fold_in_order
from claimloom.operators.core.grouping import semi_join, join_summary
from claimloom.sources.schemas import LIMIT_SETS
from claimloom.sources.scratch import run_concurrently, materialize
from claimloom.sources.tables import Tables

# Fixed-point scale factors: a charge has two decimal places beyond cents, and its covered amount another four.
_CHARGE_UNITS = 10**2
_COVERED_UNITS = 10**6

_BALANCE_COLUMNS = [f"{limit}_room" for limit in LIMITS]
_HAS_SHARED_LIMIT = " OR ".join(
    f"{limit} > 0 AND {limit}_scope NOT LIKE '%treatment'" for limit in LIMITS
)


def compute_running_balances(
    charges: DataFrame,
    ledger: DataFrame,
    claim_order: DataFrame,
    tables: Tables,
    reversals: DataFrame | None = None,
) -> DataFrame:
    """Return the ``deductible_room`` and ``ceiling_room`` left after earlier claims, per claim, policy and product.

    Args:
        charges: The payable lines of the batch, with their charges.
        ledger: The current ledger rows.
        claim_order: The ``turn`` of every claim in the batch, since rejected claims' postings are also reversed.
        tables: The source of memberships and products.
        reversals: The claims whose usage in this batch is later reversed, each with the ``turn`` of the reversal.
    """
    draws, ledger_rows = run_concurrently(
        tables.spark,
        lambda: materialize(_build_draws(charges, tables)),
        lambda: materialize(
            semi_join(ledger, charges, "policy_id").join(
                claim_order, "claim_id", "left"
            )
        ),
    )
    policy_claims = draws.selectExpr(
        "policy_id", "claim_id", f"{_HAS_SHARED_LIMIT} AS shared"
    ).union(
        ledger_rows.where("turn IS NOT NULL").selectExpr(
            "policy_id", "claim_id", "false"
        )
    )
    is_contested = "bool_or(shared) AND min(claim_id) < max(claim_id)"
    contested = (
        policy_claims.groupBy("policy_id")
        .agg(*aliased_exprs(contested=is_contested))
        .where("contested")
    )
    contested_draws, contested_ledger = (
        join_summary(df, contested, ["policy_id"], "left_semi")
        for df in (draws, ledger_rows)
    )
    steps = _group_draws_by_policy(contested_draws).unionByName(
        _build_ledger_events(contested_ledger), allowMissingColumns=True
    )
    schema = ", ".join(
        [
            *(f"{name} BIGINT" for name in GROUP_KEY),
            *(f"{name} {HUNDREDTHS_TYPE}" for name in _BALANCE_COLUMNS),
        ]
    )
    # A ledger row is applied at most twice: in the opening balances and when its claim's postings are reversed.
    sizing_keys = policy_claims.select("policy_id").union(
        ledger_rows.select("policy_id")
    )
    if reversals is not None:
        steps = steps.unionByName(
            _build_refunds(contested_draws, reversals), allowMissingColumns=True
        )
        sizing_keys = sizing_keys.union(draws.select("policy_id"))
    return (
        fold_in_order(steps, "policy_id", _consume_limits, schema, sizing_keys)
        .unionByName(
            _compute_independent_balances(
                join_summary(draws, contested, ["policy_id"], "left_anti"), ledger_rows
            )
        )
        .selectExpr(
            *GROUP_KEY,
            *(f"{from_hundredths(name)} AS {name}" for name in _BALANCE_COLUMNS),
        )
    )


def _compute_independent_balances(
    draws: DataFrame, ledger_rows: DataFrame
) -> DataFrame:
    """Subtract usage by claims outside the batch from each limit. At most one claim per policy joins the ledger."""
    balance_exprs = {}
    for limit, (_, prefix) in LIMITS.items():
        usage_by_scope = {
            f"{limit_set}_{scope}": f"IF({in_scope}, {prefix}_{limit_set}, 0)"
            for limit_set in LIMIT_SETS
            for scope, in_scope in (
                ("policy", "true"),
                ("insuree", "used_by = insuree_id"),
            )
        }
        used = to_hundredths(
            f"coalesce(sum({switch(f'{limit}_scope', usage_by_scope)}), 0)"
        )
        balance_exprs[f"{limit}_room"] = f"nullif({limit}, 0) - {used}"
    prior_usage = ledger_rows.where("turn IS NULL").selectExpr(
        "policy_id AS used_of", "insuree_id AS used_by", *LEDGER_AMOUNTS
    )
    return (
        draws.join(
            prior_usage,
            F.expr(f"policy_id = used_of AND ({_HAS_SHARED_LIMIT})"),
            "left",
        )
        .groupBy(*GROUP_KEY, *LIMITS)
        .agg(*aliased_exprs(**balance_exprs))
        .drop(*LIMITS)
    )


def _build_ledger_events(ledger_rows: DataFrame) -> DataFrame:
    """Build opening balances per insuree, sorted before all claims, and reversals at each batch claim's ``turn``."""
    amounts = ", ".join(
        to_hundredths(f"coalesce(sum(sign * {name}), 0)") for name in LEDGER_AMOUNTS
    )
    return (
        ledger_rows.selectExpr(
            "*", "explode(IF(turn IS NULL, array(1), array(1, -1))) AS sign"
        )
        .groupBy(
            "policy_id",
            "insuree_id",
            *aliased_exprs(claim_turn="IF(sign < 0, turn, NULL)"),
        )
        .agg(*aliased_exprs(booked=f"array({amounts})"))
        .selectExpr(
            "* EXCEPT (claim_turn)",
            "struct(claim_turn, 0 AS phase, insuree_id) AS turn",
        )
    )


def _build_refunds(draws: DataFrame, reversals: DataFrame) -> DataFrame:
    """Build one refund event per reversed claim and policy it drew on, sorted before draws with the same ``turn``."""
    refunds = (
        draws.select("policy_id", "claim_id", "insuree_id")
        .join(reversals, "claim_id")
        .distinct()
    )
    return refunds.withColumns(
        columns(
            refund="true", turn="struct(turn AS claim_turn, 0 AS phase, insuree_id)"
        )
    )


def _build_draws(charges: DataFrame, tables: Tables) -> DataFrame:
    """Aggregate charges to one row per claim, policy and product, with its limits and sorted lines."""
    scaled_charge = to_hundredths(f"coalesce(charged, 0) * {_CHARGE_UNITS}")
    line_expr = (
        f"array({scaled_charge}, {to_hundredths('covered_percent')}, INT(exempt))"
    )
    groups = charges.groupBy(*GROUP_KEY, *GROUP_ATTRIBUTES, "turn", "category_cap").agg(
        *aliased_exprs(
            lines=f"sort_array(collect_list(struct({LINE_ORDER}, {line_expr} AS line))).line"
        )
    )
    clamped_limits = {
        name: to_hundredths(f"greatest({name}, 0)")
        for name in (*LIMITS, "category_cap")
    }
    return with_limits(groups, tables).withColumns(columns(**clamped_limits))


def _group_draws_by_policy(draws: DataFrame) -> DataFrame:
    """Collect the per-product draws into one row per claim and policy."""
    draw_struct = f"""struct(product_id, IF(hospital_visit, 'ip', 'op') AS care, deductible_scope, ceiling_scope,
        {", ".join(LIMITS)}, category_cap, lines)"""
    return (
        draws.groupBy(
            "policy_id", "claim_id", "insuree_id", *aliased_exprs(claim_turn="turn")
        )
        .agg(*aliased_exprs(draws=f"collect_list({draw_struct})"))
        .selectExpr(
            "* EXCEPT (claim_turn)",
            "struct(claim_turn, 1 AS phase, insuree_id) AS turn",
        )
    )


def _consume_limits(step: dict, used: Balances) -> list[dict]:
    def record_usage(column: str, amount: int) -> None:
        if amount:
            used.add(f"{column}_policy", amount)
            used.add(f"{column}_insuree {step['insuree_id']}", amount)

    def get_remaining_balance(draw: dict, limit: str, prefix: str) -> int | None:
        if not draw[limit]:
            return None
        usage_key = f"{prefix}_{draw[f'{limit}_scope']}"
        return (
            draw[limit]
            - used[
                (
                    f"{usage_key} {step['insuree_id']}"
                    if usage_key.endswith("insuree")
                    else usage_key
                )
            ]
        )

    if step["booked"]:
        for column, amount in zip(LEDGER_AMOUNTS, step["booked"]):
            record_usage(column, amount)
        return []

    if step.get("refund"):
        for column in LEDGER_AMOUNTS:
            record_usage(column, -used[f"{column}_claim {step['claim_id']}"])
        return []

    # Read the balances for all draws before recording any usage, so a claim never counts against itself.
    balance_rows = [
        {
            "claim_id": step["claim_id"],
            "policy_id": step["policy_id"],
            "product_id": draw["product_id"],
            "deductible_room": get_remaining_balance(draw, "deductible", "ded"),
            "ceiling_room": get_remaining_balance(draw, "ceiling", "rem"),
        }
        for draw in step["draws"]
    ]
    for draw, balances in zip(step["draws"], balance_rows):
        deducted, paid = _compute_deducted_and_paid(
            draw, balances["deductible_room"], balances["ceiling_room"]
        )
        for limit_set in ("g", draw["care"]):
            for column, amount in (
                (f"ded_{limit_set}", deducted),
                (f"rem_{limit_set}", paid),
            ):
                record_usage(column, amount)
                if "refund" in step:
                    used.add(f"{column}_claim {step['claim_id']}", amount)
    return balance_rows


def _compute_deducted_and_paid(
    draw: dict, deductible_balance: int | None, ceiling_balance: int | None
) -> tuple[int, int]:
    """Return the deducted and paid amounts that valuation will post for the draw, given the remaining balances."""
    deductible = remaining_deductible = max(deductible_balance or 0, 0) * _CHARGE_UNITS
    cap = draw["category_cap"] * _COVERED_UNITS
    within_cap = 0
    paid = 0
    for charged, covered_share, exempt in draw["lines"]:
        deducted = min(charged, remaining_deductible)
        remaining_deductible -= deducted
        covered = (charged - deducted) * covered_share
        covered = min(covered, cap - within_cap) if cap else covered
        within_cap += covered
        paid += 0 if exempt else covered
    paid = _to_cents(paid, _COVERED_UNITS)
    if ceiling_balance is not None:
        paid = min(paid, max(ceiling_balance, 0))
    return _to_cents(deductible - remaining_deductible, _CHARGE_UNITS), paid


def _to_cents(amount: int, units_per_cent: int) -> int:
    return (amount + units_per_cent // 2) // units_per_cent
