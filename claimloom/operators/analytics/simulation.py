"""Simulate the cost of historical claims under alternative product terms."""

from decimal import Decimal

from pyspark.sql import DataFrame

from claimloom.functions.money import total
from claimloom.functions.sql import columns, literal, aliased_exprs
from claimloom.operators.adjudication.decisions import Batch, payable_charges
from claimloom.operators.adjudication.drawdown import compute_running_balances
from claimloom.operators.adjudication.valuation import value_lines
from claimloom.rules import Rules
from claimloom.sources.schemas import LIMIT_SCOPES, LIMIT_SETS
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables

_MAX_STORABLE_AMOUNT = literal(Decimal(10**18 - 1) / 100)
_COST_KEY = ["claim_id", "product_id", "care_year"]


def scale_limits(products: DataFrame, factor: Decimal) -> DataFrame:
    """Multiply every deductible, ceiling and absolute cap by ``factor``, clamped to the maximum storable amount."""
    limit_cols = [
        f"{prefix}_{limit_set}_{scope}"
        for prefix in ("ded", "max")
        for limit_set in LIMIT_SETS
        for scope in LIMIT_SCOPES
    ]
    limit_cols += [f"absolute_cap_{limit_set}" for limit_set in LIMIT_SETS]
    scaled_exprs = {
        name: f"INT(sign({name})) * least(abs({name}) * {literal(factor)}, {_MAX_STORABLE_AMOUNT})"
        for name in limit_cols
    }
    return products.withColumns(columns(**scaled_exprs))


def simulate_costs(batch: Batch, tables: Tables, rules: Rules) -> DataFrame:
    """Compute ``cost`` per claim, product and care year by valuing payable lines in order from an empty ledger."""
    charges = materialize(payable_charges(batch, tables, rules))
    balances = compute_running_balances(
        charges,
        tables.read("claim_ledger", []),
        batch.claims.select("claim_id", "turn"),
        tables,
    )
    valued_lines = value_lines(charges, balances).withColumns(
        columns(care_year="year(target_date)")
    )
    return materialize(
        valued_lines.groupBy(*_COST_KEY).agg(*aliased_exprs(cost=total("paid")))
    )


def compare_costs(base: DataFrame, proposed: DataFrame) -> DataFrame:
    """Join base and proposed costs per claim, product and care year, using 0 where a claim is not payable."""
    joined = base.toDF(*_COST_KEY, "base_cost").join(
        proposed.toDF(*_COST_KEY, "proposed_cost"), _COST_KEY, "full"
    )
    return joined.fillna(0, ["base_cost", "proposed_cost"])


def summarise_costs(costs: DataFrame) -> DataFrame:
    """Sum base and proposed costs per product and care year, and count the claims whose cost rises or falls."""
    return costs.groupBy("product_id", "care_year").agg(
        *aliased_exprs(
            claim_count="count(*)",
            base_cost=total("base_cost"),
            proposed_cost=total("proposed_cost"),
            claims_up="count_if(proposed_cost > base_cost)",
            claims_down="count_if(proposed_cost < base_cost)",
        )
    )
