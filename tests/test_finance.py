"""Test statements and reserves against hand-computed values, and benefit simulations against a sequential replay."""

from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support.adjudicator import (
    ReferenceAdjudicator,
    sort_by_target_date,
    is_current,
    target_date,
)
from tests.support.scheme import Scheme
from tests.support.tables import connect, read_tables, values


def test_remittance_statement_reconciles_claimed_and_paid_amounts(run, tmp_path):
    scheme = Scheme()
    item = scheme.billable("item")
    patient = scheme.insuree()
    paid_claim = scheme.claim(patient, status=16)
    scheme.line(
        paid_claim,
        item,
        qty_approved=5,
        price_adjusted=10,
        deducted=8,
        ceiling_excess=2,
        remunerated=30,
    )
    scheme.line(paid_claim, item, status=2, rejection_reason=5, remunerated=99)
    scheme.claim(patient, item, status=1)
    scheme.claim(patient, status=23)
    scheme.claim(patient, item, status=4)
    result = run("remittance_statements", scheme.write(tmp_path))
    assert [tuple(row.values())[1:] for row in result.rows] == [
        (date(2025, 7, 1), 3, 231, 154, 22, 5, 8, 2, 10, 30)
    ]
    lines = values(
        connect(result.output),
        "SELECT rejection_reason, refused, other_share, paid FROM remittance_lines",
    )
    assert lines == [(None, 0, 10, 30), (5, 77, 0, 0), (None, 77, 0, 0)]


def test_reserves_apply_historical_development_factors_to_recent_months(run, tmp_path):
    scheme = Scheme()
    patient = scheme.insuree()
    for care_month, filed_month, claimed in [
        (4, 4, 100),
        (4, 5, 50),
        (4, 6, 30),
        (5, 4, 200),
        (5, 6, 250),
        (6, 6, 10),
        (6, 7, 999),
    ]:
        scheme.claim(
            patient,
            day=date(2025, care_month, 28),
            date_claimed=date(2025, filed_month, 30),
            claimed=claimed,
        )
    result = run(
        "reserve_unfiled_claims", scheme.write(tmp_path), as_of=date(2025, 6, 1)
    )
    projected = {row["care_month"].month: row["expected"] for row in result.rows}
    assert projected == pytest.approx({4: 180, 5: 450 * 1.2, 6: 10 * 2 * 1.2})
    assert values(
        connect(result.output),
        "SELECT factor FROM development_factors ORDER BY from_lag",
    ) == [(2,), (1.2,)]


def replay_sequentially(source: str, scale_factor: int) -> dict:
    tables = read_tables(source) | {"claim_ledger": []}
    costs = defaultdict(Decimal)
    for product in tables["products"]:
        for name, amount in product.items():
            if amount and (
                name.endswith(("_treatment", "_insuree", "_policy"))
                or name.startswith("absolute_cap")
            ):
                product[name] = amount * scale_factor
    adjudicator = ReferenceAdjudicator(tables)
    for claim in sort_by_target_date(
        [
            claim
            for claim in tables["claims"]
            if is_current(claim) and claim["status"] in (8, 16, 23)
        ]
    ):
        adjudicator.submit(claim | {"status": 4})
        for line in adjudicator.lines[claim["claim_id"]]:
            if "exact_value" in line:
                costs[
                    claim["claim_id"], line["product_id"], target_date(claim).year
                ] += line["exact_value"]
    return {
        key: cost.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for key, cost in costs.items()
    }


def test_simulated_costs_match_sequential_replay(run, scrambled):
    run.start("simulate_benefit_change", scrambled)
    base = replay_sequentially(scrambled, 1)
    proposed = replay_sequentially(scrambled, 2)
    result = run("simulate_benefit_change", scrambled)
    actual = values(
        connect(result.output),
        "SELECT claim_id, product_id, care_year, base_cost, proposed_cost FROM claim_costs",
    )
    assert sorted(actual) == sorted((*key, base[key], proposed[key]) for key in base)
    totals = [
        sum(row[name] for row in result.rows)
        for name in ("claim_count", "base_cost", "claims_up", "claims_down")
    ]
    change_counts = [
        sum(proposed[key] > base[key] for key in base),
        sum(proposed[key] < base[key] for key in base),
    ]
    assert all(change_counts) and totals == [
        len(base),
        sum(base.values()),
        *change_counts,
    ]
