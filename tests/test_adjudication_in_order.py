"""Test that batch adjudication matches the sequential reference implementation."""

import random
from datetime import timedelta

import pytest

from claimloom.rules import Rules
from tests.support.adjudicator import (
    ReferenceAdjudicator,
    sort_by_target_date,
    is_current,
)
from tests.support.run_requests import assert_matches_sequential_run
from tests.support.scheme import COVERAGE_START, Scheme
from tests.support.tables import Rows, assert_same_rows, index_by_key, read_tables

_LINE_DECISION_COLUMNS = (
    "kind",
    "line_id",
    "status",
    "rejection_reason",
    "qty_provided",
    "qty_approved",
)
_ASSIGNMENT_COLUMNS = (
    "kind",
    "line_id",
    "product_id",
    "policy_id",
    "price_origin",
    "limitation",
    "limitation_value",
)
_POLICY_BLOCK = 150
_VALIDATION_CASES = [(True, None), (False, 60)]


@pytest.fixture(scope="module", autouse=True)
def start_jobs(run, sample, scrambled):
    run.start("apply_run_requests", scrambled)
    run.start("process_claims", sample)
    run.start("process_claims", scrambled, _POLICY_BLOCK)
    run.start_all(
        [
            "process_claims",
            "submit_claims",
            "enter_and_submit_claims",
            "deliver_reviews",
        ],
        scrambled,
    )
    for strict, max_rows in _VALIDATION_CASES:
        run.start(
            "validate_claims_in_order",
            scrambled,
            max_rows,
            rules=Rules(strict_category_counts=strict),
        )


def get_claims_in_status(tables: dict[str, Rows], status: int) -> Rows:
    return sort_by_target_date(
        [
            claim
            for claim in tables["claims"]
            if is_current(claim) and claim["status"] == status
        ]
    )


def select_columns(rows: Rows, *columns: str) -> Rows:
    return [{column: row[column] for column in columns} for row in rows]


def assert_same_decisions(actual: Rows, expected: Rows) -> None:
    actual_decisions = [
        row | {"accepted": row["status"] != 1, "paid": row["covered"]} for row in actual
    ]
    columns = ("claim_id", "accepted", "deducted", "paid")
    assert {row["accepted"] for row in expected} == {True, False}
    assert_same_rows(
        select_columns(actual_decisions, *columns), select_columns(expected, *columns)
    )


def assert_same_lines(
    output: str, expected: dict[str, Rows], claims: Rows, *columns: str
) -> None:
    claim_ids = {claim["claim_id"] for claim in claims}
    actual_lines = [
        line
        for line in read_tables(output)["claim_lines"]
        if line["claim_id"] in claim_ids
    ]
    expected_lines = [
        line for line in expected["claim_lines"] if line["claim_id"] in claim_ids
    ]
    assert_same_rows(
        select_columns(actual_lines, *columns), select_columns(expected_lines, *columns)
    )


def process_sequentially(tables: dict[str, Rows]) -> Rows:
    adjudicator = ReferenceAdjudicator(tables)
    return [
        {
            "claim_id": result["claim_id"],
            "status": (8 if result["relative"] else 16) if result["accepted"] else 1,
            "deducted": result["deducted"],
            "approved": result["paid"],
            "remunerated": None if result["relative"] else result["paid"],
        }
        for result in map(adjudicator.submit, get_claims_in_status(tables, 4))
    ]


@pytest.mark.parametrize("dataset", ["sample", "scrambled"])
def test_process_claims_matches_reference(dataset, request, run):
    source = request.getfixturevalue(dataset)
    result = run("process_claims", source)
    tables = read_tables(source)
    assert_same_rows(result.rows, process_sequentially(tables))

    output_lines = index_by_key(
        read_tables(result.output)["claim_lines"], "kind", "line_id"
    )
    for line in (line for line in tables["claim_lines"] if "valued" in line):
        deducted, excess, value = line["valued"]
        value = None if line["price_origin"] == "relative" else value
        actual = output_lines[line["kind"], line["line_id"]]
        assert (actual["deducted"], actual["ceiling_excess"]) == (deducted, excess)
        assert actual["price_valuated"] == actual["remunerated"] == value


def test_process_claims_with_policies_split_into_blocks(run, scrambled):
    actual = run("process_claims", scrambled, _POLICY_BLOCK).rows
    assert_same_rows(actual, process_sequentially(read_tables(scrambled)))


def test_submit_claims_matches_reference(run, scrambled):
    result = run("submit_claims", scrambled)
    tables = read_tables(scrambled)
    batch = get_claims_in_status(tables, 2)
    assert_same_decisions(
        result.rows, list(map(ReferenceAdjudicator(tables).submit, batch))
    )
    assert_same_lines(
        result.output, tables, batch, *_LINE_DECISION_COLUMNS, *_ASSIGNMENT_COLUMNS
    )


def test_submit_claims_with_many_overlapping_coverage_periods(run, tmp_path):
    scheme, rng = Scheme(), random.Random(1)
    billables = [
        scheme.billable("item"),
        scheme.billable(category="C"),
        scheme.billable(),
    ]
    products = [
        scheme.product(billables, {"max_qty_adult": max_qty}, max_no_c=max_qty // 8)
        for max_qty in (60, 90)
    ]
    patient = scheme.insuree()
    for policy_id in range(60):
        start = COVERAGE_START + timedelta(rng.randrange(300))
        dates = {
            "policy_start": start,
            "member_start": start,
            "member_expiry": start + timedelta(rng.randrange(70)),
        }
        scheme.member(patient, rng.choice(products), policy_id).update(dates)
    for status, day_offsets in [(16, range(365))] * 30 + [(2, range(100, 220))] * 50:
        day = COVERAGE_START + timedelta(rng.choice(day_offsets))
        scheme.claim(
            patient,
            *rng.sample(billables, 2),
            day=day,
            date_to=day + timedelta(rng.choice([0, 0, 9])),
            status=status,
        )
    source = scheme.write(tmp_path)

    result = run("submit_claims", source)
    tables = read_tables(source)
    batch = get_claims_in_status(tables, 2)
    assert_same_decisions(
        result.rows, list(map(ReferenceAdjudicator(tables).submit, batch))
    )
    assert_same_lines(
        result.output, tables, batch, *_LINE_DECISION_COLUMNS, *_ASSIGNMENT_COLUMNS
    )


@pytest.mark.parametrize(("strict", "max_rows"), _VALIDATION_CASES)
def test_validate_claims_in_order_matches_reference(strict, max_rows, run, scrambled):
    result = run(
        "validate_claims_in_order",
        scrambled,
        max_rows,
        rules=Rules(strict_category_counts=strict),
    )
    tables = read_tables(scrambled)
    adjudicator = ReferenceAdjudicator(tables, strict)
    batch = get_claims_in_status(tables, 2)
    for claim in batch:
        if adjudicator.validate(claim):
            adjudicator.accept(claim)
    assert_same_lines(result.output, tables, batch, *_LINE_DECISION_COLUMNS)


def test_enter_and_submit_claims_follows_request_order(run, scrambled):
    combined_run = run("enter_and_submit_claims", scrambled)
    entry_run = run("enter_claims", scrambled)
    assert_same_rows(
        select_columns(combined_run.rows, "request_id", "outcome"),
        select_columns(entry_run.rows, "request_id", "outcome"),
    )

    tables = read_tables(entry_run.output)
    claims = index_by_key(tables["claims"], "claim_id")
    decisions = [row for row in combined_run.rows if row["outcome"] == "entered"]
    decisions.sort(
        key=lambda row: (claims[row["claim_id"]]["validity_from"], row["request_id"])
    )
    batch = [claims[row["claim_id"]] for row in decisions]
    assert_same_decisions(
        decisions, list(map(ReferenceAdjudicator(tables).submit, batch))
    )
    assert_same_lines(
        combined_run.output,
        tables,
        batch,
        *_LINE_DECISION_COLUMNS,
        *_ASSIGNMENT_COLUMNS,
    )


def test_deliver_reviews_matches_reference(run, scrambled):
    result = run("deliver_reviews", scrambled)
    tables = read_tables(scrambled)
    delivered_reviews = index_by_key(result.rows, "claim_id")
    batch = sort_by_target_date(
        [claim for claim in tables["claims"] if claim["claim_id"] in delivered_reviews]
    )
    original_status = {claim["claim_id"]: claim["status"] for claim in batch}
    for claim in batch:
        claim["status"] = 4 if claim["status"] == 4 else 2
    tables["claim_lines"] = [
        line
        for line in tables["claim_lines"]
        if original_status.get(line["claim_id"]) != 1
    ]
    assert_same_decisions(
        result.rows, list(map(ReferenceAdjudicator(tables).submit, batch))
    )

    output_claims = index_by_key(read_tables(result.output)["claims"], "claim_id")
    for claim_id, row in delivered_reviews.items():
        assert output_claims[claim_id]["review_status"] == 8
        assert output_claims[claim_id]["status"] == (
            1 if row["rejection_reason"] else original_status[claim_id]
        )


def test_apply_run_requests_with_repeated_requests_for_same_claim(run, scrambled):
    assert_matches_sequential_run(run("apply_run_requests", scrambled))
