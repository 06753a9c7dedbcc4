"""Tests for request authorization and the sequential semantics of submit and process requests."""

import random
from datetime import timedelta

import pytest

from claimloom.operators.adjudication import replay
from tests.support.run_requests import assert_matches_sequential_run
from tests.support.scheme import (
    DEFAULT_VALIDITY_FROM,
    VISIT_DAY,
    Scheme,
    make_claim_form,
)
from tests.support.tables import index_by_key, connect, values


@pytest.fixture(scope="module")
def rivals(tmp_path_factory) -> str:
    """Write families whose mixed-status claims share every type of benefit limit and appear in multiple requests."""
    scheme, rng = Scheme(), random.Random(1)
    billables = [
        scheme.billable("item"),
        scheme.billable("item", frequency=5),
        scheme.billable(category="C"),
    ]
    product = scheme.product(
        billables,
        {"max_qty_adult": 16},
        max_no_c=2,
        ded_g_insuree=300,
        max_g_policy=2500,
    )
    claims = []
    for _ in range(25):
        family_head = scheme.insuree(product)
        spouse = scheme.insuree(family_id=family_head["family_id"])
        scheme.member(spouse, product, family_head["policy_id"])
        for patient in (family_head, family_head, family_head, spouse):
            day = VISIT_DAY + timedelta(rng.randrange(9))
            status = rng.choice([1, 2, 2, 2, 4, 4, 16])
            claims.append(
                scheme.claim(patient, *rng.sample(billables, 2), day=day, status=status)
            )
            for line in (
                claims[-1]["lines"] if status > 2 and rng.random() < 0.7 else []
            ):
                line.update(
                    policy_id=family_head["policy_id"], product_id=product["product_id"]
                )
    for staff_id, request_type in enumerate(["submit", "process", "submit"]):
        scheme.request(
            request_type,
            *rng.sample(claims, 35),
            {"claim_uuid": "nobody's"},
            staff_id=staff_id,
        )
    return scheme.write(tmp_path_factory.mktemp("rivals"))


def test_batched_requests_match_sequential_run(rivals, run):
    assert_matches_sequential_run(run("apply_run_requests", rivals))


@pytest.fixture(scope="module")
def regulars(tmp_path_factory) -> str:
    """Write claims that share benefit limits, appear in many requests, and change best product after pricing."""
    scheme, rng = Scheme(), random.Random(2)
    billables = [
        scheme.billable("item"),
        scheme.billable("item", frequency=5),
        scheme.billable(category="C"),
    ]
    terms = {"max_qty_adult": 16, "limit_adult_o": 80}
    coinsurance_product = scheme.product(
        billables, terms, max_no_c=2, ded_g_insuree=300, max_g_policy=1500
    )
    fixed_limit_products = [
        scheme.product(
            billables,
            {"limitation_o": "F", "limit_adult_o": 50, "price_origin": origin},
            max_g_policy=900,
        )
        for origin in ("list", "claim", "relative")
    ]
    claims = []
    for _ in range(20):
        patient = scheme.insuree(rng.choice(fixed_limit_products), coinsurance_product)
        for _ in range(4):
            day = VISIT_DAY + timedelta(rng.randrange(14))
            status = rng.choice([1, 2, 2, 4, 4, 16])
            claim_billables = rng.sample(billables, rng.randrange(4))
            claims.append(
                scheme.claim(patient, *claim_billables, day=day, status=status)
            )
            for line in (
                claims[-1]["lines"] if status > 2 and rng.random() < 0.7 else []
            ):
                line.update(
                    policy_id=patient["policy_id"],
                    product_id=coinsurance_product["product_id"],
                )
    for _ in range(24):
        scheme.request(
            rng.choice(["submit", "process"]), claims[1], *rng.sample(claims, 25)
        )
    return scheme.write(tmp_path_factory.mktemp("regulars"))


def test_repeatedly_requested_claims_need_one_adjudication_pass(
    regulars, run, monkeypatch
):
    remaining_calls = [replay.adjudicate]

    def adjudicate_once(*args):
        assert remaining_calls, "the requests needed a second adjudication"
        return remaining_calls.pop()(*args)

    monkeypatch.setattr(replay, "adjudicate", adjudicate_once)
    result = run("apply_run_requests", regulars)
    assert not remaining_calls
    assert_matches_sequential_run(result)

    database = connect(result.output)
    latest_by_claim = {
        row["claim_uuid"]: row
        for row in sorted(result.rows, key=lambda row: row["request_id"])
    }
    current_state_query = """SELECT claim_uuid, status, sum(rem_g) FROM claims c
        LEFT JOIN claim_ledger l ON l.claim_id = c.claim_id AND l.validity_to IS NULL
        WHERE c.validity_to IS NULL GROUP BY ALL"""
    assert set(values(database, current_state_query)) == {
        (uuid, row["to_status"], row["covered"])
        for uuid, row in latest_by_claim.items()
    }
    archived = values(database, "SELECT status FROM claims WHERE legacy_id IS NOT NULL")
    assert sorted(archived) == sorted((row["from_status"],) for row in result.rows)


def test_records_requesters_statistics_and_unknown_uuids(rivals, run):
    result = run("apply_run_requests", rivals)
    database = connect(result.output)
    requesters_query = "SELECT submitted_by, processed_by, count(*) FROM claim_runs GROUP BY request_id, 1, 2"
    assert values(database, f"{requesters_query} ORDER BY request_id") == [
        (0, None, 35),
        (None, 1, 35),
        (2, None, 35),
    ]
    assert values(
        database, "SELECT claim_uuid, count(*) FROM quarantine GROUP BY 1"
    ) == [("nobody's", 3)]
    for request_id, submitted_count in values(
        database, "SELECT request_id, submitted FROM run_statistics"
    ):
        assert submitted_count == sum(
            row["request_id"] == request_id and row["reason"] == 0
            for row in result.rows
        )
    assert not values(
        database,
        "FROM claim_ledger l JOIN claims c USING (claim_id) WHERE l.validity_to IS NULL AND status = 1",
    )


def test_authorization_enforces_requester_scope_and_allowed_statuses(run, tmp_path):
    scheme = Scheme()
    patient = scheme.insuree()
    other_facility = scheme.facility(code="HF2", location_id=None)
    own_claim = scheme.claim(patient)
    paid_claim = scheme.claim(patient, status=16)
    other_facility_claim = scheme.claim(
        patient, facility_id=other_facility["facility_id"]
    )

    def add_staff(role="user", **columns):
        return scheme.add(
            "staff", "staff_id", staff_role=role, statuses=[2, None, 19], **columns
        )["staff_id"]

    clerk = add_staff(facility_id=scheme.clinic["facility_id"])
    district_user = add_staff(location_codes=["D1"])
    technical_user = add_staff("technical")
    cases = [
        (
            ["allowed", "status_denied", "out_of_scope", "unknown"],
            clerk,
            "change_status",
            [own_claim, paid_claim, other_facility_claim, {"claim_uuid": "x"}],
            {"status": 19},
        ),
        (["status_denied"], clerk, "change_status", [own_claim], {"status": 4}),
        (
            ["allowed", "out_of_scope"],
            district_user,
            "attach",
            [paid_claim, other_facility_claim],
            None,
        ),
        (
            ["allowed", "status_denied"],
            technical_user,
            "submit",
            [other_facility_claim, paid_claim],
            None,
        ),
        (
            ["out_of_scope"],
            add_staff(facility_id=other_facility["facility_id"], location_codes=["D1"]),
            "submit",
            [own_claim],
            None,
        ),
        (
            ["no_login"],
            add_staff("technical", validity_to=DEFAULT_VALIDITY_FROM),
            "delete",
            [own_claim],
            None,
        ),
        (["no_login"], add_staff("officer"), "submit", [own_claim], None),
        (["allowed"], clerk, "delete", [other_facility_claim], None),
        (["allowed"], clerk, "enter", [], make_claim_form(patient)),
        (
            ["out_of_scope"],
            clerk,
            "enter",
            [],
            make_claim_form(patient, facility_code="HF2"),
        ),
        (["unknown"], clerk, "enter", [], {"facility_code": "HF1"}),
    ]
    expected = {}
    for outcomes, staff_id, request_type, claims, payload in cases:
        request_id = scheme.request(
            request_type, *claims, payload=payload, staff_id=staff_id
        )["request_id"]
        expected |= {
            (request_id, claim["claim_uuid"]): outcome
            for claim, outcome in zip(claims or [{"claim_uuid": ""}], outcomes)
        }

    result = run("authorize_requests", scheme.write(tmp_path))
    assert {
        key: row["outcome"]
        for key, row in index_by_key(result.rows, "request_id", "claim_uuid").items()
    } == expected
    quarantine_count = values(
        connect(result.output), "SELECT count(staff_id) FROM quarantine"
    )
    assert quarantine_count == [
        (sum(outcome != "allowed" for outcome in expected.values()),)
    ]
    assert [
        (row["claim_uuid"], row["to_status"])
        for row in run("change_claim_status", result.output).rows
    ] == [(own_claim["claim_uuid"], 19)]
