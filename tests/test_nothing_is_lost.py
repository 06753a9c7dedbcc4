"""Tests that unstorable requests and values are recorded, and that related tables reflect later changes."""

from types import SimpleNamespace

import pytest

from tests.support.scheme import Scheme, make_form_entry, make_claim_form
from tests.support.tables import index_by_key, connect, values

_MAX_AMOUNT = "9999999999999999.99"


@pytest.fixture(scope="module")
def w(run, tmp_path_factory):
    scheme, scenario = Scheme(), SimpleNamespace()
    item = scheme.billable("item")
    service = scheme.billable()
    patient = scheme.insuree(
        scheme.product([item, service], {"price_origin": "claim"}, max_g_policy=50_000)
    )
    components = [
        make_form_entry(item, "1.50", 10, qty_asked="2.50"),
        make_form_entry(service, "0.25", 8),
    ]
    forms = {
        "HUGE": make_claim_form(patient, make_form_entry(item, "99999999999999", 1000)),
        "LARGEST": make_claim_form(
            patient, make_form_entry(item, _MAX_AMOUNT, _MAX_AMOUNT)
        ),
        "MANY": make_claim_form(patient, make_form_entry(item, 1_000_001, "0.01")),
        "PACKAGE": make_claim_form(
            patient,
            make_form_entry(service, components=components),
            extra_diagnoses=["DX1", "none", "DX1", "DX1", "DX1"],
        ),
        "COSTLY": make_claim_form(patient, make_form_entry(item, "9999999999999", 900)),
    }
    scenario.requests = {
        code: scheme.request("enter", payload=form | {"code": code})["request_id"]
        for code, form in forms.items()
    }

    line_review = {
        "line_no": 1,
        "status": 1,
        "qty_approved": _MAX_AMOUNT,
        "price_approved": _MAX_AMOUNT,
    }
    scheme.request(
        "review",
        scheme.claim(patient, item, status=19),
        payload={"lines": [line_review]},
    )
    for request_type in ("review", "feedback"):
        # The first payload is deliberately truncated. Neither request references a claim.
        scheme.request(request_type, payload='{"lines": [')
        scheme.request(request_type, payload={})

    village = scheme.add("locations", "location_id", location_type="V", code="V1")
    scheme.add(
        "staff",
        "staff_id",
        staff_role="officer",
        code="EO",
        phone="0000",
        location_codes=["V1"],
    )
    feedback_claims = [
        scheme.claim(scheme.insuree(village_id=village["location_id"]), status=19)
        for _ in range(3)
    ]
    scheme.request("select_feedback", *feedback_claims)
    scenario.closings = [
        scheme.request("skip_feedback", feedback_claims[0]),
        scheme.request("feedback", feedback_claims[1], payload={}),
    ]
    scenario.scheme, scenario.item = scheme, item
    scenario.source = scheme.write(tmp_path_factory.mktemp("awkward"))
    run.start_all(
        [
            "enter_and_submit_claims",
            "enter_claims",
            "apply_reviews",
            "assign_feedback_officers",
        ],
        scenario.source,
    )
    return scenario


def test_claim_amount_overflow_is_reported_without_blocking_other_claims(w, run):
    result = run("enter_and_submit_claims", w.source)
    rows_by_request = index_by_key(result.rows, "request_id")
    outcomes = {
        code: (
            rows_by_request[key]["outcome"],
            rows_by_request[key]["rejection_reason"],
            rows_by_request[key]["covered"],
        )
        for code, key in w.requests.items()
    }
    assert outcomes == {
        "HUGE": ("entered", 20, None),
        "LARGEST": ("entered", 20, None),
        "MANY": ("entered", None, 10_000),
        "PACKAGE": ("entered", None, 10),
        "COSTLY": ("entered", None, 39_990),
    }
    errors_query = (
        "SELECT code, reason FROM errors JOIN claims USING (claim_id) ORDER BY code"
    )
    two_step_result = run("submit_claims", run("enter_claims", w.source).output)
    for output in (result.output, two_step_result.output):
        assert values(connect(output), errors_query) == [("HUGE", 20), ("LARGEST", 20)]


def test_unstorable_claim_values_are_preserved_in_separate_tables(w, run):
    database = connect(run("enter_claims", w.source).output)
    unstored_query = "SELECT code, field, value FROM unstored_values JOIN claims USING (claim_id) WHERE code <> 'LARGEST'"
    assert sorted(values(database, unstored_query)) == [
        ("HUGE", "claimed", "99999999999999000.00"),
        ("PACKAGE", "extra_diagnoses", "DX1"),
        ("PACKAGE", "extra_diagnoses", "none"),
    ]
    quantities_query = (
        "SELECT qty_provided, qty_displayed FROM claim_components ORDER BY component_no"
    )
    assert values(database, quantities_query) == [(1.5, 2.5), (0.25, None)]
    reviewed_db = connect(run("apply_reviews", w.source).output)
    assert values(reviewed_db, "SELECT field FROM unstored_values") == [("approved",)]


@pytest.mark.parametrize("name", ["apply_reviews", "deliver_feedback"])
def test_request_without_claim_is_quarantined(name, w, run):
    quarantined = values(
        connect(run(name, w.source).output),
        "SELECT outcome, payload FROM quarantine ORDER BY request_id",
    )
    assert quarantined == [("unreadable", '{"lines": ['), ("no_claim", "{}")]


def test_future_dated_ledger_rows_do_not_get_negative_validity_intervals(w, run):
    database = connect(
        run("process_claims", run("enter_and_submit_claims", w.source).output).output
    )
    closed_query, current_query = (
        f"SELECT claim_id, validity_from FROM claim_ledger WHERE {condition} ORDER BY 1"
        for condition in ("validity_to = validity_from", "validity_to IS NULL")
    )
    assert len(values(database, closed_query)) == 3 and values(
        database, closed_query
    ) == values(database, current_query)


def test_prompts_are_closed_when_feedback_is_skipped_or_delivered(w, run):
    output = run(
        "deliver_feedback",
        run("mark_claims", run("assign_feedback_officers", w.source).output).output,
    ).output
    end_times = values(
        connect(output), "SELECT validity_to FROM prompts ORDER BY claim_id"
    )
    assert end_times == [(request["requested_at"],) for request in w.closings] + [
        (None,)
    ]


def test_review_updates_fractional_component_quantities(w, run, tmp_path):
    entered_db = connect(run("enter_claims", w.source).output)
    ((uuid,),) = values(
        entered_db, "SELECT claim_uuid FROM claims WHERE code = 'PACKAGE'"
    )
    review_scheme = Scheme()
    line_review = {
        "line_no": 1,
        "status": 1,
        "components": [{"kind": "item", "code": w.item["code"], "qty_asked": "3.75"}],
    }
    review_scheme.request(
        "review", {"claim_uuid": uuid}, payload={"lines": [line_review]}
    )
    source = review_scheme.write(tmp_path)
    for table in ("claims", "claim_lines", "claim_components"):
        entered_db.sql(f"COPY (FROM {table}) TO '{source}/{table}.parquet'")
    quantities_query = (
        "SELECT qty_provided, qty_displayed FROM claim_components ORDER BY component_no"
    )
    assert values(connect(run("apply_reviews", source).output), quantities_query) == [
        (1.5, 3.75),
        (0.25, None),
    ]
