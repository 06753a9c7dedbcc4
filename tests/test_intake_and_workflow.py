"""Test intake and workflow job outputs against hand-computed results for a small set of requests."""

import base64
import hashlib
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimloom.rules import Rules
from tests.support.scheme import (
    DEFAULT_VALIDITY_FROM,
    VISIT_DAY,
    Scheme,
    make_form_entry,
    make_claim_form,
)
from tests.support.tables import (
    index_by_key,
    connect,
    query,
    read_tables,
    values,
    write_tables,
)

_SINGLE_RESTORE_RULES = Rules(max_restores=1)
_ATTACHMENT_BYTES = b"made-up scan \x00\xff"


def add_entries(scheme: Scheme, w: SimpleNamespace) -> None:
    components = [
        make_form_entry(w.item, 7, 11, qty_asked="NaN"),
        make_form_entry(w.service, 3, 20, qty_asked="2"),
    ]
    package_form = make_claim_form(
        w.patient, make_form_entry(w.service, 5, 50, components=components), code="NEW"
    )
    scheme.request("enter", payload=package_form | {"facility_code": "nowhere"})
    scheme.request("enter", payload=package_form)
    scheme.request("enter", payload=package_form)

    w.rejected = scheme.claim(w.patient, status=1, code="2017-000000041")
    restore_form = make_claim_form(
        w.patient, make_form_entry(w.item), restore=w.rejected["claim_uuid"].upper()
    )
    scheme.request("create", payload=restore_form | {"diagnosis_code": "nothing"})
    scheme.request("create", payload=restore_form)
    scheme.request("create", payload=restore_form)
    scheme.request(
        "create", payload=make_claim_form(w.patient), requested_at=datetime(2025, 9, 11)
    )


def add_edits_and_reviews(scheme: Scheme, w: SimpleNamespace) -> None:
    components = [
        {
            "kind": "item",
            "code": code,
            "qty_provided": 1,
            "qty_displayed": 1,
            "price_asked": 5,
        }
        for code in "AB"
    ]
    w.edited = scheme.claim(
        w.patient, w.item, w.item, date_to=VISIT_DAY, guarantee="G", json_ext="{}"
    )
    scheme.line(w.edited, w.service, components=components)
    updates = [
        {"kind": "item", "code": "A", "qty_asked": "90"},
        make_form_entry({"kind": "item", "code": "C"}, "1.50", 4),
    ]
    first_edit = [
        make_form_entry(w.item, 2, line_no=1),
        make_form_entry(w.service, line_no=3, components=updates),
        make_form_entry(w.item, 4),
    ]
    second_edit = [
        make_form_entry(w.item, 8, line_no=2),
        make_form_entry(w.item, 9, line_no=2),
        make_form_entry(w.service, line_no=3),
    ]
    scheme.request(
        "update",
        w.edited,
        payload=make_claim_form(w.patient, *first_edit, code="OTHER"),
    )
    scheme.request(
        "update",
        w.edited,
        payload=make_claim_form(w.patient, make_form_entry(w.item, line_no=4)),
    )
    scheme.request(
        "update",
        w.edited,
        payload=make_claim_form(w.patient, make_form_entry(w.item, line_no=3)),
    )
    scheme.request("update", w.edited, payload=make_claim_form(w.patient, *second_edit))

    w.reviewed = scheme.claim(w.patient, w.item, status=4, claimed=1)
    scheme.line(w.reviewed, w.service, qty_provided=1, components=components)
    for code, quantity, submit in (("A", "3", False), ("B", "4", True)):
        component = {
            "kind": "item",
            "code": code,
            "qty_asked": quantity,
            "price_asked": "5",
        }
        line_reviews = [
            {"line_no": 1, "status": 1, "qty_approved": quantity},
            {"line_no": 2, "status": 1, "components": [component]},
        ]
        scheme.request(
            "review",
            w.reviewed,
            payload={"lines": line_reviews, "submit_review": submit},
        )
    for line in w.reviewed["lines"]:
        line.update(
            policy_id=w.patient["policy_id"], product_id=w.product["product_id"]
        )
    w.refused = scheme.claim(w.patient, status=4)
    scheme.line(w.refused, w.item, status=2, rejection_reason=-1)
    w.rejected_before = scheme.claim(w.patient, w.item, status=1, rejection_reason=9)
    for claim in (w.refused, w.rejected_before):
        scheme.add(
            "claim_ledger",
            "ledger_id",
            claim_id=claim["claim_id"],
            policy_id=w.patient["policy_id"],
        )
        scheme.request("deliver_review", claim)


def add_moves_and_attachments(scheme: Scheme, w: SimpleNamespace) -> None:
    w.moved = {
        claimed: scheme.claim(scheme.insuree(), status=19, claimed=claimed)
        for claimed in (10000, 10001)
    }
    for transition in (
        {"status": 4},
        {"status": 1, "rejection_code": 3, "rejection_note": "x"},
    ):
        scheme.request("change_status", *w.moved.values(), payload=transition)
    w.returned = scheme.claim(
        w.patient,
        status=19,
        return_log=[{"return_type": 18}],
        prompt={"officer_code": "EO"},
    )
    scheme.request("return", w.returned, payload={"status": 17, "predefined_reason": 2})
    scheme.request(
        "resubmit", w.returned, payload={"status": 20, "predefined_reason": 2}
    )
    w.first_answer = scheme.request(
        "feedback", w.returned, payload={"care_rendered": True}
    )
    scheme.request("feedback", w.returned, payload={"assessment": 4})

    w.changed_since = scheme.claim(w.patient, validity_from=datetime(2025, 9, 20))
    scheme.request("feedback", w.changed_since, payload={})

    w.attached = scheme.claim(
        w.patient,
        attachments=[{"attachment_no": 3, "title": "old", "filename": "a.pdf"}],
    )
    document = base64.b64encode(_ATTACHMENT_BYTES).decode()
    for upload in (
        {"general_type": "FILE", "document": document},
        {"general_type": "URL", "url": "https://a.invalid"},
    ):
        scheme.request(
            "attach", w.attached, payload=upload | {"predefined_type": "default"}
        )
    for request_type, title in (
        ("update_attachment", "new"),
        ("delete_attachment", "x"),
        ("update_attachment", "y"),
    ):
        scheme.request(
            request_type, w.attached, payload={"attachment_no": 3, "title": title}
        )


@pytest.fixture(scope="module")
def w(run, tmp_path_factory):
    scheme, scenario = Scheme(), SimpleNamespace()
    scenario.item, scenario.service = (
        scheme.billable("item", code="I<&>"),
        scheme.billable(),
    )
    scenario.product = scheme.product([scenario.item, scenario.service])
    scenario.patient = scheme.insuree(scenario.product)
    for add_requests in (add_entries, add_edits_and_reviews, add_moves_and_attachments):
        add_requests(scheme, scenario)
    scenario.exported = scheme.claim(
        scenario.patient, scenario.item, claimed=5, explanation=" two\nlines <b> "
    )
    scheme.line(scenario.exported, scenario.service, price_asked=0)
    scenario.source = scheme.write(tmp_path_factory.mktemp("requests"))
    run.start("create_claims", scenario.source, rules=_SINGLE_RESTORE_RULES)
    run.start("ingest_attachments", scenario.source, allowed_domains=())
    run.start_all(
        ["enter_claims", "apply_claim_edits", "apply_reviews", "change_claim_status"],
        scenario.source,
    )
    run.start_all(
        ["return_claims", "deliver_feedback", "revise_attachments", "export_claim_xml"],
        scenario.source,
    )
    return scenario


def get_outcomes(result, column: str = "outcome") -> list:
    return [
        row[column] for row in sorted(result.rows, key=lambda row: row["request_id"])
    ]


def get_claim_versions(claim: dict, output: str) -> list[dict]:
    """Return the claim's versions, oldest first, each with its lines."""
    database = connect(output)
    versions = query(
        database,
        f"FROM claims WHERE {claim['claim_id']} IN (claim_id, legacy_id) ORDER BY validity_from",
    )
    for version in versions:
        version["lines"] = query(
            database,
            f"FROM claim_lines WHERE claim_id = {version['claim_id']} ORDER BY line_no",
        )
    return versions


def test_failed_entry_does_not_reserve_code_and_valid_entry_stores_components(w, run):
    result = run("enter_claims", w.source)
    database = connect(result.output)
    assert get_outcomes(result) == ["unknown_reference", "entered", "duplicate_code"]
    assert values(
        database, "SELECT status, claimed FROM claims WHERE code = 'NEW'"
    ) == [(2, 137)]
    components = values(
        database,
        "SELECT billable_id, qty_displayed FROM claim_components ORDER BY component_no",
    )
    assert components == [(w.item["code_id"], 0), (w.service["code_id"], 2)]


def test_rerun_does_not_reprocess_requests(w, run):
    first_run = run("enter_claims", w.source)
    second_run = run("enter_claims", first_run.output)
    assert second_run.rows == []
    assert (
        read_tables(second_run.output)["claims"]
        == read_tables(first_run.output)["claims"]
    )


def test_created_claims_continue_yearly_code_sequence_and_only_successes_count_toward_restore_limit(
    w, run
):
    result = run("create_claims", w.source, rules=_SINGLE_RESTORE_RULES)
    assert get_outcomes(result) == [
        "unknown_reference",
        "created",
        "restore_limit",
        "created",
    ]
    assert get_outcomes(result, "code") == [
        None,
        "2017-000000042",
        None,
        "2018-000000001",
    ]
    restored = values(
        connect(result.output),
        "SELECT restored_from_id FROM claims WHERE code = '2017-000000042'",
    )
    assert restored == [(w.rejected["claim_id"],)]


def test_each_edit_archives_previous_claim_version(w, run):
    result = run("apply_claim_edits", w.source)
    original, edited, final = get_claim_versions(w.edited, result.output)
    assert get_outcomes(result) == ["applied", "invalid", "invalid", "applied"]
    assert [
        get_outcomes(result, f"lines_{name}")[::3]
        for name in ("kept", "added", "closed")
    ] == [[2, 2], [1, 0], [1, 2]]
    assert [line["qty_provided"] for line in original["lines"]] == [7, 7, 7]
    assert [(line["line_no"], line["qty_provided"]) for line in edited["lines"]] == [
        (1, 2),
        (2, 7),
        (3, 1),
        (None, 4),
    ]
    current_lines = [line for line in final["lines"] if line["validity_to"] is None]
    assert [(line["line_no"], line["qty_provided"]) for line in current_lines] == [
        (2, 9),
        (3, 1),
    ]
    assert [
        tuple(component.values())[1:] for component in current_lines[1]["components"]
    ] == [("A", 1, 90, 5), ("B", 1, 1, 5), ("C", 1, None, 4)]
    component_rows = values(
        connect(result.output),
        "SELECT code, qty_provided, qty_displayed FROM claim_components ORDER BY component_no",
    )
    assert component_rows == [("A", 1, 90), ("B", 1, 1), ("C", 1.5, None)]
    assert (original["guarantee"], edited["claimed"], final["claimed"]) == (
        "G",
        20 + 16 + 40,
        90 + 16,
    )
    assert final["code"] == original["code"]
    assert final["date_to"] is final["guarantee"] is final["json_ext"] is None


def test_reviews_are_applied_cumulatively(w, run):
    versions = get_claim_versions(w.reviewed, run("apply_reviews", w.source).output)
    quantities = [
        [component["qty_displayed"] for component in version["lines"][1]["components"]]
        for version in versions
    ]
    assert quantities == [[1, 1], [3, 1], [3, 4]]
    assert [
        (v["claimed"], v["approved"], v["review_status"]) for v in versions[1:]
    ] == [(15, 44, None), (20, 55, 8)]


def test_submitted_review_is_posted_to_ledger_on_delivery(w, run):
    database = connect(
        run("deliver_reviews", run("apply_reviews", w.source).output).output
    )
    ledger_rows = values(
        database, "SELECT claim_id, rem_g FROM claim_ledger WHERE validity_to IS NULL"
    )
    assert ledger_rows == [(w.reviewed["claim_id"], 500)]
    assert not values(database, "FROM submitted_reviews")


def test_delivered_review_can_reject_but_not_reinstate_claim(w, run):
    output = run("deliver_reviews", run("apply_reviews", w.source).output).output
    rejected, already_rejected = (
        get_claim_versions(claim, output)[-1]
        for claim in (w.refused, w.rejected_before)
    )
    assert (
        rejected["status"],
        rejected["rejection_reason"],
        rejected["lines"][0]["rejection_reason"],
    ) == (1, 1, -1)
    assert (already_rejected["status"], already_rejected["rejection_reason"]) == (1, 9)


def test_subsequent_rejection_applies_only_to_flagged_claim(w, run):
    output = run("change_claim_status", w.source).output
    at_limit, above_limit = (
        get_claim_versions(claim, output) for claim in w.moved.values()
    )
    assert [version["status"] for version in at_limit] == [19, 4]
    assert [version["status"] for version in above_limit] == [19, 22, 1]
    assert [(v["rejection_reason"], v["rejection_note"]) for v in above_limit[1:]] == [
        (None, None),
        (3, "x"),
    ]


def test_custom_rule_can_override_target_status(w, run):
    flag_rule = F.expr("IF(asked = 4 AND claimed >= 10000, 22, NULL)")
    assert get_outcomes(
        run("change_claim_status", w.source, diversions=[flag_rule]), "to_status"
    ) == [22, 22, 1, 1]


def test_returns_append_to_return_log(w, run):
    output = run("return_claims", w.source).output
    *archived_logs, current_log = (
        version["return_log"] for version in get_claim_versions(w.returned, output)
    )
    assert archived_logs == [current_log[:1], current_log[:2]]
    assert [(e["return_type"], e["predefined_reason"]) for e in current_log] == [
        (18, None),
        (17, 2),
        (20, 0),
    ]
    assert values(
        connect(output), "SELECT return_type FROM return_log ORDER BY entry_no"
    ) == [(18,), (17,), (20,)]


def test_feedback_is_overwritten_and_first_response_closes_prompt(w, run):
    _, first, last = get_claim_versions(
        w.returned, run("deliver_feedback", w.source).output
    )
    assert (first["feedback"]["care_rendered"], last["feedback"]["care_rendered"]) == (
        True,
        None,
    )
    assert last["prompt"]["validity_to"] == w.first_answer["requested_at"]


def test_late_arriving_request_does_not_backdate_versions(w, run):
    versions = get_claim_versions(
        w.changed_since, run("deliver_feedback", w.source).output
    )
    stored_at = w.changed_since["validity_from"]
    assert {(v["validity_from"], v["validity_to"]) for v in versions} == {
        (stored_at, stored_at),
        (stored_at, None),
    }


def test_attachment_files_are_partitioned_by_date_and_claim(w, run):
    result = run("ingest_attachments", w.source, allowed_domains=())
    assert get_outcomes(result) == ["stored", "stored"]
    assert get_outcomes(result, "sha256") == [
        hashlib.sha256(_ATTACHMENT_BYTES).hexdigest(),
        None,
    ]
    (file,) = Path(
        result.output, "files/2025/09/02", str(w.attached["claim_id"])
    ).iterdir()
    assert file.read_bytes() == _ATTACHMENT_BYTES
    assert [
        a["attachment_no"]
        for a in get_claim_versions(w.attached, result.output)[0]["attachments"]
    ] == [3, 4, 5]


def test_attachments_are_archived_before_update_and_cannot_be_updated_after_delete(
    w, run
):
    output = run("revise_attachments", w.source).output
    database = connect(output)
    attachments = values(
        database,
        "SELECT title, filename, archived FROM attachments ORDER BY validity_to",
    )
    assert attachments == [("old", "a.pdf", True), ("new", "a.pdf", False)]
    assert values(database, "SELECT outcome FROM quarantine") == [("already_deleted",)]
    assert (
        get_claim_versions(w.attached, output)[0]["attachments"][0]["validity_to"]
        is not None
    )


def test_claim_xml_round_trip(w, run, tmp_path):
    xml = index_by_key(run("export_claim_xml", w.source).rows, "claim_id")[
        w.exported["claim_id"]
    ]["xml"]
    assert (
        "<StartDate>10/07/2025</StartDate>" in xml
        and "I&lt;&amp;&gt;" in xml
        and "ServicePrice" not in xml
    )

    request = {
        "request_id": 1,
        "request_type": "xml",
        "requested_at": DEFAULT_VALIDITY_FROM,
        "payload": xml,
    }
    target_tables = read_tables(w.source) | {
        "claims": [],
        "claim_lines": [],
        "claim_requests": [request],
    }
    imported = run("import_claim_xml", write_tables(tmp_path, target_tables))
    assert [row["xml"] for row in run("export_claim_xml", imported.output).rows] == [
        xml
    ]
