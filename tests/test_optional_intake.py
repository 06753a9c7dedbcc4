"""Tests for optional intake features: detailed forms, an attachment type table, and attachment content replacement."""

import base64
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from claimloom.rules import Rules
from tests.support.scheme import (
    DEFAULT_VALIDITY_FROM,
    Scheme,
    make_form_entry,
    make_claim_form,
)
from tests.support.tables import connect, values

_DETAILED_FORM_RULES = Rules(detailed_forms=True)
_DETAILS_QUERY = "SELECT refer_from_id, refer_to_id, care_type, pre_authorization, json_ext FROM claims"
_ATTACHMENT_BYTES = b"made-up scan"


@pytest.fixture(scope="module")
def w(run, tmp_path_factory):
    scheme, scenario = Scheme(), SimpleNamespace()
    lab, patient, scenario.sender = (
        scheme.billable("lab"),
        scheme.insuree(),
        scheme.facility(code="HF2")["facility_id"],
    )
    details = {
        "refer_from_code": "HF2",
        "refer_to_code": "nowhere",
        "pre_authorization": True,
        "json_ext": {"a": [1]},
    }
    lab_result = {"lab_result": "made up", "result_date": "2025-07-12"}
    scheme.request(
        "enter",
        payload=make_claim_form(
            patient,
            make_form_entry(lab, **lab_result),
            make_form_entry(lab),
            code="NEW",
            care_type="OPD",
            **details,
        ),
    )
    existing_claim = scheme.claim(patient, lab, code="OLD", care_type="IPD")
    scheme.request(
        "update",
        existing_claim,
        payload=make_claim_form(
            patient, make_form_entry(lab, line_no=1, **lab_result), **details
        ),
    )

    existing_attachments = [
        {"attachment_no": 1, "general_type": "URL", "url": "https://clinic.test/a"},
        {"attachment_no": 2, "general_type": "FILE"},
    ]
    attachment_claim = scheme.claim(patient, attachments=existing_attachments)
    document = base64.b64encode(_ATTACHMENT_BYTES).decode()
    for name in ("scan", "link", "retired"):
        scheme.request(
            "attach",
            attachment_claim,
            payload={
                "general_type": "FILE",
                "predefined_type": name,
                "document": document,
            },
        )
    for attachment_no, content in [
        (1, {"url": "https://clinic.test/b"}),
        (1, {"url": "https://other.invalid/"}),
        (1, {"document": document}),
        (2, {"document": "?"}),
        (2, {"document": document}),
    ]:
        scheme.request(
            "update_attachment",
            attachment_claim,
            payload={"attachment_no": attachment_no} | content,
        )
    scenario.source = scheme.write(tmp_path_factory.mktemp("options"))
    for name in ("enter_claims", "apply_claim_edits"):
        run.start(name, scenario.source, rules=_DETAILED_FORM_RULES)
    run.start("revise_attachments", scenario.source, replace_content=True)
    return scenario


@pytest.mark.parametrize(
    ("name", "code", "care_type"),
    [("enter_claims", "NEW", "OPD"), ("apply_claim_edits", "OLD", "IPD")],
)
def test_detailed_form_sets_referrals_care_type_and_lab_results(
    name, code, care_type, w, run
):
    database = connect(run(name, w.source, rules=_DETAILED_FORM_RULES).output)
    ((*details, json_ext),) = values(
        database, f"{_DETAILS_QUERY} WHERE validity_to IS NULL AND code = '{code}'"
    )
    assert (details, json.loads(json_ext)) == (
        [w.sender, None, care_type, True],
        {"a": [1]},
    )
    lab_results_query = (
        "SELECT lab.lab_result, lab.result_date FROM claim_lines WHERE lab IS NOT NULL"
    )
    assert values(database, lab_results_query) == [("made up", date(2025, 7, 12))]
    assert values(database, "SELECT field, value FROM unstored_values") == [
        ("refer_to_code", "nowhere")
    ]


def test_attachment_types_can_be_passed_as_dataframe(w, run, spark):
    rows = [
        ("scan", "FILE", None),
        ("link", "URL", None),
        ("retired", "FILE", DEFAULT_VALIDITY_FROM),
    ]
    types_df = spark.createDataFrame(
        rows, "predefined_type STRING, general_type STRING, validity_to TIMESTAMP_NTZ"
    )
    results = sorted(
        run("ingest_attachments", w.source, known_types=types_df).rows,
        key=lambda row: row["request_id"],
    )
    assert [row["outcome"] for row in results] == [
        "stored",
        "unknown_type",
        "unknown_type",
    ]


def test_attachment_urls_and_documents_can_be_replaced(w, run):
    output = run("revise_attachments", w.source, replace_content=True).output
    database = connect(output)
    quarantined = values(database, "SELECT outcome FROM quarantine ORDER BY request_id")
    assert quarantined == [
        ("domain_refused",),
        ("bad_general_type",),
        ("bad_document",),
    ]
    urls = values(
        database,
        "SELECT url, archived FROM attachments WHERE attachment_no = 1 ORDER BY url",
    )
    assert urls == [("https://clinic.test/a", True), ("https://clinic.test/b", False)]
    ((path,),) = values(
        database, "SELECT path FROM replaced_documents WHERE attachment_no = 2"
    )
    assert Path(output, "files", path).read_bytes() == _ATTACHMENT_BYTES
