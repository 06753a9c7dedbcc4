"""Schemas for request payloads."""

from claimloom.functions.documents import (
    JSON_BOOLEAN,
    JSON_DATE,
    JSON_DECIMAL,
    JSON_DECIMAL_OR_NAN,
    JSON_INT,
    JSON_OBJECT,
    JSON_TEXT,
    XML_DATE,
    XML_DECIMAL,
    XML_TEXT,
    DocumentSchema,
    required,
)
from claimloom.rules import Rules

_COMPONENT = {
    "kind": JSON_TEXT,
    "code": JSON_TEXT,
    "qty_provided": JSON_DECIMAL,
    "qty_asked": JSON_DECIMAL_OR_NAN,
    "price_asked": JSON_DECIMAL,
}

CLAIM_FORM = {
    "code": JSON_TEXT,
    "insuree_number": required(JSON_TEXT),
    "facility_code": required(JSON_TEXT),
    "diagnosis_code": required(JSON_TEXT),
    "admin_code": JSON_TEXT,
    "visit_type": JSON_TEXT,
    "guarantee": JSON_TEXT,
    "explanation": JSON_TEXT,
    "restore": JSON_TEXT,
    "date_from": required(JSON_DATE),
    "date_claimed": required(JSON_DATE),
    "date_to": JSON_DATE,
    "extra_diagnoses": [JSON_TEXT],
    "lines": [
        {
            "kind": required(JSON_TEXT),
            "code": required(JSON_TEXT),
            "explanation": JSON_TEXT,
            "line_no": JSON_INT,
            "qty_provided": required(JSON_DECIMAL),
            "price_asked": required(JSON_DECIMAL),
            "components": [_COMPONENT],
        }
    ],
}

CLAIM_DETAILS = {
    "care_type": JSON_TEXT,
    "pre_authorization": JSON_BOOLEAN,
    "json_ext": JSON_OBJECT,
}
LAB_DETAILS = {
    "specimen_type": JSON_TEXT,
    "lab_result": JSON_TEXT,
    "collection_date": JSON_DATE,
    "result_date": JSON_DATE,
}
DETAILED_CLAIM_FORM = {
    **CLAIM_FORM,
    **CLAIM_DETAILS,
    "refer_from_code": JSON_TEXT,
    "refer_to_code": JSON_TEXT,
    "lines": [CLAIM_FORM["lines"][0] | LAB_DETAILS],
}

STATUS_CHANGE = {
    "status": required(JSON_INT),
    "rejection_code": JSON_INT,
    "rejection_note": JSON_TEXT,
}

RETURN = {
    "status": required(JSON_INT),
    "predefined_reason": JSON_INT,
    "reason": JSON_TEXT,
}

FEEDBACK = {
    "officer_code": JSON_TEXT,
    "care_rendered": JSON_BOOLEAN,
    "payment_asked": JSON_BOOLEAN,
    "drug_prescribed": JSON_BOOLEAN,
    "drug_received": JSON_BOOLEAN,
    "assessment": JSON_INT,
}

REVIEW = {
    "adjustment": JSON_TEXT,
    "submit_review": JSON_BOOLEAN,
    "lines": [
        {
            "line_no": required(JSON_INT),
            "status": required(JSON_INT),
            "rejection_reason": JSON_INT,
            "qty_approved": JSON_DECIMAL,
            "price_approved": JSON_DECIMAL,
            "justification": JSON_TEXT,
            "components": [_COMPONENT],
        }
    ],
}

UPLOAD = {
    "general_type": required(JSON_TEXT),
    "predefined_type": required(JSON_TEXT),
    "title": JSON_TEXT,
    "url": JSON_TEXT,
    "filename": JSON_TEXT,
    "mime": JSON_TEXT,
    "document": JSON_TEXT,
}

ATTACHMENT_CHANGE = {
    "attachment_no": required(JSON_INT),
    "title": JSON_TEXT,
    "filename": JSON_TEXT,
}
ATTACHMENT_REPLACEMENT = ATTACHMENT_CHANGE | {"url": JSON_TEXT, "document": JSON_TEXT}

# Element names in the XML claim format. Line elements are nested in a plural wrapper, e.g. <Item> in <Items>.
XML_ROOT = "Claim"
XML_LINE_TAGS = {"item": "Item", "service": "Service", "lab": "LabService"}
XML_CLAIM = {
    "Details": {
        "ClaimDate": required(XML_DATE),
        "HFCode": required(XML_TEXT),
        "ClaimAdmin": XML_TEXT,
        "ClaimCode": required(XML_TEXT),
        "CHFID": required(XML_TEXT),
        "StartDate": required(XML_DATE),
        "EndDate": XML_DATE,
        "ICDCode": required(XML_TEXT),
        "Comment": XML_TEXT,
        "Total": required(XML_DECIMAL),
        "ICDCode1": XML_TEXT,
        "ICDCode2": XML_TEXT,
        "ICDCode3": XML_TEXT,
        "ICDCode4": XML_TEXT,
        "VisitType": XML_TEXT,
        "GuaranteeNo": XML_TEXT,
    },
    **{
        f"{tag}s": {
            tag: [
                {
                    f"{tag}Code": required(XML_TEXT),
                    f"{tag}Price": XML_DECIMAL,
                    f"{tag}Quantity": required(XML_DECIMAL),
                }
            ]
        }
        for tag in XML_LINE_TAGS.values()
    },
}


def get_claim_form_layout(rules: Rules) -> dict[str, DocumentSchema]:
    """Return the JSON claim form schema for the given rules."""
    return DETAILED_CLAIM_FORM if rules.detailed_forms else CLAIM_FORM
