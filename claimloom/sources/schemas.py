"""Schemas for every table that jobs read."""

from pyspark.sql import DataFrame

from claimloom.codes import CAPPED_CATEGORIES, COUNTED_CATEGORIES

# A product defines each deductible and ceiling for general, inpatient and outpatient care, in three scopes.
LIMIT_SETS = ("g", "ip", "op")
LIMIT_SCOPES = ("treatment", "insuree", "policy")

ID = "BIGINT"
INT = "INT"
TEXT = "STRING"
FLAG = "BOOLEAN"
AMOUNT = "DECIMAL(18,2)"
DATE = "DATE"
TIME = "TIMESTAMP_NTZ"


def _columns_of_type(column_type: str, names: str | list[str]) -> dict[str, str]:
    return dict.fromkeys(
        names.split() if isinstance(names, str) else names, column_type
    )


def _struct_ddl(**fields: str) -> str:
    return f"STRUCT<{', '.join(f'{name}: {field_type}' for name, field_type in fields.items())}>"


def _struct_array_ddl(**fields: str) -> str:
    return f"ARRAY<{_struct_ddl(**fields)}>"


_VALIDITY_COLUMNS = _columns_of_type(TIME, "validity_from validity_to")

# Input tables provided by the insurance scheme.
SCHEME_TABLES: dict[str, dict[str, str]] = {
    "claims": {
        **_columns_of_type(ID, "claim_id legacy_id"),
        **_columns_of_type(TEXT, "claim_uuid code"),
        **_columns_of_type(ID, "insuree_id facility_id admin_id diagnosis_id"),
        **_columns_of_type(
            ID, "diagnosis_1_id diagnosis_2_id diagnosis_3_id diagnosis_4_id"
        ),
        **_columns_of_type(ID, "refer_from_id refer_to_id restored_from_id"),
        **_columns_of_type(DATE, "date_from date_to date_claimed date_processed"),
        **_columns_of_type(
            INT, "status review_status feedback_status rejection_reason"
        ),
        **_columns_of_type(TEXT, "category visit_type care_type"),
        "pre_authorization": FLAG,
        **_columns_of_type(
            TEXT, "guarantee explanation adjustment rejection_note json_ext"
        ),
        **_columns_of_type(AMOUNT, "claimed approved valuated remunerated"),
        **_columns_of_type(TIME, "submit_stamp process_stamp"),
        "return_log": _struct_array_ddl(
            return_type=INT, predefined_reason=INT, reason=TEXT, returned_at=TIME
        ),
        "feedback": _struct_ddl(
            officer_code=TEXT,
            **_columns_of_type(
                FLAG, "care_rendered payment_asked drug_prescribed drug_received"
            ),
            assessment=INT,
            feedback_at=TIME,
        ),
        "prompt": _struct_ddl(officer_code=TEXT, prompt_date=DATE, validity_to=TIME),
        "attachments": _struct_array_ddl(
            attachment_no=INT,
            **_columns_of_type(TEXT, "general_type title filename mime url"),
            attached_on=DATE,
            validity_to=TIME,
        ),
        **_VALIDITY_COLUMNS,
    },
    "claim_lines": {
        "line_id": ID,
        "kind": TEXT,
        **_columns_of_type(ID, "legacy_id claim_id"),
        "line_no": INT,
        "billable_id": ID,
        **_columns_of_type(INT, "status rejection_reason"),
        **_columns_of_type(
            AMOUNT,
            "qty_provided qty_approved price_asked price_adjusted price_approved",
        ),
        **_columns_of_type(
            AMOUNT, "price_valuated remunerated deducted ceiling_excess"
        ),
        **_columns_of_type(ID, "product_id policy_id"),
        **_columns_of_type(TEXT, "price_origin limitation"),
        "limitation_value": AMOUNT,
        **_columns_of_type(TEXT, "explanation justification"),
        "lab": _struct_ddl(
            specimen_type=TEXT, lab_result=TEXT, collection_date=DATE, result_date=DATE
        ),
        "components": _struct_array_ddl(
            kind=TEXT,
            code=TEXT,
            qty_provided=INT,
            qty_displayed=INT,
            price_asked=AMOUNT,
        ),
        **_VALIDITY_COLUMNS,
    },
    "claim_ledger": {
        **_columns_of_type(ID, "ledger_id claim_id policy_id insuree_id"),
        **_columns_of_type(
            AMOUNT,
            [
                f"{prefix}_{limit_set}"
                for prefix in ("ded", "rem")
                for limit_set in LIMIT_SETS
            ],
        ),
        **_columns_of_type(
            AMOUNT, [f"rem_{category.lower()}" for category in CAPPED_CATEGORIES]
        ),
        **_VALIDITY_COLUMNS,
    },
    "claim_requests": {
        "request_id": ID,
        "request_type": TEXT,
        "staff_id": ID,
        **_columns_of_type(TIME, "requested_at received_at"),
        "claim_uuids": "ARRAY<STRING>",
        "payload": TEXT,
    },
    "insurees": {
        **_columns_of_type(ID, "insuree_id legacy_id"),
        **_columns_of_type(TEXT, "insuree_number last_name other_names sex"),
        "dob": DATE,
        "status": TEXT,
        **_columns_of_type(
            ID, "home_facility_id village_id family_id family_village_id"
        ),
        "family_closed": FLAG,
        **_VALIDITY_COLUMNS,
    },
    "policy_members": {
        **_columns_of_type(
            ID, "membership_id insuree_id policy_id family_id product_id"
        ),
        "policy_stage": TEXT,
        "policy_status": INT,
        **_columns_of_type(
            DATE, "policy_start policy_expiry member_start member_expiry"
        ),
        **_VALIDITY_COLUMNS,
    },
    "checkins": {
        **_columns_of_type(ID, "checkin_id insuree_id facility_id"),
        **_columns_of_type(TIME, "checked_in_at received_at"),
    },
    "medical_codes": {
        "code_id": ID,
        **_columns_of_type(
            TEXT, "kind code code_name category item_type care_type package_type"
        ),
        **_columns_of_type(AMOUNT, "price maximum_qty"),
        **_columns_of_type(INT, "frequency patient_mask"),
        "manual_price": FLAG,
        "contents": _struct_array_ddl(kind=TEXT, code=TEXT, quantity=INT),
        "prices": _struct_array_ddl(
            pricelist=TEXT, list_closed=FLAG, price_override=AMOUNT, **_VALIDITY_COLUMNS
        ),
        **_VALIDITY_COLUMNS,
    },
    "products": {
        **_columns_of_type(ID, "product_id legacy_id"),
        **_columns_of_type(TEXT, "code product_name ceiling_interpretation"),
        "threshold": INT,
        **_columns_of_type(
            AMOUNT,
            [
                f"ded_{limit_set}_{scope}"
                for limit_set in LIMIT_SETS
                for scope in LIMIT_SCOPES
            ],
        ),
        **_columns_of_type(
            AMOUNT,
            [
                f"max_{limit_set}_{scope}"
                for limit_set in LIMIT_SETS
                for scope in LIMIT_SCOPES
            ],
        ),
        **_columns_of_type(
            AMOUNT, [f"extra_member_{limit_set}" for limit_set in LIMIT_SETS]
        ),
        **_columns_of_type(
            AMOUNT, [f"absolute_cap_{limit_set}" for limit_set in LIMIT_SETS]
        ),
        **_columns_of_type(
            AMOUNT, [f"max_amount_{category.lower()}" for category in CAPPED_CATEGORIES]
        ),
        **_columns_of_type(
            INT, [f"max_no_{category.lower()}" for category in COUNTED_CATEGORIES]
        ),
        "benefits": _struct_array_ddl(
            **_columns_of_type(
                TEXT, "kind code price_origin limitation_o limitation_e limitation_r"
            ),
            **_columns_of_type(
                AMOUNT,
                [
                    f"limit_{age}_{visit}"
                    for age in ("adult", "child")
                    for visit in "oer"
                ],
            ),
            **_columns_of_type(
                INT, "waiting_adult waiting_child max_qty_adult max_qty_child"
            ),
            **_columns_of_type(TEXT, "exclusion_adult exclusion_child"),
            validity_to=TIME,
        ),
        **_VALIDITY_COLUMNS,
    },
    "facilities": {
        **_columns_of_type(ID, "facility_id location_id"),
        **_columns_of_type(TEXT, "code facility_name facility_level care_type"),
        **_columns_of_type(TEXT, "item_pricelist service_pricelist lab_pricelist"),
        "contracts": _struct_array_ddl(
            location_code=TEXT, start_date=DATE, end_date=DATE
        ),
        **_VALIDITY_COLUMNS,
    },
    "locations": {
        **_columns_of_type(ID, "location_id parent_id"),
        **_columns_of_type(TEXT, "location_type code location_name"),
        **_VALIDITY_COLUMNS,
    },
    "staff": {
        "staff_id": ID,
        **_columns_of_type(TEXT, "staff_role code last_name other_names phone"),
        "facility_id": ID,
        "location_codes": "ARRAY<STRING>",
        "statuses": "ARRAY<INT>",
        **_VALIDITY_COLUMNS,
    },
}

# All tables: the scheme's inputs plus those that jobs create for downstream jobs.
TABLES = SCHEME_TABLES | {
    "handled_requests": _columns_of_type(ID, "request_id staff_id"),
    "submitted_reviews": {
        **_columns_of_type(ID, "claim_id request_id"),
        "requested_at": TIME,
    },
    "unstored_values": {
        **_columns_of_type(ID, "request_id claim_id"),
        **_columns_of_type(TEXT, "field value"),
    },
    "claim_components": {
        "claim_id": ID,
        "line_kind": TEXT,
        "line_id": ID,
        "component_no": INT,
        **_columns_of_type(TEXT, "kind code"),
        "billable_id": ID,
        **_columns_of_type(AMOUNT, "qty_provided qty_displayed price_asked"),
    },
    "prompts": {
        **_columns_of_type(ID, "claim_id request_id officer_id"),
        **_columns_of_type(TEXT, "claim_uuid officer_code phone"),
        "prompt_date": DATE,
        **_VALIDITY_COLUMNS,
    },
    "claim_runs": {
        **_columns_of_type(ID, "claim_id request_id submitted_by processed_by"),
        "requested_at": TIME,
    },
}


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{name} {column_type}" for name, column_type in TABLES[table].items()
    )


def conform_to_schema(rows: DataFrame, table: str, **overrides: str) -> DataFrame:
    """Cast rows to the table's schema, applying SQL ``overrides`` and filling missing columns with null."""
    source_exprs = {name: name for name in rows.columns} | overrides
    return rows.selectExpr(
        *(
            f"CAST({source_exprs.get(name, 'NULL')} AS {column_type}) AS {name}"
            for name, column_type in TABLES[table].items()
        )
    )
