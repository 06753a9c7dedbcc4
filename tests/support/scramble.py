"""Generate a deliberately corrupted, synthetic copy of the tables for tests.

Only the invariants that jobs may rely on are preserved: unique ids and a few non-nullable columns. The data
otherwise has nulls at every nesting level, orphaned foreign keys, cyclic references, duplicate keys, and hot keys
that account for a third of all rows.
"""

import json
import random
from datetime import timedelta

from tests.support.tables import Rows

_NON_NULLABLE_COLUMNS = {
    "claims": "claim_id claim_uuid code date_claimed date_from diagnosis_id facility_id insuree_id status",
    "claim_lines": "billable_id claim_id kind line_id price_asked qty_provided status",
    "claim_ledger": "claim_id ledger_id policy_id",
    "claim_requests": "received_at request_id request_type requested_at",
    "insurees": "insuree_id",
    "policy_members": "insuree_id membership_id policy_id",
    "checkins": "checkin_id insuree_id",
    "medical_codes": "code code_id kind",
    "products": "product_id",
    "facilities": "facility_id",
    "locations": "location_id",
    "staff": "staff_id staff_role",
}
_FOREIGN_KEYS = {
    "claims": "insuree_id facility_id admin_id diagnosis_id restored_from_id refer_from_id",
    "claim_lines": "claim_id billable_id product_id",
    "claim_ledger": "claim_id insuree_id",
    "insurees": "family_village_id home_facility_id family_id",
    "policy_members": "product_id",
    "facilities": "location_id",
    "locations": "parent_id",
}
_MISSING_ID = 900_000


def corrupt_tables(tables: dict[str, Rows], seed: int) -> dict[str, Rows]:
    """Corrupt the tables in place and return them."""
    rng = random.Random(seed)

    def sample_rows(table: str, fraction: float) -> Rows:
        return [row for row in tables[table] if rng.random() < fraction]

    tables["claim_requests"] = list(
        {row["request_id"]: row for row in tables["claim_requests"]}.values()
    )
    _add_hot_keys(tables, sample_rows, rng)
    _add_edge_cases(tables, sample_rows, rng)
    for table, columns in _FOREIGN_KEYS.items():
        for row in sample_rows(table, 0.03):
            row[rng.choice(columns.split())] = _MISSING_ID + rng.randrange(3)
    for table, rows in tables.items():
        non_nullable = {*_NON_NULLABLE_COLUMNS[table].split(), "validity_from"}
        for row in rows:
            row.update(
                {
                    name: _inject_nulls(value, rng)
                    for name, value in row.items()
                    if name not in non_nullable
                }
            )
    tables["claim_requests"] += (
        sample_rows("claim_requests", 0.1) + tables["claim_requests"][:1] * 200
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _add_hot_keys(tables: dict[str, Rows], sample_rows, rng: random.Random) -> None:
    claims = tables["claims"]
    members = [
        row
        for row in tables["policy_members"]
        if row["validity_to"] is None and row["policy_status"] in (2, 8)
    ]
    hot_member = rng.choice(
        [
            row
            for row in members
            if row["policy_start"] and row["policy_start"].year == 2024
        ]
    )
    for table in ("claims", "checkins", "claim_ledger"):
        for row in sample_rows(table, 1 / 3):
            row["insuree_id"] = hot_member["insuree_id"]
    for table in ("claim_lines", "claim_ledger", "policy_members"):
        for row in sample_rows(table, 1 / 3 if table == "claim_lines" else 0.02):
            row["policy_id"] = row["policy_id"] and hot_member["policy_id"]
    for row in sample_rows("claims", 1 / 3):
        row["facility_id"] = claims[0]["facility_id"]
        row["legacy_id"] = row["legacy_id"] and claims[0]["claim_id"]

    returned_claims = [
        row
        for row in claims
        if row["status"] == 17 and row["validity_to"] is None and row["attachments"]
    ]
    rejected_claim = next(row for row in claims if row["status"] == 1)
    for request in sample_rows("claim_requests", 1 / 3):
        request["claim_uuids"] = request["claim_uuids"] and [
            *request["claim_uuids"],
            returned_claims[0]["claim_uuid"],
        ]
        if (request["payload"] or "").endswith("]}") and request[
            "request_type"
        ] == "create":
            request["payload"] = (
                request["payload"][:-1]
                + f', "restore": {json.dumps(rejected_claim["claim_uuid"])}}}'
            )


def _add_edge_cases(tables: dict[str, Rows], sample_rows, rng: random.Random) -> None:
    def copy_from_random_rows(
        table: str, column: str, fraction: float, source_column: str | None = None
    ) -> None:
        for row in sample_rows(table, fraction):
            row[column] = rng.choice(tables[table])[source_column or column]

    copy_from_random_rows("claims", "claim_uuid", 0.02)
    copy_from_random_rows("claims", "restored_from_id", 0.1, "claim_id")
    copy_from_random_rows("claims", "date_to", 0.01)
    copy_from_random_rows("claim_lines", "line_no", 0.05)
    copy_from_random_rows("claim_lines", "validity_to", 0.05)
    copy_from_random_rows("claim_lines", "product_id", 0.1)
    copy_from_random_rows("claim_requests", "requested_at", 0.2)
    copy_from_random_rows("insurees", "insuree_number", 0.05)
    copy_from_random_rows("locations", "parent_id", 0.2, "location_id")
    for row in sample_rows("claims", 0.01):
        row["restored_from_id"] = row["claim_id"]
    for row in sample_rows("claims", 0.05):
        row["claim_uuid"] = row["claim_uuid"].upper()
    for row in sample_rows("claim_lines", 0.01):
        row["kind"] = "device" if row["kind"] == "item" else row["kind"]
    for row in sample_rows("claim_ledger", 0.02):
        row["rem_g"], row["ded_g"] = (
            row["rem_g"] and -row["rem_g"],
            row["ded_g"] and -row["ded_g"],
        )
    for row in sample_rows("medical_codes", 0.02):
        row["frequency"] = -1
    for index, row in enumerate(sample_rows("policy_members", 0.1)):
        start = row["member_start"] and row["member_start"] + timedelta(
            rng.choice([0, 45])
        )
        overrides = {
            "membership_id": _MISSING_ID + index,
            "member_start": start,
            "product_id": rng.randint(1, 12),
        }
        tables["policy_members"].append(row | overrides)


def _inject_nulls(value: object, rng: random.Random) -> object:
    if rng.random() < 0.015:
        return None
    if isinstance(value, list):
        return [_inject_nulls(element, rng) for element in value]
    if isinstance(value, dict):
        return {
            name: _inject_nulls(field_value, rng) for name, field_value in value.items()
        }
    return value
