"""Row-by-row test data builder for a small insurance scheme. All people and claims are synthetic."""

import json
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

from tests.support.tables import Rows, write_tables

DEFAULT_VALIDITY_FROM = datetime(2020, 1, 1)
COVERAGE_START = date(2025, 1, 1)
VISIT_DAY = date(2025, 7, 10)
FIRST_REQUEST_AT = datetime(2025, 9, 2, 8)


def money(amount: float | str) -> Decimal:
    return Decimal(str(amount))


class Scheme:
    """Builds test tables. By default, billables are listed at 100, fully covered, and billed as 7 units at 11 each."""

    def __init__(self):
        self.tables: dict[str, Rows] = defaultdict(list)
        self._ids = count(1)
        self.region = self.add("locations", "location_id", location_type="R", code="R1")
        self.district = self.add(
            "locations",
            "location_id",
            location_type="D",
            code="D1",
            parent_id=self.region["location_id"],
        )
        self.clinic = self.facility(code="HF1")
        self.diagnosis = self.add(
            "medical_codes", "code_id", kind="diagnosis", code="DX1"
        )

    def write(self, directory: Path) -> str:
        return write_tables(directory, self.tables)

    def add(self, table: str, id_column: str, **columns: object) -> dict:
        row = {
            id_column: next(self._ids),
            "validity_from": DEFAULT_VALIDITY_FROM,
            **columns,
        }
        self.tables[table].append(row)
        return row

    def facility(self, **columns: object) -> dict:
        pricelists = {"item_pricelist": "main", "service_pricelist": "main"}
        defaults = {
            "location_id": self.district["location_id"],
            "facility_level": "C",
            "care_type": "B",
            **pricelists,
        }
        return self.add("facilities", "facility_id", **defaults | columns)

    def billable(self, kind: str = "service", **columns: object) -> dict:
        price_entries = [{"pricelist": "main", "validity_from": DEFAULT_VALIDITY_FROM}]
        defaults = {
            "kind": kind,
            "code": f"B{next(self._ids)}",
            "price": 100,
            "prices": price_entries,
        }
        return self.add("medical_codes", "code_id", **defaults | columns)

    def product(
        self, billables: Rows, terms: dict | None = None, **columns: object
    ) -> dict:
        full_coverage = {
            "price_origin": "list",
            "limitation_o": "C",
            "limit_adult_o": 100,
            "limit_child_o": 100,
        }
        benefits = [
            {"kind": b["kind"], "code": b["code"], **full_coverage, **(terms or {})}
            for b in billables
        ]
        return self.add(
            "products",
            "product_id",
            **{"ceiling_interpretation": "stay", "benefits": benefits} | columns,
        )

    def insuree(self, *products: dict, **columns: object) -> dict:
        defaults = {
            "insuree_number": f"N{next(self._ids)}",
            "family_id": next(self._ids),
            "sex": "F",
        }
        insuree = self.add(
            "insurees", "insuree_id", **defaults | {"dob": date(1980, 1, 1)} | columns
        )
        for product in products:
            insuree["policy_id"] = next(self._ids)
            self.member(insuree, product, insuree["policy_id"])
        return insuree

    def member(self, insuree: dict, product: dict, policy_id: int) -> dict:
        return self.add(
            "policy_members",
            "membership_id",
            **{name: insuree[name] for name in ("insuree_id", "family_id")},
            **dict.fromkeys(("policy_start", "member_start"), COVERAGE_START),
            **dict.fromkeys(("policy_expiry", "member_expiry"), date(2025, 12, 31)),
            policy_id=policy_id,
            product_id=product["product_id"],
            policy_stage="N",
            policy_status=2,
        )

    def claim(
        self, insuree: dict, *billables: dict, day: date = VISIT_DAY, **columns: object
    ) -> dict:
        claim_number = next(self._ids)
        defaults = {
            "claim_uuid": f"uuid-{claim_number}",
            "code": f"C{claim_number}",
            "insuree_id": insuree["insuree_id"],
            "facility_id": self.clinic["facility_id"],
            "diagnosis_id": self.diagnosis["code_id"],
            "date_from": day,
            "date_claimed": day + timedelta(1),
            "status": 2,
            "lines": [],
        }
        claim = self.add("claims", "claim_id", **defaults | columns)
        for billable in billables:
            self.line(claim, billable)
        return claim

    def line(self, claim: dict, billable: dict, **columns: object) -> dict:
        defaults = {
            "line_no": len(claim["lines"]) + 1,
            "status": 1,
            "qty_provided": 7,
            "price_asked": 11,
        }
        foreign_keys = {
            "claim_id": claim["claim_id"],
            "kind": billable["kind"],
            "billable_id": billable["code_id"],
        }
        claim["lines"].append(
            self.add("claim_lines", "line_id", **foreign_keys | defaults | columns)
        )
        return claim["lines"][-1]

    def request(
        self,
        request_type: str,
        *claims: dict,
        payload: dict | str | None = None,
        **columns: object,
    ) -> dict:
        """Add a request timestamped one minute after the previous one."""
        timestamp = FIRST_REQUEST_AT + timedelta(
            minutes=len(self.tables["claim_requests"])
        )
        return self.add(
            "claim_requests",
            "request_id",
            request_type=request_type,
            claim_uuids=[claim["claim_uuid"] for claim in claims],
            payload=json.dumps(payload) if isinstance(payload, dict) else payload,
            **{"requested_at": timestamp, "received_at": timestamp} | columns,
        )


def make_claim_form(insuree: dict, *entries: dict, **fields: object) -> dict:
    """Build the JSON payload of a claim form."""
    header = {
        "insuree_number": insuree["insuree_number"],
        "facility_code": "HF1",
        "diagnosis_code": "DX1",
    }
    return (
        header
        | {
            "date_from": "2025-07-10",
            "date_claimed": "2025-07-11",
            "lines": list(entries),
        }
        | fields
    )


def make_form_entry(
    billable: dict, quantity: int | str = 1, price: int | str = 10, **fields: object
) -> dict:
    """Build a line or component entry for a claim form."""
    billable_key = {"kind": billable["kind"], "code": billable["code"]}
    return (
        billable_key
        | {"qty_provided": str(quantity), "price_asked": str(price)}
        | fields
    )
