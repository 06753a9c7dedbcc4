"""Sequential reference implementation of submit and process requests, applied one claim at a time."""

from decimal import ROUND_HALF_UP, Decimal

from tests.support.adjudicator import ReferenceAdjudicator, is_current
from tests.support.runs import JobRun
from tests.support.tables import Rows, assert_same_rows, read_tables


def assert_matches_sequential_run(result: JobRun) -> None:
    assert all(
        bool(row["reason"]) == (row["outcome"] == "rejected") for row in result.rows
    )
    rows_without_reason = [
        {name: value for name, value in row.items() if name != "reason"}
        for row in result.rows
    ]
    assert_same_rows(
        rows_without_reason, _apply_requests_sequentially(read_tables(result.source))
    )


def _apply_requests_sequentially(tables: dict[str, Rows]) -> Rows:
    adjudicator = ReferenceAdjudicator(tables)
    rows = []
    current_claims = sorted(
        filter(is_current, tables["claims"]), key=lambda claim: -claim["claim_id"]
    )
    claims_by_uuid = {claim["claim_uuid"].lower(): claim for claim in current_claims}
    requests = {
        r["request_id"]: r
        for r in tables["claim_requests"]
        if r["request_type"] in ("submit", "process")
    }
    for request in sorted(
        requests.values(), key=lambda r: (r["requested_at"], r["request_id"])
    ):
        for uuid in dict.fromkeys(
            uuid.lower() for uuid in request["claim_uuids"] or [] if uuid is not None
        ):
            row = dict.fromkeys(
                [
                    "outcome",
                    "from_status",
                    "to_status",
                    "approved",
                    "deducted",
                    "covered",
                ]
            )
            rows.append(
                {"request_id": request["request_id"], "claim_uuid": uuid}
                | row
                | {"outcome": "unknown"}
            )
            if claim := claims_by_uuid.get(uuid):
                rows[-1] |= _apply_request(adjudicator, claim, request["request_type"])
    return rows


def _apply_request(
    adjudicator: ReferenceAdjudicator, claim: dict, request_type: str
) -> dict:
    status = claim["status"]
    category = claim["category"]
    result = adjudicator.submit(claim)
    outcome, approved = "rejected", None
    if not result["accepted"]:
        claim["status"] = 1
    elif request_type == "process":
        claim.update(status=8 if result["relative"] else 16, category=category)
        outcome, approved = "processed", result["paid"]
    else:
        adjudicator.accept(claim)
        passed_lines = [
            line
            for line in adjudicator.lines[claim["claim_id"]]
            if line["status"] == 1 and not line["rejection_reason"]
        ]
        outcome = "submitted"
        approved = sum(map(_approved_value, passed_lines)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
    amounts = {
        "approved": approved,
        "deducted": result["deducted"],
        "covered": result["paid"],
    }
    return {
        "outcome": outcome,
        "from_status": status,
        "to_status": claim["status"],
    } | amounts


def _approved_value(line: dict) -> Decimal:
    quantity, price = (
        next(line[column] for column in columns if line[column] is not None)
        for columns in (
            ["qty_approved", "qty_provided"],
            ["price_approved", "price_adjusted", "price_asked"],
        )
    )
    return quantity * price
