"""Test claim submission and processing against hand-calculated outcomes and amounts."""

from datetime import date, datetime, timedelta
from types import SimpleNamespace

import pytest

from claimloom.rules import Rules
from tests.support.scheme import (
    COVERAGE_START,
    DEFAULT_VALIDITY_FROM,
    VISIT_DAY,
    Scheme,
    money,
)
from tests.support.tables import index_by_key, read_tables

_RULES = Rules(verify_packages=True)

# Expected rejection reason code for each line, by test case (0 means accepted).
EXPECTED_REASONS = {
    "sound": [0, 0],
    "filed before the visit": [9],
    "closed insuree": [7],
    "no cover": [7],
    "retired billable": [1],
    "no price list": [2],
    "stay at an outpatient facility": [10],
    "service for men": [4],
    "no benefit": [3],
    "rejected in review": [-1],
    "day 0 of 30": [0],
    "day 20 of 30": [5],
    "day 40 of 30": [0],
    "8 of 10 units": [0],
    "7 more units": [0],
    "yet more units": [16],
    "adult on day 2": [17],
    "adult on day 183": [0],
    "child on day 2": [0],
    **{f"first {category}": [0] for category in "HVCSDA"},
    **{
        f"second {category}": [reason]
        for category, reason in zip("HVCSDA", (11, 12, 13, 14, 15, 19))
    },
}

# Expected (deducted, ceiling_excess, price_valuated) for each line, by test case.
EXPECTED_AMOUNTS = {
    "sound": [(0, 0, 700), (0, 0, 700)],
    "7 more units": [(0, 0, 200)],
    "deductible 800 at 80 percent": [(700, 0, 0), (100, 0, 480)],
    "3 at 33.33": [(0, 0, 99)],
    "ceiling 1000 with 200 used": [(0, 0, 700), (0, 600, 100)],
    "ceiling used up by the batch": [(0, 700, 0)],
    "exempt from the ceiling": [(0, 0, 700)],
    "family of five": [(0, 0, 700), (0, 0, 700), (0, 600, 100)],
    "delivery capped at 55": [(0, 0, 55), (0, 0, 0)],
    "price changed after the visit": [(0, 0, 700)],
    "product changed after the visit": [(50, 0, 650)],
    "fixed 90 beats 80 percent": [(0, 0, 90)],
    "flat fee package": [(0, 0, 750)],
    "incomplete package": [(0, 0, 0)],
    "relative price": [(0, 0, None)],
}


def build_rule_cases(scheme: Scheme) -> dict[str, dict]:
    item = scheme.billable("item")
    service = scheme.billable()
    retired = scheme.billable(validity_to=datetime(2024, 1, 1))
    male_only = scheme.billable(patient_mask=1 + 4)
    freq_limited = scheme.billable(frequency=30)
    product = scheme.product([item, service, retired, male_only, freq_limited])
    patient = scheme.insuree(product)
    no_pricelist = scheme.facility(service_pricelist=None)
    outpatient = scheme.facility(care_type="O")
    qty_limited_insuree = scheme.insuree(scheme.product([item], {"max_qty_adult": 10}))
    wait_product = scheme.product([service], {"waiting_adult": 6, "waiting_child": 0})
    cases = {
        "sound": scheme.claim(
            patient, item, service, review_status=4, feedback_status=1
        ),
        "no lines": scheme.claim(patient),
        "filed before the visit": scheme.claim(
            patient, item, date_claimed=VISIT_DAY - timedelta(1)
        ),
        "closed insuree": scheme.claim(
            scheme.insuree(product, validity_to=datetime(2025, 8, 1)), item
        ),
        "no cover": scheme.claim(scheme.insuree(), item),
        "retired billable": scheme.claim(patient, retired),
        "no price list": scheme.claim(
            patient, service, facility_id=no_pricelist["facility_id"]
        ),
        "stay at an outpatient facility": scheme.claim(
            patient,
            service,
            facility_id=outpatient["facility_id"],
            date_to=VISIT_DAY + timedelta(1),
        ),
        "service for men": scheme.claim(patient, male_only),
        "no benefit": scheme.claim(patient, scheme.billable("lab")),
        "rejected in review": scheme.claim(patient),
        **{
            f"day {n} of 30": scheme.claim(
                patient, freq_limited, day=VISIT_DAY + timedelta(n)
            )
            for n in (40, 20, 0)
        },
        "8 of 10 units": scheme.claim(qty_limited_insuree),
        "7 more units": scheme.claim(qty_limited_insuree, item),
        "yet more units": scheme.claim(qty_limited_insuree, item),
        "adult on day 2": scheme.claim(
            scheme.insuree(wait_product), service, day=COVERAGE_START + timedelta(1)
        ),
        "adult on day 183": scheme.claim(
            scheme.insuree(wait_product), service, day=COVERAGE_START + timedelta(182)
        ),
        "child on day 2": scheme.claim(
            scheme.insuree(wait_product, dob=date(2020, 1, 1)),
            service,
            day=COVERAGE_START + timedelta(1),
        ),
    }
    scheme.line(cases["rejected in review"], item, status=2, rejection_reason=-1)
    scheme.line(cases["8 of 10 units"], item, qty_provided=8)
    for category in "HVCSDA":
        category_service = scheme.billable(category=category)
        insuree = scheme.insuree(
            scheme.product([category_service], **{f"max_no_{category.lower()}": 1})
        )
        cases |= {
            f"{ordinal} {category}": scheme.claim(insuree, category_service)
            for ordinal in ("first", "second")
        }
    return cases


def build_amount_cases(scheme: Scheme) -> dict[str, dict]:
    def add_claim(
        *billables: dict, terms: dict | None = None, **limits: object
    ) -> dict:
        return scheme.claim(
            scheme.insuree(scheme.product(billables, terms, **limits)), *billables
        )

    item = scheme.billable("item")
    service = scheme.billable()
    changed_on = datetime(2025, 8, 1)
    prices = [
        {"pricelist": "main", "price_override": 21, "validity_from": changed_on},
        {
            "pricelist": "main",
            "validity_from": DEFAULT_VALIDITY_FROM,
            "validity_to": changed_on,
        },
    ]
    package = scheme.billable(
        package_type="P",
        contents=[{"kind": "item", "code": item["code"], "quantity": 2}],
    )
    capped_insuree = scheme.insuree(scheme.product([item, service], max_g_insuree=1000))
    ledger_keys = {name: capped_insuree[name] for name in ("policy_id", "insuree_id")}
    scheme.add("claim_ledger", "ledger_id", claim_id=0, rem_g=200, **ledger_keys)
    family_product = scheme.product(
        [item], max_g_policy=1000, threshold=2, extra_member_g=200, absolute_cap_g=1500
    )
    family_head = scheme.insuree(family_product)
    for _ in range(4):
        scheme.member(scheme.insuree(), family_product, family_head["policy_id"])
    current_product = scheme.product(
        [item], ded_g_treatment=500, validity_from=changed_on
    )
    scheme.product(
        [],
        legacy_id=current_product["product_id"],
        ded_g_treatment=50,
        validity_to=changed_on,
    )
    coinsurance = scheme.product([item], {"limit_adult_o": 80})
    fixed = {
        limit: scheme.product([item], {"limitation_o": "F", "limit_adult_o": limit})
        for limit in (80, 90)
    }
    cases = {
        "deductible 800 at 80 percent": add_claim(
            item, service, terms={"limit_adult_o": 80}, ded_g_treatment=800
        ),
        "3 at 33.33": add_claim(item, terms={"price_origin": "claim"}),
        "ceiling 1000 with 200 used": scheme.claim(capped_insuree, item, service),
        "ceiling used up by the batch": scheme.claim(capped_insuree, item),
        "exempt from the ceiling": add_claim(
            item, terms={"exclusion_adult": "B"}, max_g_treatment=10
        ),
        "family of five": scheme.claim(family_head, item, item, item),
        "delivery capped at 55": add_claim(
            item, scheme.billable(category="D"), max_amount_d=55
        ),
        "price changed after the visit": add_claim(scheme.billable(prices=prices)),
        "product changed after the visit": scheme.claim(
            scheme.insuree(current_product), item
        ),
        "fixed 90 beats 80 percent": scheme.claim(
            scheme.insuree(coinsurance, fixed[90]), item
        ),
        "fixed 80 ties with 80 percent": scheme.claim(
            scheme.insuree(coinsurance, fixed[80]), item
        ),
        "flat fee package": add_claim(
            scheme.billable(package_type="F", price=750),
            terms={"price_origin": "claim"},
        ),
        "incomplete package": add_claim(package),
        "relative price": add_claim(item, terms={"price_origin": "relative"}),
    }
    cases["3 at 33.33"]["lines"][0].update(qty_provided=3, price_asked=money("33.33"))
    cases["flat fee package"]["lines"][0].update(qty_provided=1, price_asked=4000)
    for name in ("fixed 90 beats 80 percent", "fixed 80 ties with 80 percent"):
        cases[name]["lines"][0].update(qty_provided=1, price_asked=100)
    return cases


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    scheme = Scheme()
    cases = build_rule_cases(scheme) | build_amount_cases(scheme)
    return SimpleNamespace(
        cases=cases, source=scheme.write(tmp_path_factory.mktemp("examples"))
    )


def get_results_by_case(world, output_dir: str) -> dict[str, SimpleNamespace]:
    tables = read_tables(output_dir)
    claims = index_by_key(tables["claims"], "claim_id")
    lines = index_by_key(tables["claim_lines"], "kind", "line_id")
    return {
        name: SimpleNamespace(
            claim=claims[case["claim_id"]],
            lines=[lines[line["kind"], line["line_id"]] for line in case["lines"]],
            ledger=[
                r
                for r in tables["claim_ledger"]
                if r["claim_id"] == case["claim_id"] and not r["validity_to"]
            ],
        )
        for name, case in world.cases.items()
    }


@pytest.fixture(scope="module")
def submitted(world, run):
    run.start("submit_claims", world.source, rules=Rules(validate=False))
    return get_results_by_case(
        world, run("submit_claims", world.source, rules=_RULES).output
    )


@pytest.fixture(scope="module")
def processed(world, run):
    submit_dir = run("submit_claims", world.source, rules=_RULES).output
    return get_results_by_case(
        world,
        run("process_claims", submit_dir, rules=_RULES, at=datetime(2025, 9, 5)).output,
    )


@pytest.mark.parametrize("case", EXPECTED_REASONS)
def test_rejection_reasons(case, submitted):
    accepted = 0 in EXPECTED_REASONS[case]
    assert [
        line["rejection_reason"] for line in submitted[case].lines
    ] == EXPECTED_REASONS[case]
    assert submitted[case].claim["status"] == (4 if accepted else 1)
    assert len(submitted[case].ledger) == accepted


@pytest.mark.parametrize("case", EXPECTED_AMOUNTS)
def test_line_amounts(case, processed):
    actual = [
        (line["deducted"], line["ceiling_excess"], line["price_valuated"])
        for line in processed[case].lines
    ]
    assert actual == EXPECTED_AMOUNTS[case]


def test_claim_without_lines_is_rejected(submitted):
    assert (
        submitted["no lines"].claim["status"],
        submitted["no lines"].claim["rejection_reason"],
    ) == (1, 1)


def test_submission_sets_adjusted_price_but_not_valuated_price(submitted):
    case = submitted["sound"]
    assert [
        (line["price_adjusted"], line["price_valuated"]) for line in case.lines
    ] == [(100, None)] * 2
    assert (case.claim["approved"], case.claim["category"]) == (1400, "V")
    assert case.claim["submit_stamp"] == datetime(2025, 9, 1)


def test_coinsurance_is_preferred_over_fixed_limit_on_tie(submitted):
    assert submitted["fixed 90 beats 80 percent"].lines[0]["limitation"] == "F"
    assert submitted["fixed 80 ties with 80 percent"].lines[0]["limitation"] == "C"


def test_processing_finalizes_claim_and_replaces_ledger_entry(processed):
    claim, (ledger_entry,) = processed["sound"].claim, processed["sound"].ledger
    assert (
        claim["status"],
        claim["approved"],
        claim["valuated"],
        claim["remunerated"],
    ) == (16, 1400, 1400, 1400)
    assert (claim["review_status"], claim["feedback_status"]) == (16, 1)
    assert (ledger_entry["rem_g"], ledger_entry["rem_op"], ledger_entry["rem_ip"]) == (
        1400,
        1400,
        None,
    )
    assert (
        ledger_entry["validity_from"] == claim["process_stamp"] == datetime(2025, 9, 5)
    )


def test_category_totals_accrue_only_when_cap_is_set(processed):
    assert processed["delivery capped at 55"].ledger[0]["rem_d"] == 55
    assert processed["first D"].ledger[0]["rem_d"] == 0


def test_exempt_lines_do_not_count_toward_ceiling(processed):
    assert processed["exempt from the ceiling"].ledger[0]["rem_g"] == 0


def test_relative_price_defers_remuneration_until_settlement(processed):
    claim = processed["relative price"].claim
    assert (claim["status"], claim["approved"], claim["remunerated"]) == (8, 700, None)


def test_validation_can_be_disabled(world, run):
    unvalidated = get_results_by_case(
        world, run("submit_claims", world.source, rules=Rules(validate=False)).output
    )
    assert (
        unvalidated["retired billable"].claim["status"]
        == unvalidated["day 20 of 30"].claim["status"]
        == 4
    )
    assert unvalidated["no benefit"].claim["rejection_reason"] == 3
    assert unvalidated["rejected in review"].claim["status"] == 1
