"""Tests for non-default search and report parameters. The SQL definition tests cover the defaults."""

from datetime import date
from decimal import Decimal

import pytest

from claimloom.operators.reporting.scope import Scope
from claimloom.operators.reporting.search import ClaimFilter, filter_claims
from claimloom.plans import reports, search
from claimloom.sources.tables import Tables
from tests.support.tables import (
    assert_same_rows,
    index_by_key,
    connect,
    query,
    collect_rows,
    values,
)

FILTERS = {
    "status = 4 AND restored_from_id IS NOT NULL": ClaimFilter(
        status=4, restored_only=True
    ),
    "code ILIKE '%m2017/1%'": ClaimFilter(code_part="M2017/1"),
    "visit_type = 'E' AND approved <= 50": ClaimFilter(
        equal={"visit_type": "E"}, between={"approved": (None, 50)}
    ),
    "len(attachments) > 1": ClaimFilter(
        has_attachments=True, where="size(attachments) > 1"
    ),
    "insuree_id IN (SELECT insuree_id FROM insurees WHERE sex = 'M')": ClaimFilter(
        insuree="sex = 'M'"
    ),
    "diagnosis_id IN (SELECT code_id FROM medical_codes WHERE code = 'DX002')": ClaimFilter(
        diagnosis="code = 'DX002'"
    ),
}


@pytest.fixture(scope="module")
def database(sample):
    return connect(sample)


def find_claim_ids(spark, sample, claim_filter: ClaimFilter) -> list[dict]:
    tables = Tables(spark, sample)
    return collect_rows(
        filter_claims(tables.current("claims"), claim_filter, tables).select("claim_id")
    )


@pytest.mark.parametrize("condition", FILTERS)
def test_claim_filter_matches_sql_condition(condition, spark, sample, database):
    expected = query(
        database,
        f"SELECT claim_id FROM claims WHERE validity_to IS NULL AND {condition}",
    )
    assert expected
    assert_same_rows(find_claim_ids(spark, sample, FILTERS[condition]), expected)


def test_code_match_ignores_case_but_exclusion_is_case_sensitive(
    spark, sample, database
):
    ((code,),) = values(
        database,
        "SELECT min(code) FROM claims WHERE validity_to IS NULL AND code LIKE 'CLM%'",
    )
    assert find_claim_ids(
        spark, sample, ClaimFilter(code=code.lower(), excluded_code=code.lower())
    )
    assert not find_claim_ids(
        spark, sample, ClaimFilter(code=code.lower(), excluded_code=code)
    )


def test_status_and_statuses_are_mutually_exclusive():
    with pytest.raises(ValueError):
        ClaimFilter(status=2, statuses=[4])


def test_requested_page_matches_slice_of_full_result(run, sample):
    all_rows = run("search_claims", sample, order=("date_claimed", "-approved")).rows
    second_page = run(
        "search_claims", sample, order=("date_claimed", "-approved"), page=2
    ).rows
    assert len(second_page) == 20
    assert_same_rows(second_page, [row for row in all_rows if row["page_no"] == 2])


def test_status_counts_deduplicates_requested_statuses(spark, sample):
    counts = collect_rows(
        search.status_counts(spark, sample, wanted=ClaimFilter(), statuses=[4, 3, 4, 2])
    )
    assert sorted(
        (row["row_no"], row["status"], row["claim_count"] > 0) for row in counts
    ) == [
        (1, 4, True),
        (2, 3, False),
        (3, 2, True),
    ]


def test_claims_of_login_matches_visible_claim_count(spark, sample, run):
    totals = sorted(
        run("visible_claims", sample).rows, key=lambda row: row["claim_count"]
    )
    for login in (totals[0], totals[len(totals) // 2], totals[-1]):
        claims = collect_rows(
            search.claims_of_login(spark, sample, staff_id=login["staff_id"])
        )
        assert len(index_by_key(claims, "claim_id")) == login["claim_count"]


def test_extra_amount_is_added_to_remuneration(run, sample):
    for row in run(
        "settle_batch", sample, ratio=Decimal(1), extra=Decimal("2.50")
    ).rows:
        assert row["remunerated"] == row["approved"] + Decimal("2.50")


def test_extra_amounts_can_differ_by_claim(spark, run, sample):
    baseline = index_by_key(run("settle_batch", sample).rows, "claim_id")
    extra_df = spark.range(min(baseline) + 1).selectExpr(
        "id AS claim_id", "7.25 AS extra"
    )
    adjusted = {
        row["claim_id"]: row["valuated"]
        for row in run("settle_batch", sample, extra=extra_df).rows
    }
    assert adjusted.pop(min(baseline)) == baseline[min(baseline)]["valuated"] + Decimal(
        "7.25"
    )
    assert all(
        valuated == baseline[claim_id]["valuated"]
        for claim_id, valuated in adjusted.items()
    )


def test_timestamp_grain_splits_monthly_rows_and_preserves_total(run, sample):
    monthly_rows = run("claim_outcomes", sample).rows
    published = run("publish_indicators", sample, grain="timestamp")
    timestamp_rows = query(connect(published.output), "FROM claim_outcomes")
    assert len(timestamp_rows) > len(monthly_rows)
    assert sum(row["rejected_amount"] for row in timestamp_rows) == sum(
        row["rejected_amount"] for row in monthly_rows
    )


def test_top_billables_limit_can_apply_per_district(run, sample):
    rows = run("top_billables", sample, limit=2, per_location=True).rows
    assert len(index_by_key(rows, "location_id", "row_no")) > 10 and {
        row["row_no"] for row in rows
    } == {1, 2}


def test_facility_overrides_district_and_footer_totals_reconcile(run, sample, database):
    top_facility_query = """SELECT facility_id, f.code, location_id FROM claims JOIN facilities f USING (facility_id)
        WHERE f.validity_to IS NULL GROUP BY ALL ORDER BY count(*) DESC LIMIT 1"""
    ((facility_id, code, district_id),) = values(database, top_facility_query)
    district_query = "SELECT min(location_id) FROM locations WHERE location_type = 'D' AND validity_to IS NULL"
    ((other_district,),) = values(
        database, f"{district_query} AND location_id <> {district_id}"
    )
    result = run(
        "claims_overview_report",
        sample,
        scope=Scope(None, other_district, facility_id, status=16),
    )
    (footer,) = query(connect(result.output), "FROM overview_footer")
    assert {row["facility_code"] for row in result.rows} == {code}
    assert footer["paid"] == sum(row["line_paid"] or 0 for row in result.rows) > 0
    assert footer["claim_count"] >= len({row["claim_id"] for row in result.rows})


def test_quarter_overrides_month_and_reports_support_region_only_scope(run, sample):
    year_rows = run("operational_indicators_report", sample).rows
    region_id = max(year_rows, key=lambda row: row["claim_count"])["region_id"]
    quarter_rows = run(
        "operational_indicators_report",
        sample,
        month=1,
        quarter=2,
        scope=Scope(region_id),
    ).rows
    expected = [
        row
        for row in year_rows
        if row["region_id"] == region_id and row["month_no"] in (4, 5, 6)
    ]
    assert_same_rows(
        [row for row in quarter_rows if row["grain"] != "region"], expected
    )

    all_facilities = index_by_key(run("referral_report", sample).rows, "facility_id")
    region_rows = run("referral_report", sample, scope=Scope(region_id)).rows
    assert 0 < len(region_rows) < len(all_facilities)
    assert all(
        row["total_claims"] == all_facilities[row["facility_id"]]["total_claims"]
        for row in region_rows
    )
    assert any(
        row["referrals_op"] != all_facilities[row["facility_id"]]["referrals_op"]
        for row in region_rows
    )


@pytest.mark.parametrize(
    ("report", "parameters"),
    [
        (
            reports.claims_overview_report,
            {"start": date(2025, 2, 1), "end": date(2025, 1, 1)},
        ),
        (
            reports.claim_history_report,
            {"start": date(2025, 2, 1), "end": date(2025, 1, 1)},
        ),
        (reports.claims_overview_report, {"scope": Scope(status=3)}),
        *(
            (reports.operational_indicators_report, invalid)
            for invalid in ({"year": 1999}, {"month": 13}, {"quarter": 0})
        ),
        *(
            (reports.operational_indicators_report, {"scope": Scope(**{name: -1})})
            for name in ("region_id", "district_id", "facility_id", "product_id")
        ),
    ],
)
def test_reports_reject_invalid_parameters(report, parameters, spark, sample):
    with pytest.raises(ValueError):
        report(spark, sample, **parameters)
