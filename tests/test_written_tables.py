"""Test output table invariants: primary keys are unique, no rows are lost, and changes are archived."""

import pytest

from tests.support.tables import assert_same_rows, connect, query, values

# Maps each archiving job to a function giving the number of archived versions expected per result row.
ARCHIVING_JOBS = {
    "apply_claim_edits": lambda row: row["outcome"] == "applied",
    "apply_reviews": lambda row: row["reviews"],
    "apply_run_requests": lambda row: row["outcome"] != "unknown",
    "assign_feedback_officers": lambda row: row["outcome"] == "prompted",
    "change_claim_status": lambda row: row["outcome"] == "moved",
    "mark_claims": lambda row: row["marks"],
    "return_claims": lambda row: row["outcome"] == "moved",
    **dict.fromkeys(
        ["submit_claims", "process_claims", "deliver_reviews"], lambda row: 1
    ),
}
INSERTING_JOBS = [
    "enter_claims",
    "create_claims",
    "import_claim_xml",
    "enter_and_submit_claims",
]
IN_PLACE_JOBS = [
    "validate_claims",
    "settle_batch",
    "delete_claims",
    "ingest_attachments",
    "revise_attachments",
]
WRITING_JOBS = [
    *ARCHIVING_JOBS,
    *INSERTING_JOBS,
    *IN_PLACE_JOBS,
    "deliver_feedback",
    "repair_ledger",
]

_PRIMARY_KEYS = {
    "claims": "claim_id",
    "claim_lines": "kind, line_id",
    "claim_ledger": "ledger_id",
}
_NON_NULLABLE_COLUMNS = {
    "claims": "claim_uuid, code, date_claimed, date_from, diagnosis_id, facility_id, insuree_id, status",
    "claim_lines": "billable_id, claim_id, price_asked, qty_provided, status",
    "claim_ledger": "claim_id, policy_id",
}


@pytest.fixture(scope="module", autouse=True)
def start_jobs(run, scrambled):
    run.start_all(WRITING_JOBS, scrambled)


def connect_source_and_output(result):
    """Connect to the output tables, adding ``old_`` views of the source and ``new_`` views of inserted rows."""
    conn = connect(result.output)
    for table in _PRIMARY_KEYS:
        conn.read_parquet(f"{result.source}/{table}.parquet").create_view(
            f"old_{table}"
        )
        conn.sql(
            f"FROM {table} ANTI JOIN old_{table} USING ({_PRIMARY_KEYS[table]})"
        ).create_view(f"new_{table}")
    return conn


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_primary_keys_are_unique_and_no_rows_are_lost(name, run, scrambled):
    conn = connect_source_and_output(run(name, scrambled))
    for table, key in _PRIMARY_KEYS.items():
        any_null = " OR ".join(
            f"{column} IS NULL"
            for column in f"{key}, {_NON_NULLABLE_COLUMNS[table]}, validity_from".split(
                ", "
            )
        )
        assert not values(
            conn, f"SELECT {key} FROM {table} GROUP BY ALL HAVING count(*) > 1"
        )
        assert not values(
            conn, f"SELECT {key} FROM old_{table} ANTI JOIN {table} USING ({key})"
        )
        assert not values(conn, f"SELECT {key} FROM {table} WHERE {any_null}")
    assert not values(
        conn, "SELECT line_id FROM new_claim_lines ANTI JOIN claims USING (claim_id)"
    )
    assert not values(
        conn,
        "SELECT line_id FROM old_claim_lines SEMI JOIN new_claims USING (claim_id)",
    )


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_no_inverted_validity_ranges_are_introduced(name, run, scrambled):
    conn = connect_source_and_output(run(name, scrambled))
    for table in _PRIMARY_KEYS:
        inverted_ranges_sql = "SELECT validity_from, validity_to FROM {} WHERE validity_to < validity_from".format
        assert not values(
            conn,
            f"{inverted_ranges_sql(table)} EXCEPT {inverted_ranges_sql(f'old_{table}')}",
        )


@pytest.mark.parametrize("name", ARCHIVING_JOBS)
def test_every_change_archives_previous_version(name, run, scrambled):
    result = run(name, scrambled)
    conn = connect_source_and_output(result)
    assert values(conn, "SELECT count(*) FROM new_claims") == [
        (sum(map(ARCHIVING_JOBS[name], result.rows)),)
    ]

    compared_columns = "* EXCLUDE (claim_id, legacy_id, claim_uuid, validity_to)"
    changed_sql = (
        f"SELECT claim_id, {compared_columns} FROM (FROM old_claims EXCEPT FROM claims)"
    )
    assert values(conn, changed_sql)
    assert not values(
        conn,
        f"{changed_sql} EXCEPT SELECT legacy_id, {compared_columns} FROM new_claims",
    )

    compared_columns = "* EXCLUDE (line_id, legacy_id, claim_id, validity_to)"
    changed_sql = f"SELECT line_id, {compared_columns} FROM (FROM old_claim_lines EXCEPT FROM claim_lines)"
    assert not values(
        conn,
        f"{changed_sql} EXCEPT SELECT legacy_id, {compared_columns} FROM new_claim_lines",
    )

    latest_validity_to_sql = (
        "SELECT legacy_id, max(validity_to) FROM new_claims GROUP BY 1"
    )
    current_validity_from_sql = (
        "SELECT claim_id, validity_from FROM claims WHERE validity_to IS NULL"
    )
    assert not values(
        conn, f"{latest_validity_to_sql} EXCEPT {current_validity_from_sql}"
    )


@pytest.mark.parametrize(
    "name",
    ["apply_claim_edits", "apply_reviews", "change_claim_status", "return_claims"],
)
def test_splitting_large_groups_does_not_change_output(name, run, scrambled):
    unsplit_conn, split_conn = (
        connect(run(name, scrambled, max_rows).output) for max_rows in (None, 4)
    )
    for table in ("claims", "claim_lines"):
        assert_same_rows(
            query(split_conn, f"FROM {table}"), query(unsplit_conn, f"FROM {table}")
        )


@pytest.mark.parametrize("name", INSERTING_JOBS)
def test_each_request_is_inserted_or_quarantined(name, run, scrambled):
    result = run(name, scrambled)
    conn = connect_source_and_output(result)
    ((inserted_count, code_count),) = values(
        conn, "SELECT count(*), count(DISTINCT code) FROM new_claims"
    )
    assert (
        0
        < inserted_count
        == code_count
        == len(result.rows) - len(query(conn, "FROM quarantine"))
    )
    assert not values(conn, "FROM old_claims EXCEPT FROM claims")


def test_ledger_repair_is_idempotent(run, scrambled):
    repaired = run("repair_ledger", scrambled)
    assert {row["correction"] for row in repaired.rows} == {
        "insert",
        "remove",
        "replace",
    }
    assert run("repair_ledger", repaired.output).rows == []


def test_settlement_updates_only_settled_amounts(run, scrambled):
    result = run("settle_batch", scrambled)
    conn = connect_source_and_output(result)
    settlement_columns = "claim_id, approved, valuated, remunerated, status"
    changed_rows = query(
        conn, f"SELECT {settlement_columns} FROM (FROM claims EXCEPT FROM old_claims)"
    )
    assert_same_rows(
        changed_rows, query(conn, f"SELECT {settlement_columns} FROM settlement")
    )
    select_unchanged = "SELECT * EXCLUDE (remunerated)"
    assert not values(
        conn,
        f"{select_unchanged} FROM claim_lines EXCEPT {select_unchanged} FROM old_claim_lines",
    )


def test_validation_rejects_only_claims_without_valid_lines(run, scrambled):
    result = run("validate_claims", scrambled)
    conn = connect_source_and_output(result)
    entered_ids_sql = (
        "SELECT claim_id FROM old_claims WHERE status = 2 AND validity_to IS NULL"
    )
    accepted_ids = {row["claim_id"] for row in result.rows if row["reason"] == 0}
    for claim in query(conn, f"FROM claims WHERE claim_id IN ({entered_ids_sql})"):
        assert claim["status"] == (2 if claim["claim_id"] in accepted_ids else 1)
        assert claim["claim_id"] in accepted_ids or claim["rejection_reason"] == 1
    line_errors = query(
        conn,
        "SELECT kind, line_id, claim_id, reason FROM errors WHERE line_id IS NOT NULL",
    )
    assert_same_rows(line_errors, [row for row in result.rows if row["reason"]])


def test_processing_run_statistics_match_status_counts(run, scrambled):
    result = run("process_claims", scrambled)
    statuses = [row["status"] for row in result.rows]
    expected = (len(statuses), statuses.count(8), statuses.count(16), statuses.count(1))
    actual = values(
        connect(result.output),
        "SELECT submitted, processed, valuated, rejected FROM run_statistics",
    )
    assert actual == [expected]


def test_each_line_is_loaded_or_quarantined(run, scrambled):
    conn = connect(run("load_claim_tables", scrambled).output)
    counts_sql = "SELECT count(*), count(DISTINCT line_key), (SELECT count(*) FROM quarantine) FROM line_versions"
    ((loaded_count, key_count, orphan_count),) = values(conn, counts_sql)
    assert loaded_count == key_count and orphan_count > 0
    assert values(conn, "SELECT count(*) FROM claim_lines") == [
        (loaded_count + orphan_count,)
    ]
