"""Tests that downstream jobs can read loaded extracts, and that updates rewrite only the affected files."""

import json
from pathlib import Path

import pytest

from claimloom.plans.intake import load_scheme_tables
from claimloom.sources.extracts import Extract
from claimloom.sources.tables import ID_SOURCE_EXPRS, MANIFEST_FILENAME, Tables
from tests.support.runs import make_small_task_session
from tests.support.tables import (
    assert_same_rows,
    connect,
    read_tables,
    collect_rows,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def store(spark, scrambled, tmp_path_factory):
    """Load the dirty test tables into many small files, reading claim lines from one extract per kind."""
    folder = tmp_path_factory.mktemp("a store")
    lines_df = Tables(spark, scrambled)["claim_lines"]
    lines_df.write.partitionBy("kind").parquet(f"{folder}/lines")
    extracts = [
        Extract(str(path), constants={"kind": path.name.removeprefix("kind=")})
        for path in folder.glob("lines/kind=*")
    ]
    summary_df = load_scheme_tables(
        make_small_task_session(spark, 100_000),
        scrambled,
        f"{folder}/store",
        extracts={"claim_lines": extracts},
    )
    return f"{folder}/store", collect_rows(summary_df)


def test_load_preserves_all_rows_and_reports_orphaned_rows(store, scrambled):
    folder, summary = store
    loaded = read_tables(folder)
    for table, rows in read_tables(scrambled).items():
        assert_same_rows(loaded[table], rows)
    orphan_counts = values(
        connect(folder),
        "SELECT table_name, column_name, count(*) FROM broken_links GROUP BY ALL",
    )
    assert orphan_counts and sorted(orphan_counts) == sorted(
        (row["table_name"], row["column_name"], row["broken"])
        for row in summary
        if row["broken"]
    )


def test_summary_includes_every_foreign_key_for_empty_tables(spark, tmp_path):
    summary = collect_rows(load_scheme_tables(spark, write_tables(tmp_path, {})))
    assert [row["row_count"] for row in summary] == [0] * 18


def test_submitting_one_claim_rewrites_only_affected_files(
    store, scrambled, spark, run
):
    folder, _ = store
    claims_with_lines_query = "FROM claims SEMI JOIN claim_lines USING (claim_id) WHERE status = 2 AND validity_to IS NULL"
    ((claim_id,),) = values(
        connect(folder), f"SELECT max(claim_id) {claims_with_lines_query}"
    )
    run.start("submit_claims", scrambled, batch=f"claim_id = {claim_id}")
    store_result, source_result = (
        run("submit_claims", source, batch=f"claim_id = {claim_id}")
        for source in (folder, scrambled)
    )

    before = Tables(spark, folder)
    after = Tables(spark, store_result.output)
    actual = read_tables(store_result.output)
    expected = read_tables(source_result.output)
    for table in ID_SOURCE_EXPRS:
        old_files = set(before[table].inputFiles())
        affected_file_count = (
            before[table]
            .where(f"claim_id = {claim_id}")
            .select("_metadata.file_path")
            .distinct()
            .count()
        )
        assert (
            len(old_files) > 4
            and len(old_files - set(after[table].inputFiles()))
            == affected_file_count
            <= 2
        )
        assert_same_rows(actual[table], expected[table])

    # The next job needs only the manifest and the new files to find the maximum IDs.
    unscanned_paths = json.loads(
        Path(store_result.output, MANIFEST_FILENAME).read_text()
    )["unsearched"]
    assert unscanned_paths == {
        table: after.paths[table][-1:] for table in ID_SOURCE_EXPRS
    }
    assert after.highest_id("claims") == max(
        claim["claim_id"] for claim in actual["claims"]
    )
