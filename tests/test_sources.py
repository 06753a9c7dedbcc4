"""Tests for reading tables and extracts, and for handling job failures, reruns and invalid output paths."""

from datetime import date

import pytest

from claimloom.cli import main
from claimloom.plans.indicators import contracted_facilities
from claimloom.plans.workflow import delete_claims
from claimloom.sources import splitting
from claimloom.sources import tables as table_source
from claimloom.sources.extracts import Extract, read_extracts
from claimloom.sources.outputs import JobOutput
from claimloom.sources.scratch import new_scratch_folder
from claimloom.sources.tables import Tables
from tests.support.tables import assert_same_rows, connect, query, collect_rows


def test_failed_job_output_is_unreadable_until_rerun(spark, sample, run, tmp_path):
    tables = Tables(spark, sample)
    with pytest.raises(Exception, match="made-up failure"), JobOutput(
        tables, tmp_path, "delete_claims"
    ) as job:
        job.replace("claims", tables["claims"].limit(1))
        job.replace(
            "quarantine",
            spark.range(1).selectExpr(
                "STRING(raise_error('made-up failure')) AS reason"
            ),
        )
    with pytest.raises(ValueError, match="has not finished"):
        Tables(spark, tmp_path)

    delete_claims(spark, sample, tmp_path)
    expected_db = connect(run("delete_claims", sample).output)
    assert_same_rows(
        collect_rows(Tables(spark, tmp_path)["claims"]),
        query(expected_db, "FROM claims"),
    )
    assert_same_rows(
        collect_rows(Tables(spark, tmp_path)["quarantine"]),
        query(expected_db, "FROM quarantine"),
    )


def test_job_fails_if_extracted_rows_are_not_written_back(spark, sample, tmp_path):
    tables = Tables(spark, sample)
    with pytest.raises(RuntimeError, match="did not put them back"), JobOutput(
        tables, tmp_path, "forgetful"
    ) as job:
        job.take_out(tables.current("claims"), "claim_ledger")


@pytest.mark.parametrize("max_ids", [2, 10])
def test_claim_splitter_is_exact_with_ids_and_ranges(max_ids, spark, monkeypatch):
    monkeypatch.setattr(splitting, "MAX_BROADCAST_IDS", max_ids)
    claims_df = spark.sql("SELECT explode(array(-3L, 4L, 5L, 5L, 17L)) AS claim_id")
    matched_df, unmatched_df = splitting.ClaimSplitter(claims_df).split(
        spark.range(-20, 60).toDF("claim_id")
    )
    assert sorted(row.claim_id for row in matched_df.collect()) == [-3, 4, 5, 17]
    assert sorted(
        row.claim_id for row in matched_df.union(unmatched_df).collect()
    ) == list(range(-20, 60))


def test_empty_result_overwrites_previous_output(spark, sample, tmp_path):
    assert collect_rows(contracted_facilities(spark, sample, tmp_path))
    contracted_facilities(spark, sample, tmp_path, as_of=date(2999, 1, 1))
    assert query(connect(str(tmp_path)), "FROM contracted_facilities") == []


def test_job_does_not_overwrite_source_or_unmanaged_files(spark, scrambled, tmp_path):
    with pytest.raises(ValueError, match="tables that the job reads"):
        contracted_facilities(spark, scrambled, f"{scrambled}/")
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="no job wrote"):
        contracted_facilities(spark, scrambled, tmp_path)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    folder = new_scratch_folder(spark, "stage")
    assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert folder != new_scratch_folder(spark, "stage")


def test_only_small_lookup_tables_are_broadcast(spark, sample, monkeypatch):
    tables = Tables(spark, sample)
    assert tables.lookup("facilities") is not tables["facilities"]
    monkeypatch.setattr(table_source, "MAX_LOOKUP_BYTES", tables.size("facilities") - 1)
    assert tables.lookup("facilities") is tables["facilities"]


def test_read_extracts_unions_mixed_kinds_and_formats(spark, sample, tmp_path):
    lines_df = Tables(spark, sample)["claim_lines"]
    lines_df.where("kind = 'service'").drop("kind").write.json(
        f"{tmp_path}/services", ignoreNullFields=False
    )
    items_df = (
        lines_df.where("kind = 'item'")
        .drop("kind", "lab", "components")
        .withColumnRenamed("billable_id", "item_id")
    )
    items_df.write.orc(f"{tmp_path}/items")
    lines_df.where("kind = 'lab'").selectExpr(
        "* EXCEPT (lab)", "to_json(lab) AS lab"
    ).write.parquet(f"{tmp_path}/labs")
    item_constants = {"kind": "item", "lab": None, "components": None}
    extracts = [
        Extract(f"{tmp_path}/services", "json", constants={"kind": "service"}),
        Extract(
            f"{tmp_path}/items",
            "orc",
            renamed={"item_id": "billable_id"},
            constants=item_constants,
        ),
        Extract(f"{tmp_path}/labs"),
    ]
    assert_same_rows(
        collect_rows(read_extracts(spark, "claim_lines", extracts)),
        collect_rows(lines_df),
    )
    with pytest.raises(
        ValueError, match="lacks the columns kind, billable_id, lab, components"
    ):
        read_extracts(spark, "claim_lines", [Extract(f"{tmp_path}/items", "orc")])


def test_cli_passes_typed_parameters(spark, sample, tmp_path):
    filter_arg = (
        'wanted={"status": 16, "between": {"date_claimed": ["2025-01-01", null]}}'
    )
    main(
        [
            "search_claims",
            sample,
            "--result",
            f"{tmp_path}/page",
            filter_arg,
            "page=2",
            "page_size=3",
        ]
    )
    page = collect_rows(spark.read.parquet(f"{tmp_path}/page"))
    assert sorted(row["row_no"] for row in page) == [4, 5, 6]
    assert all(row["status"] == 16 and row["date_claimed"].year == 2025 for row in page)

    main(
        [
            "contracted_facilities",
            sample,
            "--output",
            f"{tmp_path}/out",
            "as_of=2999-01-01",
        ]
    )
    assert query(connect(f"{tmp_path}/out"), "FROM contracted_facilities") == []
    with pytest.raises(SystemExit):
        main(["contracted_facilities", sample, "colour=red"])
