"""Tests that streaming output is unaffected by micro-batch boundaries, late data, replays and compaction."""

import os
from pathlib import Path

import pytest

from claimloom.catalog import JOBS, sql_definition
from claimloom.streaming.sinks import (
    BatchTable,
    aggregate_by_key,
    id_shard,
    upsert_by_key,
)
from tests.support.tables import (
    assert_same_rows,
    connect,
    query,
    read_tables,
    collect_rows,
    write_rows,
    write_tables,
)

STREAMED_TABLES_BY_JOB = {
    "stream_request_landing": ["claim_requests"],
    "stream_status_changes": ["claim_requests"],
    "stream_checkin_alerts": ["checkins"],
    "stream_claim_upserts": ["claims"],
    "stream_claim_checkin_match": ["claims", "checkins"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES_BY_JOB)
def test_handles_late_data_and_mid_batch_failure(
    name, spark, scrambled, tmp_path, monkeypatch
):
    """A random half of the rows arrives after the first run, and the run processing them fails before committing."""
    job = JOBS[name]
    tables = read_tables(scrambled)
    output = str(tmp_path / "output")
    source = write_tables(
        tmp_path / "source",
        tables | {table: tables[table][::2] for table in STREAMED_TABLES_BY_JOB[name]},
    )
    job(spark, source, output, batches=1)
    for table in STREAMED_TABLES_BY_JOB[name]:
        write_rows(
            Path(output, "inbox", table, "late.parquet"), table, tables[table][1::2]
        )

    original_write = BatchTable.write
    written_folders = []

    def write_then_fail(table: BatchTable, batch_id: int, df) -> None:
        original_write(table, batch_id, df)
        written_folders.append(table.folder)
        if len(written_folders) == 2:
            raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up stop"):
        patch.setattr(BatchTable, "write", write_then_fail)
        job(spark, source, output, batches=1)
    assert_same_rows(
        collect_rows(job(spark, source, output, batches=1)),
        query(connect(scrambled), sql_definition(job)),
    )


@pytest.mark.parametrize("files_at_first", [0, 1, 2])
def test_folder_is_streamed_in_place_regardless_of_initial_file_count(
    files_at_first, spark, scrambled, tmp_path
):
    job = JOBS["stream_checkin_alerts"]
    checkins = read_tables(scrambled)["checkins"]
    folder = tmp_path / "source"
    (folder / "checkins.parquet").mkdir(parents=True)
    for parts in (range(files_at_first), range(files_at_first, 3)):
        for part in parts:
            file = folder / "checkins.parquet" / f"part-{part}.parquet"
            write_rows(file, "checkins", checkins[part::3])
            os.utime(file, (0, 1e9 - part * 1e8))
        alerts_df = job(spark, str(folder), str(tmp_path / "output"))
    assert not (tmp_path / "output" / "inbox").exists()
    assert_same_rows(
        collect_rows(alerts_df), query(connect(scrambled), sql_definition(job))
    )


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (upsert_by_key("id"), {0: 3, 1: 3, 2: 2, 3: 0}),
        (aggregate_by_key("id", n="sum(n)"), {0: 5, 1: 5, 2: 2, 3: 0}),
    ],
)
def test_compaction_and_batch_replay_preserve_results(merge, expected, spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        "id BIGINT, n BIGINT",
        merge,
        shard="id % 2",
        compact_every=2,
    )
    assert table.read().isEmpty()
    for batch_id, size in [(0, 4), (1, 0), (2, 3), (2, 3), (3, 2)]:
        table.write(batch_id, spark.range(size).selectExpr("id", f"{batch_id} AS n"))
    assert dict(table.read().collect()) == expected
    assert dict(table.read(shards=["1"]).collect()) == {1: expected[1], 3: 0}
    assert dict(table.read(up_to=1).collect()) == dict.fromkeys(range(4), 0)


def test_read_prunes_shards_and_merges_only_requested_keys(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "id BIGINT, n BIGINT", upsert_by_key("id"), id_shard("id")
    )
    table.write(0, spark.range(0, 2**24, 2**20).selectExpr("id", "1 AS n"))
    keys_df = spark.range(1)
    shards = table.shards_of(keys_df)
    # Deliberately corrupt the other shards so that reading any of them fails.
    other_shard_files = [
        file
        for file in tmp_path.glob("batch=0/*/*.parquet")
        if file.parent.name != f"shard={shards[0]}"
    ]
    for file in other_shard_files:
        file.write_bytes(b"corrupted")
    assert len(other_shard_files) == 3 and collect_rows(
        table.read(0, shards, keys_df)
    ) == [{"id": 0, "n": 1}]


def test_only_shards_reaching_threshold_are_compacted(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        "id BIGINT, n BIGINT",
        aggregate_by_key("id", n="sum(n)"),
        "id",
        2,
    )
    for batch_id, ids in enumerate(["0, 1, NULL", "0", "2"]):
        table.write(batch_id, spark.sql(f"SELECT explode(array({ids})) AS id, 1 AS n"))
    assert dict(table.added_by(2).collect()) == {0: 2, 2: 1}
    assert dict(table.read().collect()) == {0: 2, 1: 1, 2: 1, None: 1}
    assert dict(
        table.read(shards=table.shards_of(spark.sql("SELECT NULL AS id"))).collect()
    ) == {None: 1}
    assert [
        Path(file).parts[-3:-1] for file in table.read(shards=["0"]).inputFiles()
    ] == [("batch=2", "shard=0")]


def test_append_only_read_skips_batches_without_requested_shards(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id BIGINT", shard="id", compact_every=1)
    for batch_id in range(3):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    assert len(list(tmp_path.glob("*/*/*.parquet"))) == 3
    assert [
        Path(file).parts[-3] for file in table.read(shards=["1", "7"]).inputFiles()
    ] == ["batch=1"]


def test_landed_requests_are_deduplicated_and_partitioned_by_date(run, scrambled):
    landed_relation = f"read_parquet('{run('stream_request_landing', scrambled).output}/landed/*/*/*.parquet')"
    database = connect(scrambled)
    assert_same_rows(
        query(
            database,
            f"SELECT request_id, payload, shard::DATE AS day FROM {landed_relation}",
        ),
        query(
            database,
            "SELECT DISTINCT request_id, payload, requested_at::DATE AS day FROM claim_requests",
        ),
    )


def test_mirror_table_matches_current_claims(run, sample):
    mirror_relation = f"read_parquet('{run('stream_claim_upserts', sample).output}/mirror/*/*/*.parquet')"
    build_current_query = (
        "SELECT claim_id, status, claimed FROM {} WHERE validity_to IS NULL".format
    )
    database = connect(sample)
    latest_subquery = f"(SELECT DISTINCT ON (lasting_id) * FROM {mirror_relation} ORDER BY batch DESC)"
    assert_same_rows(
        query(database, build_current_query(latest_subquery)),
        query(database, build_current_query("claims")),
    )
