"""Tests that shard placement follows the weights, rebalancing stays within changed subtrees and slots are contiguous."""

import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimloom.llm.queries import shard_manifest
from claimloom.llm.sharding import (
    Shard,
    assign_shards,
    shard_for_key,
    build_uniform_layout,
    write_shards,
)
from tests.llm.corpus import make_document, make_documents_df, make_edge_case_documents
from tests.support.tables import assert_same_rows, collect_rows

NUM_KEYS = 40_000


def compute_placements(spark, layout):
    return collect_rows(
        spark.range(NUM_KEYS).select(
            F.inline(F.array(shard_for_key(F.col("id"), layout)))
        )
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        Shard("a", "1", 0, 1),
        Shard("a", "1", 1, 2),
        Shard("a", "2", 2, 3),
        Shard("b", "1", 3, 4),
        Shard("c", "1", 4, 0),
    ]
    shard_sizes = Counter(row["shard"] for row in compute_placements(spark, layout))
    assert [shard_sizes[shard.number] / NUM_KEYS for shard in layout] == pytest.approx(
        [0.1, 0.2, 0.3, 0.4, 0], abs=0.01
    )


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    moved_rows = [
        new
        for old, new in zip(
            compute_placements(spark, build_uniform_layout(16)),
            compute_placements(spark, build_uniform_layout(17)),
        )
        if old != new
    ]
    assert {row["shard"] for row in moved_rows} == {16}
    assert len(moved_rows) / NUM_KEYS == pytest.approx(1 / 17, abs=0.01)


@pytest.mark.parametrize(
    ("weights", "sources", "targets"),
    [
        ({0: 1.5, 1: 0.5}, range(4), range(4)),
        ({0: 1.5, 4: 0.5}, range(8), range(8)),
        ({0: 3}, range(16), range(8)),
    ],
)
def test_rebalancing_stays_within_reweighted_subtrees(spark, weights, sources, targets):
    reweighted_layout = [
        shard._replace(weight=weights.get(shard.number, 1))
        for shard in build_uniform_layout(16)
    ]
    moves = [
        (old, new)
        for old, new in zip(
            compute_placements(spark, build_uniform_layout(16)),
            compute_placements(spark, reweighted_layout),
        )
        if old != new
    ]
    assert moves and all(
        old["shard"] in sources and new["shard"] in targets for old, new in moves
    )


@pytest.mark.parametrize("key", ["doc_id", "source"])
def test_edge_case_slot_assignment_is_independent_of_partitioning(spark, key):
    docs_df = make_documents_df(
        spark,
        make_edge_case_documents()
        + [make_document(doc_id, "text") for doc_id in range(300)],
    )
    sharded_rows = collect_rows(assign_shards(docs_df, build_uniform_layout(5), key))
    assert len(sharded_rows) == docs_df.count() and {
        row["_range"] for row in sharded_rows
    } == {"extra"}
    assert len({(row[key], row["shard"]) for row in sharded_rows}) == len(
        {row[key] for row in sharded_rows}
    )
    assert_contiguous_slots(sharded_rows)
    assert_same_rows(
        collect_rows(
            assign_shards(docs_df.repartition(7), build_uniform_layout(5), key)
        ),
        sharded_rows,
    )


def test_irregular_layout_assigns_expected_shards_and_hash_ordered_slots(spark):
    layout = [
        Shard("b", "1", 70, 2),
        Shard("a", "2", -3),
        Shard("c", "1", 5, 0),
        Shard("a", "1", 9),
    ]
    docs_df = make_documents_df(
        spark,
        make_edge_case_documents()
        + [make_document(doc_id, "text") for doc_id in range(300)],
    )
    sharded_df = assign_shards(docs_df, layout).withColumn(
        "expected", shard_for_key(F.col("doc_id"), layout)
    )
    rows = collect_rows(
        sharded_df.orderBy(
            F.xxhash64(F.lit("slot"), "doc_id"), "doc_id", F.xxhash64("text"), "slot"
        )
    )
    assert len(rows) == docs_df.count()
    assert all(
        row["expected"] == {name: row[name] for name in ("region", "rack", "shard")}
        for row in rows
    )
    for shard_number in (-3, 9, 70):
        slots = [row["slot"] for row in rows if row["shard"] == shard_number]
        assert slots and slots == list(range(len(slots)))


def test_shuffles_once_without_region_rack_or_range_columns(spark, sample, capsys):
    assign_shards(
        spark.read.parquet(f"{sample}/documents.parquet"), build_uniform_layout(16)
    ).explain("formatted")
    [exchange_input] = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert set(re.findall(r"(\w+)#", exchange_input)) & {
        "text",
        "region",
        "rack",
        "_range",
    } == {"text"}


def test_each_file_contains_sorted_contiguous_slots(spark, tmp_path):
    docs = make_edge_case_documents() + [
        make_document(doc_id, "text") for doc_id in range(300)
    ]
    write_shards(
        make_documents_df(spark, docs),
        build_uniform_layout(3),
        str(tmp_path / "shards"),
    )
    slots_per_file = [
        pq.ParquetFile(path).read(["slot"])["slot"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == len(docs)
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )


@pytest.mark.parametrize("passes", [2, 3])
def test_multiple_passes_space_out_repeated_documents(spark, passes):
    docs = [
        make_document(doc_id, "text")
        for doc_id in range(200)
        for _ in range(1 + doc_id % passes)
    ]
    sharded_rows = collect_rows(
        assign_shards(
            make_documents_df(spark, docs), build_uniform_layout(5), passes=passes
        ).orderBy("doc_id", "slot")
    )
    shard_sizes = Counter(row["shard"] for row in sharded_rows)
    assert len(sharded_rows) == len(docs) and any(
        size % passes for size in shard_sizes.values()
    )
    assert_contiguous_slots(sharded_rows)
    for row, next_row in pairwise(sharded_rows):
        if row["doc_id"] == next_row["doc_id"]:
            assert (
                next_row["slot"] - row["slot"]
                >= shard_sizes[row["shard"]] // passes - 1
            )


def test_empty_input_writes_no_rows(spark, tmp_path):
    assert (
        write_shards(
            make_documents_df(spark, []),
            build_uniform_layout(4),
            str(tmp_path / "shards"),
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "layout", [[], [Shard("a", "1", 0, -1)], [Shard("a", "1", 0), Shard("b", "1", 0)]]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), layout)


def test_shard_files_preserve_document_text(spark, sample, sample_documents, tmp_path):
    manifest = collect_rows(shard_manifest(spark, sample, str(tmp_path / "shards")))
    texts = {doc_id: row["text"].encode() for doc_id, row in sample_documents.items()}
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in manifest
    ) == [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 16
    assert all(row["grown_shard"] in (row["shard"], 16) for row in manifest)
    assert_contiguous_slots(manifest)
