"""Tests for the end-to-end corpus pipeline and for each stage on edge-case and empty input."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SCHEMA,
    make_document,
    make_documents_df,
    make_edge_case_documents,
    prose,
)
from tests.support.tables import collect_rows

ITEM = prose(500, 30)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    clean_docs = [
        make_document(doc_id, prose(doc_id, 100), source=f"source-{doc_id % 3}")
        for doc_id in range(60)
    ]
    docs_to_drop = [
        make_document(100, prose(100, 100).replace(" ", "### ")),
        make_document(101, "too short"),
        make_document(102, clean_docs[2]["text"]),
        make_document(103, clean_docs[3]["text"] + " and more"),
        make_document(104, f"{prose(104, 100)} {ITEM}"),
    ]
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.Table.from_pylist(clean_docs + docs_to_drop, SCHEMA),
        path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), path / "benchmark.parquet"
    )
    return str(path)


def test_pipeline_shards_only_clean_documents_in_target_proportions(spark, folder):
    rows = collect_rows(corpus_pipeline.run(spark, folder))
    assert {row["doc_id"] for row in rows} <= set(range(60))
    # The budget is 90 documents. The first source is capped at 40, so the others split the remaining 50 in a 1:2 ratio.
    assert Counter(row["source"] for row in rows) == {
        "source-0": 40,
        "source-1": 17,
        "source-2": 33,
    }
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(rows)


def test_duplicated_document_appears_once_in_each_half_of_its_shard(spark, folder):
    duplicated_df = make_documents_df(
        spark, [make_document(doc_id, "text") for doc_id in range(100)] * 2
    )
    rows = collect_rows(corpus_pipeline.shard(spark, duplicated_df, folder))
    shard_sizes = Counter(row["shard"] for row in rows)
    assert sorted(
        row["doc_id"] for row in rows if 2 * row["slot"] < shard_sizes[row["shard"]]
    ) == list(range(100))


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 7),
        ("near_duplicates", 13),
        ("decontamination", 14),
        ("source_mixing", None),
        ("sharding", 14),
    ],
)
def test_stage_handles_edge_case_documents(spark, folder, name, n_rows):
    result_df = STAGES[name](
        spark, make_documents_df(spark, make_edge_case_documents()), folder
    )
    rows = collect_rows(result_df.select(SCHEMA.names))
    assert result_df.columns == SCHEMA.names or name == "sharding"
    assert rows and len(rows) == (n_rows or len(rows))
    input_rows = make_edge_case_documents()
    assert all(row in input_rows for row in rows)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, folder, name):
    assert STAGES[name](spark, make_documents_df(spark, []), folder).collect() == []
