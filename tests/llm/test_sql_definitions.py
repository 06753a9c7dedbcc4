"""Tests that corpus jobs with a reference SQL definition return the same rows as that query."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimloom.catalog import sql_definition
from claimloom.llm.queries import benchmark_overlap, near_duplicate_components
from tests.llm.corpus import SCHEMA, make_document
from tests.support.tables import assert_same_rows, query, collect_rows

# Synthetic edge cases: no words, fewer words than a shingle or window, and ASCII and non-ASCII case variants.
SHORT_TEXTS = [
    None,
    "",
    " \t\n",
    "Two words",
    "two\nWORDS",
    "Ünï",
    "ünï",
    "say: two, words!",
]


@pytest.fixture(scope="module")
def folder(sample, sample_documents, tmp_path_factory):
    """Write the sample corpus with extra short texts and the benchmark with an extra short text for one item."""
    path = tmp_path_factory.mktemp("corpus")
    short_docs = [
        make_document(-index, text) for index, text in enumerate(SHORT_TEXTS, 1)
    ]
    pq.write_table(
        pa.Table.from_pylist([*sample_documents.values(), *short_docs], SCHEMA),
        path / "documents.parquet",
    )
    benchmark_items = pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    pq.write_table(
        pa.Table.from_pylist(
            [*benchmark_items, benchmark_items[0] | {"text": "two words"}]
        ),
        path / "benchmark.parquet",
    )
    return path


@pytest.mark.parametrize("job", [benchmark_overlap, near_duplicate_components])
def test_job_matches_sql_definition(job, spark, folder):
    connection = duckdb.connect()
    for table_path in folder.glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    assert_same_rows(
        collect_rows(job(spark, str(folder))), query(connection, sql_definition(job))
    )
