"""Helpers for reading and writing table directories without Spark."""

import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.sources.schemas import SCHEME_TABLES, get_schema_ddl
from claimloom.sources.tables import MANIFEST_FILENAME

STORED_TABLES = list(SCHEME_TABLES)

Rows = list[dict]


def write_tables(directory: Path, tables: dict[str, Rows]) -> str:
    """Write every stored table, empty where no rows are given. Omitted columns are null."""
    directory.mkdir(parents=True, exist_ok=True)
    for table in STORED_TABLES:
        write_rows(directory / f"{table}.parquet", table, tables.get(table, []))
    return str(directory)


def write_rows(path: Path, table: str, rows: Rows) -> None:
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(get_schema_ddl(table)))
        ),
        path,
    )


def read_tables(directory: str) -> dict[str, Rows]:
    """Read all stored tables from a source or job output directory."""
    connection = connect(directory)
    return {table: query(connection, f"FROM {table}") for table in STORED_TABLES}


def connect(directory: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet dataset of a source or job output."""
    manifest = Path(directory, MANIFEST_FILENAME)
    if manifest.exists():
        datasets = json.loads(manifest.read_text())["datasets"]
    else:
        datasets = {table: [f"{directory}/{table}.parquet"] for table in STORED_TABLES}
    connection = duckdb.connect()
    for name, uris in datasets.items():
        paths = [Path(uri.removeprefix("file:")) for uri in uris]
        if files := [
            str(file)
            for path in paths
            for file in ([path] if path.is_file() else path.glob("*.parquet"))
        ]:
            connection.read_parquet(files).create_view(name)
    return connection


def query(connection: duckdb.DuckDBPyConnection, sql: str) -> Rows:
    return connection.sql(sql).to_arrow_table().to_pylist()


def values(connection: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in query(connection, sql)]


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def index_by_key(rows: Rows, *key_cols: str) -> dict:
    """Index rows by key, asserting uniqueness. A single key column gives scalar keys instead of tuples."""
    rows_by_key = {
        (
            tuple(row[name] for name in key_cols)
            if len(key_cols) > 1
            else row[key_cols[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared to nine significant digits."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, rows)) for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(field_value)) for name, field_value in value.items()
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.9g}") if isinstance(value, float) else value
