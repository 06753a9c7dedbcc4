"""Helpers for adding computed columns to document DataFrames that may have arbitrary extra columns."""

import json
import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from claimloom.llm.words import iter_text_slices

MAX_BROADCAST_BYTES = 16 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A vectorised function that maps a text array and any extra input arrays to named arrays, all of equal length.
Kernel = Callable[..., Mapping[str, np.ndarray | pa.Array | list]]

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def document_key() -> dict[str, Column]:
    """Return the composite key of a document. The text hash disambiguates null or duplicate ids."""
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def array_literal(values: list, element_type: str) -> Column:
    """Build a single array literal from a list of nested values."""
    return F.from_json(F.lit(json.dumps(values)), f"ARRAY<{element_type}>")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while (name := f"_{name}") in existing_names:
        continue
    return name


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once per row, even if a later filter uses it."""
    struct_col = unique_column_name(rows, "result")
    with_struct_df = rows.withColumn(struct_col, F.explode(F.array(fields)))
    field_names = with_struct_df.schema[struct_col].dataType.names
    return (
        with_struct_df.drop(*field_names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets one.

    Spark's default is 16 times larger, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def with_text_results(
    rows: DataFrame, kernel: Kernel, schema: str, *extra_cols: Column
) -> DataFrame:
    """Apply a kernel to ``text`` and any ``extra_cols``, and add its outputs as columns."""
    limit_arrow_batch_size(rows.sparkSession)
    return with_struct_fields(rows, make_text_udf(kernel, schema)("text", *extra_cols))


def make_text_udf(kernel: Kernel, schema: str) -> Callable[..., Column]:
    """Wrap a kernel in an Arrow UDF that takes the text column as its first argument and returns a struct."""
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            kernel(*(column[row_slice] for column in columns))
            for row_slice in iter_text_slices(columns[0])
        )
        return pa.chunked_array(
            [_to_struct_array(chunk, arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    return F.arrow_udf(apply, result_type)


def replace_texts(rows: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Replace ``text`` with a kernel's output columns, streaming one slice at a time to support large outputs."""
    limit_arrow_batch_size(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                passthrough = batch[row_slice].drop_columns("text")
                results = _to_struct_array(
                    kernel(batch["text"][row_slice]), arrow_type
                ).flatten()
                yield pa.record_batch(
                    [*passthrough.columns, *results],
                    [*passthrough.column_names, *result_type.names],
                )

    return rows.mapInArrow(apply, StructType([*rows.drop("text").schema, *result_type]))


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join a lookup table with null-safe equality. ``join_keys`` maps its key columns to expressions over ``rows``.

    The lookup table is scanned to estimate its size, so materialize it first. A small table is broadcast to
    avoid shuffling ``rows``. Otherwise both sides are shuffled, and adaptive query execution handles key skew.
    """
    key_aliases = {key: unique_column_name(rows, f"key_{key}") for key in join_keys}
    join_conditions = [
        column.eqNullSafe(F.col(key_aliases[key])) for key, column in join_keys.items()
    ]
    value_cols = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in lookup_df.columns if name not in join_keys]
    )
    right_df = broadcast_if_small(lookup_df).withColumnsRenamed(key_aliases)
    return (
        rows.drop(*value_cols)
        .join(right_df, join_conditions, how)
        .drop(*key_aliases.values())
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the size, estimated by casting rows to strings, is within ``MAX_BROADCAST_BYTES``."""
    row_bytes = F.octet_length(F.struct("*").cast("string")).cast("long") + 8 * len(
        df.columns
    )
    total_bytes = df.select(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Use only when all results are materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _to_struct_array(
    arrays: Mapping[str, np.ndarray | pa.Array | list], arrow_type: pa.StructType
) -> pa.StructArray:
    field_arrays = [
        pa.array(arrays[field.name]).cast(field.type) for field in arrow_type
    ]
    return pa.StructArray.from_arrays(field_arrays, fields=list(arrow_type))
