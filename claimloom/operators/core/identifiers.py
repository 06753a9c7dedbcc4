"""Generate unique, deterministic surrogate keys for new rows without a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.sources.tables import Tables

_NUM_ID_BUCKETS = 16384


def highest_id(tables: Tables, table_name: str) -> Column:
    """Return the highest ID that the table's rows use or are referenced by, or 0 if there is none."""
    return F.lit(tables.highest_id(table_name))


def with_new_ids(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    id_offset: Column,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add unique IDs greater than ``id_offset``. The same input always produces the same IDs.

    Rows are hashed by ``keys`` into buckets that are numbered independently and interleaved. IDs have gaps,
    but the work is spread across tasks. Rows with the same key get increasing IDs in ``then_by`` order.
    """
    bucket = f"pmod(xxhash64({', '.join(keys)}), {_NUM_ID_BUCKETS})"
    row_index = f"(row_number() OVER (PARTITION BY {bucket} ORDER BY {', '.join([*keys, *then_by])}) - 1L)"
    return df.withColumn(
        id_col, F.expr(f"{row_index} * {_NUM_ID_BUCKETS} + {bucket} + 1")
    ).withColumn(id_col, id_offset + F.col(id_col))
