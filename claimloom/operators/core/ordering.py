"""Skew-aware row numbering and running aggregates that split large groups across tasks."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.sql import columns, aliased_exprs
from claimloom.operators.core.grouping import join_summary, split_off_large_groups
from claimloom.sources.scratch import materialize


class Measure(NamedTuple):
    """An aggregate whose partial results over consecutive row ranges can be merged.

    Attributes:
        value: The SQL expression to aggregate.
        in_window: SQL template that aggregates ``{value}`` over an ordered window.
        in_group: The equivalent template for an unordered group, given the sort key ``{order}``.
        merge: SQL template that merges the ``{earlier}`` and ``{later}`` partial results; either may be null.
    """

    value: str
    in_window: str
    in_group: str
    merge: str


def sum_of(expr: str) -> Measure:
    return Measure(
        expr,
        "sum({value})",
        "sum({value})",
        "coalesce({earlier} + {later}, {earlier}, {later})",
    )


def bit_or_of(expr: str) -> Measure:
    """Return a measure for the bitwise OR of ``expr``."""
    merge = "coalesce({earlier} | {later}, {earlier}, {later})"
    return Measure(expr, "bit_or({value})", "bit_or({value})", merge)


def last_of(expr: str) -> Measure:
    """Return a measure for the last non-null value of ``expr``."""
    in_group = "max_by({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)"
    return Measure(
        expr, "last({value}, true)", in_group, "coalesce({later}, {earlier})"
    )


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add each measure, aggregated over the preceding rows with the same key (null for a key's first row).

    ``order`` must be unique within a key. Checking group sizes requires an extra scan of ``rows``, so
    materialize it first if it is expensive to compute.
    """
    small_groups, large_groups = split_off_large_groups(rows, keys)
    aggregated = _aggregate_preceding_rows(small_groups, keys, order, measures)
    if large_groups is None:
        return aggregated
    return aggregated.unionByName(
        with_running_aggregates_by_range(large_groups, keys, order, **measures)
    )


def with_running_aggregates_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Like ``with_running_aggregates``, for groups known to be large. With no keys, all rows form one group.

    Rows are range-partitioned and aggregated per partition, then one total is carried across each partition boundary.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    sort_key = f"struct({', '.join(order)})"
    partition_totals = partitioned.groupBy("_slice", *keys).agg(
        *aliased_exprs(
            **{
                name: m.in_group.format(value=m.value, order=sort_key)
                for name, m in measures.items()
            }
        )
    )
    carry_measures = {
        f"_carried_{name}": measure._replace(value=name)
        for name, measure in measures.items()
    }
    # Only a partition's first key can continue from an earlier one, so at most one row per partition is broadcast.
    carry_totals = (
        _aggregate_preceding_rows(
            partition_totals,
            keys,
            ["_slice"],
            {**carry_measures, "_continues": last_of("true")},
        )
        .where("_continues")
        .select("_slice", *keys, *carry_measures)
    )
    local_aggregates = _aggregate_preceding_rows(
        partitioned, ["_slice", *keys], order, measures
    )
    merge_exprs = {
        name: m.merge.format(earlier=f"_carried_{name}", later=name)
        for name, m in measures.items()
    }
    return (
        join_summary(local_aggregates, F.broadcast(carry_totals), ["_slice", *keys])
        .withColumns(columns(**merge_exprs))
        .drop("_slice", *carry_measures)
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    counted = with_running_aggregates(rows, keys, order, **{output_col: sum_of("1")})
    return counted.withColumn(output_col, F.expr(f"coalesce({output_col}, 0) + 1"))


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number using a distributed sort and per-partition offsets."""
    # The low 33 bits of monotonically_increasing_id() hold the row index within the partition.
    indexed = materialize(
        rows.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"monotonically_increasing_id() % {2**33} AS _place",
        )
    )
    partition_sizes = dict(indexed.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_number_expr = (
        f"get(array({', '.join(f'{offset}L' for offset in offsets)}), _slice) + _place"
    )
    return indexed.withColumn(output_col, F.expr(row_number_expr)).drop(
        "_slice", "_place"
    )


def _aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, Measure],
) -> DataFrame:
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window = f"OVER ({partition_by} ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return rows.selectExpr(
        "*",
        *(
            f"{m.in_window.format(value=m.value)} {window} AS {name}"
            for name, m in measures.items()
        ),
    )
