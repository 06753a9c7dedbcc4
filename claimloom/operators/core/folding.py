"""Ordered, stateful folds that run in parallel across keys.

The amount available to a claim depends on what was granted to earlier claims of the same insuree or policy,
which no window function can express. Keys are independent, so Spark sorts each partition and a Python
step function processes its rows in order, with each key's state held in ``Balances``.

A hot key that is too large for one task is split into blocks, which are folded in parallel from assumed
opening balances. Running totals over the preceding blocks identify incorrect assumptions, and only those
blocks are recomputed. On convergence, the result equals that of a single sequential fold. In a large group,
allowances are exhausted early and stay exhausted, so this usually takes only a few iterations.
"""

import logging
import sys
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.functions.sql import columns, aliased_exprs
from claimloom.operators.core.grouping import (
    join_summary,
    get_max_group_rows,
    split_off_large_groups,
)
from claimloom.operators.core.ordering import with_row_number
from claimloom.sources.scratch import materialize

_ARROW_BATCH_ROWS = 10_000
_BLOCK_SUMMARY_SCHEMA = """_key BIGINT, _block BIGINT,
    _statement ARRAY<STRUCT<account: STRING, assumed: DECIMAL(30), added: DECIMAL(30), replaced: DECIMAL(30)>>"""


class Balances:
    """Integer account balances that default to 0. Use either ``add`` or ``replace`` on an account, never both."""

    def __init__(self, opening_balances: dict[str, int]):
        self._assumed = opening_balances
        self._added: dict[str, int] = {}
        self._replaced: dict[str, int] = {}

    def __getitem__(self, account: str) -> int:
        if account in self._replaced:
            return self._replaced[account]
        return self._assumed.setdefault(account, 0) + self._added.get(account, 0)

    def add(self, account: str, amount: int) -> None:
        self._added[account] = self._added.get(account, 0) + amount

    def replace(self, account: str, value: int) -> None:
        self._replaced[account] = value

    def statement(self) -> list[tuple]:
        """Return each account with its assumed opening balance, total added and replacement value."""
        accounts = self._assumed.keys() | self._added.keys() | self._replaced.keys()
        return [
            (a, self._assumed.get(a), self._added.get(a), self._replaced.get(a))
            for a in accounts
        ]


Step = Callable[[dict, Balances], list[dict]]


def fold_in_order(
    df: DataFrame,
    key: str,
    step_fn: Step,
    schema: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``step_fn`` to each key's rows in ``turn`` order and return the rows it emits.

    Args:
        df: One row per decision. ``turn`` must be unique within a key.
        key: The grouping ID column. Rows with the same key share one ``Balances``.
        step_fn: Processes one row and must depend only on that row and the balances. Structs are passed as
            dicts, decimals (which must be whole numbers) as ints, and null arrays as empty lists.
        schema: The DDL schema of the rows that ``step_fn`` returns.
        sized_by: A DataFrame that is cheaper to count than ``df`` and has at least as many rows per key.
    """
    small_groups, large_groups = split_off_large_groups(
        df.selectExpr("*", f"{key} AS _key"), [key], sized_by=sized_by
    )
    folded = _fold_blocks(small_groups, step_fn, schema)
    if large_groups is not None:
        folded = folded.unionByName(
            _fold_until_converged(large_groups, step_fn, schema)
        )
    return folded.where("_statement IS NULL").drop("_key", "_block", "_statement")


def _fold_until_converged(df: DataFrame, step_fn: Step, schema: str) -> DataFrame:
    block_size = get_max_group_rows(df.sparkSession)
    block_keys = ["_key", "_block"]
    blocks = materialize(
        with_row_number(df, ["_key"], ["turn"], "_number")
        .select(
            "*",
            *aliased_exprs(
                _block=f"(_number - 1) DIV {block_size}",
                _opens=f"(_number - 1) % {block_size} = 0",
            ),
        )
        .drop("_number")
    )
    # Each pass writes only the blocks it folds. The summaries track which pass holds each block's latest result.
    pass_results = []
    summaries = None
    stale_blocks = blocks
    while True:
        pass_results.append(
            materialize(_fold_blocks(stale_blocks, step_fn, schema)).withColumns(
                columns(_pass=str(len(pass_results)))
            )
        )
        latest_summaries = (
            pass_results[-1]
            .where("_statement IS NOT NULL")
            .select(*block_keys, "_pass", "_statement")
        )
        if summaries is not None:
            latest_summaries = materialize(
                join_summary(
                    summaries, latest_summaries, block_keys, "left_anti"
                ).union(latest_summaries)
            )
        summaries = latest_summaries
        corrections = materialize(_recompute_opening_balances(summaries))
        if not (stale_count := corrections.count()):
            return join_summary(
                reduce(DataFrame.union, pass_results),
                summaries,
                [*block_keys, "_pass"],
                "left_semi",
            ).drop("_pass")
        logging.getLogger(__name__).info(
            "%s: folding %d blocks again", step_fn.__name__, stale_count
        )
        stale_blocks = join_summary(
            blocks, corrections, block_keys, "inner"
        ).withColumns(columns(_opening="IF(_opens, _opening, NULL)"))


def _recompute_opening_balances(summaries: DataFrame) -> DataFrame:
    """Derive opening balances from preceding blocks, returning only the blocks whose assumed balances differ."""
    preceding_window = "OVER (PARTITION BY _key, account ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        summaries.selectExpr("_key", "_block", "inline(_statement)")
        .selectExpr(
            "*",
            f"coalesce(last(replaced, true) {preceding_window}, sum(added) {preceding_window}, 0) AS opening",
        )
        .where("assumed IS NOT NULL")
        .groupBy("_key", "_block")
        .agg(
            *aliased_exprs(
                _opening="collect_list(struct(account, opening))",
                wrong="bool_or(assumed <> opening)",
            )
        )
        .where("wrong")
        .drop("wrong")
    )


def _fold_blocks(df: DataFrame, step_fn: Step, schema: str) -> DataFrame:
    """Fold each key, or each ``_block`` of a key. Each block ends with a summary row holding its ``_statement``."""
    output_schema = StructType.fromDDL(f"{schema}, {_BLOCK_SUMMARY_SCHEMA}")
    arrow_schema = to_arrow_schema(output_schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = _fold_rows(
            (row for batch in batches for row in _values(batch.to_struct_array())),
            step_fn,
        )
        while chunk := list(islice(results, _ARROW_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    # Pickle the modules by value so executors do not need this package installed.
    for module in (__name__, step_fn.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])
    partition_cols = [name for name in ("_key", "_block") if name in df.columns]
    sorted_df = df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "turn"
    )
    return sorted_df.drop("turn").mapInArrow(fold_partition, output_schema)


def _values(column: pa.Array) -> list:
    """Convert an Arrow array to a list via its flattened children, which is much faster than going row by row."""
    if pa.types.is_struct(column.type):
        field_names = [field.name for field in column.type]
        return [
            dict(zip(field_names, row)) for row in zip(*map(_values, column.flatten()))
        ]
    if pa.types.is_list(column.type):
        elements = iter(_values(column.flatten()))
        return [
            list(islice(elements, length))
            for length in column.value_lengths().fill_null(0).to_numpy().tolist()
        ]
    if pa.types.is_decimal(column.type):
        return [digits and int(digits) for digits in _values(column.cast(pa.string()))]
    if column.null_count and not pa.types.is_string(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _fold_rows(rows: Iterator[dict], step_fn: Step) -> Iterator[dict]:
    for (key, block), block_rows in groupby(
        rows, lambda row: (row["_key"], row.get("_block"))
    ):
        first_row = next(block_rows)
        balances = Balances(
            {
                entry["account"]: entry["opening"]
                for entry in first_row.get("_opening", ())
            }
        )
        key_fields = {"_key": key, "_block": block}
        for row in chain([first_row], block_rows):
            for output_row in step_fn(row, balances):
                yield output_row | key_fields
        if block is not None:
            yield key_fields | {"_statement": balances.statement()}
