"""Split a table by a set of claim IDs without shuffling the whole table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.sources.files import path_of

MAX_BROADCAST_IDS = 2_000_000


class ClaimSplitter:
    """Splits tables by whether a row's ``claim_id`` matches one of the given claims.

    A run changes a small part of a table, so the IDs are broadcast to avoid a shuffle. If there are too many,
    they are bucketed into ranges that are broadcast instead, and only rows in those ranges are joined on ID.
    """

    def __init__(self, claims: DataFrame):
        self._ids = claims.select("claim_id")
        count, min_id, max_id = self._ids.selectExpr(
            "count(*)", "min(claim_id)", "max(claim_id)"
        ).first()
        self._width = (
            1
            if count <= MAX_BROADCAST_IDS
            else (max_id - min_id) // MAX_BROADCAST_IDS + 1
        )
        # This predicate enables file and row group skipping if the table is clustered by claim.
        self._within_bounds = F.col("claim_id").between(min_id, max_id)

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match the claim IDs."""
        return self.split(rows.where(self._within_bounds))[0]

    def files_holding(self, tables: Mapping[str, DataFrame]) -> dict[str, set[str]]:
        """Return each table's files that contain matching rows. The tables must be read directly from storage."""
        files_by_table = {table: set() for table in tables}
        file_path_dfs = [
            df.select("claim_id", F.lit(table).alias("table"), "_metadata.file_path")
            for table, df in tables.items()
        ]
        if file_path_dfs:
            for table, file in (
                self.pick(reduce(DataFrame.union, file_path_dfs))
                .drop("claim_id")
                .distinct()
                .collect()
            ):
                files_by_table[table].add(path_of(file))
        return files_by_table

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into ``(matched, unmatched)`` by claim ID."""
        id_range_expr = f"claim_id DIV {self._width}"
        ranges = F.broadcast(
            self._ids.selectExpr(f"{id_range_expr} AS id_range").distinct()
        )
        in_range_df, out_of_range_df = (
            rows.join(ranges, F.expr(f"{id_range_expr} = id_range"), how)
            for how in ("left_semi", "left_anti")
        )
        if self._width == 1:
            return in_range_df, out_of_range_df
        ids = self._ids.distinct()
        return in_range_df.join(
            ids, "claim_id", "left_semi"
        ), out_of_range_df.unionByName(in_range_df.join(ids, "claim_id", "left_anti"))
