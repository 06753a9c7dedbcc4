"""Parquet sinks for ``foreachBatch`` with exactly-once merge semantics."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.functions.sql import aliased_exprs
from claimloom.operators.core.grouping import semi_join, first_row_per_key
from claimloom.sources.files import SharedPath

MergeFn = Callable[[DataFrame], DataFrame]
# Maps each shard to the ids of the batches whose directories contain its rows.
ShardParts = dict[str, list[int]]


def upsert_by_key(*keys: str) -> MergeFn:
    """Return a merge function that keeps the row from the latest batch for each key."""
    return lambda df: first_row_per_key(df, keys, "-batch")


def aggregate_by_key(*keys: str, **aggregates: str) -> MergeFn:
    """Return a merge function that aggregates each key's rows across all batches."""
    return lambda df: df.groupBy(*keys).agg(*aliased_exprs(**aggregates))


def id_shard(id_column: str) -> str:
    """Return SQL that shards by id range. Updates mostly affect recent claims, so they touch few shards."""
    return f"pmod({id_column} DIV {2**22}, 4096)"


def day_shard(date_column: str) -> str:
    """Return SQL that shards dates into 128-day ranges."""
    return f"unix_date({date_column}) DIV 128"


@dataclass(frozen=True)
class BatchTable:
    """A table in which each micro-batch writes to its own directory, making replays idempotent.

    Each batch also writes a manifest of every shard's parts. Reading or compacting a shard therefore touches
    only that shard's directories, regardless of the number of other shards and batches.

    Attributes:
        spark: The Spark session used for reads.
        folder: The table's root directory.
        schema: The row schema as a DDL string.
        merge: Combines the rows of one or more batches. If None, the table is append-only.
        shard: The numeric or date SQL expression to partition by. It must be the same for all rows of a key.
        compact_every: Once a shard has this many parts, the next batch compacts them into one. Append-only
            tables are never compacted.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: MergeFn | None = None
    shard: str = "0"
    compact_every: int = 50

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Merge one batch's rows into the table."""
        parts = self._parts(batch_id - 1)
        shards_to_compact = [
            shard
            for shard, batches in parts.items()
            if len(batches) >= self.compact_every
        ]
        if self.merge and shards_to_compact:
            existing_df = self._read_parts(
                {shard: parts.pop(shard) for shard in shards_to_compact}
            ).drop("shard")
            df = self.merge(
                existing_df.unionByName(
                    self._conform(df).withColumn("batch", F.lit(batch_id))
                )
            )
        folder = self._batch_folder(batch_id)
        sharded_df = (
            self._conform(df)
            .selectExpr("*", f"{self._shard_name} AS shard")
            .hint("rebalance", "shard")
        )
        sharded_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("shard").parquet(folder)

        for name in SharedPath(self.spark, folder).names():
            if name.startswith("shard="):
                parts.setdefault(name.removeprefix("shard="), []).append(batch_id)
        self._parts_file(batch_id).write_text(json.dumps(parts))
        self._last_batch_file.write_text(str(batch_id))

    def read(
        self,
        up_to: int | None = None,
        shards: Sequence[str] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table as of batch ``up_to`` (the latest batch by default).

        If given, ``shards`` limits the partitions read, and only rows matching one of the ``keys`` are merged.
        """
        if up_to is None:
            up_to = (
                int(self._last_batch_file.read_text())
                if self._last_batch_file.exists()
                else -1
            )
        parts = self._parts(up_to)
        df = self._read_parts(
            parts
            if shards is None
            else {shard: parts.get(shard, []) for shard in shards}
        )
        if keys is not None:
            df = semi_join(df, keys, *keys.columns)
        return self._conform(self.merge(df) if self.merge else df)

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by one batch, including the merged rows of any shard it compacted."""
        batch_parts = {
            shard: [batch_id]
            for shard, batches in self._parts(batch_id).items()
            if batch_id in batches
        }
        return self._conform(self._read_parts(batch_parts))

    def shards_of(self, df: DataFrame) -> list[str]:
        """Return the distinct shards that the rows of ``df`` belong to."""
        return [row[0] for row in df.selectExpr(self._shard_name).distinct().collect()]

    @property
    def _shard_name(self) -> str:
        return f"coalesce(CAST({self.shard} AS STRING), 'none')"

    @property
    def _last_batch_file(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/_last_batch")

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"

    def _parts_file(self, batch_id: int) -> SharedPath:
        return SharedPath(self.spark, f"{self._batch_folder(batch_id)}/_parts.json")

    def _parts(self, up_to: int) -> ShardParts:
        return json.loads(self._parts_file(up_to).read_text()) if up_to >= 0 else {}

    def _read_parts(self, parts: ShardParts) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, batch INT, shard STRING")
        paths = [
            f"{self._batch_folder(batch)}/shard={shard}"
            for shard, batches in parts.items()
            for batch in batches
        ]
        if not paths:
            return self.spark.range(0).limit(0).select().to(schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))
