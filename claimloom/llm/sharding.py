"""Document sharding by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

Placement starts at the root. At each level every child scores ``ln(u) / weight``, where ``u`` is a hash of the
child's name and the document's key, and the highest score is selected (CRUSH straw buckets, Weil et al. 2006).
A child is therefore selected in proportion to its weight, the total weight of the shards below it, and its
score is independent of its siblings. When weights change, documents move only into or out of the subtrees
whose weight changed. Adding shards in a new region moves documents only to those new shards.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.frames import array_literal, unique_column_name, with_struct_fields

# Slot hash ranges per shuffle partition. More ranges balance the tasks more evenly.
_RANGES_PER_PARTITION = 32

_CHILDREN_SCHEMA = "ARRAY<STRUCT<name STRING, weight DOUBLE, place INT>>"


class Shard(NamedTuple):
    """A leaf of the shard hierarchy. It receives documents in proportion to its weight."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, numbered from 0, filling racks and regions sequentially."""
    shard_racks = (
        (shard_id, shard_id // shards_per_rack) for shard_id in range(n_shards)
    )
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard_id)
        for shard_id, rack in shard_racks
    ]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return a struct of the ``region``, ``rack`` and ``shard`` assigned to a key, which may be null."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must differ")
    if not all(0 <= shard.weight < math.inf for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    active_shards = [shard for shard in layout if shard.weight]
    node_index, parent_paths = F.lit(0), [()]
    for depth in (1, 2, 3):
        weights = Counter()
        for shard in active_shards:
            weights[shard[:depth]] += shard.weight
        children = defaultdict(list)
        for index, (path, weight) in enumerate(weights.items()):
            children[path[:-1]].append(
                {"name": json.dumps(path), "weight": weight, "place": index}
            )
        level = array_literal(
            [children[path] for path in parent_paths], _CHILDREN_SCHEMA
        )
        node_index, parent_paths = _choose_child(level[node_index], key), list(weights)
    leaves = [
        {"region": shard.region, "rack": shard.rack, "shard": shard.number}
        for shard in active_shards
    ]
    return array_literal(leaves, "STRUCT<region STRING, rack STRING, shard INT>")[
        node_index
    ]


def assign_shards(
    docs: DataFrame, layout: Sequence[Shard], key_col: str = "doc_id", passes: int = 1
) -> DataFrame:
    """Add each row's ``region``, ``rack``, ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows with the same key, including null, share a shard. Text does not affect shard assignment, so it may be
    null, empty or of any length. Slots are ordered by a hash of ``doc_id``, with ties broken by a hash of the
    text, and duplicate rows each get their own slot. Empty input gives empty output.

    Copies of a document are adjacent in that order and would land in the same training batch. With multiple
    ``passes``, each shard's rows are distributed round-robin across that many contiguous blocks of slots. No
    block then contains a document twice, unless it has more copies than there are passes.

    The rows are shuffled once. Row counts per slot hash range are precomputed from the key and id alone, and
    the ranges are spread evenly across tasks, so even a very large shard is numbered in parallel.
    """
    if passes < 1:
        raise ValueError("there must be at least one pass")
    spark = docs.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_col, first_slot_col, shard_size_col, partition_col = (
        unique_column_name(docs, name)
        for name in ("range", "first_slot", "total", "task")
    )
    slot_hash = F.xxhash64(F.lit("slot"), "doc_id")
    sharded_df = with_struct_fields(docs, shard_for_key(F.col(key_col), layout))
    range_bits = math.ceil(
        _RANGES_PER_PARTITION * n_partitions / len(layout)
    ).bit_length()
    sharded_df = sharded_df.withColumn(
        range_col, F.shiftright(slot_hash, 64 - range_bits)
    )

    # Safe to collect: the number of ranges is bounded by the layout and partition count, regardless of data size.
    range_counts = sharded_df.groupBy("shard", range_col).count().toArrow()
    range_counts = range_counts.sort_by(
        [("shard", "ascending"), (range_col, "ascending")]
    )
    range_sizes = range_counts["count"].to_numpy()
    shard_ids = range_counts["shard"].to_numpy()
    offsets = np.append(0, np.cumsum(range_sizes))
    range_starts = offsets[:-1]
    shard_starts, shard_ends = (
        offsets[np.searchsorted(shard_ids, shard_ids, side)]
        for side in ("left", "right")
    )
    range_lookup = (
        range_counts.drop_columns("count")
        .append_column(first_slot_col, pa.array(range_starts - shard_starts))
        .append_column(shard_size_col, pa.array(shard_ends - shard_starts))
        .append_column(
            partition_col,
            pa.array(
                range_starts * n_partitions // max(range_sizes.sum(), 1), pa.int32()
            ),
        )
    )

    # Avoid shuffling range, region and rack: the first slot identifies the range, and the shard determines the rest.
    location = _shard_location(F.col("shard"), layout)
    range_window = Window.partitionBy(partition_col, "shard", first_slot_col).orderBy(
        slot_hash, "doc_id", F.xxhash64("text")
    )
    pass_offset_sql = f"slot % {passes} * ({shard_size_col} DIV {passes}) + least(slot % {passes}, {shard_size_col} % {passes})"
    return (
        sharded_df.join(
            F.broadcast(spark.createDataFrame(range_lookup)), ["shard", range_col]
        )
        .repartitionById(n_partitions, partition_col)
        .withColumn(
            "slot", F.col(first_slot_col) + F.row_number().over(range_window) - 1
        )
        .withColumn("slot", F.expr(f"{pass_offset_sql} + slot DIV {passes}"))
        .withColumns({"region": location["region"], "rack": location["rack"]})
        .drop(range_col, first_slot_col, shard_size_col, partition_col)
    )


def write_shards(
    docs: DataFrame, layout: Sequence[Shard], output_dir: str, key_col: str = "doc_id"
) -> DataFrame:
    """Write the result of ``assign_shards`` to a new directory, partitioned by shard, and read it back.

    Each file contains consecutive slots in sorted order.
    """
    sharded_df = assign_shards(docs, layout, key_col)
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard", compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _shard_location(shard_id: Column, layout: Sequence[Shard]) -> Column:
    """Return a struct of the ``region`` and ``rack`` of the given shard."""
    entries = [
        {"key": shard.number, "value": {"region": shard.region, "rack": shard.rack}}
        for shard in layout
    ]
    entry_type = "STRUCT<key INT, value STRUCT<region STRING, rack STRING>>"
    return F.map_from_entries(array_literal(entries, entry_type))[shard_id]


def _choose_child(children: Column, key: Column) -> Column:
    """Return the index (``place``) of the child with the highest rendezvous hash score."""

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(child["name"], key), 12) + 0.5
        ) / 2**52
        return F.struct(F.log(uniform) / child["weight"], child["place"].alias("place"))

    return F.array_max(F.transform(children, score_child))["place"]
