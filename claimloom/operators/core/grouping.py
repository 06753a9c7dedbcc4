"""Skew-aware helpers for aggregating by key and joining the results back to the source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.sources.scratch import materialize

# Maximum number of rows per key for a single task. Larger groups are split.
MAX_GROUP_SETTING = "spark.claimloom.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000


def get_max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))


def split_off_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int | None = None,
    sized_by: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task and oversized groups (None if there are none).

    Args:
        df: The DataFrame to split.
        keys: The grouping columns.
        max_rows: The largest group size that fits in one task. Defaults to the session setting.
        sized_by: A DataFrame that is cheaper to count than ``df`` and has at least as many rows per key.
    """
    counts = (df if sized_by is None else sized_by).groupBy(*keys).count()
    hot_keys = counts.where(
        f"count > {max_rows or get_max_group_rows(df.sparkSession)}"
    ).drop("count")
    if hot_keys.isEmpty():
        return df, None
    df = df if sized_by is None else materialize(df)
    hot_keys = materialize(hot_keys)
    return join_summary(df, hot_keys, keys, "left_anti"), join_summary(
        df, hot_keys, keys, "left_semi"
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a summary with one row per key. Null keys match, as they do in a ``groupBy``.

    A plain join would reuse the partitioning of the summary's aggregation, and adaptive query execution (AQE)
    can only split a skewed join that reads both sides directly from a shuffle. The null-safe comparison
    forces a separate shuffle of the summary, so the rows of a hot key are spread over many tasks.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    return df.join(
        summary.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``, which may contain duplicate keys."""
    return join_summary(df, other.select(*keys).distinct(), keys, "left_semi")


def first_row_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key by the comma-separated SQL ``order_by``, pre-aggregating before the shuffle."""
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    first_row = F.expr(f"min_by(struct({value_cols}), struct({order_by})) AS _first")
    return df.groupBy(*keys).agg(first_row).selectExpr(*keys, "_first.*")
