"""Quantile sketches stored as rows of value counts in logarithmic buckets.

Implements DDSketch (Masson et al. 2019). Every quantile has a relative error of at most 1%. Merging sums the
counts, so a sketch is independent of how the data was partitioned, and sketches from separate crawls can be
stored and combined. Values from 1e-9 to 1e9 use at most about 2,000 buckets per key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_SMALLEST_VALUE = 1e-9


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``count`` per key and ``bucket``. Null values are skipped, and values below 1e-9 are clamped to it."""
    bucket = F.ceil(
        F.log(F.greatest(value_col, F.lit(_SMALLEST_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same keys by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each key's total ``count`` and one quantile column per named probability.

    Each quantile is the lowest bucket value whose cumulative fraction of the count reaches that probability.
    """
    key_window = Window.partitionBy(*keys)
    cumulative_df = sketches.select(
        *keys,
        (
            2
            * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket")
            / (_BUCKET_GROWTH_FACTOR + 1)
        ).alias("value"),
        F.sum("count").over(key_window.orderBy("bucket")).alias("reached"),
        F.sum("count").over(key_window).alias("total"),
    )
    quantile_exprs = (
        F.min(
            F.when(F.col("reached") >= probability * F.col("total"), F.col("value"))
        ).alias(name)
        for name, probability in probabilities.items()
    )
    return cumulative_df.groupBy(*keys).agg(
        F.max("total").alias("count"), *quantile_exprs
    )
