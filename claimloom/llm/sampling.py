"""Deterministic, size-bounded sampling of labelled rows for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**62


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hashes. The input is scanned twice.

    A sort and limit alone would send ``max_rows`` rows from every partition to a single task, so a hash
    threshold first filters the input to about twice ``max_rows`` in total.
    """
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE))
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.where(row_hash < fraction * _HASH_RANGE).orderBy(row_hash).limit(max_rows)
