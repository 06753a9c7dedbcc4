"""Point-in-time lookups and rolling totals that avoid many-to-many joins between facts and events."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from claimloom.functions.dates import (
    IS_CLOSED,
    IS_CURRENT,
    FIRST_VALID_DAY,
    LAST_VALID_DAY,
)
from claimloom.functions.sql import literal, aliased_exprs
from claimloom.operators.core.grouping import semi_join, join_summary

# When a closed and an open version are valid on the same day, the closed one takes precedence.
CLOSED_FIRST = f"IF({IS_CLOSED}, 0, 1)"


def valid_rows(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the current rows of a versioned table, or those valid at the start of the ``as_of`` date if given."""
    if as_of is None:
        return df.where(IS_CURRENT)
    midnight = literal(datetime.combine(as_of, time.min))
    return df.where(
        f"validity_from <= {midnight} AND ({IS_CURRENT} OR validity_to >= {midnight})"
    )


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    date_col: str,
    preference: str = CLOSED_FIRST,
) -> DataFrame:
    """Left join each fact to the version of its key that is valid on ``date_col`` (nulls if there is none).

    If several versions are valid, the first by the SQL ``preference`` is used. Versions are collected into one array
    per key, so facts are never duplicated or regrouped. A key should have no more versions than date ranges.
    """
    value_cols = [
        name
        for name in versions.columns
        if name not in (*keys, "validity_from", "validity_to")
    ]
    version_struct = (
        f"struct(struct({preference}) AS preference, {FIRST_VALID_DAY} AS first_day, "
        f"{LAST_VALID_DAY} AS last_day, struct({', '.join(value_cols)}) AS value)"
    )
    versions_by_key = (
        versions.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*aliased_exprs(_versions=f"sort_array(collect_list({version_struct}))"))
    )
    matching_version = f"get(filter(_versions, v -> {date_col} BETWEEN v.first_day AND v.last_day), 0).value"
    return (
        join_summary(facts, versions_by_key, keys)
        .selectExpr("* EXCEPT (_versions)", f"{matching_version} AS _version")
        .selectExpr("* EXCEPT (_version)", "_version.*")
    )


def with_trailing_total(
    df: DataFrame,
    events: DataFrame,
    key: str,
    date_col: str,
    output_col: str,
    days: int | None = None,
) -> DataFrame:
    """Add a per-key rolling sum of events from ``days`` before ``date_col`` (unbounded if None) through that date.

    ``events`` has the key column, ``day`` and ``amount``. Both sides are pre-aggregated to one row per key and
    day before the shuffle, so even a hot key is bounded by the number of distinct dates.
    """
    lookup_dates = df.selectExpr(key, date_col, "0L AS amount", "true AS asked")
    daily_totals = (
        semi_join(events, df, key)
        .selectExpr(key, f"day AS {date_col}", "amount", "false AS asked")
        .where(f"{date_col} IS NOT NULL")
        .unionByName(lookup_dates)
        .groupBy(key, date_col)
        .agg(*aliased_exprs(amount="sum(amount)", asked="bool_or(asked)"))
    )
    lookback = "UNBOUNDED" if days is None else days
    window = f"PARTITION BY {key} ORDER BY unix_date({date_col}) RANGE BETWEEN {lookback} PRECEDING AND CURRENT ROW"
    rolling_totals = daily_totals.selectExpr(
        key, date_col, "asked", f"sum(amount) OVER ({window}) AS {output_col}"
    )
    return join_summary(
        df, rolling_totals.where("asked").drop("asked"), [key, date_col]
    )
