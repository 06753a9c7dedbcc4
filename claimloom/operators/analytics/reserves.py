"""Chain-ladder estimates of incurred but not reported (IBNR) claim amounts.

Claims are first aggregated into a development triangle with one cell per region, care month and filing lag
in months. Downstream data sizes are bounded by the date range rather than the number of claims.
"""

from datetime import date

from pyspark.sql import DataFrame

from claimloom.codes import ClaimStatus
from claimloom.functions.money import total
from claimloom.functions.sql import literal, aliased_exprs
from claimloom.operators.core.grouping import join_summary
from claimloom.sources.tables import Tables


def build_filing_triangle(claims: DataFrame, tables: Tables, as_of: date) -> DataFrame:
    """Aggregate claims filed by the ``as_of`` month end per region, ``care_month``, ``age`` and ``lag`` (in months)."""
    month_end = f"last_day({literal(as_of)})"

    def months_since_care(end_date: str) -> str:
        return f"greatest(12 * (year({end_date}) - year(date_from)) + month({end_date}) - month(date_from), 0)"

    group_cols = aliased_exprs(
        care_month="trunc(date_from, 'MONTH')",
        age=months_since_care(month_end),
        lag=months_since_care("date_claimed"),
    )
    return (
        claims.where(f"status <> {ClaimStatus.REJECTED} AND claimed > 0")
        .where(f"date_from <= {month_end} AND date_claimed <= {month_end}")
        .join(
            tables.lookup("facilities").select("facility_id", "location_id"),
            "facility_id",
            "left",
        )
        .join(
            tables.lookup("locations").selectExpr(
                "location_id", "parent_id AS region_id"
            ),
            "location_id",
            "left",
        )
        .groupBy("region_id", *group_cols)
        .agg(*aliased_exprs(claim_count="count(*)", filed=total("claimed")))
    )


def compute_development_factors(triangle: DataFrame) -> DataFrame:
    """Compute the age-to-age ``factor`` per region and ``from_lag``, using care months older than that lag."""
    max_lags = (
        triangle.groupBy("region_id")
        .agg(*aliased_exprs(lag="max(lag)"))
        .where("lag > 0")
    )
    lags = max_lags.selectExpr("region_id", "explode(sequence(0, lag - 1)) AS from_lag")
    next_total, current_total = (
        f"DOUBLE(sum(filed) FILTER (WHERE age > from_lag AND lag <= from_lag + {offset}))"
        for offset in (1, 0)
    )
    factor = aliased_exprs(
        factor=f"coalesce(try_divide({next_total}, {current_total}), 1)"
    )
    return (
        join_summary(triangle, lags, ["region_id"], "inner")
        .groupBy("region_id", "from_lag")
        .agg(*factor)
    )


def estimate_ultimate_bills(triangle: DataFrame, factors: DataFrame) -> DataFrame:
    """Estimate the cumulative development factor, ultimate amount and unfiled amount per region and care month."""
    factors_by_region = factors.groupBy("region_id").agg(
        *aliased_exprs(ladder="sort_array(collect_list(struct(from_lag, factor)))")
    )
    monthly_totals = triangle.groupBy("region_id", "care_month", "age").agg(
        *aliased_exprs(claim_count="sum(claim_count)", filed=total("filed"))
    )
    cumulative_factor = "aggregate(ladder, 1D, (so_far, step) -> IF(step.from_lag >= age, so_far * step.factor, so_far))"
    return (
        join_summary(monthly_totals, factors_by_region, ["region_id"])
        .selectExpr(
            "* EXCEPT (age, ladder)", f"coalesce({cumulative_factor}, 1) AS development"
        )
        .selectExpr(
            "*",
            "filed * development AS expected",
            "filed * (development - 1) AS unfiled",
        )
    )
