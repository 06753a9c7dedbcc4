"""Jobs that publish the dashboard indicators. Each fully overwrites its dataset, even if the result is empty.

``grain`` is ``"month"``, or ``"timestamp"`` to group claims by their exact last-modified time.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from claimloom.codes import ClaimStatus
from claimloom.operators.reporting import indicators
from claimloom.plans.defaults import AS_OF
from claimloom.sources.outputs import JobOutput, publish
from claimloom.sources.tables import Tables


def publish_indicators(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = AS_OF,
    grain: str = "month",
    file_format: str = "parquet",
) -> DataFrame:
    """Refresh all seven indicators in one job and return the published row count of each."""
    tables = Tables(spark, source)
    datasets = {
        "top_billables": indicators.top_billables(tables, grain),
        "medicines_per_encounter": indicators.medicines_per_encounter(tables, grain),
        "member_utilization_rate": indicators.member_utilization_rate(tables, grain),
        "referred_patients": indicators.referred_patients(tables, grain),
        "claim_outcomes": indicators.claim_outcomes(tables, grain),
        "facility_visits": indicators.facility_visits(tables),
        "contracted_facilities": indicators.contracted_facilities(tables, as_of),
    }
    with JobOutput(tables, output, "publish_indicators") as job:
        for name, df in datasets.items():
            job.replace(name, df, file_format)
    row_counts = (
        job.read(name).selectExpr(f"'{name}' AS dataset", "count(*) AS row_count")
        for name in datasets
    )
    return reduce(DataFrame.unionByName, row_counts)


def facility_visits(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the number of member visits to facilities by district."""
    tables = Tables(spark, source)
    return publish(
        tables, output, "facility_visits", indicators.facility_visits(tables)
    )


def claim_outcomes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    grain: str = "month",
    paid_status: int = ClaimStatus.PROCESSED,
    outstanding_status: int = ClaimStatus.VALUATED,
) -> DataFrame:
    """Publish the count and value of paid, outstanding and rejected claims."""
    tables = Tables(spark, source)
    outcomes = indicators.claim_outcomes(tables, grain, paid_status, outstanding_status)
    return publish(tables, output, "claim_outcomes", outcomes)


def referred_patients(
    spark: SparkSession, source: str, output: str | None = None, *, grain: str = "month"
) -> DataFrame:
    """Publish the proportion of patients with a referral."""
    tables = Tables(spark, source)
    return publish(
        tables, output, "referred_patients", indicators.referred_patients(tables, grain)
    )


def medicines_per_encounter(
    spark: SparkSession, source: str, output: str | None = None, *, grain: str = "month"
) -> DataFrame:
    """Publish the average number of medicines per encounter."""
    tables = Tables(spark, source)
    return publish(
        tables,
        output,
        "medicines_per_encounter",
        indicators.medicines_per_encounter(tables, grain),
    )


def top_billables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    grain: str = "month",
    limit: int = 10,
    per_location: bool = False,
) -> DataFrame:
    """Publish the frequency and cost of the top ``limit`` items and services, overall or per district."""
    tables = Tables(spark, source)
    return publish(
        tables,
        output,
        "top_billables",
        indicators.top_billables(tables, grain, limit, per_location),
    )


def member_utilization_rate(
    spark: SparkSession, source: str, output: str | None = None, *, grain: str = "month"
) -> DataFrame:
    """Publish the proportion of active members who received care."""
    tables = Tables(spark, source)
    return publish(
        tables,
        output,
        "member_utilization_rate",
        indicators.member_utilization_rate(tables, grain),
    )


def contracted_facilities(
    spark: SparkSession, source: str, output: str | None = None, *, as_of: date = AS_OF
) -> DataFrame:
    """Publish the number of facilities with an active contract."""
    tables = Tables(spark, source)
    return publish(
        tables,
        output,
        "contracted_facilities",
        indicators.contracted_facilities(tables, as_of),
    )
