"""Streaming job that upserts claim versions."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.money import total
from claimloom.functions.sql import aliased_exprs
from claimloom.functions.terms import ORIGINAL_CLAIM_ID
from claimloom.operators.reporting.indicators import (
    LOCATION_PERIOD_KEY,
    with_location_and_period,
)
from claimloom.sources.outputs import JobOutput
from claimloom.sources.schemas import TABLES
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables
from claimloom.streaming.inbox import process_available_batches, read_table_stream
from claimloom.streaming.sinks import BatchTable, id_shard, upsert_by_key

_MIRRORED_COLUMNS = (
    "claim_id",
    "legacy_id",
    "facility_id",
    "status",
    "claimed",
    "approved",
    "validity_from",
    "validity_to",
)
_VERSION_STRUCT = f"struct({', '.join(_MIRRORED_COLUMNS)})"
_TOTALS_SCHEMA = """location_id BIGINT, period_year INT, period_month INT, status INT,
    claim_count BIGINT, claimed DECIMAL(38,2), approved DECIMAL(38,2)"""


def stream_claim_upserts(
    spark: SparkSession, source: str, output: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Maintain each claim's latest version in ``mirror``, and ``totals`` by district, period and status.

    Totals are updated incrementally by adding each newer version and subtracting the one it replaces.
    A deleted claim stays in the mirror as a tombstone so that an older version cannot restore it.
    """
    tables = Tables(spark, source)
    with JobOutput(tables, output, "stream_claim_upserts") as job:
        schema = ", ".join(
            [
                "lasting_id BIGINT",
                *(f"{name} {TABLES['claims'][name]}" for name in _MIRRORED_COLUMNS),
            ]
        )
        mirror = BatchTable(
            spark,
            f"{job.folder}/mirror",
            schema,
            upsert_by_key("lasting_id"),
            id_shard("lasting_id"),
        )
        totals = BatchTable(
            spark,
            f"{job.folder}/totals",
            _TOTALS_SCHEMA,
            _aggregate_nonempty_totals,
            compact_every=1,
        )

        def upsert_claims(versions: DataFrame, batch_id: int) -> None:
            incoming = versions.selectExpr(
                f"{ORIGINAL_CLAIM_ID} AS lasting_id", f"{_VERSION_STRUCT} AS new"
            )
            existing = mirror.read(
                batch_id - 1, mirror.shards_of(incoming), incoming.select("lasting_id")
            )
            updates = materialize(
                incoming.groupBy("lasting_id")
                .agg(*aliased_exprs(new=f"max_by(new, {_version_sort_key('new')})"))
                .join(
                    existing.selectExpr("lasting_id", f"{_VERSION_STRUCT} AS old"),
                    "lasting_id",
                    "left",
                )
                .where(
                    f"old IS NULL OR {_version_sort_key('new')} > {_version_sort_key('old')}"
                )
            )
            mirror.write(batch_id, updates.selectExpr("lasting_id", "new.*"))
            totals.write(batch_id, _compute_totals_delta(updates, tables))

        process_available_batches(
            read_table_stream(
                tables, "claims", job.folder, batches, *_MIRRORED_COLUMNS
            ),
            job.folder,
            upsert_claims,
        )
    return totals.read()


def _version_sort_key(version: str) -> str:
    return f"struct({version}.validity_to IS NULL AS current, {version}.validity_to, {version}.claim_id)"


def _compute_totals_delta(updates: DataFrame, tables: Tables) -> DataFrame:
    """Compute the change in totals when each ``new`` version replaces the ``old``. Tombstones contribute nothing."""
    signed_versions = (
        updates.selectExpr("stack(2, new, 1, old, -1) AS (version, sign)")
        .selectExpr("version.*", "sign")
        .where("validity_to IS NULL OR legacy_id IS NOT NULL")
    )
    return (
        with_location_and_period(signed_versions, tables)
        .groupBy(*LOCATION_PERIOD_KEY, "status")
        .agg(
            *aliased_exprs(
                claim_count="sum(sign)",
                claimed=total("sign * claimed"),
                approved=total("sign * approved"),
            )
        )
    )


def _aggregate_nonempty_totals(parts: DataFrame) -> DataFrame:
    sum_exprs = aliased_exprs(
        claim_count="sum(claim_count)",
        claimed=total("claimed"),
        approved=total("approved"),
    )
    return (
        parts.groupBy(*LOCATION_PERIOD_KEY, "status")
        .agg(*sum_exprs)
        .where("claim_count > 0")
    )
