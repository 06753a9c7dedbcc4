"""Streaming jobs that process check-in card scans."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.sql import columns, aliased_exprs
from claimloom.operators.core.grouping import join_summary
from claimloom.rules import DEFAULT_RULES, Rules
from claimloom.sources.outputs import JobOutput
from claimloom.sources.tables import Tables
from claimloom.streaming.inbox import process_available_batches, read_table_stream
from claimloom.streaming.sinks import (
    BatchTable,
    aggregate_by_key,
    day_shard,
    upsert_by_key,
)

_SCAN_KEY = ("insuree_id", "facility_id", "checked_in_at")
_SCAN_DAY = "CAST(checked_in_at AS DATE)"
_VISIT_KEY = ("insuree_id", "facility_id", "date_from")
_VISIT_PROOF_SCHEMA = "insuree_id BIGINT, facility_id BIGINT, date_from DATE, scans BIGINT, first_scan_at TIMESTAMP_NTZ"


def stream_checkin_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batches: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain ``alerts`` for each check-in day on which an insuree's rolling scan count reaches the flag threshold.

    A late-arriving scan increases the counts of subsequent days and can trigger alerts for them.
    """
    tables = Tables(spark, source)
    with JobOutput(tables, output, "stream_checkin_alerts") as job:
        daily_scans = BatchTable(
            spark,
            f"{job.folder}/daily_scans",
            "insuree_id BIGINT, facility_id BIGINT, day DATE, scans BIGINT",
            aggregate_by_key("insuree_id", "facility_id", "day", scans="sum(scans)"),
            day_shard("day"),
        )
        alerts = BatchTable(
            spark,
            f"{job.folder}/alerts",
            "insuree_id BIGINT, alert_date DATE, scans BIGINT, facility_count BIGINT",
            upsert_by_key("insuree_id", "alert_date"),
            day_shard("alert_date"),
        )

        def update_alerts(scans: DataFrame, batch_id: int) -> None:
            new_scans = scans.selectExpr(
                "*", f"{_SCAN_DAY} AS day", "1L AS scans"
            ).where("day IS NOT NULL")
            daily_scans.write(batch_id, daily_scans.merge(new_scans))
            window_days_expr = f"explode(sequence(day - {rules.flag_days}, day + {rules.flag_days})) AS day"
            window_shards = daily_scans.shards_of(
                new_scans.select("day").distinct().selectExpr(window_days_expr)
            )
            previous_scans = daily_scans.read(
                batch_id - 1, window_shards, new_scans.select("insuree_id")
            )
            alerts.write(
                batch_id, _recompute_affected_alerts(new_scans, previous_scans, rules)
            )

        process_available_batches(
            read_table_stream(tables, "checkins", job.folder, batches, *_SCAN_KEY),
            job.folder,
            update_alerts,
        )
    return alerts.read()


def stream_claim_checkin_match(
    spark: SparkSession, source: str, output: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Maintain each current claim's proof of visit in ``matches``, whether the claim or the scan arrives first.

    A scan matches claims with the same insuree and facility that start on the scan date or the day after.
    """
    tables = Tables(spark, source)
    with JobOutput(tables, output, "stream_claim_checkin_match") as job:
        shard_expr = day_shard("date_from")
        aggregate_by_visit = aggregate_by_key(
            *_VISIT_KEY, scans="sum(scans)", first_scan_at="min(first_scan_at)"
        )
        proofs = BatchTable(
            spark,
            f"{job.folder}/proofs",
            _VISIT_PROOF_SCHEMA,
            aggregate_by_visit,
            shard_expr,
        )
        matches = BatchTable(
            spark,
            f"{job.folder}/matches",
            f"claim_id BIGINT, {_VISIT_PROOF_SCHEMA}",
            upsert_by_key("claim_id", *_VISIT_KEY),
            shard_expr,
        )

        def update_matches(batch_df: DataFrame, batch_id: int) -> None:
            new_claims = batch_df.where("claim_id IS NOT NULL").select(
                "claim_id", *_VISIT_KEY
            )
            new_proofs = _build_visit_proofs(batch_df.dropna(subset=list(_SCAN_KEY)))
            proofs.write(batch_id, aggregate_by_visit(new_proofs))
            visit_keys = new_claims.select(*_VISIT_KEY).union(
                new_proofs.select(*_VISIT_KEY)
            )
            shards = proofs.shards_of(visit_keys)
            affected_matches = matches.read(
                batch_id - 1, shards, new_proofs.select(*_VISIT_KEY)
            )
            claims = new_claims.unionByName(affected_matches.select(new_claims.columns))
            matches.write(
                batch_id,
                join_summary(
                    claims, proofs.read(batch_id, shards, visit_keys), _VISIT_KEY
                ).fillna(0, "scans"),
            )

        claims = read_table_stream(
            tables,
            "claims",
            job.folder,
            batches,
            "claim_id",
            *_VISIT_KEY,
            "validity_to",
        )
        scans = read_table_stream(tables, "checkins", job.folder, batches, *_SCAN_KEY)
        process_available_batches(
            claims.where(IS_CURRENT).unionByName(scans, allowMissingColumns=True),
            job.folder,
            update_matches,
        )
    return matches.read().select("claim_id", "scans", "first_scan_at")


def _recompute_affected_alerts(
    new: DataFrame, earlier: DataFrame, rules: Rules
) -> DataFrame:
    """Recompute alerts for days whose rolling window contains a new scan, with at most one row per insuree and day."""
    window = f"""OVER (PARTITION BY insuree_id ORDER BY unix_date(day)
        RANGE BETWEEN {rules.flag_days} PRECEDING AND CURRENT ROW)"""
    return (
        new.withColumns(columns(new="true"))
        .unionByName(earlier, allowMissingColumns=True)
        .groupBy("insuree_id", "day")
        .agg(
            *aliased_exprs(
                scans="sum(scans)",
                facilities="collect_set(facility_id)",
                new="bool_or(new)",
            )
        )
        .selectExpr(
            "insuree_id",
            "day AS alert_date",
            f"sum(scans) {window} AS scans",
            f"size(array_distinct(flatten(collect_list(facilities) {window}))) AS facility_count",
            f"bool_or(new) {window} AS changed",
        )
        .where(f"changed AND scans >= {rules.flag_checkins}")
    )


def _build_visit_proofs(scans: DataFrame) -> DataFrame:
    return scans.selectExpr(
        "insuree_id",
        "facility_id",
        f"explode(array({_SCAN_DAY}, {_SCAN_DAY} + 1)) AS date_from",
        "1L AS scans",
        "checked_in_at AS first_scan_at",
    )
