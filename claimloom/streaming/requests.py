"""Streaming jobs that process requests, which may be late, out of order or duplicated."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import aliased_exprs
from claimloom.functions.terms import REQUEST_SORT_KEY
from claimloom.operators.core.requests import (
    REQUESTED_UUIDS,
    filter_requested_claims,
    read_requests,
)
from claimloom.operators.workflow.moves import (
    TRANSITION_CLAIM_COLUMNS,
    replay_transitions,
    build_status_transitions,
)
from claimloom.rules import DEFAULT_RULES, Rules
from claimloom.sources import payloads
from claimloom.sources.outputs import JobOutput
from claimloom.sources.schemas import get_schema_ddl
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables
from claimloom.streaming.inbox import process_available_batches, read_table_stream
from claimloom.streaming.sinks import (
    BatchTable,
    aggregate_by_key,
    id_shard,
    upsert_by_key,
)

_REQUEST_DATE = "CAST(requested_at AS DATE)"
_INTAKE_COUNT_EXPRS = {
    "requests": "count(*)",
    "late": "count_if(received_at > requested_at + INTERVAL 1 HOUR)",
    "without_payload": "count_if(coalesce(payload, '') = '')",
    "named_uuids": f"coalesce(sum(array_size({REQUESTED_UUIDS})), 0)",
}
_TRANSITION_SCHEMA = """claim_id BIGINT, requested_at TIMESTAMP_NTZ, request_id BIGINT,
    status INT, asked INT, landing INT, refusal STRING"""


def stream_request_landing(
    spark: SparkSession, source: str, output: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Ingest each request exactly once into ``landed``, partitioned by date, and maintain daily ``intake_counts``."""
    tables = Tables(spark, source)
    with JobOutput(tables, output, "stream_request_landing") as job:
        landed = BatchTable(
            spark,
            f"{job.folder}/landed",
            get_schema_ddl("claim_requests"),
            shard=_REQUEST_DATE,
        )
        counts = BatchTable(
            spark,
            f"{job.folder}/intake_counts",
            ", ".join(
                [
                    "request_date DATE",
                    "request_type STRING",
                    *(f"{name} BIGINT" for name in _INTAKE_COUNT_EXPRS),
                ]
            ),
            aggregate_by_key(
                "request_date",
                "request_type",
                **{name: f"sum({name})" for name in _INTAKE_COUNT_EXPRS},
            ),
            compact_every=1,
        )

        def ingest_requests(requests: DataFrame, batch_id: int) -> None:
            # Duplicates share a request date however late they arrive, so only those partitions need checking.
            existing = landed.read(batch_id - 1, landed.shards_of(requests))
            landed.write(
                batch_id,
                requests.dropDuplicates(["request_id"]).join(
                    existing, "request_id", "left_anti"
                ),
            )
            by_date_and_type = landed.added_by(batch_id).groupBy(
                *aliased_exprs(request_date=_REQUEST_DATE), "request_type"
            )
            counts.write(
                batch_id, by_date_and_type.agg(*aliased_exprs(**_INTAKE_COUNT_EXPRS))
            )

        process_available_batches(
            read_table_stream(tables, "claim_requests", job.folder, batches),
            job.folder,
            ingest_requests,
        )
    return counts.read()


def stream_status_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batches: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain ``statuses`` by applying status, return and resubmit requests in event-time order.

    Each micro-batch adds its transitions to ``moves`` and replays the history of the affected claims, so a
    late-arriving request corrects the outcomes of the requests made after it.
    """
    tables = Tables(spark, source)
    with JobOutput(tables, output, "stream_status_changes") as job:
        shard_expr = id_shard("claim_id")
        transition_log = BatchTable(
            spark,
            f"{job.folder}/moves",
            _TRANSITION_SCHEMA,
            upsert_by_key("claim_id", "request_id"),
            shard_expr,
        )
        statuses = BatchTable(
            spark,
            f"{job.folder}/statuses",
            "claim_id BIGINT, status INT, moves INT, refused INT, last_moved_at TIMESTAMP_NTZ",
            upsert_by_key("claim_id"),
            shard_expr,
        )

        def apply_transitions(requests: DataFrame, batch_id: int) -> None:
            transition_log.write(
                batch_id, _extract_transitions(requests, tables, rules)
            )
            new_transitions = transition_log.added_by(batch_id)
            transitions = transition_log.read(
                batch_id,
                transition_log.shards_of(new_transitions),
                new_transitions.select("claim_id"),
            )
            statuses.write(
                batch_id,
                _get_final_statuses(replay_transitions(materialize(transitions))),
            )

        process_available_batches(
            read_table_stream(tables, "claim_requests", job.folder, batches),
            job.folder,
            apply_transitions,
        )
    return statuses.read()


def _extract_transitions(
    requests: DataFrame, tables: Tables, rules: Rules
) -> DataFrame:
    """Extract status transitions for known claims from the requests that can be parsed."""
    requests = requests.where("request_type IN ('change_status', 'return', 'resubmit')")
    changes = read_requests(
        requests.where("request_type = 'change_status'"), payloads.STATUS_CHANGE
    )
    returns = read_requests(
        requests.where("request_type <> 'change_status'"), payloads.RETURN
    )
    claims = materialize(
        filter_requested_claims(requests, tables.current("claims")).select(
            "claim_id", "claim_uuid", *TRANSITION_CLAIM_COLUMNS
        )
    )
    transitions = build_status_transitions(
        changes.unionByName(returns, allowMissingColumns=True),
        claims,
        tables["checkins"],
        rules,
    )
    return transitions.where("asked IS NOT NULL AND claim_id IS NOT NULL")


def _get_final_statuses(replayed: DataFrame) -> DataFrame:
    is_applied = "outcome = 'moved'"
    return replayed.groupBy("claim_id").agg(
        *aliased_exprs(
            status=f"coalesce(max_by(to_status, {REQUEST_SORT_KEY}) FILTER (WHERE {is_applied}), max(status))",
            moves=f"count_if({is_applied})",
            refused=f"count_if(NOT {is_applied})",
            last_moved_at=f"max(requested_at) FILTER (WHERE {is_applied})",
        )
    )
