"""Shared context manager for jobs that process requests."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.documents import DocumentSchema
from claimloom.functions.sql import first_match
from claimloom.operators.core.requests import (
    REQUESTED_UUIDS,
    filter_requested_claims,
    get_pending_deliveries,
    read_requests,
    with_raw_request,
)
from claimloom.sources.outputs import JobOutput
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables

_REFUSAL_COLUMNS = ("request_id", "claim_uuid", "outcome", "error_code")


class RequestJob(JobOutput):
    """A job that processes pending requests of the given types and marks them handled to prevent reprocessing."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str | None,
        job: str,
        *request_types: str,
    ):
        super().__init__(Tables(spark, source), folder, job)
        self._deliveries = get_pending_deliveries(self.tables, *request_types)
        self._layout: dict[str, DocumentSchema] | None = None

    def __enter__(self) -> Self:
        super().__enter__()
        self.extend(
            "handled_requests",
            self._deliveries.select("request_id", "staff_id").distinct(),
        )
        return self

    def requests(
        self,
        payload_schema: dict[str, DocumentSchema] | None = None,
        xml_root: str | None = None,
    ) -> DataFrame:
        """Return the deduplicated requests, parsing their payloads if a schema is given."""
        self._layout = payload_schema
        return read_requests(self._deliveries, payload_schema, xml_root)

    def named_claims(
        self, closed_too: bool = False, only: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Return the current claims referenced by the requests, plus closed rows if ``closed_too`` is set.

        Large lookups shuffle the whole table, so pruning columns with ``only`` makes them much cheaper.
        """
        claims = self.tables["claims"] if closed_too else self.tables.current("claims")
        return materialize(
            filter_requested_claims(self._deliveries, claims).select(*only)
        )

    def take_out_named_claims(self, closed_too: bool = False) -> DataFrame:
        """Stage the requested rows of ``claims`` for rewrite and return them."""
        claims = self.named_claims(closed_too)
        self.take_out(claims, "claims")
        return claims

    def take_out_lines(self, claims: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Stage the given claims' ``claim_lines`` and ``claim_components`` rows for rewrite and return them."""
        lines, components = self.take_out(claims, "claim_lines", "claim_components")
        return materialize(lines), components

    def quarantine(self, rejected_requests: DataFrame) -> None:
        """Quarantine rejected requests with their outcome, sender and raw payload, for the sender to correct.

        When requests are rejected per ``claim_uuid``, those that reference no claim are also quarantined.
        """
        rejected_requests = rejected_requests.select(
            [name for name in _REFUSAL_COLUMNS if name in rejected_requests.columns]
        )
        if "claim_uuid" in rejected_requests.columns:
            no_claim_requests = read_requests(
                self._deliveries.where(
                    f"coalesce(array_size({REQUESTED_UUIDS}), 0) = 0"
                ),
                self._layout,
            )
            outcome_expr = first_match(
                {"unreadable": "body IS NULL" if self._layout else "false"}, "no_claim"
            )
            no_claim_outcomes = no_claim_requests.selectExpr(
                "request_id", f"{outcome_expr} AS outcome"
            )
            rejected_requests = rejected_requests.unionByName(
                no_claim_outcomes, allowMissingColumns=True
            )
        self.replace(
            "quarantine", with_raw_request(rejected_requests, self._deliveries)
        )
