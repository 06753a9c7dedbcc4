"""Query plan tests for read-only jobs: column pruning, predicate pushdown, and no non-scalable operators."""

import re

import pytest

from claimloom.catalog import JOBS

_NON_SCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "EvalPython",
]
_WIDE_COLUMNS = ["explanation", "json_ext", "return_log", "justification", "payload"]


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session that disables automatic broadcast joins and prints plans without truncation."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "100000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return session


def explain_job(name: str, session, source: str, capsys) -> str:
    JOBS[name](session, source).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "aggregate"),
    [
        ("operational_indicators_report", "usable_items"),
        ("run_statistics", "labs_passed"),
    ],
)
def test_claim_lines_are_filtered_by_semi_join_before_aggregation(
    name, aggregate, as_if_large, sample
):
    plan = (
        JOBS[name](as_if_large, sample)._jdf.queryExecution().optimizedPlan().toString()
    )
    subplan = plan[plan.rindex(f"AS {aggregate}") :]
    assert "Join LeftSemi" in subplan[: subplan.index("Relation [line_id")]
