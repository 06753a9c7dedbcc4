"""Test core operators against plain Python, with groups that fit in one task and groups split across tasks."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import claim_code_year, ethiopian_period, is_adult
from claimloom.functions.money import ratio
from claimloom.functions.sql import literal
from claimloom.operators.core.folding import Balances, fold_in_order
from claimloom.operators.core.graphs import (
    find_ancestors,
    find_chain_roots,
    connected_components,
    page_rank,
)
from claimloom.operators.core.grouping import join_summary
from claimloom.operators.core.identifiers import with_new_ids
from claimloom.operators.core.ordering import (
    bit_or_of,
    last_of,
    with_global_row_number,
    sum_of,
    with_running_aggregates,
)
from claimloom.operators.core.temporal import (
    join_as_of,
    valid_rows,
    with_trailing_total,
)
from tests.support.runs import make_small_task_session
from tests.support.tables import Rows, assert_same_rows, index_by_key, collect_rows


@pytest.fixture(params=["whole groups", "split groups"])
def session(request, spark):
    return (
        spark if request.param == "whole groups" else make_small_task_session(spark, 25)
    )


def make_df(session, rows: Rows) -> DataFrame:
    return session.createDataFrame(pa.Table.from_pylist(rows))


def make_skewed_rows() -> Rows:
    rng = random.Random(5)
    keys = [7, 7, 7, 7, None, 1, 2, 9]
    amounts = [None, None, 0, 1, 2, 4, 8, 16]
    return [
        {"key": rng.choice(keys), "turn": turn, "amount": rng.choice(amounts)}
        for turn in range(200)
    ]


def test_running_aggregates(session):
    rows = make_skewed_rows()
    aggregates = {
        "total": sum_of("amount"),
        "latest": last_of("amount"),
        "bits": bit_or_of("amount"),
    }
    actual = collect_rows(
        with_running_aggregates(make_df(session, rows), ["key"], ["turn"], **aggregates)
    )
    for row in rows:
        prior = [
            r["amount"]
            for r in rows[: row["turn"]]
            if r["key"] == row["key"] and r["amount"] is not None
        ]
        row.update(
            zip(
                aggregates,
                (sum(prior), prior[-1], reduce(or_, prior)) if prior else [None] * 3,
            )
        )
    assert_same_rows(actual, rows)


def test_global_row_number(session):
    numbered = collect_rows(
        with_global_row_number(
            make_df(session, make_skewed_rows()), [F.desc("turn")], "number"
        )
    )
    assert {row["turn"]: row["number"] for row in numbered} == {
        turn: 200 - turn for turn in range(200)
    }
    assert with_global_row_number(session.range(0), ["id"], "number").isEmpty()


def test_fold_in_order_matches_sequential_fold(session):
    def allocate(row: dict, balances: Balances) -> list[dict]:
        cooldown_elapsed = row["turn"] - balances["last"] > 6
        granted = (
            min(row["amount"] or 0, 40 - balances["spent"]) if cooldown_elapsed else 0
        )
        if granted:
            balances.add("spent", granted)
            balances.replace("last", row["turn"])
        return [{"place": row["place"], "granted": granted}]

    rows = [row | {"place": row["turn"]} for row in make_skewed_rows()]
    balances_by_key = {row["key"]: Balances({}) for row in rows}
    expected = [
        decision
        for row in rows
        for decision in allocate(row, balances_by_key[row["key"]])
    ]
    folded_df = fold_in_order(
        make_df(session, rows),
        "key",
        lambda row, balances: allocate(row | {"turn": row["place"]}, balances),
        "place BIGINT, granted BIGINT",
    )
    assert_same_rows(collect_rows(folded_df), expected)


def test_join_summary_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(0, 40_000, 1, 8).selectExpr(
        "id", "IF(id % 10 = 0, id, 0) AS key"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    ids = [
        dict(
            with_new_ids(
                spark.range(0, 50_000, 1, partitions), ["id"], "new", F.lit(99)
            ).collect()
        )
        for partitions in (1, 5)
    ]
    assert ids[0] == ids[1]
    assert len(set(ids[0].values())) == 50_000 and min(ids[0].values()) > 99


def test_as_of_join_checks_validity_at_midnight_and_prefers_closed_versions(spark):
    prices_df = make_df(
        spark,
        [
            {
                "key": 1,
                "price": 10,
                "validity_from": datetime(2025, 1, 1, 9),
                "validity_to": datetime(2025, 1, 5),
            },
            {
                "key": 1,
                "price": 20,
                "validity_from": datetime(2025, 1, 5),
                "validity_to": None,
            },
            {
                "key": None,
                "price": 30,
                "validity_from": datetime(2025, 1, 6),
                "validity_to": None,
            },
        ],
    )
    facts = [
        {"key": key, "day": date(2025, 1, day)}
        for key, day in [(1, 1), (1, 2), (1, 5), (1, 6), (None, 7)]
    ]
    actual = collect_rows(join_as_of(make_df(spark, facts), prices_df, ["key"], "day"))
    assert {row["day"].day: row["price"] for row in actual} == {
        1: None,
        2: 10,
        5: 10,
        6: 20,
        7: None,
    }
    assert {
        row["price"] for row in collect_rows(valid_rows(prices_df, date(2025, 1, 5)))
    } == {10, 20}
    assert {row["price"] for row in collect_rows(valid_rows(prices_df))} == {20, 30}


def test_trailing_total_window_bounds_are_inclusive(spark):
    today = date(2025, 3, 1)
    events_df = make_df(
        spark,
        [
            {"key": 1, "day": today - timedelta(lag), "amount": 1}
            for lag in (31, 30, 1, 0, 0, -1)
        ],
    )
    visits_df = make_df(spark, [{"key": key, "visit": today} for key in (1, 2)])
    totals = collect_rows(
        with_trailing_total(visits_df, events_df, "key", "visit", "total", days=30)
    )
    assert {row["key"]: row["total"] for row in totals} == {1: 4, 2: 0}


def test_graph_traversal_handles_long_chains_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 40)} | {
        50: 51,
        51: 52,
        52: 50,
        53: 50,
        60: 60,
    }
    edges_df = make_df(
        spark, [{"node": node, "parent": parent} for node, parent in parents.items()]
    )
    assert_same_rows(
        collect_rows(find_chain_roots(edges_df)),
        [{"node": node, "root": 0, "depth": node} for node in range(1, 40)],
    )

    ancestors = collect_rows(find_ancestors(edges_df))
    assert sorted(row["ancestor"] for row in ancestors if row["node"] == 39) == list(
        range(1, 40)
    )
    assert sorted(row["ancestor"] for row in ancestors if row["node"] == 53) == [
        50,
        51,
        52,
        53,
    ]
    assert [row["ancestor"] for row in ancestors if row["node"] == 60] == [60]


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = [node * 17 % 40 for node in range(40)]
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 120)),
        (300, 300),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, ["left", "right"])).collect()
    )
    assert roots == {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 120), 200], 100),
    }


def test_page_rank_matches_exact_solution(spark):
    damping = 0.3
    weights = {(0, 1): 3, (0, 2): 1, (1, 2): 1, (2, 0): 2}
    edges_df = make_df(
        spark,
        [
            {"source": s, "target": t, "weight": weight}
            for (s, t), weight in weights.items()
        ],
    )
    scores = index_by_key(
        collect_rows(
            page_rank(spark.range(4).toDF("node"), edges_df, damping, tolerance=1e-4)
        ),
        "node",
    )
    transitions = np.array([[0, 0.75, 0.25, 0], [0, 0, 1, 0], [1, 0, 0, 0], [0.25] * 4])
    expected = np.linalg.solve(
        np.eye(4) - damping * transitions.T, np.full(4, (1 - damping) / 4)
    )
    assert [scores[node]["score"] for node in range(4)] == pytest.approx(
        expected, abs=1e-4
    )


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (ratio("1", "8"), Decimal("0.13")),
        (ratio("-1", "8"), Decimal("-0.13")),
        (ratio("4999999999", "1000000000000"), Decimal("0.00")),
        (ratio("1", "0"), None),
        (
            f"array({', '.join(ethiopian_period(literal(date(2023, 9, 11))).values())})",
            [2015, 13],
        ),
        (
            f"array({', '.join(ethiopian_period(literal(date(2023, 9, 12))).values())})",
            [2016, 1],
        ),
        (
            f"array({', '.join(ethiopian_period(literal(date(2024, 9, 11))).values())})",
            [2017, 1],
        ),
        (claim_code_year(literal(datetime(2025, 9, 10, 23, 59))), 2017),
        (claim_code_year(literal(datetime(2025, 9, 11))), 2018),
        (is_adult(literal(date(2022, 2, 27))), False),
        (is_adult(literal(date(2022, 2, 28))), True),
    ],
    ids=lambda value: str(value)[:24],
)
def test_sql_expressions(spark, expression, expected):
    assert (
        spark.sql(
            f"SELECT {expression} FROM (SELECT DATE '2004-02-29' AS dob)"
        ).first()[0]
        == expected
    )


def test_literal_rejects_sql_injection():
    with pytest.raises(ValueError):
        literal("x' OR '1' = '1")
