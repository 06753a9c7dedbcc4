"""Test sketches, sampling, similarity search and models against exact results and holdout data."""

from collections import defaultdict
from datetime import date
from itertools import combinations
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pytest

from claimloom.operators.analytics import baskets as twin_search
from claimloom.operators.analytics.baskets import find_near_duplicate_claims
from tests.support.tables import (
    assert_same_rows,
    index_by_key,
    connect,
    query,
    read_tables,
    collect_rows,
    values,
    write_tables,
)

_CURRENT_LINES_SQL = "claim_lines l JOIN claims c USING (claim_id) WHERE l.validity_to IS NULL AND c.validity_to IS NULL"
_MODEL_JOBS = ["predict_line_rejection", "predict_claim_cost"]
_PROFILE_FEATURES = [
    "inpatient_share",
    "referral_share",
    "lines_per_claim",
    "log_claimed",
]


@pytest.fixture(scope="module")
def database(run, scrambled):
    run.start_all(
        [*_MODEL_JOBS, "cluster_facilities", "similar_claims", "referral_rank"],
        scrambled,
    )
    run.start_all(
        [
            "approx_distinct_patients",
            "approx_price_quantiles",
            "sample_claims_for_review",
        ],
        scrambled,
    )
    return connect(scrambled)


def test_approx_distinct_patients_are_within_tolerance(run, scrambled, database):
    exact_sql = """SELECT location_id, count(*) AS claims, count(DISTINCT insuree_id) AS patients
        FROM claims c JOIN facilities f USING (facility_id)
        WHERE c.validity_to IS NULL AND f.validity_to IS NULL AND location_id IS NOT NULL
        GROUP BY ROLLUP (location_id)"""
    rows = run("approx_distinct_patients", scrambled).rows
    estimated = index_by_key(
        [row for row in rows if row["grain"] in ("location", "all")], "location_id"
    )
    for group in query(database, exact_sql):
        assert estimated[group["location_id"]]["claim_count"] == group["claims"]
        assert estimated[group["location_id"]]["patients"] == pytest.approx(
            group["patients"], rel=0.03, abs=1
        )
    for grain in ("month", "year"):
        assert (
            sum(row["claim_count"] for row in rows if row["grain"] == grain)
            == estimated[None]["claim_count"]
        )


def test_approx_price_quantiles_are_within_rank_error(run, scrambled, database):
    exact_sql = f"SELECT kind, billable_id, list(price_asked ORDER BY price_asked) FROM {_CURRENT_LINES_SQL}"
    groups = values(database, f"{exact_sql} AND price_asked > 0 GROUP BY ALL")
    estimated = index_by_key(
        run("approx_price_quantiles", scrambled).rows, "kind", "billable_id"
    )
    assert len(estimated) == len(groups)
    for kind, billable_id, prices in groups:
        row = estimated[kind, billable_id]
        count = len(prices)
        assert row["line_count"] == count
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (
                row[name]
                in prices[
                    max(floor((quantile - 0.005) * count) - 1, 0) : ceil(
                        (quantile + 0.005) * count
                    )
                ]
            )


def test_review_sample_has_exact_stratum_sizes_and_is_independent_of_partitioning(
    run, scrambled, database
):
    eligible_sql = "FROM claims WHERE validity_to IS NULL AND status = 4 AND coalesce(review_status, 1) = 1"
    sample = run("sample_claims_for_review", scrambled).rows
    high_value_ids = values(
        database, f"SELECT claim_id {eligible_sql} AND claimed > 10000"
    )
    assert {(row["claim_id"],) for row in sample if row["basis"] == "amount"} == set(
        high_value_ids
    )
    strata_sql = f"SELECT facility_id, count(*) {eligible_sql} AND (claimed > 10000) IS NOT TRUE GROUP BY 1"
    for facility_id, count in values(database, strata_sql):
        assert sum(
            row["facility_id"] == facility_id and row["basis"] == "random"
            for row in sample
        ) == ceil(count / 10)
    assert_same_rows(run("sample_claims_for_review", scrambled, 4).rows, sample)
    reseeded_sample = run("sample_claims_for_review", scrambled, seed=1).rows
    assert index_by_key(reseeded_sample, "claim_id") != index_by_key(sample, "claim_id")


def assert_all_near_duplicates_found(actual: list[dict], baskets: list[dict]) -> None:
    expected = defaultdict(dict)
    for a, b in combinations(
        [claim for claim in baskets if len(claim["basket"]) >= 5], 2
    ):
        if a["facility_id"] == b["facility_id"] and a["insuree_id"] != b["insuree_id"]:
            jaccard = len({*a["basket"]} & {*b["basket"]}) / len(
                {*a["basket"], *b["basket"]}
            )
            if jaccard >= 0.8:
                expected[a["claim_id"]][b["claim_id"]] = expected[b["claim_id"]][
                    a["claim_id"]
                ] = jaccard
    assert expected and index_by_key(actual, "claim_id").keys() == expected.keys()
    assert all(
        expected[row["claim_id"]][row["twin_id"]] == row["similarity"] for row in actual
    )


def test_near_duplicate_claims_match_brute_force(run, scrambled, database):
    baskets_sql = "SELECT claim_id, facility_id, insuree_id, list(DISTINCT kind || ':' || billable_id) AS basket"
    baskets = query(database, f"{baskets_sql} FROM {_CURRENT_LINES_SQL} GROUP BY ALL")
    assert_all_near_duplicates_found(run("similar_claims", scrambled).rows, baskets)


def test_near_duplicate_threshold_across_basket_sizes(spark):
    sizes = [
        (common, a, b)
        for common in (*range(4, 18), 40)
        for a in range(4)
        for b in range(a, common // 4 + 2)
    ]
    baskets = []
    for facility_id, (common, *extras) in enumerate(sizes):
        for insuree_id, extra in [*enumerate(extras), (0, extras[0])]:
            basket = sorted(
                [f"item:{n}" for n in range(common)]
                + [f"lab:{insuree_id}{n}" for n in range(extra)]
            )
            baskets.append(
                {
                    "claim_id": len(baskets),
                    "facility_id": facility_id,
                    "insuree_id": insuree_id,
                }
            )
            baskets[-1]["basket"] = basket
    assert_all_near_duplicates_found(
        collect_rows(
            find_near_duplicate_claims(
                spark.createDataFrame(pa.Table.from_pylist(baskets))
            )
        ),
        baskets,
    )


def test_shared_lab_panel_does_not_generate_quadratic_candidate_pairs(
    spark, monkeypatch
):
    panel = [f"lab:{n}" for n in range(14)]
    pair_counts = []
    verify = twin_search._verified
    baskets = [
        {
            "claim_id": n,
            "facility_id": 1,
            "insuree_id": n,
            "basket": [f"item:{n}", *panel, f"service:{n}"],
        }
        for n in range(1000)
    ]
    monkeypatch.setattr(
        twin_search,
        "_verified",
        lambda pairs_df, df: pair_counts.append(pairs_df.count())
        or verify(pairs_df, df),
    )
    assert find_near_duplicate_claims(
        spark.createDataFrame(pa.Table.from_pylist(baskets))
    ).isEmpty()
    assert sum(pair_counts) <= 20 * len(baskets)


def test_referral_page_rank_matches_exact_solution(run, scrambled, database):
    ranked = index_by_key(run("referral_rank", scrambled).rows, "facility_id")
    nodes = [
        node
        for (node,) in values(
            database, "SELECT facility_id FROM facilities WHERE validity_to IS NULL"
        )
    ]
    weights = np.zeros((len(nodes), len(nodes)))
    paths = values(
        database,
        "SELECT refer_from_id, facility_id, refer_to_id FROM claims WHERE validity_to IS NULL",
    )
    for path in paths:
        for source, target in (path[:2], path[1:]):
            if source != target and source in ranked and target in ranked:
                weights[nodes.index(source), nodes.index(target)] += 1
    adjusted_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transitions = adjusted_weights / adjusted_weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    assert [ranked[node]["score"] for node in nodes] == pytest.approx(
        expected, rel=1e-8
    )
    assert [ranked[node]["referrals_in"] for node in nodes] == list(weights.sum(axis=0))
    assert [ranked[node]["referrals_out"] for node in nodes] == list(
        weights.sum(axis=1)
    )


def test_rejection_model_beats_baseline(run, scrambled, database):
    result = run("predict_line_rejection", scrambled)
    scores = index_by_key(result.rows, "kind", "line_id")
    label_sql = "IF(c.status IN (1, 4, 8, 16, 23), l.rejection_reason <> 0, NULL)"
    holdout = values(
        database,
        f"SELECT kind, line_id, {label_sql} FROM {_CURRENT_LINES_SQL} AND date_claimed >= '2025-01-01'",
    )
    assert len(scores) == len(holdout) and all(
        0 <= row["probability"] <= 1 for row in result.rows
    )

    rejected_scores, accepted_scores = (
        np.array(
            [
                scores[kind, line_id]["probability"]
                for kind, line_id, label in holdout
                if label is target_label
            ]
        )
        for target_label in (True, False)
    )
    auc = (np.sign(rejected_scores[:, None] - accepted_scores).mean() + 1) / 2
    metrics = dict(
        values(connect(result.output), "SELECT scorer, area_under_roc FROM holdout")
    )
    assert metrics["model"] == pytest.approx(auc, abs=1e-3)
    assert auc > metrics["baseline"]


def test_cost_model_beats_baseline(run, scrambled, database):
    result = run("predict_claim_cost", scrambled)
    predictions = index_by_key(result.rows, "claim_id")
    paid_sql = "FROM claims WHERE validity_to IS NULL AND status IN (16, 23) AND approved IS NOT NULL AND date_claimed"
    ((approval_ratio,),) = values(
        database, f"SELECT sum(approved) / sum(claimed) {paid_sql} < '2025-01-01'"
    )
    holdout = values(
        database,
        f"SELECT claim_id, greatest(claimed, 0)::DOUBLE, approved::DOUBLE {paid_sql} >= '2025-01-01'",
    )
    mae = {
        "model": np.mean(
            [
                abs(predictions[claim_id]["predicted"] - approved)
                for claim_id, _, approved in holdout
            ]
        ),
        "baseline": np.mean(
            [
                abs(claimed * approval_ratio - approved)
                for _, claimed, approved in holdout
            ]
        ),
    }
    metrics = dict(
        values(
            connect(result.output), "SELECT scorer, mean_absolute_error FROM holdout"
        )
    )
    assert metrics == pytest.approx(mae)
    assert mae["model"] < mae["baseline"] and all(
        row["predicted"] >= 0 for row in result.rows
    )


def test_predictions_have_no_target_leakage_from_adjudication(run, scrambled, tmp_path):
    tables = read_tables(scrambled)
    holdout = index_by_key(
        [
            claim
            for claim in tables["claims"]
            if claim["date_claimed"] >= date(2025, 1, 1)
        ],
        "claim_id",
    )
    adjudication_columns = """rejection_reason category approved valuated remunerated date_processed review_status qty_approved
        price_adjusted price_approved price_valuated deducted product_id policy_id price_origin limitation"""
    for claim in holdout.values():
        claim.update(dict.fromkeys(adjudication_columns.split()), status=2)
    for line in (line for line in tables["claim_lines"] if line["claim_id"] in holdout):
        line.update(dict.fromkeys(adjudication_columns.split()), status=1)
    masked_source = write_tables(tmp_path, tables)
    run.start_all(_MODEL_JOBS, masked_source)
    for name in _MODEL_JOBS:
        actual, expected = (
            sorted(tuple(row.values()) for row in run(name, s).rows)
            for s in (masked_source, scrambled)
        )
        assert [row[-1] for row in actual] == pytest.approx(
            [row[-1] for row in expected], rel=1e-5
        )


def test_peer_groups_are_kmeans_clusters_of_facility_profiles(run, scrambled, database):
    profiles_sql = """SELECT facility_id, avg((coalesce(date_to, date_from) <> date_from)::INT) AS inpatient_share,
            avg((visit_type IS NOT DISTINCT FROM 'R')::INT) AS referral_share,
            avg((SELECT count(*) FROM claim_lines l WHERE l.claim_id = c.claim_id AND l.validity_to IS NULL))
                AS lines_per_claim,
            avg(ln(1 + greatest(claimed, 0))) AS log_claimed
        FROM claims c WHERE validity_to IS NULL GROUP BY facility_id HAVING count(*) >= 3"""
    rows = run("cluster_facilities", scrambled).rows
    profiles = [
        {name: row[name] for name in ("facility_id", *_PROFILE_FEATURES)}
        for row in rows
    ]
    assert_same_rows(profiles, query(database, profiles_sql))

    features = np.array([[row[name] for name in _PROFILE_FEATURES] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row["peer_group"] for row in rows])
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert squared_distances.min(axis=1).sum() < 0.7 * (features**2).sum()
