"""Tests that mix targets match iterative budget redistribution and that every prefix keeps the target proportions."""

import random
import re
from collections import Counter

import pytest

from claimloom.llm import mixing
from claimloom.llm.queries import mix_usage
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    prose,
)
from tests.support.tables import assert_same_rows, collect_rows

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def size_of(row: dict) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))


def reference_targets(
    rows: list[dict], weights: dict, budget_share: float, max_epochs: float
) -> dict:
    source_sizes = Counter()
    for row in rows:
        source_sizes[row["source"]] += size_of(row)
    capped = {source: 0 for source in source_sizes if not weights.get(source)}
    while True:
        remaining_budget, uncapped_weight = budget_share * source_sizes.total() - sum(
            capped.values()
        ), sum(weights[s] for s in source_sizes.keys() - capped)
        allocations = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in source_sizes.keys() - capped
        }
        if not (
            newly_capped := {
                s: max_epochs * source_sizes[s]
                for s in allocations
                if allocations[s] > max_epochs * source_sizes[s]
            }
        ):
            return capped | allocations
        capped |= newly_capped


def test_every_mix_prefix_matches_target_proportions(spark):
    rng = random.Random(1)
    sources = ["big"] * 300 + ["middle"] * 100 + ["small"] * 10 + ["unwanted"] * 10
    rows = [
        make_document(doc_id, prose(doc_id, rng.randint(1, 20)), source=source)
        for doc_id, source in enumerate(sources)
    ]
    weights = {"big": 1.0, "middle": 0.7, "small": 2.0}
    targets = reference_targets(rows, weights, 1.0, 2.5)
    mix_plan = mixing.plan_mix(
        make_documents_df(spark, rows),
        spark.createDataFrame(weights.items(), WEIGHTS_SCHEMA),
        max_epochs=2.5,
    )
    assert dict(mix_plan.targets.select("source", "target").collect()) == pytest.approx(
        targets
    )

    mixed_rows = collect_rows(
        mixing.mix_documents(make_documents_df(spark, rows), mix_plan).orderBy(
            "mix_offset"
        )
    )
    selected_rows = collect_rows(
        mixing.select_documents(make_documents_df(spark, rows), mix_plan)
    )
    assert sorted((row["doc_id"], row["epoch"]) for row in selected_rows) == sorted(
        (row["doc_id"], row["epoch"]) for row in mixed_rows
    )
    tokens_by_source, finish_times = Counter(), []
    for row in mixed_rows:
        assert row["mix_offset"] == tokens_by_source.total()
        tokens_by_source[row["source"]] += size_of(row)
        finish_times.append(tokens_by_source[row["source"]] / targets[row["source"]])
        assert all(
            -1e-6 <= finish_times[-1] * targets[source] - tokens_by_source[source] <= 25
            for source in weights
        )
    assert finish_times == pytest.approx(sorted(finish_times))
    assert (
        0 <= sum(map(size_of, rows)) - tokens_by_source.total() < 20
        and "unwanted" not in tokens_by_source
    )
    first_epoch_ids = [
        row["doc_id"]
        for row in mixed_rows
        if row["source"] == "middle" and row["epoch"] == 0
    ]
    assert sorted(first_epoch_ids) == list(range(300, 400)) != first_epoch_ids


def test_edge_case_token_usage_is_independent_of_partitioning(spark):
    rows = make_edge_case_documents() + [make_document(1, None, source="hollow")]

    def collect_usage(docs_df):
        return collect_rows(
            mixing.compute_token_usage(
                mixing.plan_mix(
                    docs_df,
                    mixing.assign_round_robin_weights(docs_df, (3, 1, 2)),
                    budget_share=3,
                )
            )
        )

    usage = collect_usage(make_documents_df(spark, rows))
    assert Counter((row["doc_id"], row["size"]) for row in usage) == Counter(
        (row["doc_id"], size_of(row)) for row in rows
    )
    assert all(
        row["taken"] == 2 * row["size"] and row["target"] == 2 * row["source_size"]
        for row in usage
    )
    assert_same_rows(
        collect_usage(make_documents_df(spark, reversed(rows)).repartition(5)), usage
    )


def test_production_mix_is_within_one_document_of_targets(
    spark, sample, sample_documents
):
    rows = list(sample_documents.values())
    weights = {
        source: (3, 1, 2)[index % 3]
        for index, source in enumerate(sorted({row["source"] for row in rows}))
    }
    targets = reference_targets(rows, weights, 1.5, 2)
    usage = collect_rows(mix_usage(spark, sample))
    for source, target in targets.items():
        source_rows = [row for row in usage if row["source"] == source]
        assert all(
            row["target"] == pytest.approx(target) and row["taken"] <= 2 * row["size"]
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )
