"""Tests that the heavy-light similarity join matches a brute-force comparison at any size boundary."""

import random
import re
from itertools import combinations

import pytest

from claimloom.llm import near_duplicates, set_join
from claimloom.llm.queries import near_duplicate_components
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    prose,
)
from tests.support.tables import assert_same_rows, collect_rows


def make_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = tuple(re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()))
    return frozenset(
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def brute_force_similar_pairs(
    sets: list[frozenset], threshold_percent: int
) -> set[tuple[int, int]]:
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * min(len(a), len(b)) >= threshold_percent * max(len(a), len(b))
        if (100 + threshold_percent) * len(a & b)
        >= threshold_percent * (len(a) + len(b))
    }


def find_connected_components(n_nodes: int, edges) -> list[frozenset]:
    components = [frozenset([node]) for node in range(n_nodes)]
    for left, right in edges:
        merged = components[left] | components[right]
        for node in merged:
            components[node] = merged
    return components


def reference_components(
    rows: list[dict], shingle_size: int, threshold_percent: int
) -> list[dict]:
    shingle_sets = [make_shingles(row["text"], shingle_size) for row in rows]
    return [
        {
            "doc_id": row["doc_id"],
            "n_shingles": len(shingles),
            "component_id": min(
                {rows[member]["doc_id"] for member in component} - {None}, default=None
            ),
        }
        for row, shingles, component in zip(
            rows,
            shingle_sets,
            find_connected_components(
                len(rows), brute_force_similar_pairs(shingle_sets, threshold_percent)
            ),
        )
    ]


def make_mutated_sets(seed: int) -> list[frozenset]:
    """Generate distinct sets of varying size over a small universe by applying small mutations to earlier sets."""
    rng, sets = random.Random(seed), []
    for size in (1, 2, 3, 4, 5, 8, 9, 12, 20, 20, 40, 90):
        variants = [frozenset(rng.sample(range(150), size))]
        for _ in range(25):
            parent = rng.choice(variants)
            dropped = rng.sample(
                sorted(parent), rng.randint(0, min(2, len(parent) - 1))
            )
            variants.append(
                parent - set(dropped) | set(rng.sample(range(150), rng.randint(0, 2)))
            )
        sets += variants
    return list(dict.fromkeys(sets))


def make_sets_df(spark, sets):
    return spark.createDataFrame(
        list(enumerate(map(sorted, sets))), "set_id BIGINT, elements ARRAY<BIGINT>"
    )


@pytest.mark.parametrize(
    ("percent", "boundary"), [(80, 0), (80, 20), (90, 1000), (51, None)]
)
def test_similarity_join_matches_brute_force_at_any_boundary(spark, percent, boundary):
    sets = make_mutated_sets(percent)
    pairs = collect_rows(
        set_join.find_similar_sets(make_sets_df(spark, sets), percent, boundary)
    )
    assert sorted(
        tuple(sorted((row["left"], row["right"]))) for row in pairs
    ) == sorted(brute_force_similar_pairs(sets, percent))


def test_spanning_edges_preserve_connected_components(spark):
    sets = make_mutated_sets(3)
    edges = collect_rows(
        set_join.find_spanning_edges(make_sets_df(spark, sets), 80, boundary=10)
    )
    assert find_connected_components(
        len(sets), [(row["left"], row["right"]) for row in edges]
    ) == find_connected_components(len(sets), brute_force_similar_pairs(sets, 80))


def test_each_near_duplicate_adds_one_spanning_edge(spark):
    original = frozenset(range(100))
    sets = [original] + [
        original - {index % 100} | {1000 + index} for index in range(600)
    ]
    assert set_join.find_spanning_edges(make_sets_df(spark, sets), 90).count() == 600


def test_long_posting_lists_increase_size_boundary(spark):
    def choose_boundary(list_lengths):
        rows = [
            (size, list(range(size // 10 + 2)), list_lengths) for size in (5, 50, 500)
        ]
        return set_join.choose_size_boundary(
            spark.createDataFrame(
                rows, "size BIGINT, prefix ARRAY<BIGINT>, list_lengths BIGINT"
            )
        )

    assert (choose_boundary(10), choose_boundary(100_000)) == (5, 50)


@pytest.fixture(scope="module")
def copies():
    long_text = prose(9012, 400_000)
    words = prose(5, 14).split()
    return make_edge_case_documents() + [
        make_document(1, " ".join(words)),
        make_document(2, " ".join(words[:12]).upper()),
        make_document(3, " ".join(words[:8])),
        make_document(4, "one "),
        make_document(5, prose(9011, 60) + " more"),
        make_document(6, long_text + " more"),
        make_document(7, long_text[: len(long_text) // 2]),
    ]


def test_groups_edge_case_documents_with_inclusive_threshold(spark, copies):
    groups_df = near_duplicates.find_near_duplicate_groups(
        make_documents_df(spark, copies)
    )
    expected = reference_components(copies, 5, 80)
    assert {"doc_id": 2, "n_shingles": 8, "component_id": 1} in expected
    assert_same_rows(
        collect_rows(groups_df.select("doc_id", "n_shingles", "component_id")), expected
    )


def test_pairs_are_reported_between_equivalence_classes(spark):
    text = prose(6, 104)
    rows = [
        make_document(1, text),
        make_document(2, text.upper()),
        make_document(3, text + " more"),
        make_document(4, None),
    ]
    members_df, edges_df = near_duplicates.find_near_duplicate_pairs(
        make_documents_df(spark, rows)
    )
    assert dict(members_df.collect()) == {1: 1, 2: 1, 3: 3, 4: 4}
    assert collect_rows(edges_df) == [{"left": 1, "right": 3, "jaccard": 100 / 101}]


def test_sample_components_match_brute_force(spark, sample, sample_documents):
    expected = reference_components(list(sample_documents.values()), 3, 90)
    assert_same_rows(collect_rows(near_duplicate_components(spark, sample)), expected)
