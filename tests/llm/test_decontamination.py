"""Tests that winnowing matches exactly the same words as a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from claimloom.llm import frames
from claimloom.llm.decontamination import drop_contaminated, find_contaminated_spans
from claimloom.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    prose,
)
from tests.support.tables import assert_same_rows, collect_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def tokenize(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def build_reference_matcher(items: list[tuple], window: int = 10):
    """Return a function that maps a text to its set of matching ``(word position, item id)`` pairs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    widths = {len(ngram) for ngram in item_ids_by_ngram}

    def find_matches(text):
        words = tokenize(text)
        return {
            (start + offset, item_id)
            for width in widths
            for start in range(len(words) - width + 1)
            for item_id in item_ids_by_ngram.get(words[start : start + width], ())
            for offset in range(width)
        }

    return find_matches


@pytest.mark.parametrize(
    ("window", "gram", "broadcast_bytes"), [(10, 5, 2**20), (7, 2, 0)]
)
def test_spans_cover_exactly_the_matching_windows(
    spark, monkeypatch, window, gram, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(window)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    rows = make_edge_case_documents() + [
        make_document(doc_id, make_random_text(rng.randrange(60)))
        for doc_id in range(80)
    ]
    items = [
        (item_id, make_random_text(length))
        for item_id, length in enumerate([4, 6, 9, 10, 11, 30, 30])
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "one"),
        (None, prose(9011, 12)),
        (5, prose(9010, 15)),
        (23, prose(9008, 10)),
    ]
    items += [(24, prose(9012, 400_000)[-200:])]
    find_matches = build_reference_matcher(items, window)

    actual = collect_rows(
        find_contaminated_spans(
            make_documents_df(spark, rows),
            spark.createDataFrame(items, ITEMS_SCHEMA),
            window,
            gram,
        )
    )
    for row in actual:
        matches = [
            (position, span["item_id"])
            for span in row.pop("spans")
            for position in range(span["start"], span["end"])
        ]
        row["hits"] = sorted(matches, key=str)
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_words": len(tokenize(row["text"])),
            "hits": sorted(find_matches(row["text"]), key=str),
        }
        for row in rows
    ]
    assert_same_rows(actual, expected)


def test_drops_ten_word_overlap_but_keeps_nine_word_overlap(spark):
    item_words = prose(1, 40).split()
    rows = [
        make_document(1, f"before {' '.join(item_words[5:15]).upper()} after"),
        make_document(1, f"before {' '.join(item_words[5:14])} after"),
        make_document(None, ", ".join(item_words)),
        make_document(None, None),
    ]
    docs = make_documents_df(spark, rows)
    clean_docs = drop_contaminated(
        docs, spark.createDataFrame([(1, " ".join(item_words))], ITEMS_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    assert {row["text"] for row in collect_rows(clean_docs)} == {rows[1]["text"], None}


def test_handles_empty_tables(spark):
    empty_items = spark.createDataFrame([], ITEMS_SCHEMA)
    assert collect_rows(
        find_contaminated_spans(
            make_documents_df(spark, [make_document(1, "a b")]), empty_items
        )
    ) == [{"doc_id": 1, "n_words": 2, "spans": []}]
    assert (
        find_contaminated_spans(
            make_documents_df(spark, []),
            spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA),
        ).count()
        == 0
    )


def test_overlap_report_matches_reference(spark, sample, sample_documents):
    find_matches = build_reference_matcher(
        [
            (row["item_id"], row["text"])
            for row in pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
        ]
    )
    expected = []
    for doc_id, row in sample_documents.items():
        matches = find_matches(row["text"])
        item_ids = sorted({str(item_id) for _, item_id in matches})
        expected.append(
            {
                "doc_id": doc_id,
                "n_words": len(tokenize(row["text"])),
                "n_hit": len({position for position, _ in matches}),
                "n_items": len(item_ids),
                "items_sha256": hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
                "contaminated": bool(matches),
            }
        )
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(collect_rows(benchmark_overlap(spark, sample)), expected)
