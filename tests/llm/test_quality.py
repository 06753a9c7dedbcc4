"""Tests for quality metrics, lossless merging of quantile sketches and per-group outlier bounds."""

import math
import random
import re
from collections import Counter

import pytest

from claimloom.llm import quality, sketches
from claimloom.llm.queries import quality_verdicts
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    prose,
)
from tests.support.tables import assert_same_rows, index_by_key, collect_rows


def reference_metrics(text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
    }


def verdicts(docs_df) -> list[dict]:
    metrics_df = quality.with_quality_metrics(docs_df)
    return collect_rows(
        quality.evaluate_quality(
            metrics_df, quality.fit_outlier_bounds(quality.sketch_signals(metrics_df))
        )
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    noisy_texts = [
        "".join(
            rng.choices(["a ", "b ", "a\n", "# "], [9, 3, 2, 1], k=rng.randrange(90))
        )
        for _ in range(60)
    ]
    rows = make_edge_case_documents() + [
        make_document(doc_id, text) for doc_id, text in enumerate(noisy_texts)
    ]
    results = verdicts(make_documents_df(spark, rows))
    assert len(results) == len(rows) and {row["_of_lang"] for row in results} == {
        "extra"
    }
    for row in results:
        expected = reference_metrics(row["text"])
        assert {name: row[name] for name in expected} == expected
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert row["kept"] == (not row["base_failed"] and not row["outliers"])


def test_outlier_bounds_depend_on_source(spark):
    def make_table_text(seed):
        return re.sub(r"(\S+ \S+) ", r"\1|| ", prose(seed, 80))

    rows = [make_document(seed, prose(seed, 80), "en", "news") for seed in range(150)]
    rows += [
        make_document(seed, make_table_text(seed), "en", None)
        for seed in range(200, 240)
    ]
    rows += [
        make_document(300, make_table_text(300), "en", "news"),
        make_document(301, make_table_text(301), "en", "rare"),
    ]
    rows += [
        make_document(302, make_table_text(302), "xx", "rare"),
        make_document(303, prose(303, 80), "xx", "rare"),
    ]
    rejected = {
        row["doc_id"]: row["outliers"]
        for row in verdicts(make_documents_df(spark, rows))
        if not row["kept"]
    }
    assert set(rejected) == {300, 301, 302} and "symbols" in rejected[300]


def test_empty_input_returns_no_rows(spark):
    assert quality.drop_low_quality(make_documents_df(spark, [])).count() == 0


def test_merged_sketches_match_single_sketch_and_preserve_error_bound(spark):
    rng = random.Random(2)
    values = sorted(rng.lognormvariate(0, 3) for _ in range(2000))
    values_df = spark.createDataFrame(
        [("k", index % 3, value) for index, value in enumerate(values)],
        "key STRING, part INT, v DOUBLE",
    )
    merged_df = sketches.merge(
        sketches.build_sketches(values_df, ["key", "part"], "v"), ["key"]
    )
    assert_same_rows(
        collect_rows(merged_df),
        collect_rows(sketches.build_sketches(values_df, ["key"], "v")),
    )
    quantiles = {"low": 0.01, "median": 0.5, "high": 0.99}
    [estimates] = collect_rows(
        sketches.estimate_quantiles(merged_df, ["key"], **quantiles)
    )
    for name, quantile in quantiles.items():
        assert estimates[name] == pytest.approx(
            values[math.ceil(quantile * 2000) - 1], rel=sketches.RELATIVE_ERROR
        )


def test_quality_verdicts_match_labels(spark, sample, sample_documents, sample_labels):
    results_by_id = index_by_key(
        collect_rows(quality_verdicts(spark, sample)), "doc_id"
    )
    assert all(
        reference_metrics(row["text"]).items() <= results_by_id[doc_id].items()
        for doc_id, row in sample_documents.items()
    )
    confusion_matrix = Counter(
        (row["quality"], results_by_id[doc_id]["kept"])
        for doc_id, row in sample_labels.items()
        if not results_by_id[doc_id]["base_failed"]
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
