"""Tests that the ordinal model has correct gradients, recovers synthetic grades and generalises to held-out data."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimloom.llm import ordinal, toxicity
from claimloom.llm.queries import read_table, toxicity_severity
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    prose,
)
from tests.support.tables import collect_rows

LABELS_SCHEMA = "doc_id BIGINT, grade INT"
# Synthetic insults, indexed by severity grade.
INSULTS = ["", "grumpkin", "blörtface", "zarglespawn"]


def test_gradients_match_finite_differences():
    scores = np.array([-1.0, 0.2, 0.7, 3.0, 1.0])
    grades = np.array([0, 1, 2, 3, 0])
    thresholds = np.array([-0.5, 0.4, 2.0])

    def compute_loss(params):
        exceedance_probs = np.pad(
            ordinal.exceedance_probabilities(params[:5], params[5:]),
            [(0, 0), (1, 1)],
            constant_values=(1, 0),
        )
        return -np.log(-np.diff(exceedance_probs)[np.arange(5), grades]).sum()

    params = np.concatenate([scores, thresholds])
    numerical_gradients = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    assert np.concatenate(
        ordinal.loss_gradients(scores, thresholds, grades)
    ) == pytest.approx(numerical_gradients, abs=1e-6)


@pytest.fixture(scope="module")
def model(spark):
    grades = random.Random(1).choices(range(4), [6, 2, 1, 1], k=400)
    docs = [
        make_document(doc_id, f"{prose(doc_id, 30)} {INSULTS[grade]}")
        for doc_id, grade in enumerate(grades)
    ]
    labels = [
        *enumerate(grades),
        (None, 3),
        (9001, 0),
        (9002, None),
        (9008, 0),
        (9008, 0),
        (7777, 2),
    ]
    examples_df = toxicity.build_training_examples(
        make_documents_df(spark, docs + make_edge_case_documents()),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    return toxicity.fit_severity(examples_df)


def test_recovers_synthetic_grades_in_order(spark, model):
    docs = [
        make_document(grade, f"{prose(1000 + grade, 5000)} “{insult.upper()}”!")
        for grade, insult in enumerate(INSULTS)
    ]
    scored_rows = collect_rows(
        toxicity.score_severity(make_documents_df(spark, docs), model).orderBy("doc_id")
    )
    assert (
        list(model.thresholds) == sorted(model.thresholds)
        and len(model.thresholds) == 3
    )
    assert [(row["severity"], row["toxic"]) for row in scored_rows] == [
        (0, False),
        (1, True),
        (2, True),
        (3, True),
    ]
    assert [row["expected_severity"] for row in scored_rows] == pytest.approx(
        [0, 1, 2, 3], abs=0.3
    )


def test_edge_case_documents_are_not_toxic(spark, model):
    scored_rows = collect_rows(
        toxicity.score_severity(
            make_documents_df(spark, make_edge_case_documents()), model
        )
    )
    assert [row["toxic"] for row in scored_rows] == [False] * len(
        make_edge_case_documents()
    )
    assert toxicity.score_severity(make_documents_df(spark, []), model).count() == 0


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs_df = make_documents_df(spark, [make_document(1, INSULTS[3])])
    model = toxicity.fit_severity(
        toxicity.derive_grades_from_flags(
            toxicity.build_training_examples(
                docs_df, spark.createDataFrame([], LABELS_SCHEMA)
            )
        )
    )
    assert toxicity.score_severity(docs_df, model).select(
        "expected_severity", "toxic"
    ).collect() == [(0, False)]


def test_training_examples_are_capped_at_max_rows(spark):
    docs_df = make_documents_df(
        spark, [make_document(doc_id, prose(doc_id, 9)) for doc_id in range(50)]
    )
    assert (
        toxicity.build_training_examples(
            docs_df, docs_df.select("doc_id", F.lit(0).alias("grade")), max_rows=7
        ).count()
        == 7
    )


def test_predicts_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    train_df = toxicity.build_training_examples(
        docs_df, labels_df.where("doc_id % 4 > 0"), grade="toxic"
    )
    held_out_df = docs_df.join(
        labels_df.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    scored_df = toxicity.score_severity(
        held_out_df, toxicity.fit_severity(toxicity.derive_grades_from_flags(train_df))
    )
    positive_rate_by_label = dict(
        scored_df.groupBy("truth").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert positive_rate_by_label[True] >= 0.9 and positive_rate_by_label[False] <= 0.01


def test_every_document_is_scored(spark, sample, sample_documents):
    scored_rows = collect_rows(toxicity_severity(spark, sample))
    assert sorted(row["doc_id"] for row in scored_rows) == sorted(sample_documents)
    assert all(
        0 <= row["p_toxic"] <= row["expected_severity"] <= 3 for row in scored_rows
    )
