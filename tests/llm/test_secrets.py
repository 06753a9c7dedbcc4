"""Tests for secret candidate offsets and each feature group of the random forest. All credentials are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from claimloom.llm import secrets
from claimloom.llm.forest import fit_forest
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    prose,
)
from tests.support.tables import collect_rows

FINDINGS_SCHEMA = (
    "candidate STRING, path STRING, before STRING, after STRING, is_secret BOOLEAN"
)
DICTIONARY = ["insert", "your", "value", "here", "change", "this", "later", "it's"]


def make_findings(seeds: range) -> list[tuple]:
    """Generate two secrets per seed, plus hard negatives that each differ from a secret in one feature group."""
    rows = []
    for seed in seeds:
        rng = random.Random(seed)
        digest = hashlib.sha256(str(seed).encode()).hexdigest()
        placeholder = "".join(rng.choices(DICTIONARY[:-1], k=8))[:28]
        rows += [
            (digest[:32], "app/main.py", 'token = "', '"', True),
            (
                "".join(rng.sample(placeholder, len(placeholder))),
                "app/main.py",
                'token = "',
                '"',
                True,
            ),
            (digest * 9, "app/main.py", 'token = "', '"', False),
            ("".join(sorted(digest[:32])), "app/main.py", 'token = "', '"', False),
            (placeholder, "app/main.py", 'token = "', '"', False),
            (digest[:32], "tests/login.py", 'token = "', '"', False),
            (digest[:32], "app/main.py", 'checksum = "', '"', False),
        ]
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, None, None, False),
        ("", "", "", "", False),
        ("unlabelled", "a", "b", "c", None),
    ]
    return secrets.fit_secret_filter(
        spark.createDataFrame(
            make_findings(range(100)) + edge_case_rows, FINDINGS_SCHEMA
        ),
        DICTIONARY,
    )


def test_separates_held_out_secrets_from_hard_negatives(spark, model):
    held_out_df = spark.createDataFrame(
        make_findings(range(100, 140)), FINDINGS_SCHEMA
    ).withColumnRenamed("is_secret", "truth")
    scored_rows = collect_rows(secrets.score_candidates(held_out_df, model))
    assert sum(row["is_secret"] != row["truth"] for row in scored_rows) <= 0.01 * len(
        scored_rows
    )


def test_reports_exact_offsets_in_long_and_edge_case_texts(spark, model, capsys):
    value = hashlib.md5(b"made up").hexdigest()
    text = f'😀 é checksum = "{value}"\n{prose(1, 50_000)} token = "{value}"'
    rows = make_edge_case_documents() + [
        make_document(1, text),
        make_document(1, text),
        make_document(None, f"API_TOKEN={value}", source=None),
    ]
    rows.append(make_document(2, "data:" + value * 5000))
    findings_df = secrets.scan_secrets(make_documents_df(spark, rows), model)
    assert {
        (row["doc_id"], row["start"], row["length"], row["is_secret"])
        for row in collect_rows(findings_df)
    } == {
        (1, text.index(value), 32, False),
        (1, text.rindex(value), 32, True),
        (None, 10, 32, True),
        (2, 5, 160_000, False),
    }
    assert findings_df.count() == 4
    findings_df.explain()
    assert not {"Python", "Pandas", "Arrow"} & set(
        re.findall("[A-Z][a-z]+", capsys.readouterr().out)
    )


def test_scan_and_fit_handle_empty_input(spark, model):
    assert secrets.scan_secrets(make_documents_df(spark, []), model).count() == 0
    untrained_model = secrets.fit_secret_filter(
        spark.createDataFrame([], FINDINGS_SCHEMA),
        secrets.find_frequent_words(make_documents_df(spark, [])),
    )
    assert (
        secrets.scan_secrets(
            make_documents_df(spark, [make_document(1, "id 1234567890123456")]),
            untrained_model,
        )
        .first()
        .is_secret
    )


def test_dictionary_contains_most_frequent_words(spark):
    docs_df = make_documents_df(
        spark,
        [make_document(1, "Beta beta the the the alpha gamma"), make_document(2, None)],
    )
    assert secrets.find_frequent_words(docs_df, 2) == ["beta", "alpha"]


def test_sql_forest_matches_mllib_probabilities(spark):
    rng = random.Random(1)
    points = [[rng.random() for _ in range(4)] for _ in range(300)]
    rows = [(point, point[0] + point[1] * rng.random() > 0.7) for point in points]
    examples_df = spark.createDataFrame(
        rows, "features ARRAY<DOUBLE>, label BOOLEAN"
    ).coalesce(1)
    forest = fit_forest(examples_df, n_trees=5, depth=4)
    vectors_df = examples_df.withColumns(
        {
            "vector": array_to_vector(F.col("features")),
            "label": F.col("label").cast("double"),
        }
    )
    classifier = RandomForestClassifier(
        featuresCol="vector",
        numTrees=5,
        maxDepth=4,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    predictions_df = classifier.fit(vectors_df).transform(vectors_df)
    abs_error = F.abs(
        vector_to_array(F.col("probability"))[1] - forest.probability(F.col("features"))
    )
    assert predictions_df.select(F.max(abs_error)).first()[0] < 1e-9
