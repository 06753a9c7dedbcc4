"""Random forest classifier trained with MLlib and scored with built-in Spark SQL functions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.frames import array_literal
from claimloom.sources.files import SharedPath
from claimloom.sources.scratch import new_scratch_folder

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class Node(NamedTuple):
    """A decision tree node that branches ``left`` if the feature is at most the threshold.

    Leaf nodes point to themselves. ``share`` is the fraction of positive examples at the node.
    """

    feature: int
    threshold: float
    left: int
    right: int
    share: float


@dataclass(frozen=True)
class Forest:
    """A flattened forest: the ``nodes`` of all trees, the indices of their ``roots`` and the maximum ``depth``."""

    nodes: Sequence[Node]
    roots: Sequence[int]
    depth: int

    def probability(self, features: Column) -> Column:
        """Predict the positive-class probability of a feature array, averaged over the leaves it reaches."""
        node_type = (
            "STRUCT<feature INT, threshold DOUBLE, left INT, right INT, share DOUBLE>"
        )
        nodes = array_literal([node._asdict() for node in self.nodes], node_type)

        def descend(node: Column, _level: Column) -> Column:
            return nodes[
                F.when(
                    features[node["feature"]] <= node["threshold"], node["left"]
                ).otherwise(node["right"])
            ]

        def add_tree_score(acc: Column, root: Column) -> Column:
            return (
                acc
                + F.aggregate(F.array_repeat(F.lit(0), self.depth), root, descend)[
                    "share"
                ]
            )

        roots = array_literal(
            [self.nodes[root]._asdict() for root in self.roots], node_type
        )
        return F.aggregate(roots, F.lit(0.0), add_tree_score) / len(self.roots)


def fit_forest(train_df: DataFrame, n_trees: int, depth: int, seed: int = 0) -> Forest:
    """Train a forest to predict a boolean ``label`` from a ``features`` array.

    An empty training set yields a model that always predicts positive.
    """
    if train_df.isEmpty():
        return Forest([Node(0, 0.0, 0, 0, 1.0)], [0], 0)
    spark = train_df.sparkSession
    label = (
        F.col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed
    )
    model = classifier.fit(
        train_df.select(array_to_vector(F.col("features")).alias("features"), label)
    )

    # Save the model and read it back, since that is the public way to access a fitted tree's nodes.
    model_path = new_scratch_folder(spark, "forest")
    model.save(model_path)
    SharedPath(spark, model_path).discard_at_exit()
    node_rows = sorted(
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    node_indices = {(row.treeID, row.id): idx for idx, row in enumerate(node_rows)}
    nodes = []
    for idx, row in enumerate(node_rows):
        positive_rate = row.impurityStats[1] / (sum(row.impurityStats) or 1)
        if row.leftChild < 0:
            nodes.append(Node(0, 0.0, idx, idx, positive_rate))
        else:
            children = (
                node_indices[row.treeID, row.leftChild],
                node_indices[row.treeID, row.rightChild],
            )
            nodes.append(
                Node(
                    row.split.featureIndex,
                    row.split.leftCategoriesOrThreshold[0],
                    *children,
                    positive_rate,
                )
            )
    return Forest(
        nodes, [node_indices[tree_id, 0] for tree_id in range(n_trees)], depth
    )
