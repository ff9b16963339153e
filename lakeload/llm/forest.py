"""A random forest trained with Spark ML and evaluated locally inside Arrow functions.

Scoring inside the function that generates the candidates avoids shuffling the texts.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from lakeload.sources import filesystem
from lakeload.workspace import materialize, scratch_path


@dataclass(frozen=True)
class RandomForest:
    """The nodes of all trees as parallel arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, averaged over the leaves it reaches."""
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.share[nodes].mean(axis=1)


def train_forest(
    examples: DataFrame,
    max_examples: int,
    num_trees: int = 32,
    max_depth: int = 10,
    seed: int = 0,
) -> RandomForest:
    """Fit the boolean ``label`` from the ``features`` array, using up to ``max_examples`` rows.

    Sampling is hash-based, so it doesn't depend on row order. If the sample has only one class, the
    forest always predicts that class. If it is empty, the forest always predicts true.
    """
    sampled_rows = examples.orderBy(xxhash64("features", "label", lit(seed))).limit(
        max_examples
    )
    training_set = materialize(sampled_rows)
    labels = [row.label for row in training_set.select("label").distinct().collect()]
    if len(labels) < 2:
        return RandomForest(
            *[np.zeros(1, int)] * 5, share=np.array([float(all(labels))])
        )
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    vectors = array_to_vector(F.col("features")).alias("features")
    model = classifier.fit(training_set.select(vectors, F.col("label").cast("double")))

    # Saving the model is the public way to read its nodes, under 2 ** (max_depth + 1) per tree.
    spark = examples.sparkSession
    model.save(path := scratch_path(spark, "forest"))
    filesystem.remove_at_exit(spark, path)
    saved_nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = saved_nodes.selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0)",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
        "if(leftChild < 0, id, leftChild)",
        "if(rightChild < 0, id, rightChild)",
        "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5)",
    )
    sorted_nodes = nodes.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    _, ids, feature, threshold, left, right, probs = (
        col.to_numpy() for col in sorted_nodes.columns
    )
    roots = np.arange(len(ids)) - ids
    return RandomForest(
        np.unique(roots), feature, threshold, roots + left, roots + right, probs
    )
