"""Spark ML gradient-boosted trees exported to NumPy, so a task can score the spans it detects."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession
from pyspark.sql.functions import get

from fieldcast.llm.arrays import to_list_array
from fieldcast.workspace import new_scratch_path


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as flat node arrays.

    A leaf points to itself, and its value is already multiplied by its tree's weight.
    """

    roots: np.ndarray
    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    left: np.ndarray
    right: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(
        cls,
        spark: SparkSession,
        estimator: GBTClassifier,
        samples: np.ndarray,
        labels: np.ndarray,
    ) -> "BoostedTrees":
        """Train on a bounded dataset. One partition keeps the model the same across clusters."""
        vectors = to_list_array(
            samples.ravel(), np.full(len(samples), samples.shape[1])
        )
        train_df = spark.createDataFrame(
            pa.table({"label": labels.astype(float), "point": vectors})
        )
        model = estimator.fit(
            train_df.coalesce(1).withColumn("features", array_to_vector("point"))
        )

        model_path = new_scratch_path(spark, "boosted-trees")
        model.save(model_path)
        threshold = get("nodeData.split.leftCategoriesOrThreshold", 0).alias(
            "threshold"
        )
        columns = ["treeID", "nodeData.*", "nodeData.split.featureIndex", threshold]
        table = spark.read.parquet(f"{model_path}/data").select(columns).toArrow()
        nodes = table.sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        ).to_pandas()

        node_indices = np.arange(len(nodes))
        tree_ids = nodes["treeID"].to_numpy()
        roots = node_indices[nodes["id"] == 0]
        left, right = (
            np.where(nodes[child] < 0, node_indices, roots[tree_ids] + nodes[child])
            for child in ("leftChild", "rightChild")
        )
        splits = nodes["featureIndex"].to_numpy(), nodes["threshold"].to_numpy()
        values = nodes["prediction"].to_numpy() * np.array(model.treeWeights)[tree_ids]
        return cls(roots, estimator.getMaxDepth(), *splits, left, right, values)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the weighted sum of leaf predictions for each feature vector."""
        nodes = np.tile(self.roots, (len(samples), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(samples, self.features[nodes], axis=1)
            nodes = np.where(
                feature_values <= self.thresholds[nodes],
                self.left[nodes],
                self.right[nodes],
            )
        return self.values[nodes].sum(axis=1)
