"""Scoring and persistence for fitted forests and boosted trees, along with their encoder."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    lit,
    transform,
    try_divide,
    when,
    zip_with,
)

from fieldcast.columns import PREDICTED_CLASS, PREDICTION, PROBABILITY
from fieldcast.concurrency import map_concurrently
from fieldcast.operators.cells import get_encoder_features
from fieldcast.operators.classes import ClassIndex
from fieldcast.operators.cleaning import all_finite
from fieldcast.operators.encoding import FEATURE_VALUES, FeatureEncoder
from fieldcast.operators.flat_forests import FlatForest, read_saved_nodes
from fieldcast.sources.files import read_json, write_json

MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (
        RandomForestClassificationModel,
        RandomForestRegressionModel,
        GBTRegressionModel,
    )
}


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble with everything needed to score unencoded rows.

    ``groves`` holds the underlying ``pyspark.ml`` models: either one model, or several subforests
    whose trees are weighted equally. A model trained on empty input has none and predicts null.
    ``classes`` is set for classifiers. A forest trained on cells also has a ``flat``
    representation, which is used for scoring.
    """

    encoder: FeatureEncoder
    groves: Sequence[Model]
    classes: ClassIndex | None = None
    flat: FlatForest | None = None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TreeModel":
        """Load a saved model."""
        metadata = read_json(spark, f"{model_dir}/model.json")
        model_types = [MODEL_TYPES[name] for name in metadata["groves"]]
        paths = [get_subforest_path(model_dir, i) for i in range(len(model_types))]
        encoder = FeatureEncoder.load_state(spark, f"{model_dir}/encoder")
        subforests = [
            model_cls.load(path)
            for model_cls, path in zip(model_types, paths, strict=True)
        ]
        classes = (
            None
            if metadata["classes"] is None
            else ClassIndex(tuple(metadata["classes"]))
        )
        if not metadata.get("is_flat"):
            return cls(encoder, subforests, classes)
        nodes = [read_saved_nodes(spark, path) for path in paths]
        return cls(encoder, subforests, classes, flatten(nodes, encoder, classes))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the encoder, classes and trees to a new directory."""
        self.encoder.save_state(spark, f"{model_dir}/encoder")
        subforests = {
            get_subforest_path(model_dir, i): subforest
            for i, subforest in enumerate(self.groves)
        }
        map_concurrently(spark, lambda path: subforests[path].save(path), subforests)
        metadata = {
            "groves": [type(subforest).__name__ for subforest in self.groves],
            "classes": self.classes.names if self.classes else None,
            "is_flat": self.flat is not None,
        }
        write_json(spark, f"{model_dir}/model.json", metadata)

    @cached_property
    def num_trees(self) -> int:
        """The total number of trees across all subforests."""
        return sum(subforest.getNumTrees for subforest in self.groves)

    @property
    def depth(self) -> int:
        """The maximum tree depth; 0 if there are no trees or each is a single leaf."""
        return max(
            (tree.depth for subforest in self.groves for tree in subforest.trees),
            default=0,
        )

    @property
    def shares(self) -> list[float]:
        """The fraction of all trees in each subforest."""
        return [subforest.getNumTrees / self.num_trees for subforest in self.groves]

    def score(self, df: DataFrame) -> DataFrame:
        """Encode the input and add the output columns of :meth:`predict`.

        Regressors train only on finite values and predict null for rows with non-finite features.
        """
        indexed_df = self.encoder.look_up(df)
        if self.flat:
            # Scoring on these values lets Spark skip the vectors unless a later step reads them.
            indexed_df = indexed_df.withColumn(
                FEATURE_VALUES, self.encoder.feature_values()
            )
        scored_df = self.predict(self.encoder.with_ml_vectors(indexed_df))
        if self.classes:
            return scored_df
        is_finite = all_finite(self.encoder.roles.numbers)
        return scored_df.withColumn(PREDICTION, when(is_finite, col(PREDICTION)))

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``prediction``, plus ``predicted_class`` and ``probability`` for classifiers.

        Predictions are added to their input rows, so no join is needed afterwards.
        """
        votes_df, ensemble_output = self._vote(encoded_df)
        passthrough_cols = [
            column for column in encoded_df.columns if column != FEATURE_VALUES
        ]
        if not self.classes:
            return votes_df.select(*passthrough_cols, ensemble_output.alias(PREDICTION))
        predicted_index = array_position(PROBABILITY, array_max(PROBABILITY)) - 1.0
        return (
            votes_df.select(*passthrough_cols, ensemble_output.alias(PROBABILITY))
            .withColumn(PREDICTION, predicted_index)
            .withColumn(PREDICTED_CLASS, self.classes.name_of(col(PREDICTION)))
        )

    def probability_of(self, class_name: str) -> Column:
        """Return a scored row's probability for a class, or 0 if the class is unknown."""
        if class_name in self.classes.names:
            return col(PROBABILITY)[self.classes.names.index(class_name)]
        return when(col(PROBABILITY).isNotNull(), 0.0)

    def summary(self) -> dict[str, int]:
        """Return the tree, node, class and feature counts."""
        return {
            "trees": self.num_trees,
            "nodes": sum(subforest.totalNumNodes for subforest in self.groves),
            "classes": len(self.classes.names) if self.classes else 0,
            "features": self.encoder.size,
        }

    def _vote(self, encoded_df: DataFrame) -> tuple[DataFrame, Column]:
        """Return a DataFrame and the probability or prediction expression to evaluate on it."""
        if self.flat:
            means = self.flat.mean_vote(encoded_df)
            return encoded_df, means if self.classes else means[0]
        votes_df, votes = encoded_df, []
        for i, subforest in enumerate(self.groves):
            vote_col = f"_vote_{i}"
            votes_df = subforest.transform(
                votes_df, self._output_only(subforest, vote_col)
            )
            votes.append(col(vote_col))
        return votes_df, (
            self._probabilities(votes) if self.classes else self._mean(votes)
        )

    def _output_only(self, model: Model, column: str) -> dict:
        if not self.classes:
            return {model.predictionCol: column}
        return {
            model.rawPredictionCol: column,
            model.probabilityCol: "",
            model.predictionCol: "",
        }

    def _mean(self, votes: Sequence[Column]) -> Column:
        """Average the predictions. Trees with an empty sample predict zero and are excluded."""
        if not votes:
            return lit(None).cast("double")
        mean = reduce(operator.add, map(operator.mul, votes, self.shares))
        return try_divide(mean, lit(1 - self._empty_trees / self.num_trees))

    @cached_property
    def _empty_trees(self) -> int:
        roots = (
            tree.rootNode()
            for subforest in self.groves
            for tree in subforest._java_obj.trees()
        )
        return sum(root.impurityStats().count() == 0 for root in roots)

    def _probabilities(self, votes: Sequence[Column]) -> Column:
        """Average class probabilities over non-empty trees. Each vote is one subforest's sum."""
        if not votes:
            return lit(None).cast("array<double>")
        totals = reduce(partial(zip_with, f=operator.add), map(vector_to_array, votes))
        num_nonempty_trees = lit(self.num_trees - self._empty_trees)
        return transform(totals, lambda total: try_divide(total, num_nonempty_trees))


def class_count(classes: ClassIndex | None) -> int:
    """Return the number of classes the trees track: at least 2, or 0 for a regressor."""
    return max(len(classes.names), 2) if classes else 0


def flatten(
    nodes: Sequence[pa.Table], encoder: FeatureEncoder, classes: ClassIndex | None
) -> FlatForest:
    """Build a flat forest from the node table of each subforest."""
    return FlatForest(nodes, get_encoder_features(encoder), class_count(classes))


def get_subforest_path(model_dir: str, index: int) -> str:
    """Return the path where a saved model stores a subforest in ``pyspark.ml`` format."""
    return f"{model_dir}/groves/{index}"
