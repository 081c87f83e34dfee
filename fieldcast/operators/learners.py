"""``pyspark.ml`` pipeline stages that wrap the library's models.

These let a single pipeline go from raw columns to predictions, include built-in Spark stages, and
be saved and loaded as a whole.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession

from fieldcast.operators.cleaning import ColumnRoles, filter_finite_rows
from fieldcast.operators.encoding import Encoding, FeatureEncoder
from fieldcast.operators.linear import (
    GradientDescentConfig,
    LinearModel,
    Moments,
    fit_gradient_descent,
    fit_least_squares,
)
from fieldcast.operators.stages import FittedStage
from fieldcast.operators.training import TrainingSet
from fieldcast.operators.trees import TreeModel


class TreeLearner(Estimator):
    """Fits the encoder, the class index (for classifiers), and then a forest or boosted regressor.

    ``key`` is a column that uniquely identifies a row. Rows with a missing label are dropped.
    Regressors also drop rows with non-finite numeric values.
    """

    def __init__(
        self,
        trees: Estimator,
        roles: ColumnRoles,
        *,
        key: str,
        label: str,
        encoding: Encoding = Encoding.INDEXED,
    ) -> None:
        super().__init__()
        self.trees = trees
        self.roles = roles
        self.key = key
        self.label = label
        self.encoding = encoding

    def _fit(self, dataset: DataFrame) -> "TreeScorer":
        columns = {"key": self.key, "label": self.label}
        if isinstance(self.trees, RandomForestClassifier):
            valid_df = dataset.dropna(subset=self.label)
            training_set = TrainingSet.for_classifier(
                valid_df, self.roles, self.encoding, **columns
            )
        else:
            valid_df = filter_finite_rows(dataset, [*self.roles.numbers, self.label])
            encoder = FeatureEncoder.fit(valid_df, self.roles, self.encoding)
            training_set = TrainingSet.build(valid_df, encoder, **columns)
        return TreeScorer(training_set.fit(self.trees))


class TreeScorer(FittedStage):
    """A pipeline stage that scores unencoded rows with a :class:`TreeModel`."""

    def __init__(self, model: TreeModel) -> None:
        super().__init__()
        self.model = model

    @classmethod
    def load_state(cls, spark: SparkSession, path: str) -> "TreeScorer":
        return cls(TreeModel.load(spark, path))

    def save_state(self, spark: SparkSession, path: str) -> None:
        self.model.save(spark, path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.score(dataset)


class LinearLearner(Estimator):
    """Fits a linear model by least squares, or by gradient descent if ``descent`` is given."""

    def __init__(
        self,
        features: Sequence[str],
        label: str,
        descent: GradientDescentConfig | None = None,
    ) -> None:
        super().__init__()
        self.features = features
        self.label = label
        self.descent = descent

    def _fit(self, dataset: DataFrame) -> "LinearScorer":
        moments = Moments.of(dataset, self.features, self.label)
        if self.descent:
            return LinearScorer(fit_gradient_descent(moments, self.descent)[0])
        return LinearScorer(fit_least_squares(moments))


class LinearScorer(FittedStage):
    """A pipeline stage that scores unencoded rows with a :class:`LinearModel`."""

    def __init__(self, model: LinearModel) -> None:
        super().__init__()
        self.model = model

    @classmethod
    def load_state(cls, spark: SparkSession, path: str) -> "LinearScorer":
        return cls(LinearModel.load(spark, path))

    def save_state(self, spark: SparkSession, path: str) -> None:
        self.model.save(spark, path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.score(dataset)
