"""Linear regression without an intercept, fitted in a single pass over the data.

Squared loss depends on the data only through the sums of pairwise column products. Spark
aggregates those once; gradient descent, regularization and the closed-form solution then run on
one small matrix. Five hundred iterations cost one scan, and the sums can be updated incrementally.
"""

import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import combinations_with_replacement
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fieldcast.columns import PREDICTION
from fieldcast.operators.cleaning import filter_finite_rows
from fieldcast.sources.files import read_json, write_json

# An eigenvalue below this fraction of the largest one indicates collinear features.
COLLINEARITY_THRESHOLD = 1e-12
# A loss below this fraction of the magnitude of its terms is treated as rounding error.
ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class LinearModel:
    """One weight per feature. ``weights`` is None if the input was empty or the fit overflowed."""

    features: Sequence[str]
    weights: Sequence[float] | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a saved model."""
        return cls(**read_json(spark, f"{path}/weights.json"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory."""
        write_json(spark, f"{path}/weights.json", asdict(self))

    @property
    def weights_or_nulls(self) -> Sequence[float | None]:
        """The weights, or one None per feature if the fit failed."""
        return self.weights or [None] * len(self.features)

    def prediction(self) -> Column:
        """Return an expression for the weighted sum of the features."""
        terms = zip(self.features, self.weights_or_nulls, strict=True)
        return sum((col(feature) * lit(weight) for feature, weight in terms), lit(0.0))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        return df.withColumn(PREDICTION, self.prediction())


@dataclass(frozen=True)
class Moments:
    """The row count and the Gram matrix of the features and label, with the label last."""

    features: Sequence[str]
    rows: int
    sums: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str], label: str) -> "Moments":
        """Compute the moments of the rows whose features and label are all finite."""
        columns = [*features, label]
        totals_df = filter_finite_rows(df, columns).agg(*_moment_aggregates(columns))
        return cls._from_totals(features, *totals_df.first())

    @classmethod
    def per_fold(
        cls, df: DataFrame, features: Sequence[str], label: str, fold: Column
    ) -> list["Moments"]:
        """Compute the moments of each non-empty cross-validation fold in a single pass."""
        columns = [*features, label]
        totals_df = (
            filter_finite_rows(df, columns)
            .groupBy(fold)
            .agg(*_moment_aggregates(columns))
        )
        return [
            cls._from_totals(features, *sums)
            for _, *sums in sorted(totals_df.collect())
        ]

    @classmethod
    def _from_totals(
        cls, features: Sequence[str], count: int, *totals: float | None
    ) -> "Moments":
        sums = np.zeros((len(features) + 1, len(features) + 1))
        for (i, j), total in zip(_pairs(range(len(sums))), totals, strict=True):
            sums[i, j] = sums[j, i] = total or 0.0
        return cls(features, count, sums)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Moments":
        """Load saved moments."""
        state = read_json(spark, f"{path}/moments.json")
        return cls(state["features"], state["rows"], np.array(state["sums"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the moments to a directory without loss of precision."""
        state = {
            "features": self.features,
            "rows": self.rows,
            "sums": self.sums.tolist(),
        }
        write_json(spark, f"{path}/moments.json", state)

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.features, self.rows + other.rows, self.sums + other.sums)

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean of ``(w @ x - y) * x`` over all rows."""
        return self.sums[:-1] @ np.append(weights, -1.0) / self.rows

    def mean_squared_error(self, weights: Sequence[float] | None) -> float | None:
        """Return the mean of ``(w @ x - y) ** 2``, or None on missing weights or overflow."""
        if weights is None:
            return None
        coeffs = np.append(weights, -1.0)
        means = self.sums / self.rows
        with np.errstate(all="ignore"):
            loss = float(coeffs @ means @ coeffs)
            noise_floor = ROUNDING_TOLERANCE * abs(coeffs) @ abs(means) @ abs(coeffs)
        if not math.isfinite(loss):
            return None
        return loss if loss > noise_floor else 0.0

    def root_mean_squared_error(self, model: LinearModel) -> float | None:
        """Return the model's RMSE over all rows."""
        loss = self.mean_squared_error(model.weights)
        return None if loss is None else math.sqrt(loss)


@dataclass(frozen=True)
class GradientDescentConfig:
    """Full-batch gradient descent from zero weights. Iteration i uses ``step_size / sqrt(i)``."""

    step_size: float = 0.00001
    max_iterations: int = 500
    tolerance: float = 0.001


DEFAULT_DESCENT_CONFIG = GradientDescentConfig()


@dataclass(frozen=True)
class DescentStep:
    """The weights after an iteration, and whether the update met the stopping criterion."""

    iteration: int
    weights: list[float]
    meets_stop: bool


def iter_descent_steps(
    moments: Moments, config: GradientDescentConfig
) -> Iterator[DescentStep]:
    """Yield each step up to ``max_iterations``, stopping early only if the weights overflow."""
    if not moments.rows:
        return
    weights = np.zeros(len(moments.features))
    for iteration in range(1, config.max_iterations + 1):
        with np.errstate(all="ignore"):
            update = config.step_size / math.sqrt(iteration) * moments.gradient(weights)
            weights = weights - update
        if not np.isfinite(weights).all():
            return
        within_tolerance = math.hypot(*update) < config.tolerance * max(
            math.hypot(*weights), 1.0
        )
        yield DescentStep(
            iteration, weights.tolist(), iteration > 1 and within_tolerance
        )


def fit_gradient_descent(
    moments: Moments, config: GradientDescentConfig = DEFAULT_DESCENT_CONFIG
) -> tuple[LinearModel, int | None]:
    """Fit until the tolerance or iteration limit is reached; return the model and iteration count.

    A small step size meets the tolerance at once, which can be far from the least-squares solution.
    """
    for step in iter_descent_steps(moments, config):
        if step.meets_stop or step.iteration == config.max_iterations:
            return LinearModel(moments.features, step.weights), step.iteration
    return LinearModel(moments.features, None), None


def compute_loss_curve(
    moments: Moments, config: GradientDescentConfig
) -> list[tuple[int, float | None, bool]]:
    """Return ``(iteration, mse, meets_stop)`` for each step. The MSE is None after an overflow."""
    if not moments.rows:
        return []
    curve = []
    for step in iter_descent_steps(moments, config):
        loss = moments.mean_squared_error(step.weights)
        if loss is None:
            break
        curve.append((step.iteration, loss, step.meets_stop))
    diverged_iterations = range(len(curve) + 1, config.max_iterations + 1)
    return curve + [(iteration, None, False) for iteration in diverged_iterations]


def fit_least_squares(moments: Moments, penalty: float = 0.0) -> LinearModel:
    """Fit the weights that minimize the MSE plus ``penalty`` times their squared L2 norm.

    If collinear features make the solution non-unique, return the minimum-norm solution.
    """
    if not moments.rows or not np.isfinite(moments.sums[:-1]).all():
        return LinearModel(moments.features, None)
    means = moments.sums[:-1] / moments.rows
    gram = means[:, :-1] + penalty * np.eye(len(means))
    target = means[:, -1]

    # Determine the rank on normalized columns so that small-scale features are not dropped.
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    in_null_space = eigenvalues <= COLLINEARITY_THRESHOLD * eigenvalues.max()
    directions = eigenvectors / scale[:, np.newaxis]
    components = directions[:, ~in_null_space]
    null_vectors = directions[:, in_null_space]

    weights = components @ (components.T @ target / eigenvalues[~in_null_space])
    # The null space does not affect predictions; project it out to get the minimum-norm solution.
    null_basis = np.linalg.qr(null_vectors).Q
    return LinearModel(
        moments.features, (weights - null_basis @ null_basis.T @ weights).tolist()
    )


def compute_cross_validated_rmse(
    folds: Sequence[Moments], penalty: float
) -> float | None:
    """Return the mean out-of-fold RMSE, or None if any fold cannot be evaluated."""
    if len(folds) < 2:
        return None
    fold_rmses = []
    for fold in folds:
        train_moments = reduce(
            operator.add, (other for other in folds if other is not fold)
        )
        fold_rmses.append(
            fold.root_mean_squared_error(fit_least_squares(train_moments, penalty))
        )
    return None if None in fold_rmses else fmean(fold_rmses)


def weight_columns_ddl(features: Sequence[str]) -> str:
    """Return the DDL schema fragment for a report's ``w_<feature>`` weight columns."""
    return ", ".join(f"`w_{feature}` double" for feature in features)


def _moment_aggregates(column_names: Sequence[str]) -> list[Column]:
    columns = [col(name).cast("double") for name in column_names]
    return [F.count("*"), *(F.sum(left * right) for left, right in _pairs(columns))]


def _pairs(items: Iterable) -> Iterator[tuple]:
    return combinations_with_replacement(items, 2)
