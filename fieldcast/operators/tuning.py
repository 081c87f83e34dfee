"""Cross-validated grid search over random forest hyperparameters.

Unlike ``pyspark.ml.tuning.CrossValidator``, it computes all metrics in one scoring pass, retains
per-fold metrics, can resume after an interruption, and can run folds concurrently.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql.functions import col, count

from fieldcast.columns import FEATURES, LABEL, PREDICTION
from fieldcast.concurrency import map_concurrently
from fieldcast.functions.errors import root_mean_squared_error
from fieldcast.functions.hashing import fingerprint
from fieldcast.operators.class_metrics import MEASURES, weighted_metrics
from fieldcast.operators.splitting import assign_fold
from fieldcast.operators.training import MAX_CONCURRENT_FITS, TrainingSet
from fieldcast.operators.trees import TreeModel
from fieldcast.sources.files import read_json, write_json
from fieldcast.sources.versioned import VersionedFolder

logger = logging.getLogger(__name__)

RMSE = "rmse"
NUM_FOLDS = 3

# The validation row count (``rows``) and each metric, which is None if either split was empty.
Metrics = Mapping[str, float | None]


class ForestSize(NamedTuple):
    """A point in the parameter grid. Sorts cheapest first: by tree count, then by depth."""

    num_trees: int
    max_depth: int


# The search grid: 10 or 100 trees, of depth 5 or 10.
DEFAULT_PARAM_GRID = (
    ForestSize(10, 5),
    ForestSize(10, 10),
    ForestSize(100, 5),
    ForestSize(100, 10),
)


@dataclass(frozen=True)
class GridSearchResult:
    """Validation metrics for each forest size and fold."""

    scores: Mapping[tuple[ForestSize, int], Metrics]

    @property
    def rows(self) -> int:
        """The total row count across all folds."""
        return sum(
            {
                fold: metrics["rows"] for (_, fold), metrics in self.scores.items()
            }.values()
        )

    def means(self, metric: str) -> dict[ForestSize, float | None]:
        """Return the metric's mean for each size, ignoring folds where it is None."""
        values_by_size = {size: [] for size, _ in sorted(self.scores)}
        for (size, _), metrics in self.scores.items():
            if metrics[metric] is not None:
                values_by_size[size].append(metrics[metric])
        return {
            size: fmean(values) if values else None
            for size, values in values_by_size.items()
        }

    def best(self, metric: str) -> ForestSize:
        """Return the size with the best mean: lowest for RMSE, highest for any other metric.

        Ties go to the cheaper size.
        """
        means = self.means(metric)
        sign = 1 if metric == RMSE else -1
        return min(means, key=lambda size: (sign * (means[size] or 0.0), size))


def cross_validate(
    training: TrainingSet,
    forest: Callable[[int, int], Estimator],
    grid: Sequence[ForestSize] = DEFAULT_PARAM_GRID,
    *,
    folds: int = NUM_FOLDS,
    seed: int = 0,
    journal: str | None = None,
) -> GridSearchResult:
    """Evaluate ``forest(num_trees, max_depth)`` for every size in the grid on the same folds.

    If a ``journal`` folder is given, each fit's metrics are checkpointed as soon as it completes,
    and a later call runs only the missing fits. Checkpoints are keyed by a digest of the training
    data and all parameters, so metrics from a different search are never reused.
    """
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    spark = training.points.sparkSession
    fold_col = assign_fold(training.key, folds, seed)
    data_digest = journal and _data_digest(training)
    # Share the splits across all sizes so that each fold's rows are counted and binned only once.
    splits = [training.split(fold_col == fold) for fold in range(folds)]

    def evaluate_fold(size: ForestSize, fold: int) -> Metrics:
        train_set, validation_set = splits[fold]
        metrics = _evaluate_model(train_set.fit(forest(*size)), validation_set)
        logger.info("Fold %d of %s: %s", fold, size, metrics)
        return metrics

    def load_or_evaluate(fit: tuple[ForestSize, int]) -> Metrics:
        size, fold = fit
        if not journal:
            return evaluate_fold(size, fold)
        digest = _estimator_digest(forest(*size), data_digest, folds, seed)
        name = f"{size.num_trees}x{size.max_depth}-{fold}-{digest}"
        checkpoint = VersionedFolder(spark, f"{journal}/{name}")
        if not checkpoint.folder_of(0):
            metrics = evaluate_fold(size, fold)
            checkpoint.publish(
                lambda folder: write_json(spark, f"{folder}/measures.json", metrics)
            )
        return read_json(spark, f"{checkpoint.folder_of(0)}/measures.json")

    # Schedule the longest fits first so that shorter ones can use the remaining idle capacity.
    fits = list(product(sorted(grid, reverse=True), range(folds)))
    # Cell-based fits cache no rows between Spark jobs, so they do not compete for memory.
    uses_cells = all(splits[fold][0].uses_cells(forest(*size)) for size, fold in fits)
    parallelism = MAX_CONCURRENT_FITS if uses_cells else training.concurrent_fits
    # In cell-based training, smaller forests reuse trees from the largest, so it must finish first.
    batches = [fits[:folds], fits[folds:]] if uses_cells else [fits]
    results = []
    for batch in batches:
        results += map_concurrently(spark, load_or_evaluate, batch, parallelism)
    return GridSearchResult(dict(sorted(zip(fits, results, strict=True))))


def _evaluate_model(model: TreeModel, validation_set: TrainingSet) -> Metrics:
    if not model.groves:
        return {"rows": validation_set.size, **dict.fromkeys([*MEASURES, RMSE])}
    scored_df = validation_set.predicted_by(model)
    if model.classes:
        return weighted_metrics(scored_df, LABEL, PREDICTION).first().asDict()
    rmse = root_mean_squared_error(col(PREDICTION), col(LABEL))
    return scored_df.agg(count("*").alias("rows"), rmse.alias(RMSE)).first().asDict()


def _data_digest(training: TrainingSet) -> str:
    data_fingerprint = training.points.agg(
        fingerprint(training.key, LABEL, FEATURES)
    ).first()[0]
    return f"{data_fingerprint} {training.encoder.arities}"


def _estimator_digest(estimator: Estimator, *context: object) -> str:
    params = sorted(
        (param.name, value) for param, value in estimator.extractParamMap().items()
    )
    return sha256(repr((params, context)).encode()).hexdigest()[:16]
