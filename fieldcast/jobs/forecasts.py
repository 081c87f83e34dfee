"""Model selection for job durations, and forecasting of new jobs with a saved model.

The inputs are typed job tables keyed by ``record_id``.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, struct

from fieldcast.columns import LABEL, PREDICTION
from fieldcast.concurrency import map_concurrently
from fieldcast.functions.errors import mean_percentage_error, root_mean_squared_error
from fieldcast.functions.numbers import truncate
from fieldcast.jobs.durations import BOOSTING_BINS, JOB_ROLES, SPLIT_WEIGHTS, TOOL_DAYS
from fieldcast.operators.cleaning import filter_finite_rows
from fieldcast.operators.encoding import Encoding, FeatureEncoder, has_unseen
from fieldcast.operators.estimators import boosted_trees, regression_forest
from fieldcast.operators.linear import (
    LinearModel,
    Moments,
    compute_cross_validated_rmse,
    fit_least_squares,
)
from fieldcast.operators.splitting import assign_fold, is_held_out
from fieldcast.operators.training import TrainingSet
from fieldcast.operators.trees import TreeModel
from fieldcast.operators.tuning import NUM_FOLDS, RMSE, cross_validate
from fieldcast.operators.upsert import MergedTable, latest_by_key
from fieldcast.sources.tables import create_local_dataframe
from fieldcast.sources.versioned import VersionedFolder


def filter_finished_jobs(jobs: DataFrame) -> DataFrame:
    """Return the jobs usable for training: those with finite numeric features and duration."""
    return filter_finite_rows(jobs, [*JOB_ROLES.numbers, TOOL_DAYS])


def with_duration_label(jobs: DataFrame) -> DataFrame:
    """Return finished jobs with the tree models' ``label``: days truncated toward zero."""
    return filter_finished_jobs(jobs).withColumn(LABEL, truncate(col(TOOL_DAYS)))


def compute_job_moments(jobs: DataFrame) -> Moments:
    """Compute the sufficient statistics for fitting linear models on the finished jobs."""
    return Moments.of(jobs, JOB_ROLES.numbers, TOOL_DAYS)


def train_forest(jobs: DataFrame, seed: int = 0) -> TreeModel:
    """Train the random forest duration model on all finished jobs."""
    return _build_training_set(with_duration_label(jobs)).fit(
        regression_forest(seed=seed)
    )


def forecast_with_trees(model: TreeModel, jobs: DataFrame) -> DataFrame:
    """Return ``predicted_days`` for jobs with finite numeric features; flag unseen categories."""
    scored_df = model.score(filter_finite_rows(jobs, JOB_ROLES.numbers))
    return scored_df.select(
        "record_id", has_unseen(), col(PREDICTION).alias("predicted_days")
    )


def forecast_table(folder: VersionedFolder) -> MergedTable:
    """Return the table that :func:`upsert_forecasts` maintains in ``folder``."""
    return MergedTable(
        folder, partial(latest_by_key, key=["job_ref"], sequence="record_id")
    )


def upsert_forecasts(
    folder: VersionedFolder, model: LinearModel, batches: Iterable[DataFrame]
) -> DataFrame:
    """Upsert the forecast for the latest scorable record of each ``job_ref``.

    The highest ``record_id`` is retained, so upserts are idempotent and independent of batch order.
    """
    table = forecast_table(folder)
    for batch_df in batches:
        valid_df = filter_finite_rows(batch_df, model.features).where(
            col("job_ref").isNotNull()
        )
        predicted_days = model.prediction().alias("predicted_days")
        table.upsert(valid_df.select("job_ref", "record_id", predicted_days))
    return table.read()


def tune_forest(jobs: DataFrame, model_folder: str, seed: int = 0) -> DataFrame:
    """Cross-validate forest sizes, report each RMSE and save the best model, refit on all jobs."""
    spark = jobs.sparkSession
    forest_factory = partial(regression_forest, seed=seed)
    train_set = _build_training_set(with_duration_label(jobs), for_forests=True)
    cv_results = cross_validate(train_set, forest_factory, seed=seed)
    best_params = cv_results.best(RMSE)
    model = train_set.fit(forest_factory(*best_params))
    VersionedFolder(spark, model_folder).publish(partial(model.save, spark))
    return create_local_dataframe(
        spark,
        [
            (*params, cv_results.rows, rmse, params == best_params)
            for params, rmse in cv_results.means(RMSE).items()
        ],
        "num_trees int, max_depth int, used_rows bigint, cv_rmse double, is_best boolean",
    )


def tune_ridge(jobs: DataFrame, penalties: Sequence[int], seed: int = 0) -> DataFrame:
    """Cross-validate the ridge penalty. All folds and penalties share one scan."""
    fold = assign_fold("record_id", NUM_FOLDS, seed)
    fold_moments = Moments.per_fold(jobs, JOB_ROLES.numbers, TOOL_DAYS, fold)
    used_rows = sum(moments.rows for moments in fold_moments)
    cv_rmse = {
        penalty: compute_cross_validated_rmse(fold_moments, penalty)
        for penalty in sorted(penalties)
    }
    best_penalty = min(
        (p for p in cv_rmse if cv_rmse[p] is not None), key=cv_rmse.get, default=None
    )
    return create_local_dataframe(
        jobs.sparkSession,
        [
            (penalty, used_rows, rmse, penalty == best_penalty)
            for penalty, rmse in cv_rmse.items()
        ],
        "penalty int, used_rows bigint, cv_rmse double, is_best boolean",
    )


def errors_by_round(jobs: DataFrame, rounds: int = 10, seed: int = 0) -> DataFrame:
    """Return the training and test MSE after each boosting round, using a single fit."""
    dataset = _build_training_set(with_duration_label(jobs))
    train_set, test_set = dataset.split(is_held_out("record_id", SPLIT_WEIGHTS, seed))
    model = train_set.fit(
        boosted_trees(rounds, max_bins=BOOSTING_BINS[Encoding.INDEXED], seed=seed)
    )

    def evaluate_rounds(split: TrainingSet) -> list[float | None]:
        if not (model.groves and split.size):
            return [None] * rounds
        return model.groves[0].evaluateEachIteration(split.points, "squared")

    mse_by_round = enumerate(
        zip(evaluate_rounds(train_set), evaluate_rounds(test_set), strict=True), start=1
    )
    return create_local_dataframe(
        jobs.sparkSession,
        [
            (num_trees, dataset.size, test_set.size, *mse)
            for num_trees, mse in mse_by_round
        ],
        "rounds int, used_rows bigint, test_rows bigint, train_mse double, test_mse double",
    )


def backtest(history_df: DataFrame, holdout_df: DataFrame, seed: int = 0) -> DataFrame:
    """Train each model type on historical jobs and evaluate all in one pass over later jobs."""
    actual_days = col(TOOL_DAYS)
    train_df = filter_finished_jobs(history_df).withColumn(LABEL, actual_days)
    train_rows, mean_days = train_df.agg(count("*"), avg(actual_days)).first()
    linear_model = fit_least_squares(compute_job_moments(train_df))
    tree_models = _train_tree_models(train_df, seed)

    baselines = {
        "mean": lit(mean_days).cast("double"),
        "linear": linear_model.prediction(),
    }
    scored_df = (
        filter_finished_jobs(holdout_df)
        .select(*JOB_ROLES.features, actual_days)
        .withColumns(baselines)
    )
    for name, model in tree_models.items():
        scored_df = model.score(scored_df).select(
            *scored_df.columns, col(PREDICTION).alias(name)
        )

    model_names = [*baselines, *tree_models]
    metric_exprs = [
        struct(
            root_mean_squared_error(col(name), actual_days).alias("rmse"),
            mean_percentage_error(col(name), actual_days).alias("mape"),
        ).alias(name)
        for name in model_names
    ]
    return (
        scored_df.agg(count("*").alias("test_rows"), *metric_exprs)
        .unpivot("test_rows", model_names, "model", "errors")
        .withColumn("train_rows", lit(train_rows).cast("long"))
        .select("model", "train_rows", "test_rows", "errors.*")
    )


def _train_tree_models(train_df: DataFrame, seed: int) -> dict[str, TreeModel]:
    indexed_set = _build_training_set(train_df)
    one_hot_encoder = FeatureEncoder(
        JOB_ROLES, Encoding.ONE_HOT, indexed_set.encoder.vocabulary
    )
    train_sets = {
        Encoding.INDEXED: indexed_set,
        Encoding.ONE_HOT: _build_training_set(train_df, one_hot_encoder),
    }
    fit_specs = {"forest": (indexed_set, regression_forest(seed=seed))}
    for encoding, bins in BOOSTING_BINS.items():
        fit_specs[f"boosted_{encoding}"] = (
            train_sets[encoding],
            boosted_trees(max_bins=bins, seed=seed),
        )

    def fit_model(name: str) -> tuple[str, TreeModel]:
        train_set, estimator = fit_specs[name]
        return name, train_set.fit(estimator)

    return dict(
        map_concurrently(
            train_df.sparkSession, fit_model, fit_specs, indexed_set.concurrent_fits
        )
    )


def _build_training_set(
    labelled_df: DataFrame,
    encoder: FeatureEncoder | None = None,
    *,
    for_forests: bool = False,
) -> TrainingSet:
    encoder = encoder or FeatureEncoder.fit(labelled_df, JOB_ROLES, Encoding.INDEXED)
    return TrainingSet.build(
        labelled_df, encoder, key="record_id", label=LABEL, for_forests=for_forests
    )
