"""Queries that fit and apply linear models of tool deployment duration in days."""

from pyspark.sql import DataFrame, SparkSession

from fieldcast.jobs.durations import JOB_ROLES, DurationJob
from fieldcast.jobs.forecasts import compute_job_moments, tune_ridge, upsert_forecasts
from fieldcast.operators.linear import (
    GradientDescentConfig,
    LinearModel,
    Moments,
    fit_gradient_descent,
    fit_least_squares,
    compute_loss_curve,
    weight_columns_ddl,
)
from fieldcast.operators.splitting import random_split
from fieldcast.sources.tables import read_table, create_local_dataframe
from fieldcast.sources.versioned import VersionedFolder
from fieldcast.workspace import new_scratch_path

WEIGHT_COLUMNS = weight_columns_ddl(JOB_ROLES.numbers)
# 0.1x, 1x and 10x the step size used by the job.
STEP_SIZES = (0.000001, 0.00001, 0.0001)
RIDGE_PENALTIES = (1, 100, 10000)


def tool_days_linear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every export record with a gradient descent model and include the test set error."""
    job = DurationJob(read_table(spark, data_dir, "job_lines"))
    return job.run_linear(spark).scored_with_error()


def linear_descent_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run gradient descent on all historical jobs and return the final weights."""
    moments = _compute_historical_moments(spark, data_dir)
    model, iterations = fit_gradient_descent(moments)
    return create_local_dataframe(
        spark,
        [(moments.rows, iterations, *model.weights_or_nulls)],
        f"training_rows bigint, iterations int, {WEIGHT_COLUMNS}",
    )


def linear_descent_step_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss and stopping criterion flag per iteration for three step sizes."""
    moments = _compute_historical_moments(spark, data_dir)
    return create_local_dataframe(
        spark,
        [
            (run, iteration, step_size, loss, meets_stop)
            for run, step_size in enumerate(STEP_SIZES, start=1)
            for iteration, loss, meets_stop in compute_loss_curve(
                moments, GradientDescentConfig(step_size)
            )
        ],
        "run int, iteration int, step_size double, mse double, meets_stop boolean",
    )


def linear_least_squares_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least squares weights (which gradient descent only approximates) and RMSE."""
    moments = _compute_historical_moments(spark, data_dir)
    return create_local_dataframe(
        spark,
        [(moments.rows, *_fit_weights_and_rmse(moments))],
        f"training_rows bigint, {WEIGHT_COLUMNS}, rmse double",
    )


def ridge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge regression weights and RMSE for each of three penalties."""
    moments = _compute_historical_moments(spark, data_dir)
    penalties = RIDGE_PENALTIES if moments.rows else ()
    return create_local_dataframe(
        spark,
        [(penalty, *_fit_weights_and_rmse(moments, penalty)) for penalty in penalties],
        f"penalty int, {WEIGHT_COLUMNS}, rmse double",
    )


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated RMSE for each ridge penalty and an unregularized baseline."""
    return tune_ridge(read_table(spark, data_dir, "tool_jobs"), (0, *RIDGE_PENALTIES))


def linear_forecast_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Save and reload the model, upsert its forecasts in two batches and return the table.

    Runs with the same ``store`` directory update the same table.
    """
    model_path = new_scratch_path(spark, "linear-model")
    fit_least_squares(_compute_historical_moments(spark, data_dir)).save(
        spark, model_path
    )
    batches = random_split(read_table(spark, data_dir, "new_jobs"), "record_id", (1, 1))
    table = VersionedFolder(spark, store or new_scratch_path(spark, "forecasts"))
    return upsert_forecasts(table, LinearModel.load(spark, model_path), batches)


def _compute_historical_moments(spark: SparkSession, data_dir: str) -> Moments:
    return compute_job_moments(read_table(spark, data_dir, "tool_jobs"))


def _fit_weights_and_rmse(moments: Moments, penalty: float = 0.0) -> list[float | None]:
    model = fit_least_squares(moments, penalty)
    return [*model.weights_or_nulls, moments.root_mean_squared_error(model)]
