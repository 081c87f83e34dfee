"""Queries that train, compare and apply tree models for tool deployment duration, in days."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldcast.columns import IS_TEST, LABEL, PREDICTION
from fieldcast.jobs import forecasts
from fieldcast.jobs.durations import DurationJob
from fieldcast.jobs.named_regression import NamedRegressionJob, RegressorSpec
from fieldcast.operators.inspection import compute_column_importances
from fieldcast.operators.trees import TreeModel
from fieldcast.sources.tables import JOB_FIELDS, read_table, create_local_dataframe
from fieldcast.sources.versioned import VersionedFolder
from fieldcast.workspace import new_scratch_path


def tool_days_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every exported record with a random forest and report the test error."""
    job = DurationJob(read_table(spark, data_dir, "job_lines"))
    return job.run_forest(spark).scored_with_error()


def tool_days_boosting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every exported record with boosted trees and report the error, for each encoding."""
    results = DurationJob(read_table(spark, data_dir, "job_lines")).run_boosting(spark)
    scored_dfs = [
        result.scored_with_error().withColumn("encoding", lit(encoding.value))
        for encoding, result in results.items()
    ]
    return reduce(DataFrame.unionByName, scored_dfs).select(
        "line_id", "encoding", "label", "is_test", "prediction", "relative_error"
    )


def named_columns_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict planned days (forest) and tool days (boosted trees), selecting columns by header."""
    job = NamedRegressionJob(
        read_table(spark, data_dir, "job_lines"),
        models={
            "forest": RegressorSpec(
                "forest", "Planned Days", trees=20, max_depth=8, max_bins=128
            ),
            "boosted": RegressorSpec(
                "boosted", "Tool Days", trees=10, max_depth=4, max_bins=128
            ),
        },
        categories=("Terrain", "Job Type", "Tool Model"),
        numbers=("Shift Hours", "Pressure MPa"),
        types=tuple(JOB_FIELDS.values()),
    )
    scored_dfs = [
        result.scored.select(
            "line_id",
            lit(name).alias("model"),
            LABEL,
            IS_TEST,
            PREDICTION,
            lit(result.model.num_trees).alias("tree_count"),
            lit(result.model.depth).alias("tree_depth"),
        )
        for name, result in job.run(spark).items()
    ]
    return reduce(DataFrame.union, scored_dfs)


def forest_score_new_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on historical jobs, save and reload it, and write forecasts for new jobs."""
    model_path = new_scratch_path(spark, "duration-forest")
    output_path = new_scratch_path(spark, "forecasts")
    forecasts.train_forest(read_table(spark, data_dir, "tool_jobs")).save(
        spark, model_path
    )
    new_jobs_df = read_table(spark, data_dir, "new_jobs")
    scored_df = forecasts.forecast_with_trees(
        TreeModel.load(spark, model_path), new_jobs_df
    )
    return VersionedFolder(spark, output_path).write(scored_df)


def tool_days_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration forest's feature importance for each of its nine input columns."""
    forest = forecasts.train_forest(read_table(spark, data_dir, "tool_jobs"))
    importances = compute_column_importances(forest).items()
    return create_local_dataframe(
        spark, importances, "column_name string, importance double"
    )


def boosting_round_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and test error for 1-10 boosting rounds, to check if more than 3 help."""
    return forecasts.errors_by_round(read_table(spark, data_dir, "tool_jobs"))


def regressor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all duration models on the same historical jobs and evaluate on later finished jobs."""
    history_df = read_table(spark, data_dir, "tool_jobs")
    new_df = read_table(spark, data_dir, "new_jobs")
    return forecasts.backtest(history_df, new_df)


def forest_regression_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated RMSE of four forest sizes.

    The best model is refitted on all jobs and saved.
    """
    jobs_df = read_table(spark, data_dir, "tool_jobs")
    return forecasts.tune_forest(
        jobs_df, new_scratch_path(spark, "tuned-duration-forest")
    )
