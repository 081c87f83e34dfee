"""Queries that compute evaluation metrics for planned durations and failure calls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, percentile_approx

from fieldcast.functions.errors import (
    mean_percentage_error,
    percentage_error,
    relative_error,
)
from fieldcast.functions.numbers import truncate
from fieldcast.jobs.durations import TOOL_DAYS
from fieldcast.operators.calls import (
    CALLED_CLASS,
    TRUE_CLASS,
    deduplicate_confirmed_calls,
    is_correct,
)
from fieldcast.operators.class_metrics import (
    class_metrics,
    confusion_matrix,
    weighted_metrics,
)
from fieldcast.operators.cleaning import filter_finite_rows, fill_null_category
from fieldcast.sources.tables import read_table

PLANNED_DAYS = "planned_days"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def relative_error_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of planned days relative to actual days (the linear job's metric)."""
    actual = col(TOOL_DAYS)
    return _compute_overall_error(
        _read_planned_jobs(spark, data_dir), actual, relative_to=actual
    )


def relative_error_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tree jobs' metric: error against truncated actual days, divided by planned days."""
    truncated_actual = truncate(col(TOOL_DAYS))
    planned = col(PLANNED_DAYS)
    return _compute_overall_error(
        _read_planned_jobs(spark, data_dir), truncated_actual, relative_to=planned
    )


def segment_percentage_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative error and MAPE of planned days per district and tool model."""
    planned = col(PLANNED_DAYS)
    actual = col(TOOL_DAYS)
    return (
        _read_planned_jobs(spark, data_dir)
        .groupBy(fill_null_category("district"), fill_null_category("tool_model"))
        .agg(
            count("*").alias("scored_rows"),
            relative_error(planned, actual, relative_to=actual).alias("relative_error"),
            mean_percentage_error(planned, actual).alias("mape"),
        )
    )


def percentage_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the p50, p90 and p99 percentage error per job type using quantile sketches."""
    error = percentage_error(col(PLANNED_DAYS), col(TOOL_DAYS))
    quantiles = percentile_approx(error, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        _read_planned_jobs(spark, data_dir)
        .where(col(TOOL_DAYS) != 0)
        .groupBy(fill_null_category("job_type"))
        .agg(
            count("*").alias("scored_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def call_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and error rate of confirmed calls per caller type."""
    return (
        _read_call_outcomes(spark, data_dir, "caller")
        .groupBy("caller")
        .agg(count("*").alias("calls"), count_if(is_correct()).alias("correct_calls"))
        .withColumn("accuracy", col("correct_calls") / col("calls"))
        .withColumn("test_error", 1 - col("accuracy"))
    )


def call_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 for confirmed calls."""
    metrics_df = weighted_metrics(
        _read_call_outcomes(spark, data_dir), TRUE_CLASS, CALLED_CLASS
    )
    return metrics_df.withColumnRenamed("rows", "calls")


def call_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, since accuracy can mask errors on rare classes."""
    metrics_df = class_metrics(
        _read_call_outcomes(spark, data_dir), TRUE_CLASS, CALLED_CLASS
    )
    return metrics_df.withColumnsRenamed(
        {"true_rows": "true_calls", "predicted_rows": "made_calls"}
    )


def call_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of true versus predicted failure classes."""
    matrix_df = confusion_matrix(
        _read_call_outcomes(spark, data_dir), TRUE_CLASS, CALLED_CLASS
    )
    return matrix_df.withColumnRenamed("rows", "calls")


def _read_planned_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite_rows(
        read_table(spark, data_dir, "tool_jobs"), [PLANNED_DAYS, TOOL_DAYS]
    )


def _compute_overall_error(
    jobs_df: DataFrame, label: Column, *, relative_to: Column
) -> DataFrame:
    return jobs_df.agg(
        count("*").alias("scored_rows"),
        count_if(relative_to == 0).alias("zero_rows"),
        relative_error(col(PLANNED_DAYS), label, relative_to=relative_to).alias(
            "relative_error"
        ),
    )


def _read_call_outcomes(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return deduplicate_confirmed_calls(
        read_table(spark, data_dir, "failure_calls"), *keep
    )
