"""Queries that filter, label, impute and split data before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, when

from fieldcast.columns import IS_TEST
from fieldcast.functions.numbers import truncate_to_int
from fieldcast.jobs import durations, failures
from fieldcast.jobs.durations import JOB_ROLES, TOOL_DAYS
from fieldcast.jobs.forecasts import filter_finished_jobs
from fieldcast.operators import horizon
from fieldcast.operators.cleaning import fill_missing
from fieldcast.operators.horizon import DEFAULT_RULE, SENSOR_ROLES
from fieldcast.operators.splitting import assign_fold, with_holdout, with_stable_holdout
from fieldcast.operators.tuning import NUM_FOLDS
from fieldcast.sources.tables import read_table
from fieldcast.workspace import new_scratch_path

# Prediction horizons to compare, in seconds: 6, 24 and 48 hours.
HORIZONS = (21600, 86400, 172800)


def pre_failure_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings taken at or before a failure of the selected component classes."""
    return horizon.filter_pre_failure_readings(
        _read_sensor_readings(spark, data_dir), DEFAULT_RULE.classes
    )


def failure_horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with its component if it fails within a day, otherwise as healthy."""
    label = horizon.failure_class(DEFAULT_RULE.horizon_seconds)
    return _read_sensor_readings(spark, data_dir).select("reading_id", label)


def readings_null_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the readings: zero for numbers and the placeholder for strings."""
    return fill_missing(_read_sensor_readings(spark, data_dir), SENSOR_ROLES)


def failure_training_table(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the classifier's filtered, labelled and imputed training table and read it back.

    A rerun with the same ``store`` directory overwrites the table.
    """
    output_dir = store or new_scratch_path(spark, "training-table")
    return failures.store_training_table(
        _read_sensor_readings(spark, data_dir), output_dir
    )


def failure_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings remaining after each failure filter condition, per component class."""
    return horizon.compute_filter_funnel(_read_sensor_readings(spark, data_dir))


def failure_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution per site for three prediction horizons."""
    return horizon.compute_class_balance(
        _read_sensor_readings(spark, data_dir), DEFAULT_RULE.classes, HORIZONS
    )


def tool_days_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished job's four numeric features, with exact and truncated days as labels."""
    return filter_finished_jobs(read_table(spark, data_dir, "tool_jobs")).select(
        "record_id",
        array(*JOB_ROLES.numbers).alias("features"),
        col(TOOL_DAYS).alias("label"),
        truncate_to_int(col(TOOL_DAYS)).alias("whole_label"),
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each job to the train or test set using a reproducible random 80/20 split."""
    jobs_df = read_table(spark, data_dir, "tool_jobs")
    return with_holdout(jobs_df, "record_id", durations.SPLIT_WEIGHTS).select(
        "record_id", IS_TEST
    )


def stable_key_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 80/20 by a hash of ``job_ref``, so all records of a job always fall in the same set."""
    split_key = coalesce("job_ref", col("record_id").cast("string"))
    split_df = with_stable_holdout(read_table(spark, data_dir, "tool_jobs"), split_key)
    return split_df.select("record_id", "bucket", IS_TEST)


def holdout_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 10% of the pre-failure readings and assign the rest to cross-validation folds."""
    pre_failure_df = pre_failure_readings(spark, data_dir)
    split_df = with_holdout(pre_failure_df, "reading_id", failures.SPLIT_WEIGHTS)
    fold = when(~col(IS_TEST), assign_fold("reading_id", NUM_FOLDS))
    return split_df.select("reading_id", IS_TEST, fold.alias("fold"))


def _read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")
