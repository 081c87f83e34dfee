"""Backfill queries that run each streaming job over the stored tables and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from fieldcast.jobs.durations import TOOL_DAYS
from fieldcast.jobs.failures import LIVE_ROLES, train_live_forest
from fieldcast.operators.cleaning import fill_categories
from fieldcast.operators.horizon import build_labelled_readings
from fieldcast.operators.linear import weight_columns_ddl
from fieldcast.operators.trees import TreeModel
from fieldcast.operators.vocabulary import Vocabulary
from fieldcast.sources.delimited import BAD_NUMBER, HEADER, RECORD, WRONG_WIDTH
from fieldcast.sources.tables import read_table, create_local_dataframe
from fieldcast.sources.text_lines import get_first_line
from fieldcast.streaming import job_feeds, sensor_feeds
from fieldcast.streaming.replay import replay
from fieldcast.workspace import new_scratch_path


def stream_job_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job exports into the typed and quarantine tables and return load metrics per file."""
    lines_df = read_table(spark, data_dir, "job_lines")
    output_dir = new_scratch_path(spark, "streamed-exports")
    job = partial(
        job_feeds.load_export_lines, output=output_dir, header=get_first_line(lines_df)
    )
    line_status = col("verdict")
    return (
        replay(spark, data_dir, "job_lines", job)
        .everything()
        .groupBy("file_name")
        .agg(
            count_if(line_status == HEADER).alias("header_lines"),
            count_if(line_status == WRONG_WIDTH).alias("width_rejects"),
            count_if(line_status == BAD_NUMBER).alias("number_rejects"),
            count_if(line_status == RECORD).alias("loaded_rows"),
            F.sum(TOOL_DAYS).alias("total_tool_days"),
        )
    )


def stream_linear_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model on past jobs, update it with streamed jobs, and return its weights."""
    past_jobs_df = read_table(spark, data_dir, "tool_jobs")
    output_dir = new_scratch_path(spark, "running-fit")
    job = partial(
        job_feeds.refit_linear_model, output=output_dir, past_jobs=past_jobs_df
    )
    fit = replay(spark, data_dir, "new_jobs", job)
    history_count = fit.moments(0).rows
    model = fit.model()
    return create_local_dataframe(
        spark,
        [(history_count, fit.moments().rows - history_count, *model.weights_or_nulls)],
        f"history_rows bigint, streamed_rows bigint, {weight_columns_ddl(model.features)}",
    )


def stream_failure_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sensor readings into the training table and return its daily class counts."""
    job = partial(
        sensor_feeds.grow_training_table,
        output=new_scratch_path(spark, "streamed-training"),
    )
    return replay(spark, data_dir, "sensor_readings", job)


def stream_failure_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, then reload it to score the live readings."""
    model_dir = new_scratch_path(spark, "live-forest")
    output_dir = new_scratch_path(spark, "live-predictions")
    history_df = read_table(spark, data_dir, "sensor_readings")
    train_live_forest(build_labelled_readings(history_df)).save(spark, model_dir)
    model = TreeModel.load(spark, model_dir)
    job = partial(sensor_feeds.score_live_readings, output=output_dir, model=model)
    return replay(spark, data_dir, "live_readings", job)


def stream_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live sites and modes absent from historical data, which signal a need to retrain."""
    columns = LIVE_ROLES.categories
    output_dir = new_scratch_path(spark, "unseen-categories")
    history_df = fill_categories(
        read_table(spark, data_dir, "sensor_readings"), columns
    )
    vocabulary = Vocabulary.fit(history_df, columns)
    job = partial(
        sensor_feeds.watch_unseen_categories, output=output_dir, vocabulary=vocabulary
    )
    return replay(spark, data_dir, "live_readings", job)


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream failure calls, including late and duplicate records, and return daily accuracy."""
    job = partial(
        sensor_feeds.track_daily_accuracy,
        output=new_scratch_path(spark, "daily-accuracy"),
    )
    return replay(spark, data_dir, "failure_calls", job)
