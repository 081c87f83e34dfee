"""Tests for the large-input code path of the random forest jobs, using synthetic tables."""

import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, concat_ws, floor, lit, timestamp_seconds

from fieldcast.operators import training
from fieldcast.plans import duration_trees
from fieldcast.sources.tables import SENSOR_FIELDS, TABLE_SCHEMAS, table_path
from fieldcast.streaming import backfills

NUM_ROWS = 1200


@pytest.fixture(autouse=True)
def no_forest_goes_row_by_row(monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("Spark ML was given the rows one by one.")

    monkeypatch.setattr(training, "MIN_ROWS_FOR_CELLS", 100)
    for estimator_cls in (RandomForestClassifier, RandomForestRegressor):
        monkeypatch.setattr(estimator_cls, "_fit", fail_if_called)
    for model_cls in (RandomForestClassificationModel, RandomForestRegressionModel):
        monkeypatch.setattr(model_cls, "_transform", fail_if_called)


@pytest.fixture
def checkpoint_sizes(spark, monkeypatch):
    """Record each checkpoint's row count. Spark writes and reads checkpoints one full row at a time."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return row_counts


@pytest.fixture
def written_tables(monkeypatch):
    """Record the column names of each subsequent Parquet write."""
    original_write = DataFrameWriter.parquet
    written_columns = []

    def write_spy(writer, *args, **kwargs):
        written_columns.append(writer._df.columns)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return written_columns


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write the synthetic tables and return their directory.

    Odd-numbered readings have a high temperature and occur one hour before failure.
    Odd-numbered jobs take 20 days longer.
    """
    row_id, is_odd = col("id"), col("id") % 2
    failure_id = floor(row_id / 4)
    column_exprs = {
        "vibration": 100 + 50 * is_odd,
        "failed_folder": lit(1),
        "acq_time": failure_id * 10**6 - 200_000 + 196_400 * is_odd,
        "site": row_id % 3,
        "sub_component": lit("label1"),
        "fail_utc": failure_id * 10**6,
        "temperature": 55 + 40 * is_odd + row_id % 7,
        "line_no": row_id + 2,
        "tool_days": 5 + 20 * is_odd,
        **dict.fromkeys(["terrain", "job_type", "distance_km", "temp_c"], is_odd),
        **dict.fromkeys(["reading_id", "line_id", "record_id"], row_id),
        "received_at": timestamp_seconds(row_id),
    }
    default_expr = row_id % 5
    column_exprs["line_text"] = concat_ws(
        ",", *(column_exprs.get(name, default_expr) for name in SENSOR_FIELDS)
    )
    data_dir = str(tmp_path_factory.mktemp("tables"))
    for table in ("sensor_readings", "sensor_lines", "live_readings", "tool_jobs"):
        columns = (
            column_exprs.get(c, default_expr).cast(dtype).alias(c)
            for c, dtype in TABLE_SCHEMAS[table].items()
        )
        spark.range(NUM_ROWS, numPartitions=2).select(*columns).write.parquet(
            table_path(data_dir, table)
        )
    return data_dir


def test_duration_grid_search_uses_all_rows_and_achieves_low_rmse(spark, tables):
    results_pdf = duration_trees.forest_regression_grid_search(spark, tables).toPandas()
    assert list(results_pdf.used_rows) == [NUM_ROWS] * 4
    assert (
        results_pdf.cv_rmse[results_pdf.is_best].item() == results_pdf.cv_rmse.min() < 3
    )


def test_stream_scoring_predicts_failure_only_for_high_temperature_readings(
    spark, tables
):
    scored_df = backfills.stream_failure_scoring(spark, tables)
    class_counts = (
        scored_df.groupBy(col("reading_id") % 2, "predicted_class").count().collect()
    )
    assert sorted(class_counts) == [
        (0, "all_good", NUM_ROWS / 2),
        (1, "label1", NUM_ROWS / 2),
    ]


def test_stream_scoring_does_not_checkpoint_historical_data(
    spark, tables, checkpoint_sizes
):
    assert backfills.stream_failure_scoring(spark, tables).count() == NUM_ROWS
    assert max(checkpoint_sizes) < NUM_ROWS / 5


def test_stream_scoring_does_not_copy_historical_data(spark, tables, written_tables):
    scored_df = backfills.stream_failure_scoring(spark, tables)
    assert scored_df.count() == NUM_ROWS
    reading_schemas = {
        tuple(columns) for columns in written_tables if "reading_id" in columns
    }
    assert reading_schemas == {
        tuple(TABLE_SCHEMAS["live_readings"]),
        tuple(scored_df.columns),
    }
