"""End-to-end tests for the failure classifier, evaluated by accuracy on held-out readings."""

import logging
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, explode, sequence, when

from fieldcast.columns import FEATURES, IS_TEST, PREDICTED_CLASS, PROBABILITY
from fieldcast.jobs import failures
from fieldcast.jobs.failures import FailureJob, NoEncodingChosen
from fieldcast.operators.horizon import HEALTHY_CLASS, FailureRule
from fieldcast.operators.splitting import is_held_out
from fieldcast.operators.tuning import ForestSize
from fieldcast.plans import ingest_sql, preparation_sql
from fieldcast.sources.tables import SENSOR_FIELDS, read_table
from fieldcast.workspace import shared_folder
from tests.awkward_rows import SENSOR_FILES, write_table
from tests.support import assert_same_rows, run_sql, write_files


def load_labelled_readings(data_dir):
    return run_sql(preparation_sql.FAILURE_TRAINING_TABLE, data_dir).to_pandas()


def load_labelled_lines(data_dir):
    readings_sql = (
        f"SELECT * RENAME (line_id AS reading_id) FROM ({ingest_sql.SENSOR_CSV_LOAD})"
    )
    training_sql = preparation_sql.FAILURE_TRAINING_TABLE
    return run_sql(
        f"WITH sensor_readings AS ({readings_sql}) FROM ({training_sql})", data_dir
    ).to_pandas()


def majority_class_fraction(readings_pdf):
    return readings_pdf.failure_class.value_counts(normalize=True).max()


def held_out_accuracy(scored_pdf):
    test_pdf = scored_pdf[scored_pdf.is_test]
    return (test_pdf.predicted_class == test_pdf.failure_class).mean()


def make_failure_job(output_dir, source, **kwargs):
    return FailureJob(
        source, str(output_dir / "one_hot"), str(output_dir / "vector_index"), **kwargs
    )


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_job_maintains_accuracy_on_large_input_code_paths(spark, small_dir, tmp_path):
    readings_df = read_table(spark, small_dir, "sensor_readings")
    replica_id = explode(sequence(col("reading_id") * 5, col("reading_id") * 5 + 4))
    job = make_failure_job(tmp_path, readings_df.withColumn("reading_id", replica_id))
    result = job.run(spark, grid=[ForestSize(20, 8)])
    assert result.scored.count() == 5 * len(load_labelled_readings(small_dir))
    assert min(result.cv_score, 1 - result.test_error) > 0.85


def test_untuned_job_writes_single_file_and_logs_model_summary(
    spark, small_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "fieldcast")
    rule = FailureRule(classes=["label1", "label3"], horizon_seconds=7200)
    job = make_failure_job(
        tmp_path, read_table(spark, small_dir, "sensor_readings"), rule=rule
    )
    result = job.run_untuned(spark)
    (predictions_file,) = tmp_path.glob("one_hot/*/predictions/*.csv")
    test_ids = result.scored.where(IS_TEST).select("reading_id").toPandas().reading_id
    assert sorted(pd.read_csv(predictions_file).reading_id) == sorted(test_ids)
    assert (result.model.summary()["trees"], result.model.summary()["classes"]) == (
        100,
        3,
    )
    assert str(result.model.summary()) in caplog.text
    assert f"test error: {result.test_error}" in caplog.text


def test_holdout_rows_do_not_leak_into_grid_search_or_refit(spark, small_dir, tmp_path):
    readings_df = read_table(spark, small_dir, "sensor_readings")
    is_test = is_held_out("reading_id", failures.SPLIT_WEIGHTS)
    corrupt_values = {
        "vibration": -5,
        "temperature": 999,
        "acq_time": col("acq_time") - 10**6,
    }
    is_pre_failure_test = is_test & (col("fail_utc") >= col("acq_time"))
    corrupted_df = readings_df.withColumns(
        {
            name: when(is_pre_failure_test, value).otherwise(col(name))
            for name, value in corrupt_values.items()
        }
    )
    baseline_result, corrupted_result = (
        make_failure_job(tmp_path / name, df).run(spark, grid=[ForestSize(5, 4)])
        for name, df in {"true": readings_df, "garbled": corrupted_df}.items()
    )
    assert baseline_result.cv_score == corrupted_result.cv_score
    assert baseline_result.test_error != corrupted_result.test_error
    train_dfs = (
        result.scored.where(~is_test) for result in (baseline_result, corrupted_result)
    )
    train_predictions = (df.select("reading_id", PROBABILITY) for df in train_dfs)
    assert_same_rows(*train_predictions)


def test_custom_schema_supports_boolean_feature(spark, tmp_path):
    required_fields = ("sub_component", "acq_time", "fail_utc", "failed_folder")
    fields = {"is_leaking": "boolean"} | {
        name: SENSOR_FIELDS[name] for name in required_fields
    }
    lines = [
        "true,label1,100,200,1",
        "FALSE,label1,100,900000,1",
        "maybe,label1,100,900000,1",
    ]
    input_dir = write_files(tmp_path / "csv", {"a.csv": ["header", *lines * 30]})
    result = make_failure_job(tmp_path, input_dir, fields=fields).run_untuned(
        spark, single_file=False
    )
    assert result.model.encoder.roles.flags == ("is_leaking",)
    encoded_flag = vector_to_array(col(FEATURES))[
        result.model.encoder.slots["is_leaking"].start
    ]
    predictions = (
        result.scored.select("is_leaking", encoded_flag, PREDICTED_CLASS)
        .distinct()
        .collect()
    )
    assert sorted(predictions) == [(False, 0, HEALTHY_CLASS), (True, 1, "label1")]


def test_dry_run_on_input_folder_writes_no_files(spark, tmp_path, monkeypatch):
    input_dir = write_files(tmp_path / "csv", SENSOR_FILES)
    # Other applications may write to the shared folder concurrently, so check only this
    # application's checkpoint subfolder there and redirect all its other output to tmp_path.
    shared_folder(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    monkeypatch.setattr(
        "fieldcast.workspace.shared_folder", lambda _: str(tmp_path / "shared")
    )
    paths_before = {*checkpoint_dir.rglob("*"), *tmp_path.rglob("*")}
    assert make_failure_job(tmp_path, input_dir).dry_run(spark).first()[:3] == (
        "one_hot",
        6,
        3,
    )
    assert {*checkpoint_dir.rglob("*"), *tmp_path.rglob("*")} <= paths_before


def test_job_without_encoding_raises_before_writing(spark, tmp_path):
    job = make_failure_job(tmp_path, "never read", do_one_hot=False)
    for entry_point in (job.dry_run, job.run, job.run_untuned):
        with pytest.raises(NoEncodingChosen, match="Nothing to train"):
            entry_point(spark)
    assert not list(tmp_path.iterdir())


def test_holdout_rows_do_not_affect_leak_free_forest(spark, small_dir):
    readings_df = read_table(spark, small_dir, "sensor_readings")
    is_test = is_held_out("reading_id", failures.SPLIT_WEIGHTS)
    corrupted_df = readings_df.withColumns(
        {
            "site": when(is_test, "elsewhere").otherwise(col("site")),
            "vibration": when(is_test, -5).otherwise(col("vibration")),
        }
    )
    baseline_predictions, corrupted_predictions = (
        failures.run_leak_free_job(df)
        .scored.where(~is_test)
        .select("reading_id", PROBABILITY)
        for df in (readings_df, corrupted_df)
    )
    assert_same_rows(baseline_predictions, corrupted_predictions)
