"""Tests for the persisted ML pipeline that predicts failure classes from raw sensor columns."""

from math import inf, nan

import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from fieldcast.cli import main
from fieldcast.columns import PREDICTED_CLASS, PROBABILITY
from fieldcast.jobs.failure_chain import (
    build_failure_pipeline,
    fit_failure_pipeline,
    publish_pipeline,
    score_exports,
)
from fieldcast.operators.horizon import (
    HEALTHY_CLASS,
    SENSOR_NUMBERS,
    build_labelled_readings,
)
from fieldcast.operators.tuning import ForestSize
from fieldcast.sources.tables import (
    SENSOR_FIELDS,
    to_ddl,
    read_table,
    create_local_dataframe,
    table_path,
)
from tests.awkward_rows import BASE_READING, SENSOR_FILES
from tests.support import assert_same_rows, write_files


@pytest.fixture(scope="module")
def readings(spark, small_dir):
    return read_table(spark, small_dir, "sensor_readings")


@pytest.fixture(scope="module")
def chain(readings):
    return fit_failure_pipeline(readings)


def test_reloaded_pipeline_gives_same_predictions_from_raw_columns(
    spark, chain, readings, tmp_path
):
    loaded_model = PipelineModel.load(publish_pipeline(spark, chain, str(tmp_path)))
    raw_df = readings.select(*SENSOR_FIELDS)
    predictions = [
        model.transform(raw_df).select(PREDICTED_CLASS, PROBABILITY)
        for model in (loaded_model, chain)
    ]
    assert_same_rows(*predictions)


def test_missing_and_infinite_values_are_imputed_before_scoring(spark, chain):
    imputed_row = dict.fromkeys(SENSOR_FIELDS, "empty") | dict.fromkeys(
        SENSOR_NUMBERS, 0
    )
    incomplete_rows = [
        dict.fromkeys(SENSOR_FIELDS) | {"fail_utc": value}
        for value in (None, nan, -inf)
    ]
    rows = [
        row.values()
        for row in (
            imputed_row,
            *incomplete_rows,
            BASE_READING | {"site": "never seen"},
        )
    ]
    *imputed_results, unseen_result = chain.transform(
        create_local_dataframe(spark, rows, to_ddl(SENSOR_FIELDS))
    ).collect()
    assert all(row == imputed_results[0] for row in imputed_results)
    assert sum(unseen_result[PROBABILITY]) == pytest.approx(1)


@pytest.mark.parametrize("part", ["unfitted", "fitted", "model"])
def test_pipeline_composes_with_standard_spark_ml_stages(
    chain, readings, tmp_path, part
):
    stage = {
        "unfitted": build_failure_pipeline(size=ForestSize(5, 3)),
        "fitted": chain,
        "model": chain.stages[-1],
    }[part]
    filter_stage = SQLTransformer(
        statement="SELECT * FROM __THIS__ WHERE temperature > 50"
    )
    select_stage = SQLTransformer(
        statement="SELECT reading_id, predicted_class FROM __THIS__"
    )
    labelled_df = build_labelled_readings(readings)
    model = Pipeline(stages=[filter_stage, stage, select_stage]).fit(labelled_df)
    model.save(str(tmp_path / "own"))
    scored_df = PipelineModel.load(str(tmp_path / "own")).transform(labelled_df)
    assert_same_rows(scored_df, model.transform(labelled_df))
    assert (
        scored_df.dropna().count() == labelled_df.where("temperature > 50").count() > 0
    )


def test_score_exports_writes_csv_with_labels_for_selected_lines(
    spark, chain, tmp_path
):
    score_exports(
        spark, chain, write_files(tmp_path / "csv", SENSOR_FILES), str(tmp_path / "out")
    )
    output_pdf = pd.concat(map(pd.read_csv, tmp_path.glob("out/0*/*.csv"))).sort_values(
        "line_id"
    )
    expected_classes = [
        "label1",
        "label3",
        HEALTHY_CLASS,
        "",
        "",
        "label1",
        "label1",
        "label1",
        "",
        "",
        "",
    ]
    assert list(output_pdf.failure_class.fillna("")) == expected_classes
    assert output_pdf.predicted_class.notna().all()


def test_cli_trains_pipeline_and_scores_exports(spark, awkward_dir, tmp_path):
    input_dir = write_files(tmp_path / "csv", SENSOR_FILES)
    model_dir = str(tmp_path / "chains")
    main(["train-chain", table_path(awkward_dir, "sensor_readings"), model_dir])
    main(["score-chain", input_dir, str(tmp_path / "out"), model_dir])
    assert sum(len(pd.read_csv(path)) for path in tmp_path.glob("out/0*/*.csv")) == 11
