"""End-to-end tests for the duration models, evaluated by their errors on held-out jobs."""

import logging
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, explode, sequence

from fieldcast.columns import LABEL, PREDICTION
from fieldcast.jobs import forecasts
from fieldcast.jobs.durations import JOB_ROLES, TOOL_DAYS, DurationJob
from fieldcast.operators.cleaning import ColumnRoles
from fieldcast.operators.trees import TreeModel
from fieldcast.plans import duration_trees, ingest_sql, linear_models
from fieldcast.sources.tables import read_table, table_path
from fieldcast.sources.versioned import VersionedFolder
from tests.awkward_rows import (
    JOB_EXPORT_FILES,
    JOB_HEADER,
    BASE_JOB,
    make_job_line,
    make_numbered_rows,
    write_table,
)
from tests.support import approx_proportion, make_lines_df, run_sql, write_files


def load_export_records(data_dir):
    records = run_sql(ingest_sql.JOB_LINES_TYPED_LOAD, data_dir).to_pandas()
    return records.set_index("line_id").sort_index()


def load_finished_jobs(data_dir, table):
    jobs = pd.read_parquet(table_path(data_dir, table)).set_index("record_id")
    return jobs[np.isfinite(jobs[[*JOB_ROLES.numbers, TOOL_DAYS]]).all(axis=1)]


def assert_reports_relative_error(scored, relative_to):
    test_df = scored[scored.is_test]
    relative_errors = (test_df.prediction - test_df.label).abs() / test_df[relative_to]
    expected = relative_errors[test_df[relative_to] != 0].sum() / len(test_df)
    assert list(scored.relative_error.unique()) == pytest.approx([expected])


def assert_beats_mean_baseline(scored, records):
    scored = scored.set_index("line_id").sort_index()
    assert scored.label.equals(np.trunc(records.tool_days))
    assert scored.is_test.mean() == approx_proportion(0.2, len(scored))
    train_df = scored[~scored.is_test]
    test_df = scored[scored.is_test]
    baseline_mse = ((test_df.label - train_df.label.mean()) ** 2).mean()
    assert ((test_df.label - test_df.prediction) ** 2).mean() < 0.75 * baseline_mse
    assert_reports_relative_error(scored, relative_to=PREDICTION)


def test_linear_job_runs_gradient_descent_on_training_records_only(spark, medium_dir):
    records = load_export_records(medium_dir)
    scored = (
        linear_models.tool_days_linear_job(spark, medium_dir)
        .orderBy("line_id")
        .toPandas()
    )
    numeric_features = records[list(JOB_ROLES.numbers)].to_numpy()
    x = numeric_features[~scored.is_test]
    y = records.tool_days.to_numpy()[~scored.is_test]
    weights = np.zeros(4)
    for step in range(1, 501):
        update = 0.00001 / math.sqrt(step) * (x @ weights - y) @ x / len(y)
        weights -= update
        if step > 1 and np.linalg.norm(update) < 0.001 * max(
            np.linalg.norm(weights), 1
        ):
            break
    assert list(scored.prediction) == pytest.approx(numeric_features @ weights)
    assert_reports_relative_error(scored, relative_to=LABEL)


def test_forest_job_beats_mean_baseline(spark, medium_dir):
    scored = duration_trees.tool_days_forest_job(spark, medium_dir).toPandas()
    assert_beats_mean_baseline(scored, load_export_records(medium_dir))


def test_boosting_job_beats_mean_baseline_with_both_encodings_on_same_split(
    spark, medium_dir
):
    scored = duration_trees.tool_days_boosting_job(spark, medium_dir).toPandas()
    for encoding in ("one_hot", "indexed"):
        assert_beats_mean_baseline(
            scored[scored.encoding == encoding], load_export_records(medium_dir)
        )
    assert scored.groupby("line_id").is_test.nunique().max() == 1


def test_unparseable_numbers_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    exports_dir = write_files(tmp_path / "exports", JOB_EXPORT_FILES)
    result = DurationJob(exports_dir).run_linear(spark)
    assert (result.scored.count(), result.set_aside.count()) == (7, 22)
    with pytest.raises(
        SparkRuntimeException, match=r"damaged\.csv, line \d+, field \d+"
    ):
        DurationJob(exports_dir, strict=True).run_linear(spark)


def test_features_can_be_selected_by_header_name(spark):
    header = JOB_HEADER.replace("Crew Code", "Team").replace("Remarks", "Reason")
    lines = [
        make_job_line(crew_code=crew, tool_days=days)
        for crew, days in [("a", 2), ("b", 9)] * 40
    ]
    job = DurationJob(
        make_lines_df(spark, {"f": [header, *lines]}), ColumnRoles(["team"], ["team"])
    )
    assert job.run_forest(spark).relative_error == 0


def test_label_and_tree_hyperparameters_are_configurable(spark, caplog):
    caplog.set_level(logging.INFO, "fieldcast")
    lines = [
        make_job_line(terrain=terrain, planned_days=days)
        for terrain, days in [("a", 2), ("b", 9)] * 40
    ]
    lines_df = make_lines_df(spark, {"f": [JOB_HEADER, *lines]})
    job = DurationJob(
        lines_df, ColumnRoles(["Terrain"], ["Terrain"]), label="Planned Days"
    )
    forest_result = job.run_forest(spark, num_trees=2, max_depth=1, max_bins=7)
    for result in (
        forest_result,
        *job.run_boosting(spark, rounds=2, max_depth=1, max_bins=7).values(),
    ):
        (ensemble,) = result.model.groves
        assert (
            ensemble.getNumTrees,
            ensemble.getMaxDepth(),
            ensemble.getMaxBins(),
        ) == (2, 1, 7)
        assert set(result.scored.select(LABEL, PREDICTION).collect()) == {
            (2, 2),
            (9, 9),
        }
    assert "Relative error of the forest: 0.0" in caplog.text
    with pytest.raises(ValueError, match="label must be one of"):
        DurationJob(lines_df, label="Remarks").run_linear(spark)


def test_saved_forest_scores_new_jobs_including_unseen_categories(spark, medium_dir):
    scored = duration_trees.forest_score_new_jobs(spark, medium_dir).toPandas()
    past_jobs = load_finished_jobs(medium_dir, "tool_jobs").fillna(
        dict.fromkeys(JOB_ROLES.categories, "empty")
    )
    new_jobs = load_finished_jobs(medium_dir, "new_jobs").join(
        scored.set_index("record_id")
    )
    is_known = [
        new_jobs[column].fillna("empty").isin(past_jobs[column])
        for column in JOB_ROLES.categories
    ]
    assert list(new_jobs.has_unseen) == list(~np.all(is_known, axis=0))
    assert len(scored) > len(new_jobs)
    assert scored.predicted_days.between(
        past_jobs.tool_days.min(), past_jobs.tool_days.max()
    ).all()
    baseline_mse = ((new_jobs.tool_days - past_jobs.tool_days.mean()) ** 2).mean()
    assert (
        (new_jobs.tool_days - new_jobs.predicted_days) ** 2
    ).mean() < 0.75 * baseline_mse


def test_every_boosting_round_lowers_the_training_error(spark, medium_dir):
    errors = duration_trees.boosting_round_errors(spark, medium_dir).toPandas()
    labels = np.trunc(load_finished_jobs(medium_dir, "tool_jobs").tool_days)
    assert list(errors.rounds) == list(range(1, 11))
    assert set(errors.used_rows) == {len(labels)}
    assert errors.train_mse.is_monotonic_decreasing
    assert errors.test_mse.iloc[-1] < errors.test_mse.iloc[0]
    assert (errors.test_mse / labels.var()).between(0.1, 0.75).all()


def test_boosting_round_errors_count_duplicate_jobs(spark, small_dir):
    jobs = read_table(spark, small_dir, "tool_jobs")
    replica_ids = explode(sequence(col("record_id") * 5, col("record_id") * 5 + 4))
    errors = forecasts.errors_by_round(
        jobs.withColumn("record_id", replica_ids), rounds=3
    ).toPandas()
    assert set(errors.used_rows) == {
        5 * len(load_finished_jobs(small_dir, "tool_jobs"))
    }
    assert errors.train_mse.is_monotonic_decreasing


def test_backtest_evaluates_all_models_on_new_jobs(spark, medium_dir):
    metrics = (
        duration_trees.regressor_backtest(spark, medium_dir)
        .toPandas()
        .set_index("model")
    )
    past_jobs = load_finished_jobs(medium_dir, "tool_jobs")
    new_jobs = load_finished_jobs(medium_dir, "new_jobs")
    numeric_cols = list(JOB_ROLES.numbers)
    weights = np.linalg.lstsq(past_jobs[numeric_cols], past_jobs.tool_days)[0]
    for model, prediction in {
        "mean": past_jobs.tool_days.mean(),
        "linear": new_jobs[numeric_cols] @ weights,
    }.items():
        residuals = new_jobs.tool_days - prediction
        mape = (residuals / new_jobs.tool_days).abs()[new_jobs.tool_days != 0].mean()
        expected = [
            len(past_jobs),
            len(new_jobs),
            math.sqrt((residuals**2).mean()),
            mape,
        ]
        assert list(metrics.loc[model]) == pytest.approx(expected)
    tree_rmse = metrics.rmse[["forest", "boosted_one_hot", "boosted_indexed"]]
    assert (tree_rmse / metrics.rmse["mean"]).between(0.3, 0.87).all()


def test_tuning_saves_the_forest_with_the_lowest_error(spark, medium_dir, tmp_path):
    jobs = read_table(spark, medium_dir, "tool_jobs")
    cv_results = forecasts.tune_forest(jobs, str(tmp_path)).toPandas()
    label_std = np.trunc(load_finished_jobs(medium_dir, "tool_jobs").tool_days).std()
    assert (cv_results.cv_rmse / label_std).between(0.3, 0.87).all()
    (best,) = cv_results[cv_results.is_best].itertuples()
    saved_model = TreeModel.load(spark, VersionedFolder(spark, str(tmp_path)).latest())
    assert best.cv_rmse == cv_results.cv_rmse.min()
    assert (saved_model.num_trees, saved_model.groves[0].getMaxDepth()) == (
        best.num_trees,
        best.max_depth,
    )


def test_constant_columns_have_zero_importance(spark, tmp_path):
    overrides = [
        {"temp_c": n % 7, "terrain": "ab"[n % 2], "tool_days": n % 2}
        for n in range(280)
    ]
    jobs = make_numbered_rows("record_id", BASE_JOB, overrides)
    write_table(tmp_path / "tool_jobs.parquet", "tool_jobs", jobs)
    importances = dict(
        duration_trees.tool_days_feature_importance(spark, str(tmp_path)).collect()
    )
    assert list(importances) == list(JOB_ROLES.features)
    assert importances.pop("terrain") > 0.2
    assert {column for column, importance in importances.items() if importance} <= {
        "temp_c"
    }


def test_feature_importances_match_spark_ml(spark, small_dir):
    (forest,) = forecasts.train_forest(read_table(spark, small_dir, "tool_jobs")).groves
    actual = duration_trees.tool_days_feature_importance(spark, small_dir).toPandas()
    assert list(actual.importance) == pytest.approx(forest.featureImportances.toArray())
