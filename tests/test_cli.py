"""Tests for the CLI, run in-process with the shared test SparkSession."""

import numpy as np
import pandas as pd
import pytest

from fieldcast.cli import main, discover_queries
from fieldcast.jobs.durations import JOB_ROLES
from fieldcast.operators.horizon import DEFAULT_RULE, HEALTHY_CLASS
from fieldcast.operators.trees import TreeModel
from fieldcast.sources.tables import SENSOR_FIELDS, table_path
from fieldcast.sources.versioned import VersionedFolder
from tests.awkward_rows import (
    JOB_EXPORT_FILES,
    BASE_JOB,
    ROWS_BY_TABLE,
    SENSOR_FILES,
    write_table,
)
from tests.support import assert_same_rows, export_lines, write_files

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    main(list(map(str, args)))


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    help_text = capsys.readouterr().out
    for name, query in discover_queries().items():
        assert name in help_text
        assert query.__doc__.splitlines()[0] in help_text


def test_query_writes_all_result_rows(small_dir, tmp_path):
    run("query", "stable_key_split", small_dir, "--output", tmp_path / "split")
    jobs = pd.read_parquet(table_path(small_dir, "tool_jobs"))
    assert len(pd.read_parquet(tmp_path / "split")) == len(jobs)


def test_failed_commands_exit_with_error_message(tmp_path):
    exports_dir = write_files(tmp_path / "exports", JOB_EXPORT_FILES)
    with pytest.raises(SystemExit, match=r"1 file\(s\) failed to load"):
        run("load-jobs", exports_dir, tmp_path / "output", "--strict", "run")
    with pytest.raises(SystemExit, match="Nothing to train"):
        run("train-failures", exports_dir, tmp_path / "output", "--no-one-hot")
    with pytest.raises(SystemExit, match="takes no --store"):
        run("query", "call_accuracy", tmp_path, "--store", tmp_path / "store")


def test_load_sensors_writes_readings_and_audit(tmp_path):
    run("load-sensors", write_files(tmp_path / "csv", SENSOR_FILES), tmp_path)
    readings, audit = (
        pd.read_parquet(*tmp_path.glob(f"{n}/0*")) for n in ("readings", "audit")
    )
    assert len(readings) == audit.data_lines.sum() == 11


@pytest.mark.parametrize(("kind", "flags"), [("forest", []), ("linear", ["--linear"])])
def test_model_trained_on_exports_scores_a_typed_table(
    small_dir, tmp_path, kind, flags
):
    exports_dir = export_lines(small_dir, "job_lines", tmp_path / "text")
    run("train-durations", exports_dir, tmp_path, "--model", kind)
    (version_dir,) = tmp_path.glob(f"{kind}/0*")
    assert {path.name for path in version_dir.iterdir()} == {
        "model",
        "predictions",
        "set_aside",
    }
    run(
        "score",
        table_path(small_dir, "new_jobs"),
        tmp_path / "scored",
        version_dir / "model",
        *flags,
    )
    scored = pd.read_parquet(tmp_path / "scored")
    numeric_features = scored[list(JOB_ROLES.numbers)]
    assert set(scored.prediction[np.isfinite(numeric_features).all(axis=1)].isna()) == {
        False
    }
    assert set(scored.prediction[numeric_features.isna().any(axis=1)].isna()) == {True}


def test_options_set_label_and_tree_hyperparameters(spark, tmp_path):
    exports_dir = write_files(tmp_path / "exports", JOB_EXPORT_FILES)
    options = ["--label", "Planned Days", "--trees", 2, "--depth", 1, "--bins", 9]
    run("train-durations", exports_dir, tmp_path, *options)
    (version_dir,) = tmp_path.glob("forest/0*")
    (forest,) = TreeModel.load(spark, str(version_dir / "model")).groves
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getMaxBins()) == (2, 1, 9)
    assert (
        pd.read_parquet(version_dir / "predictions").label.mode()[0]
        == BASE_JOB["planned_days"]
    )


def test_untuned_forest_can_write_predictions_to_multiple_files(small_dir, tmp_path):
    input_dir = export_lines(small_dir, "sensor_lines", tmp_path / "csv")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in list(SENSOR_FIELDS.items())[:-1]
    )
    run(
        "train-failures",
        input_dir,
        tmp_path,
        "--untuned",
        "--no-single-file",
        "--fields",
        schema,
    )
    first_file, *other_files = tmp_path.glob("one_hot/*/predictions/*.csv")
    assert other_files
    assert "temperature" not in pd.read_csv(first_file).columns


@pytest.mark.parametrize(
    ("name", "versions"),
    [
        ("failure_training_table", 2),
        ("linear_forecast_upsert", 4),
        ("vocabulary_extend", 2),
    ],
)
def test_rerun_with_same_store_returns_same_rows(
    spark, awkward_dir, tmp_path, name, versions
):
    output_paths = [str(tmp_path / dir_name) for dir_name in ("first", "second")]
    for output_path in output_paths:
        run(
            "query",
            name,
            awkward_dir,
            "--store",
            tmp_path / "store",
            "--output",
            output_path,
        )
    assert_same_rows(*map(spark.read.parquet, output_paths))
    assert len(VersionedFolder(spark, str(tmp_path / "store")).versions()) == versions


def test_forest_trained_on_sensor_files_scores_live_stream(small_dir, tmp_path):
    input_dir = export_lines(small_dir, "sensor_lines", tmp_path / "csv")
    run("train-failures", input_dir, tmp_path, "--live-features")
    test_df = pd.concat(map(pd.read_csv, tmp_path.glob("live/*/predictions/*.csv")))
    majority_class_fraction = test_df.failure_class.value_counts(normalize=True).max()
    assert set(test_df.predicted_class) == {HEALTHY_CLASS, *DEFAULT_RULE.classes}
    assert (
        test_df.predicted_class == test_df.failure_class
    ).mean() >= majority_class_fraction + 0.2

    (model_dir,) = tmp_path.glob("live/*/model")
    (tmp_path / "inbox").mkdir()
    write_table(
        tmp_path / "inbox" / "delivery.parquet",
        "live_readings",
        ROWS_BY_TABLE["live_readings"],
    )

    run("stream-scores", tmp_path / "inbox", tmp_path / "scores", model_dir)
    (predictions_dir,) = tmp_path.glob("scores/predictions/0*")
    assert sorted(pd.read_parquet(predictions_dir).reading_id) == [1, 2, 3, 4, 5]

    run("stream-unseen", tmp_path / "inbox", tmp_path / "watch", model_dir)
    (unseen_dir,) = tmp_path.glob("watch/unseen/0*")
    assert "NORTH" in set(pd.read_parquet(unseen_dir).category)
