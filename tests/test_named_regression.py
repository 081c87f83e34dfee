"""Tests for tree regressors that select label and feature columns by header name."""

from dataclasses import replace

import pandas as pd
import pytest

from fieldcast.cli import main
from fieldcast.columns import UnusableColumn
from fieldcast.jobs.named_regression import NamedRegressionJob, RegressorSpec
from fieldcast.plans.duration_trees import named_columns_regression_job
from tests.awkward_rows import JOB_EXPORT_FILES, JOB_HEADER, make_job_line
from tests.support import (
    approx_proportion,
    assert_same_rows,
    make_lines_df,
    write_files,
)

STUMPS = {
    "stumps": RegressorSpec("boosted", "Tool Days", trees=2, max_depth=1, max_bins=4)
}


def make_regression_job(source, **overrides):
    return replace(
        NamedRegressionJob(source, STUMPS, ["Terrain"], ["Shift Hours"]), **overrides
    )


def test_models_share_train_test_split_and_match_configured_size(spark, large_dir):
    scored_pdf = named_columns_regression_job(spark, large_dir).toPandas()
    assert not scored_pdf.duplicated(["line_id", "model"]).any()
    assert set(scored_pdf.groupby("line_id").is_test.sum()) == {0, 2}
    for name, expected_size in {"forest": (20, 8), "boosted": (10, 4)}.items():
        model_pdf = scored_pdf[scored_pdf.model == name]
        test_pdf, training_mean = (
            model_pdf[model_pdf.is_test],
            model_pdf.label[~model_pdf.is_test].mean(),
        )
        squared_errors = [
            ((test_pdf.label - pred) ** 2).sum()
            for pred in (test_pdf.prediction, training_mean)
        ]
        assert set(zip(model_pdf.tree_count, model_pdf.tree_depth, strict=True)) == {
            expected_size
        }
        assert model_pdf.is_test.mean() == approx_proportion(0.2, len(model_pdf))
        assert 0.05 <= squared_errors[0] / squared_errors[1] <= 0.6


def test_labels_are_truncated_toward_zero_without_dropping_rows(spark, awkward_dir):
    scored_pdf = (
        named_columns_regression_job(spark, awkward_dir).orderBy("line_id").toPandas()
    )
    assert list(scored_pdf.label[scored_pdf.model == "boosted"]) == [
        7,
        7,
        7,
        -2,
        0,
        7,
        3e9,
    ]
    assert list(scored_pdf.label[scored_pdf.model == "forest"]) == [
        10,
        10,
        24,
        10,
        -(2**31),
        10,
        10,
    ]


def test_columns_are_resolved_by_name_regardless_of_order(spark, tmp_path):
    job_lines = [
        make_job_line(terrain=n % 9, shift_hours=n % 5, tool_days=n % 9 + 1.5)
        for n in range(200)
    ]
    original_lines = [JOB_HEADER, *job_lines]
    reordered_lines = [",".join(reversed(line.split(","))) for line in original_lines]
    (expected,) = (
        make_regression_job(make_lines_df(spark, {"a.csv": original_lines}))
        .run(spark)
        .values()
    )
    (actual,) = (
        make_regression_job(write_files(tmp_path / "text", {"a.csv": reordered_lines}))
        .run(spark)
        .values()
    )
    assert_same_rows(actual.scored, expected.scored)
    test_pdf = actual.scored.where("is_test").toPandas()
    relative_errors = (test_pdf.prediction - test_pdf.label).abs() / test_pdf.prediction
    assert actual.relative_error == pytest.approx(relative_errors.mean())


@pytest.mark.parametrize(
    ("header", "message"),
    [
        (JOB_HEADER.replace("Terrain", "terrain"), "lacks the name 'Terrain'"),
        (JOB_HEADER.replace("Tool Days", "Tool Days "), "lacks the name 'Tool Days'"),
        (
            JOB_HEADER.replace("Remarks", "Shift Hours"),
            "repeats the name 'Shift Hours'",
        ),
        ("", "lacks the name 'Terrain'"),
    ],
)
def test_rejects_missing_or_duplicate_header_names(spark, header, message):
    with pytest.raises(UnusableColumn, match=message):
        make_regression_job(
            make_lines_df(spark, {"a.csv": [header, make_job_line()]})
        ).run(spark)


def test_rejects_label_used_as_feature():
    with pytest.raises(
        UnusableColumn, match="'Tool Days' is chosen for more than one role"
    ):
        make_regression_job("unread", numbers=["Tool Days"])


def test_invalid_numbers_are_quarantined_or_raise_in_strict_mode(spark):
    lines_df = make_lines_df(spark, JOB_EXPORT_FILES)
    (result,) = make_regression_job(lines_df).run(spark).values()
    assert result.set_aside.where("reason = 'number'").count() == 18
    with pytest.raises(
        Exception, match="damaged.csv, line .* is not a readable number"
    ):
        make_regression_job(lines_df, strict=True).run(spark)


def test_cli_trains_each_model_on_export_with_custom_schema(spark, tmp_path):
    lines = [
        "Label,Well,WELL,Depth (m)",
        *(f"{n},w{n % 3},x,{n % 4}.5" for n in range(60)),
    ]
    input_dir = write_files(tmp_path / "text", {"a.csv": lines})
    model_args = ["--model", "forest,Label,2,2,8", "--model", "boosted,Depth (m),2,1,8"]
    main(
        [
            "train-regressors",
            input_dir,
            str(tmp_path),
            *model_args,
            "--categories",
            "Well",
            "WELL",
        ]
    )
    forest_pdf, boosted_pdf = (
        pd.read_parquet(*tmp_path.glob(f"{n}_*/0*/predictions")) for n in (1, 2)
    )
    assert (set(forest_pdf.label), set(boosted_pdf.label)) == (
        set(range(60)),
        set(range(4)),
    )
    with pytest.raises(SystemExit, match="lacks the name 'Rig'"):
        main(
            [
                "train-regressors",
                input_dir,
                str(tmp_path),
                *model_args,
                "--numbers",
                "Rig",
            ]
        )
