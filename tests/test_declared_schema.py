"""Tests for the failure classifier with a user-defined schema and column roles."""

import logging

import pandas as pd
import pytest

from fieldcast.cli import main
from fieldcast.columns import sanitize_column_names
from fieldcast.operators.horizon import HEALTHY_CLASS, LabelColumns
from tests.awkward_rows import write_tables
from tests.support import write_files

LABEL_COLUMNS = LabelColumns(taken="taken", failed="failed", component="part")

# Synthetic lines with deliberately malformed values, mapped to their expected class and features.
EXPECTED_BY_LINE = {
    "1.5,1,100,x,run,label1,86500.9,20": ("label1", [1.5, 20, 1, 0]),
    "2,TRUE,100,x,run,label2,86501,2e1": (HEALTHY_CLASS, [2, 20, 1, 0]),
    '3,False,100,"x, y",run,label5,99,-4,extra': ("label5", [3, -4, 0, 0]),
    "NaN,yes,100,x,,label4,NaN,1e999": (HEALTHY_CLASS, [0, 0, 0, 1]),
    "n/a,2,,x,empty,label6,50,": (HEALTHY_CLASS, [0, 0, 0, 1]),
    "4,t,100,x,Run,label3,-1e999,5": (HEALTHY_CLASS, [4, 5, 0, 2]),
    "5,0,100,x,idle,label3": (HEALTHY_CLASS, [5, 0, 0, 3]),
}


def test_sanitizes_only_invalid_or_conflicting_column_names():
    names = sanitize_column_names(
        ["Heat C", "a.b", "Label", "x", "X", ""], reserved=["label"]
    )
    assert names == ["Heat C", "a_b", "Label_", "x", "X_", "_"]


def test_trains_and_writes_predictions_with_custom_column_names_and_order(
    spark, tmp_path
):
    # Synthetic readings where only the flag distinguishes a failing pump from a healthy one.
    lines = [f"pump,{n % 2},{100 if n % 2 else ''},0,{n % 7},a" for n in range(400)]
    input_dir = write_files(tmp_path / "csv", {"a.csv": ["header", *lines]})
    schema = "label string, is wet boolean, fail.utc double, line_id int, features float, c string"
    role_args = ["--flags", "is wet", "--numbers", "features", "--categories", "c"]
    label_args = ["--component", "label", "--taken", "line_id", "--failed", "fail.utc"]
    output_args = [str(tmp_path / "out"), "--classes", "pump"]
    main(
        [
            "train-classifier",
            input_dir,
            *output_args,
            "--fields",
            schema,
            *role_args,
            *label_args,
        ]
    )
    predictions = pd.concat(map(pd.read_csv, tmp_path.glob("out/0*/predictions/*.csv")))
    assert set(predictions.failure_class) == {HEALTHY_CLASS, "pump"}
    assert predictions.predicted_class.equals(predictions.failure_class)
    assert {"is wet", "features_", "features"} <= set(predictions.columns)
