"""Tests comparing query results on small synthetic datasets with hand-calculated values."""

import pytest

from fieldcast.plans import measures, preparation
from tests.awkward_rows import BASE_CALL, BASE_READING, make_numbered_rows, write_tables

# (seconds from reading to failure, expected class, included in the training table)
GAP_CASES = [
    (-1.0, "label1", False),
    (-0.5, "label1", False),
    (0.0, "label1", True),
    (86_400.0, "label1", True),
    (86_400.9, "label1", True),
    (86_401.0, "all_good", True),
    (None, "all_good", False),
]
# (caller, called_class, true_class)
CALLS = [
    ("crew", "a", "a"),
    ("crew", "a", "a"),
    ("crew", "b", "a"),
    ("alarm", "b", "b"),
    ("alarm", "a", "c"),
    (None, None, "b"),
    ("crew", "a", None),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    acq_time = BASE_READING["acq_time"]
    reading_overrides = [
        {"fail_utc": None if gap is None else acq_time + gap} for gap, *_ in GAP_CASES
    ]
    call_overrides = [
        dict(zip(("caller", "called_class", "true_class"), call)) for call in CALLS
    ]
    calls = make_numbered_rows("call_id", BASE_CALL, call_overrides)
    tables = {
        "sensor_readings": make_numbered_rows(
            "reading_id", BASE_READING, reading_overrides
        ),
        "failure_calls": calls + calls[2:3] * 5,
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def test_horizon_includes_its_last_whole_second(spark, data_dir):
    labels = sorted(preparation.failure_horizon_labels(spark, data_dir).collect())
    assert [row.failure_class for row in labels] == [label for _, label, _ in GAP_CASES]


def test_training_table_keeps_only_readings_at_or_before_failure(spark, data_dir):
    training_df = preparation.failure_training_table(spark, data_dir)
    expected = [
        (reading_id, label)
        for reading_id, (_, label, is_included) in enumerate(GAP_CASES, 1)
        if is_included
    ]
    assert (
        sorted(training_df.select("reading_id", "failure_class").collect()) == expected
    )


def test_accuracy_counts_confirmed_calls_once_per_caller(spark, data_dir):
    metrics_by_caller = {
        row[0]: row[1:] for row in measures.call_accuracy(spark, data_dir).collect()
    }
    assert metrics_by_caller == {
        "crew": pytest.approx((3, 2, 2 / 3, 1 / 3)),
        "alarm": (2, 1, 1 / 2, 1 / 2),
        "empty": (1, 0, 0, 1),
    }


def test_metrics_are_weighted_by_class_support(spark, data_dir):
    # Precision, recall and F1 are all 2/3 for a, 1/2 for b and 0 for c, with support 3, 2 and 1.
    metrics = measures.call_weighted_metrics(spark, data_dir).first()
    assert tuple(metrics) == pytest.approx((6, 1 / 2, 1 / 2, 1 / 2, 1 / 2))
