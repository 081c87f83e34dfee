"""Tests for evaluating the live random forest as a failure alarm."""

import pytest

from fieldcast.jobs import alarms
from fieldcast.operators.horizon import HEALTHY_CLASS, build_labelled_readings
from fieldcast.sources.tables import read_table, create_local_dataframe

SECONDS_PER_HOUR = 3600


@pytest.fixture(scope="module")
def scored(spark):
    """Return scored readings for two label1 failures (only the first is detected) and one label3 failure."""
    readings = [
        (
            "label1",
            100 * SECONDS_PER_HOUR + 0.5,
            50 * SECONDS_PER_HOUR,
            HEALTHY_CLASS,
            "label1",
            0.6,
        ),
        (
            "label1",
            100 * SECONDS_PER_HOUR + 0.5,
            80 * SECONDS_PER_HOUR,
            "label1",
            "label1",
            0.5,
        ),
        (
            "label1",
            100 * SECONDS_PER_HOUR + 0.5,
            99 * SECONDS_PER_HOUR,
            "label1",
            "label1",
            0.9,
        ),
        (
            "label1",
            200 * SECONDS_PER_HOUR + 0.0,
            199 * SECONDS_PER_HOUR,
            "label1",
            "label3",
            0.3,
        ),
        (
            "label3",
            300 * SECONDS_PER_HOUR + 0.0,
            200 * SECONDS_PER_HOUR,
            HEALTHY_CLASS,
            HEALTHY_CLASS,
            0.1,
        ),
    ]
    return create_local_dataframe(
        spark,
        readings,
        "sub_component string, fail_utc double, acq_time bigint, failure_class string, "
        "predicted_class string, failure_probability double",
    )


def test_threshold_metrics_count_readings_at_or_above_threshold(scored):
    assert alarms.compute_threshold_metrics(scored, [0.5, 0.7, 0.95]).collect() == [
        (0.5, 3, 2, 2 / 3, 2 / 3, 1 / 2),
        (0.7, 1, 1, 1, 1 / 3, 0),
        (0.95, 0, 0, None, 0, 0),
    ]


def test_failure_detection_requires_correct_component_within_horizon(scored):
    assert sorted(alarms.compute_lead_times(scored).collect()) == [
        ("label1", 2, 1, 20, 20),
        ("label3", 1, 0, None, None),
    ]


def test_failures_are_held_out_with_all_their_readings(spark, small_dir):
    readings = read_table(spark, small_dir, "sensor_readings")
    held_out_counts, all_counts = (
        set(df.groupBy(*alarms.FAILURE_KEY).count().collect())
        for df in (
            alarms.score_held_out_failures(readings),
            build_labelled_readings(readings),
        )
    )
    assert set() < held_out_counts < all_counts


@pytest.fixture(scope="module")
def held_out(spark, small_dir):
    readings = read_table(spark, small_dir, "sensor_readings")
    return alarms.score_held_out_failures(readings).toPandas()
