"""Tests for physical plan properties that affect performance at scale."""

import re
from operator import attrgetter

import pytest

from fieldcast.operators.horizon import build_labelled_readings
from fieldcast.plans import features, ingest, measures, preparation
from tests.support import physical_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        ingest.job_lines_rejects,
        ingest.sensor_csv_load,
        preparation.readings_null_fill,
        preparation.train_test_split,
        preparation.stable_key_split,
        preparation.holdout_and_folds,
    ],
    ids=attrgetter("__name__"),
)
def test_row_wise_query_has_no_shuffle_sort_or_python_udf(spark, small_dir, query):
    assert not re.search("Exchange|Sort|Python", physical_plan(query(spark, small_dir)))


def test_failure_filter_is_pushed_down_to_scan(spark, small_dir):
    plan = physical_plan(preparation.holdout_and_folds(spark, small_dir))
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    read_schema = re.search("ReadSchema: .*", plan)[0]
    assert "In(sub_component" in pushed_filters
    assert "EqualTo(failed_folder,1)" in pushed_filters
    assert "site" not in read_schema


def test_filtered_sensor_lines_are_split_only_once(spark, small_dir):
    labelled_df = build_labelled_readings(ingest.sensor_csv_load(spark, small_dir))
    assert physical_plan(labelled_df).count("split(line_text") == 1


def test_one_hot_encoding_does_not_shuffle(spark, small_dir):
    plan = physical_plan(features.one_hot_feature_vectors(spark, small_dir))
    assert count_shuffles(plan) == 0
    assert "remarks" not in plan


def test_segment_error_uses_partial_aggregation_and_single_shuffle(spark, small_dir):
    plan = physical_plan(measures.segment_percentage_error(spark, small_dir))
    assert count_shuffles(plan) == 1
    assert "partial_sum" in plan
