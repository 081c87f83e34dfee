"""Tests for feature encoding, using Spark ML's built-in transformers as the reference."""

import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, concat, lit

from fieldcast.columns import FEATURES, HAS_UNSEEN, INDEXED_FEATURES
from fieldcast.jobs.durations import JOB_ROLES
from fieldcast.jobs.forecasts import filter_finished_jobs
from fieldcast.operators.cleaning import ColumnRoles
from fieldcast.operators.encoding import Encoding, FeatureEncoder
from fieldcast.operators.horizon import (
    SENSOR_CATEGORIES,
    SENSOR_NUMBERS,
    SENSOR_ROLES,
    build_labelled_readings,
)
from fieldcast.operators.slot_index import SlotIndex
from fieldcast.plans import features
from fieldcast.sources.tables import read_table, create_local_dataframe


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return build_labelled_readings(read_table(spark, small_dir, "sensor_readings"))


def vectors_to_arrays(encoded, column=FEATURES):
    return encoded.select("reading_id", vector_to_array(col(column)).alias(FEATURES))


def make_features_df(spark, values):
    return create_local_dataframe(
        spark, enumerate(values), "id int, features array<double>"
    )


def make_builtin_pipeline(encoding):
    index_cols = [f"{column}_index" for column in SENSOR_CATEGORIES]
    one_hot_cols = [f"{column}_block" for column in SENSOR_CATEGORIES]
    stages = [StringIndexer(inputCols=SENSOR_CATEGORIES, outputCols=index_cols)]
    if encoding is Encoding.ONE_HOT:
        stages.append(OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols))
    stages.append(
        VectorAssembler(inputCols=[*SENSOR_NUMBERS, *stages[-1].getOutputCols()])
    )
    if encoding is Encoding.VECTOR_INDEX:
        stages.append(
            VectorIndexer(inputCol=stages[-1].getOutputCol(), maxCategories=1550)
        )
    stages[-1].setOutputCol(FEATURES)
    return Pipeline(stages=stages)


@pytest.mark.parametrize("encoding", Encoding)
def test_saved_encoder_matches_spark_ml_pipeline(labelled, tmp_path, encoding):
    FeatureEncoder.fit(labelled, SENSOR_ROLES, encoding).save(str(tmp_path / "encoder"))
    encoded = FeatureEncoder.load(str(tmp_path / "encoder")).transform(labelled)
    # Spark's OneHotEncoder fails on empty strings. A common prefix avoids this without changing indices.
    prefixed = labelled.withColumns({c: concat(lit("_"), c) for c in SENSOR_CATEGORIES})
    expected = make_builtin_pipeline(encoding).fit(prefixed).transform(prefixed)
    assert sorted(vectors_to_arrays(encoded).collect()) == sorted(
        vectors_to_arrays(expected).collect()
    )


def test_indexed_slots_are_nominal_with_extra_index_for_unseen_values(spark):
    df = create_local_dataframe(
        spark, [(1.5, "a"), (2.5, "b")], "amount double, kind string"
    )
    encoder = FeatureEncoder.fit(
        df, ColumnRoles(("amount", "kind"), ("kind",)), Encoding.INDEXED
    )
    metadata = encoder.transform(df).schema[FEATURES].metadata["ml_attr"]
    assert metadata == {
        "num_attrs": 2,
        "attrs": {"nominal": [{"idx": 1, "num_vals": 3}]},
    }


def test_indexed_job_vector_metadata_matches_category_cardinalities(spark, small_dir):
    jobs = filter_finished_jobs(read_table(spark, small_dir, "tool_jobs")).toPandas()
    cardinalities = [
        jobs[column].fillna("empty").nunique() for column in JOB_ROLES.categories
    ]
    metadata = (
        features.indexed_feature_vectors(spark, small_dir)
        .schema[FEATURES]
        .metadata["ml_attr"]
    )
    assert metadata["attrs"]["nominal"] == [
        {"idx": n, "num_vals": k} for n, k in enumerate(cardinalities)
    ]


def test_closed_vocabulary_encoder_rejects_unseen_values(spark):
    train_df, unseen_df = (
        create_local_dataframe(spark, [(kind,)], "kind string") for kind in "ab"
    )
    roles = ColumnRoles(["kind"], ["kind"])
    with pytest.raises(SparkRuntimeException, match="kind"):
        FeatureEncoder.fit(train_df, roles, Encoding.INDEXED, is_closed=True).encode(
            unseen_df
        ).collect()


def test_one_hot_preserves_extreme_numbers_and_encodes_unseen_values_as_zeros(spark):
    amounts = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, 0.0]
    df = create_local_dataframe(
        spark, zip(amounts, "aabcd"), "amount double, kind string"
    )
    roles = ColumnRoles(df.columns, ["kind"])
    encoder = FeatureEncoder.fit(df.where("kind != 'd'"), roles, Encoding.ONE_HOT)
    vectors = [list(row.features.toArray()) for row in encoder.transform(df).collect()]
    expected_one_hot = [[1, 0], [1, 0], [0, 1], [0, 0], [0, 0]]
    assert vectors == [
        [amount, *one_hot] for amount, one_hot in zip(amounts, expected_one_hot)
    ]


def test_encodes_flags_nulls_and_column_names_with_spaces(spark):
    schema = (
        "`Tool Days` double, `Is Urgent` boolean, `Tool Size` string, constant string"
    )
    df = create_local_dataframe(
        spark, [(2.5, True, "big", "x"), (None, None, None, "x")], schema
    )
    roles = ColumnRoles(df.columns, ("Tool Size", "constant"), flags=("Is Urgent",))
    encoded = FeatureEncoder.fit(df, roles, Encoding.ONE_HOT).transform(df).collect()
    assert [list(row.features.toArray()) for row in encoded] == [[2.5, 1, 1], [0, 0, 0]]


def test_rejects_role_for_non_feature_column():
    with pytest.raises(ValueError, match="site"):
        ColumnRoles(("vibration",), categories=("site",))


@pytest.mark.parametrize(
    ("max_categories", "levels"), [(3, {0: [0, -3, 5], 1: [1, 2]}), (2, {1: [1, 2]})]
)
def test_slot_is_categorical_up_to_max_categories_with_zero_first(
    spark, max_categories, levels
):
    df = make_features_df(spark, [[5.0, 1.0], [0.0, 2.0], [-0.0, 2.0], [-3.0, 1.0]])
    assert SlotIndex.fit(df, 2, max_categories).levels == levels


def test_nan_is_indexed_as_a_single_category(spark):
    df = make_features_df(spark, [[math.nan], [1.0], [math.nan], [math.nan]])
    indexed = SlotIndex.fit(df, 1, max_categories=2).transform(df)
    assert [row.indexed_features for row in indexed.collect()] == [[1], [0], [1], [1]]


def test_slot_index_applies_unseen_value_policy(spark):
    def index_with_policy(on_unseen):
        df = make_features_df(spark, [[7.0, 99.0], [8.0, 98.0]])
        indexed = SlotIndex(2, {0: [0.0, 7.0]}, on_unseen).transform(df)
        return indexed.select(INDEXED_FEATURES, HAS_UNSEEN).collect()

    assert index_with_policy("keep") == [([1, 99], False), ([2, 98], True)]
    assert index_with_policy("skip") == [([1, 99], False)]
    with pytest.raises(SparkRuntimeException, match="Slot 0 has no index for 8"):
        index_with_policy("error")


def test_identity_mapped_slot_still_detects_unseen_values(spark):
    df = make_features_df(spark, [[1.0], [-0.0], [0.5], [2.0], [math.nan]])
    indexed = SlotIndex(1, {0: [0.0, 1.0]}, "keep").transform(df).collect()
    assert [row.indexed_features for row in indexed] == [[1], [0], [2], [2], [2]]
