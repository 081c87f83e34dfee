"""Queries that return the feature vectors used to train the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from fieldcast.columns import (
    FEATURES,
    HAS_UNSEEN,
    INDEXED_FEATURES,
    LABEL,
    UNSEEN_VALUES,
)
from fieldcast.functions.numbers import finite_or_null
from fieldcast.jobs.durations import JOB_ROLES
from fieldcast.jobs.failures import LIVE_ROLES
from fieldcast.jobs.forecasts import with_duration_label
from fieldcast.operators.chains import verify_and_transform, build_fitted_index_pipeline
from fieldcast.operators.cleaning import ColumnRoles, fill_categories, fill_missing
from fieldcast.operators.encoding import Assembler, Encoding, FeatureEncoder
from fieldcast.operators.horizon import (
    FAILURE_CLASS,
    SENSOR_NUMBERS,
    SENSOR_ROLES,
    build_labelled_readings,
)
from fieldcast.operators.inspection import describe_one_hot_layout
from fieldcast.operators.slot_index import SlotIndex
from fieldcast.operators.vocabulary import UnseenPolicy
from fieldcast.sources.tables import read_table, create_local_dataframe
from fieldcast.workspace import new_scratch_path


def indexed_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tree regressors' input: five category indices and four numeric features.

    The label is the duration truncated to whole days.
    """
    encoded_df = _encode_jobs(spark, data_dir, Encoding.INDEXED)
    return encoded_df.select("record_id", LABEL, FEATURES)


def one_hot_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the boosted trees' sparse input: five one-hot blocks and four numeric features.

    The label is the duration truncated to whole days.
    """
    encoded_df = _encode_jobs(spark, data_dir, Encoding.ONE_HOT)
    return encoded_df.select("record_id", LABEL, f"{FEATURES}.*")


def saved_encoder_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot encoder on historical jobs, save and reload it, and encode the new jobs."""
    roles = ColumnRoles(JOB_ROLES.categories, JOB_ROLES.categories)
    history_df = read_table(spark, data_dir, "tool_jobs")
    encoder_path = new_scratch_path(spark, "encoder")
    FeatureEncoder.fit(history_df, roles, Encoding.ONE_HOT).save(encoder_path)
    encoded_df = FeatureEncoder.load(encoder_path).encode(
        read_table(spark, data_dir, "new_jobs")
    )
    return encoded_df.select("record_id", f"{FEATURES}.*", UNSEEN_VALUES).drop(
        "slot_values"
    )


def union_vocabulary_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new jobs with indices fitted on both historical and new jobs, so no value is unseen.

    Any slot with at most two distinct values, such as shift length, is also treated as categorical.
    """
    roles = ColumnRoles(
        ("district", "shift_hours", "tool_model"), ("district", "tool_model")
    )
    history_df, new_df = (
        fill_categories(read_table(spark, data_dir, table), roles.categories)
        .where(col("shift_hours").isNotNull())
        .select("record_id", *roles.features)
        for table in ("tool_jobs", "new_jobs")
    )
    pipeline = build_fitted_index_pipeline(
        history_df.unionByName(new_df), roles, max_categories=2
    )
    encoded_df = verify_and_transform(pipeline, pipeline.fit(history_df), new_df)
    return encoded_df.select("record_id", FEATURES, INDEXED_FEATURES)


def failure_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the failure classifier's sparse input.

    Five numeric features are followed by the one-hot encoded site, mode and component.
    """
    labelled_df = build_labelled_readings(
        read_table(spark, data_dir, "sensor_readings")
    )
    encoded_df = FeatureEncoder.fit(labelled_df, SENSOR_ROLES, Encoding.ONE_HOT).encode(
        labelled_df
    )
    return encoded_df.select("reading_id", FAILURE_CLASS, f"{FEATURES}.*")


def failure_one_hot_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each one-hot slot to its column and category, for interpreting exported vectors."""
    labelled_df = build_labelled_readings(
        read_table(spark, data_dir, "sensor_readings")
    )
    return describe_one_hot_layout(
        FeatureEncoder.fit(labelled_df, SENSOR_ROLES, Encoding.ONE_HOT)
    )


def failure_vector_index_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the failure classifier's input, indexing every low-cardinality slot."""
    labelled_df = build_labelled_readings(
        read_table(spark, data_dir, "sensor_readings")
    )
    encoder = FeatureEncoder.fit(
        labelled_df, SENSOR_ROLES, Encoding.VECTOR_INDEX, is_closed=True
    )
    return encoder.encode(labelled_df).select(
        "reading_id",
        col(FEATURES).alias(INDEXED_FEATURES),
        lit(sorted(encoder.arities)).cast("array<int>").alias("categorical_slots"),
    )


def vector_slot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value-to-index mapping of each low-cardinality numeric sensor column."""
    numeric_df = read_table(spark, data_dir, "sensor_readings").select(
        *(
            zeroifnull(finite_or_null(col(column))).alias(column)
            for column in SENSOR_NUMBERS
        )
    )
    levels = SlotIndex.fit(
        Assembler(SENSOR_NUMBERS).transform(numeric_df), len(SENSOR_NUMBERS)
    ).levels
    return create_local_dataframe(
        spark,
        [
            (slot, SENSOR_NUMBERS[slot], value, index)
            for slot, values in levels.items()
            for index, value in enumerate(values)
        ],
        "slot int, column_name string, slot_value double, category_index int",
    )


def vector_index_unseen_values(
    spark: SparkSession, data_dir: str, *, on_unseen: UnseenPolicy = UnseenPolicy.KEEP
) -> DataFrame:
    """Index the live readings' numeric features using slot mappings fitted on historical readings.

    By default, a reading with an unseen value in a categorical slot is kept and flagged. Set
    ``on_unseen`` to drop the reading or fail the job instead.
    """
    roles = ColumnRoles(LIVE_ROLES.numbers)
    history_df, live_df = (
        fill_missing(read_table(spark, data_dir, table), roles).select(
            "reading_id", *roles.numbers
        )
        for table in ("sensor_readings", "live_readings")
    )
    assembler = Assembler(roles.features)
    slot_index = SlotIndex.fit(
        assembler.transform(history_df), len(roles.features), on_unseen=on_unseen
    )
    return slot_index.transform(assembler.transform(live_df.distinct())).select(
        "reading_id", INDEXED_FEATURES, HAS_UNSEEN
    )


def _encode_jobs(spark: SparkSession, data_dir: str, encoding: Encoding) -> DataFrame:
    jobs_df = with_duration_label(read_table(spark, data_dir, "tool_jobs"))
    return FeatureEncoder.fit(jobs_df, JOB_ROLES, encoding, is_closed=True).encode(
        jobs_df
    )
