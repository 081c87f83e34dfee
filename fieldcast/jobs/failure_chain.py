"""A persistable ML pipeline that maps raw sensor columns to a predicted class name.

The pipeline encapsulates imputation, categorical encoding and label indexing, so callers do not
have to reproduce them at scoring time. This prevents training-serving skew.
"""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from fieldcast.columns import PREDICTED_CLASS
from fieldcast.concurrency import ensure_min_partitions
from fieldcast.jobs.failures import UNTUNED_SIZE, failure_probability
from fieldcast.operators.cleaning import ColumnRoles, FeatureFiller
from fieldcast.operators.encoding import Encoding
from fieldcast.operators.estimators import classification_forest
from fieldcast.operators.horizon import (
    DEFAULT_RULE,
    FAILURE_CLASS,
    SENSOR_ROLES,
    FailureRule,
    filter_pre_failure_readings,
    failure_class,
    is_before_failure,
)
from fieldcast.operators.learners import TreeLearner
from fieldcast.operators.tuning import ForestSize
from fieldcast.sources.csv_export import write_csv
from fieldcast.sources.quoted_csv import read_records
from fieldcast.sources.tables import SENSOR_FIELDS
from fieldcast.sources.text_lines import LineSource, load_lines
from fieldcast.sources.versioned import VersionedFolder
from fieldcast.workspace import materialize_as_parquet


def build_failure_pipeline(
    roles: ColumnRoles = SENSOR_ROLES,
    size: ForestSize = UNTUNED_SIZE,
    *,
    key: str = "reading_id",
    seed: int = 0,
) -> Pipeline:
    """Build a pipeline of imputation, indexing, one-hot encoding, a forest and label decoding.

    Fitting requires the features, a unique ``key`` and ``failure_class``; scoring requires only
    the features. The pipeline, its fitted model and its last stage can each be nested in another
    pipeline.
    """
    forest = classification_forest(*size, seed=seed)
    learner = TreeLearner(
        forest, roles, key=key, label=FAILURE_CLASS, encoding=Encoding.ONE_HOT
    )
    return Pipeline(stages=[FeatureFiller(roles), learner])


def fit_failure_pipeline(
    readings: DataFrame, rule: FailureRule = DEFAULT_RULE, seed: int = 0
) -> PipelineModel:
    """Fit the pipeline on all typed readings that precede a failure in ``rule.classes``."""
    labelled_df = filter_pre_failure_readings(readings, rule.classes).select(
        "reading_id", *SENSOR_ROLES.features, failure_class(rule.horizon_seconds)
    )
    return build_failure_pipeline(seed=seed).fit(labelled_df)


def publish_pipeline(
    spark: SparkSession, pipeline_model: PipelineModel, output: str
) -> str:
    """Save a fitted pipeline as a new version under ``output`` and return its path."""
    return VersionedFolder(spark, output).publish(pipeline_model.save)


def score_exports(
    spark: SparkSession,
    pipeline_model: PipelineModel,
    source: LineSource,
    output: str,
    rule: FailureRule = DEFAULT_RULE,
    fields: Mapping[str, str] = SENSOR_FIELDS,
) -> DataFrame:
    """Score every sensor CSV line in a folder or table and publish the predictions as CSV.

    Every line gets a ``predicted_class`` and ``failure_probability``, even if it is malformed or
    has unseen categories. The ground-truth ``failure_class`` is null unless it matches the rule.
    """
    lines = ensure_min_partitions(load_lines(spark, source), "line_id")
    true_class = when(
        is_before_failure(rule.classes), failure_class(rule.horizon_seconds)
    )
    # Derive the label before the pipeline imputes missing timestamps with zeros.
    readings = read_records(spark, lines, fields).withColumn(FAILURE_CLASS, true_class)
    prediction_cols = (
        PREDICTED_CLASS,
        failure_probability(pipeline_model.stages[-1].model),
    )
    predictions_df = pipeline_model.transform(readings).select(
        "line_id", FAILURE_CLASS, *prediction_cols
    )
    scored_df = materialize_as_parquet(predictions_df, "verdicts")
    VersionedFolder(spark, output).publish(lambda folder: write_csv(scored_df, folder))
    return scored_df
