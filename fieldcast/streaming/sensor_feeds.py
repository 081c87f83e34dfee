"""Streaming pipelines for sensor readings and failure calls. Each returns its current output.

No watermarks are set, so late rows are processed and duplicates dropped regardless of delay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit

from fieldcast.columns import PREDICTED_CLASS
from fieldcast.functions.numbers import floor_divide
from fieldcast.jobs.failures import failure_probability
from fieldcast.operators.calls import confirmed, is_correct
from fieldcast.operators.cardinality import unpivot_categories
from fieldcast.operators.cleaning import fill_categories
from fieldcast.operators.encoding import has_unseen
from fieldcast.operators.horizon import (
    DEFAULT_RULE,
    FAILURE_CLASS,
    SECONDS_PER_DAY,
    SENSOR_ROLES,
    FailureRule,
    build_labelled_readings,
)
from fieldcast.operators.trees import TreeModel
from fieldcast.operators.vocabulary import ENTRY_KEY, Vocabulary
from fieldcast.sources.versioned import VersionedFolder
from fieldcast.streaming.batch_tables import AppendedTable, RunningTotals
from fieldcast.streaming.inbox import Inbox, deduplicate_stream


def grow_training_table(
    inbox: Inbox, output: str, rule: FailureRule = DEFAULT_RULE
) -> DataFrame:
    """Append labelled readings to ``<output>/training`` and maintain their daily class counts."""
    has_null = greatest(*(isnull(column) for column in SENSOR_ROLES.features))
    metric_columns = {
        "epoch_day": floor_divide(col("acq_time"), SECONDS_PER_DAY),
        "readings": _unit_count(),
        "filled_readings": has_null.cast("long"),
    }
    training_table = AppendedTable(
        VersionedFolder(inbox.spark, f"{output}/training"),
        lambda df: df.drop(*metric_columns),
    )
    counts_table = RunningTotals(
        VersionedFolder(inbox.spark, f"{output}/class_counts"),
        lambda df: _sum_by_key(
            df, ["epoch_day", FAILURE_CLASS], "readings", "filled_readings"
        ),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            training_table.store(batch_df, batch_id)
            counts_table.store(
                batch_df.select(FAILURE_CLASS, *metric_columns), batch_id
            )
        finally:
            batch_df.unpersist()

    labelled_df = build_labelled_readings(
        inbox.stream("sensor_readings").withColumns(metric_columns), rule
    )
    inbox.run(labelled_df, output, write_batch)
    return counts_table.read(labelled_df)


def score_live_readings(inbox: Inbox, output: str, model: TreeModel) -> DataFrame:
    """Deduplicate the live readings and append one prediction for each."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        prediction_columns = (has_unseen(), PREDICTED_CLASS, failure_probability(model))
        return model.score(batch_df).select("reading_id", *prediction_columns)

    predictions_table = AppendedTable(
        VersionedFolder(inbox.spark, f"{output}/predictions"), score_batch
    )
    readings_df = inbox.stream("live_readings").select(
        "reading_id", *model.encoder.roles.features
    )
    inbox.run(deduplicate_stream(readings_df), output, predictions_table.store)
    return predictions_table.read(readings_df)


def watch_unseen_categories(
    inbox: Inbox, output: str, vocabulary: Vocabulary
) -> DataFrame:
    """Track the reading count and first and last arrival time per out-of-vocabulary category."""

    def aggregate_unseen(df: DataFrame) -> DataFrame:
        return df.groupBy(ENTRY_KEY).agg(
            F.sum("readings").alias("readings"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )

    unseen_table = RunningTotals(
        VersionedFolder(inbox.spark, f"{output}/unseen"), aggregate_unseen
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        unseen_table.store(
            batch_df if vocabulary.is_small else vocabulary.unknown(batch_df), batch_id
        )

    readings_df = fill_categories(inbox.stream("live_readings"), vocabulary.columns)
    categories_df = unpivot_categories(
        readings_df, vocabulary.columns, keep=["reading_id", "received_at"]
    )
    if vocabulary.is_small:
        # Filter out known categories first to keep the deduplication state small.
        categories_df = vocabulary.unknown(categories_df)
    received_at = col("received_at")
    metrics_df = deduplicate_stream(categories_df).withColumns(
        {
            "readings": _unit_count(),
            "first_received": received_at,
            "last_received": received_at,
        }
    )
    inbox.run(metrics_df.drop("reading_id", "received_at"), output, write_batch)
    return unseen_table.read(metrics_df)


def track_daily_accuracy(inbox: Inbox, output: str) -> DataFrame:
    """Maintain daily counts and accuracy for confirmed failure calls."""

    def aggregate_accuracy(df: DataFrame) -> DataFrame:
        counts_df = _sum_by_key(df, ["call_day"], "calls", "correct_calls")
        return counts_df.withColumn("accuracy", col("correct_calls") / col("calls"))

    accuracy_table = RunningTotals(
        VersionedFolder(inbox.spark, f"{output}/daily_accuracy"), aggregate_accuracy
    )
    confirmed_df = confirmed(inbox.stream("failure_calls")).where(
        col("called_at").isNotNull()
    )
    calls_df = confirmed_df.select(
        "call_id",
        col("called_at").cast("date").alias("call_day"),
        is_correct().cast("long").alias("correct_calls"),
    )
    metrics_df = (
        deduplicate_stream(calls_df).drop("call_id").withColumn("calls", _unit_count())
    )
    inbox.run(metrics_df, output, accuracy_table.store)
    return accuracy_table.read(metrics_df)


def _unit_count() -> Column:
    """Return a literal 1 of type long, each row's contribution to a running count."""
    return lit(1).cast("long")


def _sum_by_key(df: DataFrame, key: Sequence[str], *count_columns: str) -> DataFrame:
    return df.groupBy(*key).agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )
