"""Filter pre-failure readings and label them by time to failure."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_subtract,
    when,
)

from fieldcast.functions.numbers import finite_or_null
from fieldcast.operators.cleaning import ColumnRoles, fill_missing, fill_null_category
from fieldcast.sources.tables import SENSOR_FIELDS

SECONDS_PER_DAY = 86400
FAILURE_CLASS = "failure_class"
# The class of a reading with no failure within the prediction horizon.
HEALTHY_CLASS = "all_good"

SENSOR_ROLES = ColumnRoles.by_type(SENSOR_FIELDS)
SENSOR_NUMBERS = SENSOR_ROLES.numbers
SENSOR_CATEGORIES = SENSOR_ROLES.categories


@dataclass(frozen=True)
class FailureRule:
    """The component classes to predict and the prediction horizon (warning lead time)."""

    classes: Sequence[str] = ("label1", "label3", "label6")
    horizon_seconds: int = SECONDS_PER_DAY


class LabelColumns(NamedTuple):
    """Column names for the reading time (``taken``), failure time (``failed``) and component."""

    taken: str
    failed: str
    component: str


DEFAULT_RULE = FailureRule()
# The sensor columns the label is derived from. Using them as features causes target leakage.
DEFAULT_LABEL_COLUMNS = LabelColumns(
    taken="acq_time", failed="fail_utc", component="sub_component"
)


def seconds_to_failure(columns: LabelColumns = DEFAULT_LABEL_COLUMNS) -> Column:
    """Return the failure time, truncated to whole seconds, minus the reading time.

    The result is null if either is missing or not finite.
    """
    failure_time = finite_or_null(col(columns.failed))
    reading_time = col(columns.taken)
    exact_diff = try_subtract(failure_time.try_cast("long"), reading_time)
    # Fall back to the floating-point difference on 64-bit overflow, where only the sign matters.
    return coalesce(exact_diff, failure_time - reading_time)


def failure_class(
    horizon_seconds: int, columns: LabelColumns = DEFAULT_LABEL_COLUMNS
) -> Column:
    """Return the component's class if it fails by the end of the horizon, otherwise healthy."""
    within_horizon = seconds_to_failure(columns) <= horizon_seconds
    return (
        when(within_horizon, fill_null_category(columns.component))
        .otherwise(HEALTHY_CLASS)
        .alias(FAILURE_CLASS)
    )


def is_before_failure(classes: Sequence[str]) -> Column:
    """Return the predicate used by :func:`filter_pre_failure_readings`.

    It evaluates to null where a missing value leaves the result unknown.
    """
    is_selected = col("sub_component").isin(list(classes))
    return is_selected & _is_failure_recording() & (seconds_to_failure() >= 0)


def filter_pre_failure_readings(
    readings_df: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Keep readings from failure recordings of the given classes, through the second of failure."""
    return readings_df.where(is_before_failure(classes))


def build_labelled_readings(
    readings_df: DataFrame,
    rule: FailureRule = DEFAULT_RULE,
    roles: ColumnRoles = SENSOR_ROLES,
) -> DataFrame:
    """Build the classifier input, filtering and labelling before missing values are filled."""
    filtered_df = filter_pre_failure_readings(readings_df, rule.classes)
    labelled_df = filtered_df.withColumn(
        FAILURE_CLASS, failure_class(rule.horizon_seconds)
    )
    return fill_missing(labelled_df, roles)


def compute_filter_funnel(
    readings_df: DataFrame, rule: FailureRule = DEFAULT_RULE
) -> DataFrame:
    """Count the readings remaining after each of the rule's conditions, per component class."""
    time_to_failure = when(_is_failure_recording(), seconds_to_failure())
    return (
        readings_df.groupBy(fill_null_category("sub_component"))
        .agg(
            count("*").alias("readings"),
            count_if(_is_failure_recording()).alias("in_failed_folder"),
            count_if(time_to_failure >= 0).alias("before_failure"),
            count_if(time_to_failure.between(0, rule.horizon_seconds)).alias(
                "within_horizon"
            ),
        )
        .withColumn("is_selected", col("sub_component").isin(list(rule.classes)))
    )


def compute_class_balance(
    readings_df: DataFrame, classes: Sequence[str], horizons: Sequence[int]
) -> DataFrame:
    """Compute class counts and proportions per site and horizon.

    Readings are aggregated once, grouped by their labels for all horizons. Only the aggregated
    counts are exploded by horizon, so extra horizons do not grow the large shuffle.
    """
    label_cols = [
        failure_class(horizon).alias(f"class_{horizon}") for horizon in horizons
    ]
    horizon_structs = [
        struct(lit(h).alias("horizon_seconds"), col(f"class_{h}").alias(FAILURE_CLASS))
        for h in horizons
    ]
    site_total = F.sum("readings").over(Window.partitionBy("horizon_seconds", "site"))
    return (
        filter_pre_failure_readings(readings_df, classes)
        .groupBy(fill_null_category("site"), *label_cols)
        .count()
        .repartition("site")
        .select("site", "count", inline(array(*horizon_structs)))
        .groupBy("horizon_seconds", "site", FAILURE_CLASS)
        .agg(F.sum("count").alias("readings"))
        .withColumn("share", col("readings") / site_total)
    )


def _is_failure_recording() -> Column:
    return col("failed_folder") == 1
