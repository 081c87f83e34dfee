"""Evaluate alarms from the live failure classifier on held-out failure events.

Readings that precede the same failure are correlated. A row-level split would put them in both
the training and test sets and cause data leakage, so the split is grouped by failure event.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from fieldcast.columns import FAILURE_PROBABILITY, PREDICTED_CLASS
from fieldcast.jobs.failures import (
    failure_probability,
    filter_test_rows,
    score_leak_free,
)
from fieldcast.operators.horizon import (
    DEFAULT_RULE,
    FAILURE_CLASS,
    HEALTHY_CLASS,
    FailureRule,
    seconds_to_failure,
)

# Composite key that identifies the failure event a reading precedes.
FAILURE_KEY = ("sub_component", "fail_utc")
# Candidate alarm thresholds on the failure probability: 0.05, 0.1, ... 0.95.
THRESHOLDS = tuple(step / 20 for step in range(1, 20))
SECONDS_PER_HOUR = 3600


def score_held_out_failures(
    readings: DataFrame, rule: FailureRule = DEFAULT_RULE, seed: int = 0
) -> DataFrame:
    """Hold out 10% of failure events and score their readings with a forest trained on the rest."""
    model, scored_df = score_leak_free(
        readings, rule, seed, split_by=struct(*FAILURE_KEY)
    )
    return filter_test_rows(scored_df).select("*", failure_probability(model))


def compute_threshold_metrics(
    scored_df: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute alarm counts, precision, recall and false alarm rate at each threshold (inclusive).

    A single aggregation covers all thresholds, which avoids sorting or duplicating the readings.
    """
    is_failing = col(FAILURE_CLASS) != HEALTHY_CLASS

    def build_metrics(threshold: float) -> Column:
        is_alarm = col(FAILURE_PROBABILITY) >= threshold
        alarm_count = count_if(is_alarm)
        true_positives = count_if(is_alarm & is_failing)
        return struct(
            lit(threshold).alias("threshold"),
            alarm_count.alias("alarms"),
            true_positives.alias("true_alarms"),
            try_divide(true_positives, alarm_count).alias("alarm_precision"),
            try_divide(true_positives, count_if(is_failing)).alias("alarm_recall"),
            try_divide(alarm_count - true_positives, count_if(~is_failing)).alias(
                "false_alarm_rate"
            ),
        )

    metrics_df = scored_df.agg(array(*map(build_metrics, thresholds)).alias("outcomes"))
    return metrics_df.select(inline("outcomes"))


def compute_lead_times(scored_df: DataFrame) -> DataFrame:
    """Compute the number of detected failures and their lead times in hours, per component.

    A failure is detected at the first reading within the horizon that predicts the correct
    component. Predictions before the horizon are false alarms and do not count as detections.
    """
    is_true_positive = (col(FAILURE_CLASS) != HEALTHY_CLASS) & (
        col(PREDICTED_CLASS) == col(FAILURE_CLASS)
    )
    lead_hours = F.max(when(is_true_positive, seconds_to_failure())) / SECONDS_PER_HOUR
    return (
        scored_df.groupBy(*FAILURE_KEY)
        .agg(lead_hours.alias("lead_hours"))
        .groupBy("sub_component")
        .agg(
            count("*").alias("failures"),
            count("lead_hours").alias("announced_failures"),
            F.min("lead_hours").alias("shortest_lead_hours"),
            avg("lead_hours").alias("mean_lead_hours"),
        )
    )
