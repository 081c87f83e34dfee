"""Failure calls: failures predicted by an alarm or a person, with workshop-confirmed outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fieldcast.operators.cleaning import fill_categories

TRUE_CLASS = "true_class"
CALLED_CLASS = "called_class"


def confirmed(calls: DataFrame) -> DataFrame:
    """Filter to calls with a known outcome and fill missing ``caller`` and ``called_class``."""
    return fill_categories(
        calls.where(col(TRUE_CLASS).isNotNull()), ["caller", CALLED_CLASS]
    )


def deduplicate_confirmed_calls(calls: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct confirmed calls with their true and predicted classes and ``extra_columns``.

    Redelivered rows are exact duplicates, so partial hash aggregation drops most before the shuffle.
    """
    return (
        confirmed(calls)
        .select("call_id", TRUE_CLASS, CALLED_CLASS, *extra_columns)
        .distinct()
    )


def is_correct() -> Column:
    """Return whether a confirmed call's predicted class equals its true class."""
    return col(CALLED_CLASS) == col(TRUE_CLASS)
