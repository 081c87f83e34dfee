"""Deterministic training, test and validation splits.

A row's split depends only on its key and the seed. In contrast, ``DataFrame.randomSplit`` sorts
every partition and reassigns rows whenever the partitioning changes.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fieldcast.columns import IS_TEST
from fieldcast.functions.hashing import md5_bucket, hash_uniform


def random_split(
    df: DataFrame, key: Column | str, weights: Sequence[float], seed: int = 0
) -> list[DataFrame]:
    """Return disjoint splits sized by ``weights``, preserving all rows and columns."""
    split_index = _assign_split(key, weights, seed, "split")
    return [df.where(split_index == i) for i in range(len(weights))]


def is_held_out(key: Column | str, weights: Sequence[float], seed: int = 0) -> Column:
    """Return whether :func:`random_split` assigns a row to the last split."""
    return _assign_split(key, weights, seed, "split") == len(weights) - 1


def with_holdout(
    df: DataFrame, key: Column | str, weights: Sequence[float], seed: int = 0
) -> DataFrame:
    """Flag holdout rows with ``is_test``, keeping both splits in one DataFrame."""
    return df.withColumn(IS_TEST, is_held_out(key, weights, seed))


def assign_fold(key: Column | str, num_folds: int, seed: int = 0) -> Column:
    """Return a row's zero-based cross-validation fold, assigned independently of any split."""
    return _assign_split(key, [1] * num_folds, seed, "fold")


def with_stable_holdout(
    df: DataFrame, key: Column, *, buckets: int = 10, test_buckets: int = 2
) -> DataFrame:
    """Hash a string key into a ``bucket`` and flag the highest buckets with ``is_test``.

    Rows with the same key get the same split, and the assignment is reproducible outside Spark.
    """
    bucketed_df = df.withColumn("bucket", md5_bucket(key, buckets))
    return bucketed_df.withColumn(IS_TEST, col("bucket") >= buckets - test_buckets)


def _assign_split(
    key: Column | str, weights: Sequence[float], seed: int, salt: str
) -> Column:
    total = sum(weights)
    if total <= 0 or min(weights) < 0:
        raise ValueError(
            f"Weights must be non-negative and not all zero: {list(weights)}"
        )
    hash_value = hash_uniform(key, seed, salt)
    thresholds = [
        cumulative_weight / total for cumulative_weight in accumulate(weights[:-1])
    ]
    return sum(
        ((hash_value >= threshold).cast("int") for threshold in thresholds), lit(0)
    )
