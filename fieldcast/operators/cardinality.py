"""Exact and approximate column cardinality. Null counts as a distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

# Theta sketches keep the 2**14 smallest hashes: exact up to that count, about 0.8% error above it.
SKETCH_SIZE_LOG2 = 14


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``column_name`` and ``category`` rows, to process all columns in one pass."""
    if not columns:
        empty_map = create_map().cast("map<string,string>")
        return df.select(*keep, explode(empty_map).alias("column_name", "category"))
    string_df = df.select(*keep, *(col(column).cast("string") for column in columns))
    return string_df.unpivot(list(keep), list(columns), "column_name", "category")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``distinct_values`` count per ``column_name``, or 0 for empty input."""
    counts = [
        count_if(col("column_name") == column).alias(column) for column in columns
    ]
    return (
        unpivot_categories(df, columns)
        .distinct()
        .agg(*counts)
        .unpivot([], list(columns), "column_name", "distinct_values")
    )


def estimated_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``approx_values`` per ``column_name`` in one pass, shuffling only small sketches.

    The estimate depends only on the set of values, not on row order, duplicates or partitioning.
    Values are hashed first, because the sketch would otherwise skip nulls and empty strings.
    """
    sketches = {c: theta_sketch_agg(xxhash64(c), SKETCH_SIZE_LOG2) for c in columns}
    estimates = [
        theta_sketch_estimate(sketch).alias(c) for c, sketch in sketches.items()
    ]
    return df.agg(*estimates).unpivot([], list(columns), "column_name", "approx_values")
