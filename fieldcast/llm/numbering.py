"""Global row numbering without moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from fieldcast.functions.evaluation import constant_array
from fieldcast.llm.corpus import unique_column_name
from fieldcast.workspace import materialize

# Number of low bits that monotonically_increasing_id() uses for the offset within a partition.
ROW_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame, output_column: str, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers in the given order and return the DataFrame and its row count.

    Rows are range-partitioned, sorted and materialized so that retries cannot change the numbering.
    Only partition sizes are collected. Tied rows are split by their source partition, so even a
    large number of ties does not add skew.
    """
    source_partition_column = unique_column_name(df, "origin")
    sorted_df = materialize(
        df.withColumn(source_partition_column, spark_partition_id())
        .repartitionByRange(*order_by, source_partition_column)
        .sortWithinPartitions(*order_by)
        .withColumn(output_column, monotonically_increasing_id())
        .drop(source_partition_column)
    )
    partition_id = shiftright(output_column, ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    offsets = list(
        accumulate((partition_sizes.get(i, 0) for i in partition_ids), initial=0)
    )
    row_number = (
        constant_array(offsets, "bigint")[partition_id]
        + col(output_column) % 2**ROW_OFFSET_BITS
    )
    return sorted_df.withColumn(output_column, row_number), offsets[-1]
