"""Distributed running totals and ranks for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from fieldcast.operators.lookup import LookupTable
from fieldcast.workspace import materialize


def with_preceding_total(
    df: DataFrame,
    output_col: str,
    *,
    weight: Column,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum of ``weight`` within each group, excluding the current row.

    With a weight of 1 this is the zero-based rank. ``order`` must not produce ties. A plain
    window would sort each group in a single task, so the data is range-partitioned instead:
    each range is summed independently, then offset by the total of the preceding ranges.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order).withColumn(
            "_range", struct(*within, spark_partition_id().alias("_number"))
        )
    )
    group_window = Window.partitionBy(*(col("_range")[column] for column in within))
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(F.sum(weight).alias("_total"))
        .select(
            "_range",
            _exclusive_running_sum(col("_total"), group_window.orderBy("_range")).alias(
                "_offset"
            ),
        )
    )
    local_sum = _exclusive_running_sum(
        weight, Window.partitionBy("_range").orderBy(*order)
    )
    return (
        LookupTable.measured(offsets_df, "_range")
        .attach(partitioned_df, col("_range"))
        .select(*df.columns, (col("_offset") + local_sum).alias(output_col))
    )


def _exclusive_running_sum(weight: Column, window: WindowSpec) -> Column:
    return F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0)) - weight
