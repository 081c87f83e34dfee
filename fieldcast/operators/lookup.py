"""Skew-tolerant joins of a large DataFrame to a lookup table with one row per key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    spark_partition_id,
    zeroifnull,
)

from fieldcast.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.fieldcast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20
# Hash table overhead per row, excluding the key and allowing for a few numeric columns.
ROW_OVERHEAD_BYTES = 96
# Name of a lookup table's join key column.
LOOKUP_KEY = "_lookup_key"


def estimate_lookup_bytes(key: Column) -> Column:
    """Return an aggregate estimating the in-memory size of a lookup table with numeric values."""
    row_bytes = octet_length(key.cast("string")).cast("long") + ROW_OVERHEAD_BYTES
    return zeroifnull(F.sum(row_bytes))


def fits_in_memory(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table of this size is within the session's broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


@dataclass(frozen=True)
class LookupTable:
    """A table of numeric values with a unique ``LOOKUP_KEY``, and its estimated size.

    The table is broadcast if its size is within ``allowance`` times the session's broadcast limit.
    """

    table: DataFrame
    size_bytes: int
    allowance: int = 1

    @classmethod
    def measured(cls, df: DataFrame, key: str, allowance: int = 1) -> "LookupTable":
        """Materialize a DataFrame as a lookup table and estimate its size."""
        lookup_df = materialize(df.withColumnRenamed(key, LOOKUP_KEY))
        return cls(
            lookup_df,
            lookup_df.agg(estimate_lookup_bytes(col(LOOKUP_KEY))).first()[0],
            allowance,
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast, which joining to a stream requires."""
        return fits_in_memory(
            self.table.sparkSession, self.size_bytes // self.allowance
        )

    def attach(self, df: DataFrame, key: Column) -> DataFrame:
        """Left join the lookup values onto ``df``. Unmatched keys get nulls."""
        if not self.is_small:
            return self._salted_join(df, key)
        joined_df = df.join(broadcast(self.table), key == col(LOOKUP_KEY), "left")
        return joined_df.drop(LOOKUP_KEY)

    def _salted_join(self, df: DataFrame, key: Column) -> DataFrame:
        """Join on the key salted with the input partition ID, so hot keys stay distributed.

        Lookup rows are replicated only for the distinct (key, salt) pairs present in the input.
        The salt is materialized before the join so that it cannot change on a task retry.
        """
        join_keys = {LOOKUP_KEY: key, "_salt": spark_partition_id()}
        salted_df = materialize(df.withColumns(join_keys))
        matched_df = (
            salted_df.select(*join_keys)
            .distinct()
            .join(self.table.hint("merge"), LOOKUP_KEY)
        )
        return salted_df.join(matched_df.hint("merge"), list(join_keys), "left").drop(
            *join_keys
        )
