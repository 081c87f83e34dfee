"""Read a landing directory as a file stream."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from fieldcast.sources.tables import TABLE_SCHEMAS, to_ddl

# Duplicates can arrive at any time, so deduplication state can never expire. RocksDB keeps the
# state on the executors' disks, and changelog checkpointing uploads only the changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A landing directory of Parquet files, with its batch size and trigger settings.

    Without an ``interval`` (such as ``"1 minute"``), a job processes the available files and stops.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def stream(self, table_name: str) -> DataFrame:
        """Read incoming files as a stream, using the input table's declared schema."""
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name]))
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def run(
        self, rows: DataFrame, output: str, store: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``store`` with each micro-batch and its ID, checkpointing under ``output``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode("update").foreachBatch(store).trigger(**trigger)
        )
        with _apply_default_settings(self.spark, STATE_STORE_SETTINGS):
            query = writer.option("checkpointLocation", f"{output}/checkpoint").start()
        query.awaitTermination()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its occurrences share one batch timestamp.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(stream_df.columns)
        .agg(is_new.alias("_is_new"))
        .where("_is_new")
        .select(stream_df.columns)
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
