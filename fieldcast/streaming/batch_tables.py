"""Idempotent table sinks that write each micro-batch exactly once.

If a query stops before a batch is committed, Spark replays it with the same batch ID. These
sinks use the batch ID as the version number, so they can detect and skip batches that have
already been written.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fieldcast.operators.upsert import MergedTable
from fieldcast.sources.versioned import VersionedFolder


@dataclass(frozen=True)
class AppendedTable:
    """An append-only table that transforms each batch with ``prepare`` before writing it."""

    folder: VersionedFolder
    prepare: Callable[[DataFrame], DataFrame]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been written."""
        if self.folder.folder_of(batch_id):
            _drain(batch_df)
        else:
            self.folder.publish(self.prepare(batch_df).write.parquet, batch_id)

    def read(self, stream_df: DataFrame) -> DataFrame:
        """Return all rows written so far."""
        first_version_dir = self.folder.folder_of(0)
        return (
            self.folder.read_all()
            if first_version_dir
            else self.prepare(_create_empty_batch(stream_df))
        )


@dataclass(frozen=True)
class RunningTotals:
    """An aggregate table with one row per key. Each batch is merged in using ``add_up``."""

    folder: VersionedFolder
    add_up: Callable[[DataFrame], DataFrame]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it has already been written."""
        if self.folder.folder_of(batch_id):
            _drain(batch_df)
        else:
            MergedTable(self.folder, self.add_up).upsert(batch_df, batch_id)

    def read(self, stream_df: DataFrame) -> DataFrame:
        """Return the current aggregates."""
        if not self.folder.folder_of(0):
            return self.add_up(_create_empty_batch(stream_df))
        return MergedTable(self.folder, self.add_up).read()


def _drain(batch_df: DataFrame) -> None:
    """Fully consume a replayed batch, since Spark only commits state as the batch is processed."""
    batch_df.write.format("noop").mode("append").save()


def _create_empty_batch(stream_df: DataFrame) -> DataFrame:
    return stream_df.sparkSession.createDataFrame([], stream_df.schema)
