"""Batch upserts into a table with one row per key, at a cost that scales with the batch size."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from fieldcast.sources.files import get_folder_size_bytes, read_json, write_json
from fieldcast.sources.versioned import VersionedFolder

SEGMENT_MANIFEST = "_segments.json"


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table stored as a few segments of decreasing size.

    ``combine`` merges the segments. It must be an aggregation by key that can be reapplied to its
    own output. Unlike a join, it pre-aggregates hot keys before the shuffle.

    Each batch is written as a new segment. An older segment is compacted into it only when that
    segment is no larger than all newer segments combined plus ``small_bytes``. This keeps both
    write amplification and the number of segments per read logarithmic.
    """

    folder: VersionedFolder
    combine: Callable[[DataFrame], DataFrame]
    small_bytes: int = 2**20

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Merge the updates into the table and publish the result as the next version."""
        spark = self.folder.spark
        version = self.folder.next_version() if version is None else version
        segments = self._segments(
            self.folder.folder_of(version - 1) if version else None
        )
        retained = self._outweighing(segments)
        if paths_to_compact := self._paths(
            [name for name in segments if name not in retained]
        ):
            updates_df = updates_df.unionByName(
                spark.read.schema(updates_df.schema).parquet(*paths_to_compact)
            )

        def write_segment(path: str) -> None:
            self.combine(updates_df).write.parquet(path)
            manifest = {**retained, basename(path): get_folder_size_bytes(spark, path)}
            write_json(spark, f"{path}/{SEGMENT_MANIFEST}", manifest)

        self.folder.publish(write_segment, version)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        paths = self._paths(self._segments(self.folder.latest()))
        df = self.folder.spark.read.parquet(*paths)
        return self.combine(df) if len(paths) > 1 else df

    def _segments(self, version_folder: str | None) -> dict[str, int]:
        """Return the names and byte sizes of a version's segments, oldest first."""
        if version_folder is None:
            return {}
        return read_json(self.folder.spark, f"{version_folder}/{SEGMENT_MANIFEST}")

    def _outweighing(self, segments: Mapping[str, int]) -> dict[str, int]:
        retained, newer_bytes = {}, sum(segments.values())
        for name, size in segments.items():
            newer_bytes -= size
            if size <= newer_bytes + self.small_bytes:
                break
            retained[name] = size
        return retained

    def _paths(self, names: Iterable[str]) -> list[str]:
        return [f"{self.folder.path}/{name}" for name in names]


def latest_by_key(rows: DataFrame, key: Sequence[str], sequence: str) -> DataFrame:
    """Return the row with the highest ``sequence`` per key. Tied rows must be exact duplicates."""
    latest_values = [max_by(c, sequence).alias(c) for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(*latest_values).select(rows.columns)
