"""Versioned output directories. Each write adds a version, so reruns never overwrite valid data."""

import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from fieldcast.sources.files import list_names, write_marker


@dataclass(frozen=True)
class VersionedFolder:
    """A table or model stored as ``<path>/<version>-<attempt>``. Not safe for concurrent writers.

    Versions are consecutive, starting at 0. A version is published once its commit marker exists
    in ``<path>/_published/<version>``, which can be checked without listing other versions. A
    failed write leaves no marker, so readers still see the previous version. Data is never
    overwritten or deleted.
    """

    spark: SparkSession
    path: str

    def folder_of(self, version: int) -> str | None:
        """Return the directory of a version, or None if it has not been published."""
        marker_names = list_names(self.spark, self._markers(version))
        return f"{self.path}/{marker_names[0]}" if marker_names else None

    def versions(self) -> dict[int, str]:
        """Map each published version to its directory, oldest first."""
        return dict(enumerate(takewhile(bool, map(self.folder_of, count()))))

    def next_version(self) -> int:
        """Find the first unpublished version using binary search."""
        upper_bound = 1
        while self.folder_of(upper_bound - 1):
            upper_bound *= 2
        candidates = range(upper_bound - 1)
        return bisect_left(
            candidates, True, upper_bound // 2, key=lambda v: not self.folder_of(v)
        )

    def latest(self) -> str:
        """Return the directory of the latest published version."""
        self._check_published()
        return self.folder_of(self.next_version() - 1)

    def publish(
        self, write_fn: Callable[[str], None], version: int | None = None
    ) -> str:
        """Call ``write_fn`` with a new directory path and publish it as the next version.

        Pass ``version``, if known, to skip the search for the next version number.
        """
        if version is None:
            version = self.next_version()
        elif self.folder_of(version) or version and not self.folder_of(version - 1):
            raise ValueError(f"Version {version} is not the next one of {self.path}.")
        dir_name = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        write_fn(f"{self.path}/{dir_name}")
        write_marker(self.spark, f"{self._markers(version)}/{dir_name}")
        return f"{self.path}/{dir_name}"

    def write(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Publish the rows as Parquet and return a DataFrame backed by the written files."""
        version_dir = self.publish(rows.write.parquet, version)
        return self.spark.read.schema(rows.schema).parquet(version_dir)

    def read(self) -> DataFrame:
        """Read the latest version, for tables where each version is a full snapshot."""
        return self.spark.read.parquet(self.latest())

    def read_all(self) -> DataFrame:
        """Read all published versions, for append-only tables."""
        self._check_published()
        return self.spark.read.parquet(*self.versions().values())

    def _markers(self, version: int) -> str:
        return f"{self.path}/_published/{version:010d}"

    def _check_published(self) -> None:
        if not self.folder_of(0):
            raise FileNotFoundError(f"Nothing has been published in {self.path}.")
