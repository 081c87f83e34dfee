"""A persisted, incrementally updated vocabulary that keeps indices stable for trained models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fieldcast.functions.hashing import fingerprint
from fieldcast.operators.vocabulary import Vocabulary, lookup_by_column_name
from fieldcast.sources.files import read_json, write_json
from fieldcast.sources.versioned import VersionedFolder


@dataclass(frozen=True)
class VocabularyStore:
    """Versioned vocabulary storage. Each version holds the entries and a list of merged batches."""

    folder: VersionedFolder

    def fit(self, df: DataFrame, columns: Sequence[str]) -> None:
        """Fit and publish a new vocabulary, resetting the batch history."""
        vocabulary = Vocabulary.fit(df, columns)
        self._publish(vocabulary, {"fitted_sizes": vocabulary.sizes, "batches": []})

    def merge(self, batch_df: DataFrame, key: str) -> bool:
        """Merge a batch into the vocabulary and return whether it was applied.

        The batch is skipped if one with the same keys and values has already been merged.
        """
        history = read_json(self.folder.spark, f"{self.folder.latest()}/history.json")
        vocabulary = self.vocabulary()
        digest = batch_df.agg(fingerprint(key, *vocabulary.columns)).first()[0]
        if digest in history["batches"]:
            return False
        history["batches"].append(digest)
        self._publish(vocabulary.extended(batch_df), history)
        return True

    def vocabulary(self) -> Vocabulary:
        """Load the latest vocabulary for indexing rows."""
        return Vocabulary.load(self.folder.spark, self.folder.latest())

    def entries(self) -> DataFrame:
        """Return the stored entries. ``is_new`` flags those added after the initial fit."""
        return self.folder.spark.read.parquet(f"{self.folder.latest()}/entries")

    def _publish(self, vocabulary: Vocabulary, history: dict) -> None:
        is_new = col("category_index") >= lookup_by_column_name(history["fitted_sizes"])
        flagged_vocabulary = replace(
            vocabulary, entries=vocabulary.entries.withColumn("is_new", is_new)
        )

        def write_version(folder: str) -> None:
            flagged_vocabulary.save(self.folder.spark, folder)
            write_json(self.folder.spark, f"{folder}/history.json", history)

        self.folder.publish(write_version)
