"""Cardinality-based detection and indexing of the categorical slots in a numeric vector."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    format_string,
    get,
    lit,
    raise_error,
    rint,
    when,
)

from fieldcast.columns import FEATURES, HAS_UNSEEN, INDEXED_FEATURES
from fieldcast.functions.vectors import slot_metadata
from fieldcast.operators.stages import FittedStage
from fieldcast.operators.vocabulary import UnseenPolicy
from fieldcast.sources.files import read_json, write_json
from fieldcast.sources.tables import create_local_dataframe

# Maximum number of distinct values for a slot to be treated as categorical.
MAX_CATEGORIES = 1550


class SlotIndex(FittedStage):
    """A pipeline stage that reads the ``features`` array and adds ``indexed_features``.

    Values in categorical slots are replaced by their category index: zero first, then ascending.
    Other slots pass through unchanged. ``levels`` lists each categorical slot's values by index.

    An unseen value sets ``has_unseen``. Depending on ``on_unseen``, it fails the job (``ERROR``),
    drops the row (``SKIP``), maps to the next unused index (``KEEP``) or maps to null (``NULL``).
    """

    def __init__(
        self,
        size: int,
        levels: Mapping[int, Sequence[float]],
        on_unseen: UnseenPolicy = UnseenPolicy.ERROR,
    ) -> None:
        super().__init__()
        self.size = size
        self.levels = levels
        self.on_unseen = UnseenPolicy(on_unseen)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        size: int,
        max_categories: int = MAX_CATEGORIES,
        on_unseen: UnseenPolicy = UnseenPolicy.ERROR,
    ) -> "SlotIndex":
        """Find exact distinct values in one pass. Tasks stop collecting past ``max_categories``."""
        # Adding zero normalizes -0.0 to 0.0, so it does not count as a separate category.
        elements = array(*(get(FEATURES, slot) + 0.0 for slot in range(size)))
        vector = array_to_vector(elements).alias(
            FEATURES, metadata=slot_metadata(size, {})
        )
        vectors_df = df.select(vector)
        if vectors_df.isEmpty():
            return cls(size, {slot: [] for slot in range(size)}, on_unseen)
        indexer = VectorIndexer(
            inputCol=FEATURES, outputCol=INDEXED_FEATURES, maxCategories=max_categories
        ).fit(vectors_df)
        # Read all values from the output column's metadata; categoryMaps fetches them one by one.
        attrs = (
            indexer.transform(vectors_df)
            .schema[INDEXED_FEATURES]
            .metadata["ml_attr"]["attrs"]
        )
        categorical = attrs.get("nominal", []) + attrs.get("binary", [])
        levels = sorted(
            (attr["idx"], _sort_category_values(attr["vals"])) for attr in categorical
        )
        return cls(size, dict(levels), on_unseen)

    @classmethod
    def load_state(cls, spark: SparkSession, path: str) -> "SlotIndex":
        state = read_json(spark, f"{path}/slots.json")
        return cls(state["size"], dict(state["levels"]), state["on_unseen"])

    def save_state(self, spark: SparkSession, path: str) -> None:
        state = {
            "size": self.size,
            "levels": [*self.levels.items()],
            "on_unseen": self.on_unseen,
        }
        write_json(spark, f"{path}/slots.json", state)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        elements = [get(FEATURES, slot) for slot in range(self.size)]
        df, has_unseen = dataset, lit(False)
        for slot in self.levels:
            df = self._with_rank(df, slot, elements[slot])
            index = col(_rank(slot))
            unseen_index = lit(self._unseen_index(slot, elements[slot]))
            elements[slot] = coalesce(index, unseen_index)
            has_unseen |= index.isNull()
        indexed_df = df.withColumns(
            {INDEXED_FEATURES: array(*elements), HAS_UNSEEN: has_unseen}
        )
        indexed_df = indexed_df.drop(*map(_rank, self.levels))
        return (
            indexed_df.where(~col(HAS_UNSEEN))
            if self.on_unseen is UnseenPolicy.SKIP
            else indexed_df
        )

    def _with_rank(self, df: DataFrame, slot: int, value: Column) -> DataFrame:
        """Add the value's category index, or null. Already indexed slots skip the lookup join."""
        levels = self.levels[slot]
        if list(levels) == list(range(len(levels))):
            is_valid_index = value.between(0, len(levels) - 1) & (rint(value) == value)
            return df.withColumn(_rank(slot), when(is_valid_index, F.abs(value)))
        pairs = ((float(level), float(index)) for index, level in enumerate(levels))
        lookup_df = create_local_dataframe(
            df.sparkSession, pairs, f"_level double, {_rank(slot)} double"
        )
        # Safe to broadcast: the levels are already on the driver and capped by max_categories.
        return df.join(broadcast(lookup_df), value == col("_level"), "left").drop(
            "_level"
        )

    def _unseen_index(self, slot: int, value: Column) -> Column | int | None:
        if self.on_unseen is UnseenPolicy.ERROR:
            return raise_error(format_string(f"Slot {slot} has no index for %s", value))
        return len(self.levels[slot]) if self.on_unseen is UnseenPolicy.KEEP else None


def _rank(slot: int) -> str:
    return f"_rank_{slot}"


def _sort_category_values(values: list[str]) -> list[float]:
    numbers = map(float, values)
    return sorted(numbers, key=lambda x: (math.isnan(x), x != 0, x))
