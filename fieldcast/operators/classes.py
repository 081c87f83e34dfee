"""Label encoding between class names and the indices that a classifier trains on."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, desc, get, nullifzero

from fieldcast.functions.evaluation import constant_array
from fieldcast.operators.vocabulary import count_categories

# Every tree node stores a count per class; a much higher cardinality suggests the wrong label column.
MAX_CLASSES = 1000


@dataclass(frozen=True)
class ClassIndex:
    """The observed classes, ordered by descending frequency and then by code point."""

    names: tuple[str, ...]

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "ClassIndex":
        """Build the index from the column's non-null values."""
        return cls.from_counts(count_categories(df, [column]))

    @classmethod
    def from_counts(cls, counts_df: DataFrame) -> "ClassIndex":
        """Build the index from a DataFrame with a ``frequency`` per ``category``."""
        ranked_rows = counts_df.orderBy(desc("frequency"), "category").take(
            MAX_CLASSES + 1
        )
        if len(ranked_rows) > MAX_CLASSES:
            raise ValueError(f"The label has more than {MAX_CLASSES} classes.")
        return cls(tuple(row["category"] for row in ranked_rows))

    def index_of(self, name: Column) -> Column:
        """Return the index of a class name, or null for an unknown class."""
        return (
            nullifzero(array_position(self._listed(), name.cast("string"))).cast("int")
            - 1
        )

    def name_of(self, index: Column) -> Column:
        """Return the class name for an index or a classifier's prediction."""
        return get(self._listed(), index.cast("int"))

    def _listed(self) -> Column:
        return constant_array(self.names, "string")
