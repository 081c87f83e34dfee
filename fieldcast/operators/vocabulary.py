"""Frequency-ranked category indices.

A vocabulary is stored as a DataFrame and applied with joins. Spark's ``StringIndexer`` produces
the same indices, but collects all distinct values in one process regardless of cardinality.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    every,
    isnull,
    lit,
    map_from_arrays,
    raise_error,
    row_number,
    struct,
    when,
)

from fieldcast.functions.evaluation import constant_array
from fieldcast.operators.cardinality import unpivot_categories
from fieldcast.operators.lookup import (
    LOOKUP_KEY,
    LookupTable,
    fits_in_memory,
    estimate_lookup_bytes,
)
from fieldcast.operators.ranking import with_preceding_total
from fieldcast.operators.stages import FittedStage
from fieldcast.sources.files import read_json, write_json
from fieldcast.workspace import materialize

ENTRY_KEY = ["column_name", "category"]
ENTRY_SCHEMA = (
    "column_name string, category string, frequency bigint, category_index int"
)


class UnseenPolicy(StrEnum):
    """How to handle values that are null or were not seen during fitting."""

    ERROR = "error"
    SKIP = "skip"
    KEEP = "keep"
    NULL = "null"


def index_column(column: str) -> str:
    """Return the name of the index column for a categorical column."""
    return f"{column}_index"


def lookup_by_column_name(mapping: Mapping[str, int]) -> Column:
    """Look up each row's ``column_name`` in ``mapping``."""
    names = constant_array(mapping, "string")
    values = constant_array(mapping.values(), "int")
    return map_from_arrays(names, values)[col("column_name")]


@dataclass(frozen=True)
class Vocabulary:
    """Each column's non-null values, indexed from 0 by descending frequency, then by code point.

    ``sizes`` holds each column's cardinality and ``size_bytes`` its estimated memory footprint.
    """

    entries: DataFrame
    sizes: Mapping[str, int]
    size_bytes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Fit a vocabulary for all given columns in a single pass over the data."""
        return cls.from_counts(count_categories(df, columns), columns)

    @classmethod
    def from_counts(cls, counts_df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Rank ``column_name, category, frequency`` rows, preserving any extra columns."""
        unranked = cls._measured(counts_df, columns)
        order = [desc("frequency"), asc("category")]
        if unranked.is_small:
            rank = (
                row_number().over(Window.partitionBy("column_name").orderBy(*order)) - 1
            )
            ranked_df = unranked.entries.coalesce(1).withColumn("category_index", rank)
        else:
            ranked_df = with_preceding_total(
                unranked.entries,
                "rank",
                weight=lit(1),
                order=order,
                within=["column_name"],
            ).select(
                *counts_df.columns, col("rank").cast("int").alias("category_index")
            )
        return replace(unranked, entries=ranked_df)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Vocabulary":
        """Load a saved vocabulary."""
        entries_df = spark.read.schema(ENTRY_SCHEMA).parquet(f"{folder}/entries")
        return cls(entries_df, **read_json(spark, f"{folder}/sizes.json"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the vocabulary to a new folder."""
        self.entries.write.parquet(f"{folder}/entries")
        sizes = {"sizes": self.sizes, "size_bytes": self.size_bytes}
        write_json(spark, f"{folder}/sizes.json", sizes)

    @property
    def columns(self) -> list[str]:
        """The indexed columns."""
        return list(self.sizes)

    @property
    def is_small(self) -> bool:
        """Whether the whole vocabulary is small enough to broadcast."""
        return fits_in_memory(self.entries.sparkSession, sum(self.size_bytes.values()))

    def index(
        self,
        df: DataFrame,
        on_unseen: UnseenPolicy = UnseenPolicy.ERROR,
        output: Callable[[str], str] = index_column,
    ) -> DataFrame:
        """Add an index column for each vocabulary column, named ``<column>_index`` by default.

        A null or unseen value fails the job (``ERROR``), drops its row (``SKIP``), gets an index
        equal to the column's vocabulary size (``KEEP``), or gets a null index (``NULL``).
        """
        on_unseen, output_cols = UnseenPolicy(on_unseen), {
            c: output(c) for c in self.columns
        }
        df = df.drop(*output_cols.values())
        for column, name in output_cols.items():
            df = self._indices(column, name).attach(df, col(column).cast("string"))
        if on_unseen is UnseenPolicy.NULL:
            return df
        if on_unseen is UnseenPolicy.SKIP:
            return df.dropna(subset=list(output_cols.values()))

        def handle_unseen(column: str) -> Column:
            keep_unseen = on_unseen is UnseenPolicy.KEEP
            return (
                lit(self.sizes[column])
                if keep_unseen
                else raise_error(_unseen_error_message(column))
            )

        return df.withColumns(
            {name: coalesce(name, handle_unseen(c)) for c, name in output_cols.items()}
        )

    def unknown(self, categories_df: DataFrame) -> DataFrame:
        """Return the rows whose ``(column_name, category)`` pair is not in the vocabulary."""
        join_key = struct(*ENTRY_KEY)
        known_df = self.entries.select(
            join_key.alias(LOOKUP_KEY), lit(True).alias("_known")
        )
        joined_df = LookupTable(known_df, sum(self.size_bytes.values())).attach(
            categories_df, join_key
        )
        return joined_df.where(isnull("_known")).drop("_known")

    def extended(self, df: DataFrame) -> "Vocabulary":
        """Return a new vocabulary with the category counts from ``df`` merged in.

        Existing values keep their indices; new values get the next available ones.
        """
        batch_counts_df = count_categories(df, self.columns)
        merged_df = materialize(
            self.entries.unionByName(batch_counts_df, allowMissingColumns=True)
            .groupBy(ENTRY_KEY)
            .agg(
                F.sum("frequency").alias("frequency"),
                F.max("category_index").alias("category_index"),
            )
        )
        is_known = col("category_index").isNotNull()
        additions = Vocabulary.from_counts(
            merged_df.where(~is_known).drop("category_index"), self.columns
        )
        offset_index = col("category_index") + lookup_by_column_name(self.sizes)
        entries_df = merged_df.where(is_known).unionByName(
            additions.entries.withColumn("category_index", offset_index)
        )
        return Vocabulary(
            entries_df,
            {
                column: size + additions.sizes[column]
                for column, size in self.sizes.items()
            },
            {
                column: size + additions.size_bytes[column]
                for column, size in self.size_bytes.items()
            },
        )

    @classmethod
    def _measured(cls, counts_df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        materialized_df = materialize(counts_df)
        sizes = dict.fromkeys(columns, 0)
        size_bytes = dict.fromkeys(columns, 0)
        stats_df = materialized_df.groupBy("column_name").agg(
            count("*"), estimate_lookup_bytes(col("category"))
        )
        for column, cardinality, estimated_bytes in stats_df.collect():
            sizes[column], size_bytes[column] = cardinality, estimated_bytes
        return cls(materialized_df, sizes, size_bytes)

    def _indices(self, column: str, output_col: str) -> LookupTable:
        entries_df = self.entries.where(col("column_name") == column)
        lookup_df = entries_df.select("category", "category_index").toDF(
            LOOKUP_KEY, output_col
        )
        return LookupTable(lookup_df, self.size_bytes[column])


class CategoryIndexer(Estimator):
    """Fits a :class:`Vocabulary` as a stage of a ``pyspark.ml`` pipeline."""

    def __init__(
        self, columns: Sequence[str], on_unseen: UnseenPolicy = UnseenPolicy.ERROR
    ) -> None:
        super().__init__()
        self.columns = columns
        self.on_unseen = on_unseen

    def _fit(self, dataset: DataFrame) -> "CategoryIndexModel":
        return CategoryIndexModel(Vocabulary.fit(dataset, self.columns), self.on_unseen)


class CategoryIndexModel(FittedStage):
    """A pipeline stage that applies a fitted vocabulary. Fitting the pipeline never refits it."""

    def __init__(
        self, vocabulary: Vocabulary, on_unseen: UnseenPolicy = UnseenPolicy.ERROR
    ) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.on_unseen = on_unseen

    @classmethod
    def load_state(cls, spark: SparkSession, folder: str) -> "CategoryIndexModel":
        return cls(
            Vocabulary.load(spark, folder), read_json(spark, f"{folder}/on_unseen.json")
        )

    def save_state(self, spark: SparkSession, folder: str) -> None:
        self.vocabulary.save(spark, folder)
        write_json(spark, f"{folder}/on_unseen.json", self.on_unseen)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.vocabulary.index(dataset, self.on_unseen)


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``frequency`` of every non-null ``category`` in each column."""
    unpivoted_df = unpivot_categories(df, columns).where(col("category").isNotNull())
    return unpivoted_df.groupBy(ENTRY_KEY).agg(count("*").alias("frequency"))


def compare_union_vocabulary(
    history_df: DataFrame, live_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each category's counts and its index when fitted on the union vs. history alone."""
    counts_df = (
        _union_category_values(history_df, live_df, columns)
        .where(col("category").isNotNull())
        .groupBy(ENTRY_KEY)
        .agg(
            count_if(~col("is_new")).alias("history_rows"),
            count_if("is_new").alias("live_rows"),
        )
    )

    def add_index(
        entries_df: DataFrame, frequency: Column, output_col: str
    ) -> DataFrame:
        vocabulary = Vocabulary.from_counts(
            entries_df.withColumn("frequency", frequency), columns
        )
        index = when(col("frequency") > 0, col("category_index"))
        return vocabulary.entries.select(*entries_df.columns, index.alias(output_col))

    union_indexed_df = add_index(
        counts_df, col("history_rows") + col("live_rows"), "union_index"
    )
    return add_index(union_indexed_df, col("history_rows"), "history_index")


def find_rejected_categories(
    history_df: DataFrame, new_df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Find the values in ``new_df`` that an indexer fitted on ``history_df`` would reject.

    Returns each value's ``reason``, row count (``rows``) and minimum key (``first_key``) without
    fitting an indexer.
    """
    is_missing = col("category").isNull()
    return (
        _union_category_values(history_df, new_df, columns, keep=[key])
        .groupBy(ENTRY_KEY)
        .agg(
            count_if("is_new").alias("rows"),
            every("is_new").alias("is_unseen"),
            F.min(key).alias("first_key"),
        )
        .where((col("rows") > 0) & (is_missing | col("is_unseen")))
        .select(
            *ENTRY_KEY,
            when(is_missing, "missing").otherwise("unseen").alias("reason"),
            "rows",
            "first_key",
        )
    )


def _union_category_values(
    history_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    history_values_df = unpivot_categories(history_df, columns).withColumn(
        "is_new", lit(False)
    )
    new_values_df = unpivot_categories(new_df, columns, keep).withColumn(
        "is_new", lit(True)
    )
    return history_values_df.unionByName(new_values_df, allowMissingColumns=True)


def _unseen_error_message(column: str) -> Column:
    value = coalesce(concat(lit("'"), col(column), lit("'")), lit("null"))
    return concat(lit(f"The index of {column} has no entry for "), value)
