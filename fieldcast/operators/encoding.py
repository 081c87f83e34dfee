"""Encoding of input columns into a model's feature vector."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from enum import StrEnum
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, least, lit, struct, zeroifnull

from fieldcast.columns import FEATURES, HAS_UNSEEN, INDEXED_FEATURES, UNSEEN_VALUES
from fieldcast.functions.vectors import (
    class_metadata,
    dense_vector,
    slot_metadata,
    sparse_vector,
)
from fieldcast.operators.cleaning import ColumnRoles, fill_categories
from fieldcast.operators.slot_index import MAX_CATEGORIES, SlotIndex
from fieldcast.operators.stages import FittedStage
from fieldcast.operators.vocabulary import UnseenPolicy, Vocabulary
from fieldcast.sources.files import read_json, write_json

# Compact equivalent of the feature vector: a struct of each feature's value or index as a double.
FEATURE_VALUES = "_feature_values"


class Encoding(StrEnum):
    """Encoding strategy for categorical features.

    ``INDEXED``: one categorical slot per column. Unseen values share the index after the last.
    ``ONE_HOT``: k - 1 slots for k values. The rarest value and unseen values encode as all zeros.
    ``VECTOR_INDEX``: like ``INDEXED``, but cardinality alone determines whether a slot is
    categorical, even for numeric columns.
    """

    INDEXED = "indexed"
    ONE_HOT = "one_hot"
    VECTOR_INDEX = "vector_index"


class Assembler(FittedStage):
    """A pipeline stage that assembles numeric and boolean columns into the ``features`` array."""

    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__()
        self.columns = columns

    @classmethod
    def load_state(cls, spark: SparkSession, path: str) -> "Assembler":
        return cls(read_json(spark, f"{path}/columns.json"))

    def save_state(self, spark: SparkSession, path: str) -> None:
        write_json(spark, f"{path}/columns.json", self.columns)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(FEATURES, dense_vector(self.columns))


class FeatureEncoder(FittedStage):
    """A fitted encoder that adds the ``features`` and ``unseen_values`` columns.

    :meth:`encode` returns the features as native Spark SQL types, and ``transform`` as a vector for
    any ``pyspark.ml`` estimator. ``unseen_values`` counts each row's out-of-vocabulary categories.
    Numeric nulls are treated as zero, and categorical nulls as the placeholder.

    Categorical slots reserve an extra index for unseen values unless ``is_closed`` is set. A closed
    encoder declares exactly the values it was fitted on and fails on any other.
    """

    def __init__(
        self,
        roles: ColumnRoles,
        encoding: Encoding,
        vocabulary: Vocabulary,
        slot_index: SlotIndex | None = None,
        *,
        is_closed: bool = False,
    ) -> None:
        super().__init__()
        self.roles = roles
        self.encoding = Encoding(encoding)
        self.vocabulary = vocabulary
        self.slot_index = slot_index
        self.is_closed = is_closed

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        roles: ColumnRoles,
        encoding: Encoding,
        max_categories: int = MAX_CATEGORIES,
        *,
        is_closed: bool = False,
        vocabulary: Vocabulary | None = None,
    ) -> "FeatureEncoder":
        """Fit the encoder on ``df``, skipping category counting if ``vocabulary`` is provided.

        ``max_categories`` applies to ``VECTOR_INDEX`` only.
        """
        if vocabulary is None:
            vocabulary = Vocabulary.fit(
                fill_categories(df, roles.categories), roles.categories
            )
        encoder = cls(roles, encoding, vocabulary, is_closed=is_closed)
        if encoder.encoding is Encoding.VECTOR_INDEX:
            assembled_df = encoder._with_plain_vectors(encoder._with_indices(df))
            size, on_unseen = encoder.size, encoder._on_unseen
            encoder.slot_index = SlotIndex.fit(
                assembled_df, size, max_categories, on_unseen
            )
        return encoder

    @classmethod
    def load_state(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        config = read_json(spark, f"{path}/layout.json")
        vocabulary = Vocabulary.load(spark, f"{path}/vocabulary")
        roles = ColumnRoles(**config["roles"])
        encoder = cls(
            roles, config["encoding"], vocabulary, is_closed=config["is_closed"]
        )
        if encoder.encoding is Encoding.VECTOR_INDEX:
            encoder.slot_index = SlotIndex.load_state(spark, path)
        return encoder

    def save_state(self, spark: SparkSession, path: str) -> None:
        self.vocabulary.save(spark, f"{path}/vocabulary")
        if self.slot_index:
            self.slot_index.save_state(spark, path)
        config = dict(
            roles=asdict(self.roles), encoding=self.encoding, is_closed=self.is_closed
        )
        write_json(spark, f"{path}/layout.json", config)

    @property
    def slots(self) -> dict[str, range]:
        """The slot range of each feature, in vector order."""
        widths = dict.fromkeys(self.roles.features, 1)
        if self.encoding is Encoding.ONE_HOT:
            widths.update(
                {c: max(size - 1, 0) for c, size in self.vocabulary.sizes.items()}
            )
        end_offsets = accumulate(widths.values())
        return {
            c: range(end - widths[c], end)
            for c, end in zip(widths, end_offsets, strict=True)
        }

    @property
    def size(self) -> int:
        """The length of the feature vector."""
        return sum(map(len, self.slots.values()))

    @property
    def arities(self) -> dict[int, int]:
        """The cardinality of each categorical slot, including any index reserved for unseen values."""
        num_reserved = 0 if self.is_closed else 1
        if self.encoding is Encoding.INDEXED:
            return {
                self.slots[c].start: size + num_reserved
                for c, size in self.vocabulary.sizes.items()
            }
        if self.encoding is Encoding.VECTOR_INDEX:
            return {
                slot: len(values) + num_reserved
                for slot, values in self.slot_index.levels.items()
            }
        # One-hot slots are not marked categorical: numeric slots allow the same single split, and
        # Spark's trees aggregate numeric features several times faster than categorical ones.
        return {}

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the features as an array of doubles or, if one-hot, as a sparse vector struct."""
        indexed_df = self.look_up(df)
        return self._finished(
            self._with_plain_vectors(indexed_df) if self._is_one_hot else indexed_df
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Run all lookup joins, the first step of ``transform``. The output rows are still narrow."""
        indexed_df = self._with_indices(df)
        if not self._is_one_hot:
            indexed_df = self._with_plain_vectors(indexed_df)
        if self.slot_index:
            slot_indexed_df = self.slot_index.transform(indexed_df)
            indexed_df = slot_indexed_df.drop(FEATURES, HAS_UNSEEN).withColumnRenamed(
                INDEXED_FEATURES, FEATURES
            )
        return indexed_df

    def with_ml_vectors(self, indexed_df: DataFrame) -> DataFrame:
        """Build each row's ``pyspark.ml`` vector, the second step of ``transform``."""
        if self._is_one_hot:
            return self._finished(self._with_one_hot_vectors(indexed_df, self._value))
        return self._finished(
            indexed_df.withColumn(FEATURES, array_to_vector(col(FEATURES)))
        )

    def feature_values(self) -> Column:
        """Build ``FEATURE_VALUES`` from :meth:`look_up` output, skipping features with no slots."""

        def build_field(column: str, slots: range) -> Column:
            value = (
                col(FEATURES)[slots.start] if self.slot_index else self._value(column)
            )
            if self._is_one_hot and column in self.roles.categories:
                # Unseen values encode as all zeros, the same as the last category.
                value = least(value, lit(len(slots)))
            return value.cast("double").alias(_slot_field_name(slots.start))

        return struct(
            *(
                build_field(column, slots)
                for column, slots in self.slots.items()
                if slots
            )
        )

    def with_vectors_of_values(self, df: DataFrame) -> DataFrame:
        """Add the ``pyspark.ml`` vector, reconstructed from ``FEATURE_VALUES`` alone."""

        def get_value(column: str) -> Column:
            return col(FEATURE_VALUES)[_slot_field_name(self.slots[column].start)]

        if self._is_one_hot:
            return self._finished(self._with_one_hot_vectors(df, get_value))
        feature_array = dense_vector(map(get_value, self.roles.features))
        return self.with_ml_vectors(df.withColumn(FEATURES, feature_array))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_ml_vectors(self.look_up(dataset))

    @property
    def _is_one_hot(self) -> bool:
        return self.encoding is Encoding.ONE_HOT

    @property
    def _on_unseen(self) -> UnseenPolicy:
        return UnseenPolicy.ERROR if self.is_closed else UnseenPolicy.KEEP

    def _value(self, column: str) -> Column:
        if column in self.roles.categories:
            return col(_index(column))
        return zeroifnull(col(column).cast("double"))

    def _with_indices(self, df: DataFrame) -> DataFrame:
        vocab_sizes = self.vocabulary.sizes
        indexed_df = self.vocabulary.index(
            fill_categories(df, vocab_sizes), self._on_unseen, _index
        )
        unseen_flags = [
            (self._value(column) == size).cast("int")
            for column, size in vocab_sizes.items()
        ]
        return indexed_df.withColumn(UNSEEN_VALUES, sum(unseen_flags, lit(0)))

    def _with_plain_vectors(self, indexed_df: DataFrame) -> DataFrame:
        if not self._is_one_hot:
            return indexed_df.withColumn(
                FEATURES, dense_vector(map(self._value, self.roles.features))
            )
        elements = []
        for column, slots in self.slots.items():
            value = self._value(column)
            if column in self.roles.categories:
                elements.append(
                    (value + slots.start, (value < len(slots)).cast("double"))
                )
            else:
                elements.append((slots.start, value))
        return indexed_df.withColumn(FEATURES, sparse_vector(self.size, elements))

    def _with_one_hot_vectors(
        self, indexed_df: DataFrame, get_value: Callable[[str], Column]
    ) -> DataFrame:
        """Build one-hot vectors, passing cardinalities as metadata so Spark's stages skip a data scan."""
        input_exprs, one_hot_columns = {}, {}
        for column, slots in self.slots.items():
            name, value = f"_slot_{slots.start}", get_value(column)
            if column not in self.roles.categories:
                input_exprs[name] = value.alias(name)
            elif slots:
                # Unseen values encode as all zeros, the same as the last category.
                index = least(value, lit(len(slots)))
                input_exprs[name] = index.alias(
                    name, metadata=class_metadata(len(slots) + 1)
                )
                one_hot_columns[name] = f"{name}_block"
        if not input_exprs:
            return indexed_df.withColumn(
                FEATURES, array_to_vector(array().cast("array<double>"))
            )
        df = indexed_df.drop(FEATURES).select("*", *input_exprs.values())
        if one_hot_columns:
            encoder = OneHotEncoder(
                inputCols=list(one_hot_columns),
                outputCols=list(one_hot_columns.values()),
            )
            df = encoder.fit(df).transform(df)
        assembler_inputs = [one_hot_columns.get(name, name) for name in input_exprs]
        assembler = VectorAssembler(
            inputCols=assembler_inputs, outputCol=FEATURES, handleInvalid="keep"
        )
        return assembler.transform(df).drop(*input_exprs, *one_hot_columns.values())

    def _finished(self, encoded_df: DataFrame) -> DataFrame:
        annotated_df = encoded_df.withMetadata(
            FEATURES, slot_metadata(self.size, self.arities)
        )
        return annotated_df.drop(*map(_index, self.roles.categories))


def has_unseen() -> Column:
    """Return a boolean column flagging encoded rows with an out-of-vocabulary category."""
    return (col(UNSEEN_VALUES) > 0).alias(HAS_UNSEEN)


def _slot_field_name(slot: int) -> str:
    return f"slot_{slot}"


def _index(column: str) -> str:
    return f"_{column}_index"
