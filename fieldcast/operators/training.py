"""Data preparation and training for Spark's random forests and gradient-boosted trees.

Every fit reads all rows with their exact values. Spark ML stores every slot and per-tree sample
count for each row, which exhausts memory, so forests on large datasets train on aggregated cells.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from threading import Lock

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, lit, zeroifnull

from fieldcast.columns import FEATURES, LABEL, UNSEEN_VALUES, WEIGHT
from fieldcast.concurrency import map_concurrently, ensure_min_partitions
from fieldcast.functions.vectors import class_metadata
from fieldcast.operators.cell_forests import GrownGroves, can_fit_on_cells, fit_on_cells
from fieldcast.operators.cells import BLOCK_ROWS, Cells, aggregate_into_cells
from fieldcast.operators.classes import ClassIndex
from fieldcast.operators.cleaning import ColumnRoles, fill_categories
from fieldcast.operators.encoding import FEATURE_VALUES, Encoding, FeatureEncoder
from fieldcast.operators.trees import TreeModel, class_count, flatten
from fieldcast.operators.vocabulary import Vocabulary, count_categories
from fieldcast.workspace import materialize, materialize_as_parquet

# During training, Spark uses four bytes per slot per row, plus up to about this much per row for
# object headers and the sample counts of 100 trees. Partitions are sized for that footprint.
ROW_OVERHEAD_BYTES = 900
TARGET_PARTITION_BYTES = 256 * 2**20
# Use this many partitions even if the data would fit in fewer, unless that would leave too few
# rows per partition.
TARGET_PARALLELISM = 8
MIN_PARTITION_ROWS = 500
# Each tree level triggers an all-to-all shuffle, so the partition count is capped.
# Past the cap, partitions get larger and Spark spills to disk as needed.
MAX_PARTITIONS = 20_000

# Use one subforest for every this many histogram cells per feature at the deepest tree level.
CELLS_PER_SUBFOREST = 2**15
# Each subforest recomputes its bins and re-bins the rows, which is not worth it for a few trees.
MIN_SUBFOREST_TREES = 10
MAX_SUBFORESTS = 4
MAX_CONCURRENT_FITS = 4
# Minimum row count for training a forest on aggregated cells.
MIN_ROWS_FOR_CELLS = 100_000


@dataclass(frozen=True)
class TrainingSet:
    """Training data whose ``points`` have a unique ``key``, a ``label`` and encoded ``features``.

    Bootstrap sampling depends on row position, so the points are partitioned and sorted by key,
    then materialized in the shared directory once for all splits and fits. The same data and seed
    then produce the same trees, regardless of input partitioning or task retries.

    Cell-based training needs neither row order nor vectors, so large datasets for forests are
    stored as plain columns, and only sorted by key or vectorized on demand. For a single fit they
    are not materialized at all, since its two passes are cheaper than writing a copy.
    """

    encoder: FeatureEncoder
    classes: ClassIndex | None
    key: str
    points: DataFrame
    partitions: int
    is_placed: bool = True
    known_size: int | None = None
    _cells: dict[tuple[int, int], Cells] = field(
        default_factory=dict, init=False, compare=False
    )
    _cells_lock: Lock = field(default_factory=Lock, init=False, compare=False)

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        encoder: FeatureEncoder,
        *,
        key: str,
        label: str,
        classes: ClassIndex | None = None,
        keep: Sequence[str] = (),
        size: int | None = None,
        for_forests: bool = False,
        single_fit: bool = False,
    ) -> "TrainingSet":
        """Encode and materialize rows with the ``keep`` columns. Pass ``size`` to skip a count."""
        passthrough_cols = list(dict.fromkeys([key, *keep]))
        input_cols = dict.fromkeys([*passthrough_cols, *encoder.roles.features])
        size = rows.count() if size is None else size
        num_partitions = _choose_partition_count(size, encoder.size)
        labeled_df = rows.select(*input_cols, _encode_label(label, classes))
        if for_forests and encoder.size and size >= MIN_ROWS_FOR_CELLS:
            indexed_df = encoder.look_up(ensure_min_partitions(labeled_df, key))
            values_df = indexed_df.select(
                *passthrough_cols, LABEL, encoder.feature_values().alias(FEATURE_VALUES)
            )
            if not single_fit:
                values_df = materialize_as_parquet(values_df, "points")
            train_df = encoder.with_vectors_of_values(values_df)
            return cls(
                encoder,
                classes,
                key,
                train_df,
                num_partitions,
                is_placed=False,
                known_size=size,
            )
        # Repartition and sort after the encoder's joins, since Spark drops a sort below a join.
        indexed_df = encoder.look_up(labeled_df)
        train_df = encoder.with_ml_vectors(
            _repartition_and_sort(indexed_df.drop(UNSEEN_VALUES), key, num_partitions)
        )
        materialized_df = materialize(
            train_df.select(*passthrough_cols, LABEL, FEATURES)
        )
        return cls(encoder, classes, key, materialized_df, num_partitions)

    @classmethod
    def for_classifier(
        cls,
        rows: DataFrame,
        roles: ColumnRoles,
        encoding: Encoding,
        *,
        key: str,
        label: str,
        keep: Sequence[str] = (),
        single_fit: bool = False,
    ) -> "TrainingSet":
        """Build a training set from fully labeled rows, fitting classes and categories on them.

        Category counts, class counts and the total row count come from a single pass.
        """
        rows = fill_categories(rows, roles.categories)
        counts_df = materialize(count_categories(rows, [*roles.categories, label]))
        is_label = col("column_name") == label
        vocabulary = Vocabulary.from_counts(
            counts_df.where(~is_label), roles.categories
        )
        return cls.build(
            rows,
            FeatureEncoder.fit(rows, roles, encoding, vocabulary=vocabulary),
            key=key,
            label=label,
            classes=ClassIndex.from_counts(counts_df.where(is_label)),
            keep=keep,
            size=counts_df.where(is_label)
            .agg(zeroifnull(F.sum("frequency")))
            .first()[0],
            for_forests=True,
            single_fit=single_fit,
        )

    @cached_property
    def size(self) -> int:
        """The number of training rows."""
        return self.points.count() if self.known_size is None else self.known_size

    @property
    def concurrent_fits(self) -> int:
        """The number of concurrent fits: several if cores would be idle, otherwise one."""
        num_cores = self.points.sparkSession.sparkContext.defaultParallelism
        return max(
            1,
            min(
                MAX_CONCURRENT_FITS, MAX_CONCURRENT_FITS * num_cores // self.partitions
            ),
        )

    def uses_cells(self, estimator: Estimator) -> bool:
        """Return whether the estimator would be trained on cells rather than by Spark ML."""
        is_supported = self.encoder.size > 0 and can_fit_on_cells(estimator)
        matches_label_type = bool(self.classes) == estimator.hasParam("probabilityCol")
        return is_supported and matches_label_type and self.size >= MIN_ROWS_FOR_CELLS

    def where(self, condition: Column) -> "TrainingSet":
        """Return a filtered view of the training set without copying the data."""
        return replace(self, points=self.points.where(condition), known_size=None)

    def labelled_by(self, column: str) -> "TrainingSet":
        """Return a view, not a copy, that uses a passthrough column as the regression label."""
        return replace(
            self,
            classes=None,
            points=self.points.withColumn(LABEL, _encode_label(column)),
        )

    def split(self, is_held_out: Column) -> tuple["TrainingSet", "TrainingSet"]:
        """Split into training and holdout sets. The condition must never be null."""
        return self.where(~is_held_out), self.where(is_held_out)

    def fit(self, estimator: Estimator) -> TreeModel:
        """Fit the estimator, increasing ``maxBins`` if a categorical feature requires it."""
        if not self.uses_cells(estimator):
            return TreeModel(self.encoder, self._grow(estimator), self.classes)
        subforests = self._grow_on_cells(estimator)
        flat_forest = flatten(subforests.nodes, self.encoder, self.classes)
        return TreeModel(self.encoder, subforests, self.classes, flat_forest)

    def predicted_by(self, model: TreeModel) -> DataFrame:
        """Return the points with the model's predictions added.

        Each task must first deserialize all trees, so a model with several subforests uses fewer
        tasks. For a flat forest, the task count depends on cores and row count, not on row width.
        """
        num_tasks = math.ceil(self.partitions / max(len(model.groves), 1))
        if model.flat:
            num_cores = self.points.sparkSession.sparkContext.defaultParallelism
            num_tasks = max(num_cores, math.ceil(self.size / BLOCK_ROWS))
        return model.predict(self.points.coalesce(num_tasks))

    def _grow_on_cells(self, estimator: Estimator) -> GrownGroves:
        """Fit on cells, which are cached by bin count and seed for forests of any size."""
        max_bins = max([estimator.getMaxBins(), *self.encoder.arities.values()])
        seed = estimator.getSeed()
        with self._cells_lock:
            if (max_bins, seed) not in self._cells:
                params = {
                    "key": self.key,
                    "size": self.size,
                    "max_bins": max_bins,
                    "seed": seed,
                }
                self._cells[max_bins, seed] = aggregate_into_cells(
                    self.points, self.encoder, **params
                )
        subforests = [
            subforest.setMaxBins(max_bins)
            for subforest in _split_into_subforests(estimator)
        ]
        return fit_on_cells(
            self._cells[max_bins, seed], subforests, class_count(self.classes)
        )

    def _grow(self, estimator: Estimator) -> list[Model]:
        max_arity = max([1, *self.encoder.arities.values()])
        capped_count = self.points.select(lit(True)).limit(max_arity).toArrow().num_rows
        if not capped_count:
            return []
        subforests, df = _split_into_subforests(estimator), self.points.select(
            self.key, LABEL, FEATURES
        )
        if len(subforests) > 1 or not self.is_placed:
            df = materialize(
                _repartition_and_sort(
                    df, self.key, math.ceil(self.partitions / len(subforests))
                )
            )
        params = {"maxBins": max(estimator.getMaxBins(), max_arity)}
        # Spark rejects a feature with more categories than there are rows. Work around this by
        # replicating each row, with weights that sum to 1 across its copies.
        if (num_copies := math.ceil(max_arity / capped_count)) > 1:
            df = df.withColumn(
                WEIGHT, explode(array_repeat(lit(1 / num_copies), num_copies))
            )
            params["weightCol"] = WEIGHT

        def fit_subforest(subforest: Estimator) -> Model:
            model = subforest.setParams(**params).fit(df)
            # The data used later for evaluation has no weight column.
            model.clear(model.weightCol)
            return model

        return map_concurrently(df.sparkSession, fit_subforest, subforests)


def _encode_label(label: str, classes: ClassIndex | None = None) -> Column:
    if not classes:
        return col(label).cast("double").alias(LABEL)
    # Class metadata saves Spark a scan and preserves classes that are missing from a fold.
    metadata = class_metadata(class_count(classes))
    return classes.index_of(col(label)).cast("double").alias(LABEL, metadata=metadata)


def _choose_partition_count(rows: int, num_slots: int) -> int:
    min_for_memory = math.ceil(
        rows * (4 * num_slots + ROW_OVERHEAD_BYTES) / TARGET_PARTITION_BYTES
    )
    min_for_parallelism = min(TARGET_PARALLELISM, rows // MIN_PARTITION_ROWS)
    return min(max(1, min_for_memory, min_for_parallelism), MAX_PARTITIONS)


def _repartition_and_sort(rows: DataFrame, key: str, num_partitions: int) -> DataFrame:
    return rows.repartition(num_partitions, key).sortWithinPartitions(key)


def _split_into_subforests(estimator: Estimator) -> list[Estimator]:
    """Split a deep forest with many bins into smaller subforests to reduce shuffle volume.

    Each partition builds and shuffles a histogram for every node of every tree. Training n
    subforests, each on all rows in 1/n as many partitions, keeps the same parallelism but shuffles
    only 1/n of the histograms. The subforests and their seeds depend only on the estimator params.
    """
    if not estimator.hasParam("numTrees"):
        return [estimator.copy()]
    num_trees = estimator.getNumTrees()
    num_cells = 2 ** estimator.getMaxDepth() * estimator.getMaxBins()
    num_subforests = max(
        1,
        min(
            num_cells // CELLS_PER_SUBFOREST,
            num_trees // MIN_SUBFOREST_TREES,
            MAX_SUBFORESTS,
        ),
    )
    # Spark adds the partition index to the seed, so consecutive seeds would share random streams.
    seeds = (estimator.getSeed() + i * MAX_PARTITIONS for i in range(num_subforests))
    return [
        estimator.copy().setNumTrees((num_trees + i) // num_subforests).setSeed(seed)
        for i, seed in enumerate(seeds)
    ]
