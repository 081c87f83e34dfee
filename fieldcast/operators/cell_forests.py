"""Random forest training on aggregated cells, with one Spark job per tree level.

Each task builds histograms for one block of cells. The histograms are shuffled by tree ID, and the
task that merges them splits the tree's nodes. Only the trees are collected to the driver.

Binning, sampling, split selection and pruning follow Spark ML, and the result is a Spark ML model.
The random draws differ, however, so the same seed produces different trees than in Spark ML.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, classification, regression
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import SparkSession
from pyspark.sql.functions import struct

from fieldcast.concurrency import map_concurrently
from fieldcast.operators.cells import CATEGORY, NUMBER, Cells
from fieldcast.operators.histograms import (
    ROOT,
    CellBlock,
    Splitter,
    Tree,
    left_categories,
)
from fieldcast.sources.tables import create_local_dataframe
from fieldcast.workspace import new_scratch_path

# Maps each forest estimator to its ensemble model class and decision tree model class.
FOREST_MODELS = {
    classification.RandomForestClassifier: (
        classification.RandomForestClassificationModel,
        classification.DecisionTreeClassificationModel,
    ),
    regression.RandomForestRegressor: (
        regression.RandomForestRegressionModel,
        regression.DecisionTreeRegressionModel,
    ),
}
# Params that may differ from Spark's defaults.
CONFIGURABLE_PARAMS = {
    "numTrees",
    "maxDepth",
    "maxBins",
    "seed",
    "bootstrap",
    "cacheNodeIds",
}

# Node schema of Spark's saved tree ensembles, with the split flattened into the last three columns.
NODE_COLUMNS = {
    "treeID": pa.int32(),
    "id": pa.int32(),
    "prediction": pa.float64(),
    "impurity": pa.float64(),
    "impurityStats": pa.list_(pa.float64()),
    "rawCount": pa.int64(),
    "gain": pa.float64(),
    "leftChild": pa.int32(),
    "rightChild": pa.int32(),
    "featureIndex": pa.int32(),
    "leftCategoriesOrThreshold": pa.list_(pa.float64()),
    "numCategories": pa.int32(),
}


@dataclass(frozen=True)
class GrownGroves(Sequence):
    """``pyspark.ml`` models built lazily from the trained ``nodes``. Scoring does not need them."""

    spark: SparkSession
    estimators: Sequence[Estimator]
    splitter: Splitter
    nodes: Sequence[pa.Table]

    def __len__(self) -> int:
        return len(self.nodes)

    def __getitem__(self, number: int) -> Model:
        return self._models[number]

    @cached_property
    def _models(self) -> list[Model]:
        def build_model(number: int) -> Model:
            return _to_spark_model(
                self.spark, self.estimators[number], self.splitter, self.nodes[number]
            )

        return map_concurrently(self.spark, build_model, range(len(self)))


def can_fit_on_cells(estimator: Estimator) -> bool:
    """Return whether the estimator is a random forest whose params are all supported."""
    if type(estimator) not in FOREST_MODELS or not estimator.getMaxDepth():
        return False
    defaults = {
        param.name: value
        for param, value in type(estimator)().extractParamMap().items()
    }
    return all(
        param.name in CONFIGURABLE_PARAMS or value == defaults.get(param.name)
        for param, value in estimator.extractParamMap().items()
    )


def fit_on_cells(
    cells: Cells, estimators: Sequence[Estimator], num_classes: int
) -> GrownGroves:
    """Fit all subforests of one forest in shared passes. ``num_classes`` is 0 for regression.

    A tree is deterministic given the cells and its seed, so a cached tree that an earlier forest
    trained to at least the same depth is truncated instead of retrained.
    """
    spark = cells.blocks.sparkSession
    first_estimator = estimators[0]
    subset_size = num_slots = cells.features[-1].slots.stop
    if first_estimator.getNumTrees() > 1:
        subset_size = math.ceil(math.sqrt(num_slots) if num_classes else num_slots / 3)
    splitter = Splitter(
        cells.features,
        num_classes,
        subset_size,
        first_estimator.getMaxDepth(),
        first_estimator.getMaxBins(),
    )
    tree_specs = [
        (estimator, tree_index)
        for estimator in estimators
        for tree_index in range(estimator.getNumTrees())
    ]
    seeds = [
        (estimator.getSeed() % 2**64, tree_index)
        for estimator, tree_index in tree_specs
    ]
    sampling_params = (subset_size, first_estimator.getBootstrap())
    reused_trees = {}
    active_trees = {}
    for tree_id, seed in enumerate(seeds):
        cached_depth, tree = cells.grown.get((seed, sampling_params), (0, None))
        if cached_depth >= splitter.max_depth:
            reused_trees[tree_id] = (
                Tree.from_bytes(tree).cut_back(splitter.max_depth).to_bytes()
            )
        else:
            active_trees[tree_id] = splitter.seedling(seed).to_bytes()
    trees = {}
    while active_trees:
        level_results = _next_level(
            cells, splitter, active_trees, first_estimator.getBootstrap()
        )
        trees = trees | {tree_id: tree for tree_id, tree, _ in level_results}
        active_trees = {
            tree_id: tree for tree_id, tree, is_growing in level_results if is_growing
        }
    for tree_id, tree in trees.items():
        cells.grown[seeds[tree_id], sampling_params] = splitter.max_depth, tree
    trees |= reused_trees

    def build_node_table(estimator: Estimator) -> pa.Table:
        rows = [
            (tree_index, *node)
            for tree_id, (tree_estimator, tree_index) in enumerate(tree_specs)
            if tree_estimator is estimator
            for node in _flatten_subtree(
                splitter, Tree.from_bytes(trees[tree_id]), ROOT, 0
            )
        ]
        return pa.table(list(zip(*rows, strict=True)), schema=pa.schema(NODE_COLUMNS))

    return GrownGroves(
        spark,
        estimators,
        splitter,
        [build_node_table(estimator) for estimator in estimators],
    )


def _next_level(
    cells: Cells, splitter: Splitter, trees: dict[int, bytes], bootstrap: bool
) -> list[tuple[int, bytes, bool]]:
    sc = cells.blocks.sparkSession.sparkContext
    broadcast_trees = sc.broadcast(trees)

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = CellBlock(
                *row.values(), splitter.features, splitter.classes, bootstrap
            )
            for tree_id, tree in broadcast_trees.value.items():
                histograms = block.histograms(Tree.from_bytes(tree))
                yield pa.record_batch(
                    {"id": [tree_id], "block": [block.number], "sums": [histograms]}
                )

    def split_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for tree_id, tree_rows in groupby(rows, itemgetter("id")):
            tree = Tree.from_bytes(broadcast_trees.value[tree_id])
            tree = splitter.deepened(tree, map(itemgetter("sums"), tree_rows))
            yield pa.record_batch(
                {
                    "id": [tree_id],
                    "tree": [tree.to_bytes()],
                    "is_growing": [bool(tree.undecided)],
                }
            )

    try:
        # Sum the blocks in a fixed order to keep floating-point results deterministic.
        return (
            cells.blocks.mapInArrow(
                compute_histograms, "id bigint, block bigint, sums binary"
            )
            .repartition(
                min(len(trees), 2 * cells.block_count, sc.defaultParallelism), "id"
            )
            .sortWithinPartitions("id", "block")
            .mapInArrow(split_nodes, "id bigint, tree binary, is_growing boolean")
            .collect()
        )
    finally:
        broadcast_trees.destroy()


def _to_spark_model(
    spark: SparkSession, estimator: Estimator, splitter: Splitter, node_table: pa.Table
) -> Model:
    """Write the trees in Spark ML's model format and load them, the only way to import trained trees."""
    (model_class, tree_class), path = FOREST_MODELS[type(estimator)], new_scratch_path(
        spark, "grove"
    )
    num_trees = estimator.getNumTrees()
    model_metadata = {
        "class": _jvm_class_name(model_class),
        "numFeatures": len(splitter.owners),
        "numClasses": splitter.classes,
        "numTrees": num_trees,
    }
    DefaultParamsWriter.saveMetadata(estimator, path, spark, model_metadata)

    tree_metadata = {
        "class": _jvm_class_name(tree_class),
        "timestamp": 0,
        "sparkVersion": spark.version,
        "paramMap": {
            "maxDepth": estimator.getMaxDepth(),
            "maxBins": estimator.getMaxBins(),
        },
        "defaultParamMap": {},
    }
    metadata_rows = [
        (i, json.dumps({**tree_metadata, "uid": f"tree_{i}"}), 1.0)
        for i in range(num_trees)
    ]
    metadata_df = create_local_dataframe(
        spark, metadata_rows, "treeID int, metadata string, weights double"
    )
    metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")

    nodes_df = spark.createDataFrame(node_table)
    node_struct = struct(
        *nodes_df.columns[1:-3], struct(*nodes_df.columns[-3:]).alias("split")
    )
    nodes_df.select("treeID", node_struct.alias("nodeData")).write.parquet(
        f"{path}/data"
    )
    return model_class.load(path)


def _jvm_class_name(model_class: type[Model]) -> str:
    return f"{model_class.__module__.replace('pyspark', 'org.apache.spark')}.{model_class.__name__}"


def _flatten_subtree(
    splitter: Splitter, tree: Tree, node: int, node_id: int
) -> list[tuple]:
    """Flatten a subtree in preorder, merging sibling leaves with equal predictions into their parent."""
    stats = tree.totals[node]
    split = tree.splits.get(node)
    sample_count = sum(stats) if splitter.classes else stats[0]
    prediction = (
        stats.index(max(stats)) if splitter.classes else stats[1] / (sample_count or 1)
    )
    # Spark records an impurity of -1 for a leaf where no valid split was found.
    impurity = -1.0 if node in tree.splits and not split else splitter.impurity(stats)
    if split:
        left = _flatten_subtree(splitter, tree, 2 * node, node_id + 1)
        right = _flatten_subtree(splitter, tree, 2 * node + 1, node_id + 1 + len(left))
        if len(left) == len(right) == 1 and left[0][1] == right[0][1]:
            split, prediction = None, left[0][1]
    node_fields = (node_id, float(prediction), impurity, stats, round(sample_count))
    if not split:
        return [(*node_fields, -1.0, -1, -1, -1, np.empty(0), -1)]
    feature_index, split_value, gain = split
    feature = splitter.features[feature_index]
    if feature.kind == CATEGORY:
        split_fields = (
            feature.slots[0],
            np.flatnonzero(left_categories(split_value)).astype(float),
            feature.bins,
        )
    elif feature.kind == NUMBER:
        split_fields = feature.slots[0], np.array([feature.thresholds[split_value]]), -1
    else:
        split_fields = feature.slots[split_value], np.array([0.5]), -1
    return [(*node_fields, gain, left[0][0], right[0][0], *split_fields), *left, *right]
