"""Vectorized forest inference: traverse flat node arrays level by level for a batch of rows.

Predictions match the equivalent ``pyspark.ml`` model, which traverses the trees row by row.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from fieldcast.operators.cells import (
    CATEGORY,
    NUMBER,
    ONE_HOT,
    Feature,
    feature_struct,
    feature_values,
    gather,
)

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of tree levels resolved by table lookup. Each path through them is one bit of a bitmask.
TOP_LEVELS = 5
# Rows per lookup batch, sized to keep their bitmasks in the CPU cache.
LOOKUP_ROWS = 512


class FlatForest:
    """A forest flattened from ``groves``: one node table per subforest, sorted by tree and node ID.

    A row goes to the right child if ``turns`` is 1 at the node's offset plus the row's bin. Within
    ``turns``, all threshold splits share one step function and all one-hot splits share one unit
    impulse, while each categorical split has its own segment. A leaf is its own child.
    ``classes`` is 0 for a regressor.

    The top levels are resolved by lookup instead of traversal. For each feature, ``open_ways``
    holds a bitmask of reachable paths per bin and tree. Intersecting the masks for a row's bins
    leaves exactly one path, which ends at a node in ``exits``.
    """

    def __init__(
        self, groves: Sequence[pa.Table], features: Sequence[Feature], classes: int
    ):
        nodes = pa.concat_tables(groves)
        node_ids = nodes["id"].to_numpy()
        slots = nodes["featureIndex"].to_numpy()
        positions = np.arange(len(nodes))
        self.children = np.column_stack(
            [
                np.where(
                    slots < 0, positions, positions - node_ids + nodes[side].to_numpy()
                )
                for side in ("leftChild", "rightChild")
            ]
        )
        self.roots = np.flatnonzero(node_ids == 0)
        self.depths = [self._depth(root) for root in self.roots]
        if classes:
            counts = nodes["impurityStats"].combine_chunks().flatten().to_numpy()
            counts = counts.reshape(-1, classes)
            self.votes = counts / counts.sum(axis=1, keepdims=True)
        else:
            self.votes = nodes["prediction"].to_numpy()[:, None]
        self._lay_out_turns(
            features, slots, nodes["leftCategoriesOrThreshold"].to_numpy()
        )
        self._tabulate_top_levels(slots)

    def mean_vote(self, encoded_df: DataFrame) -> Column:
        """Return an array column of class probabilities, or of one prediction for a regressor."""

        def predict_batch(batch: pa.Array) -> pa.Array:
            means = self._mean_votes(feature_values(batch, self.features))
            offsets = np.arange(0, means.size + 1, means.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, means.ravel())

        return arrow_udf(predict_batch, "array<double>")(feature_struct(encoded_df))

    def _depth(self, root: int) -> int:
        depth, frontier = 0, np.array([root])
        while len(frontier := frontier[self.children[frontier, 0] != frontier]):
            depth = depth + 1
            frontier = self.children[frontier].ravel()
        return depth

    def _lay_out_turns(
        self, features: Sequence[Feature], slots: np.ndarray, splits: np.ndarray
    ) -> None:
        self.features = list(features)
        self.owners, self.offsets = np.zeros((2, len(slots)), np.intp)
        width = max(len(slots), *(feature.bins for feature in features))
        segments = [
            np.repeat([False, True, False, True, False], [width] * 3 + [1, width])
        ]
        end = 0
        for feature_id, feature in enumerate(features):
            nodes = np.flatnonzero(
                (slots >= feature.slots.start) & (slots < feature.slots.stop)
            )
            self.owners[nodes] = feature_id
            if feature.kind == NUMBER:
                thresholds, ranks = np.unique(
                    [split[0] for split in splits[nodes]], return_inverse=True
                )
                self.features[feature_id] = feature._replace(thresholds=thresholds)
                self.offsets[nodes] = width - 1 - ranks
            elif feature.kind == CATEGORY:
                for node in nodes:
                    segments.append(
                        np.bincount(splits[node].astype(int), None, feature.bins) == 0
                    )
                    self.offsets[node], end = len(segments[0]) + end, end + feature.bins
            else:
                self.offsets[nodes] = 3 * width - (slots[nodes] - feature.slots.start)
        self.turns = np.concatenate(segments).view(np.uint8)

    def _tabulate_top_levels(self, slots: np.ndarray) -> None:
        lookup_bins, self.entries = [], []
        for feature in self.features:
            bins = np.arange(max(feature.bins, len(feature.thresholds) + 1))
            if feature.kind == ONE_HOT:
                # Categories not used in any split share the entry of the category with no slot.
                bins[~np.isin(bins, slots - feature.slots.start)] = bins[-1]
            unique_bins, entries = np.unique(bins, return_inverse=True)
            lookup_bins.append(unique_bins)
            self.entries.append(entries)
        nodes = self.roots[:, None]
        unreachable = [
            np.zeros((len(nodes), len(bins)), np.uint32) for bins in lookup_bins
        ]
        for level in range(TOP_LEVELS):
            paths_per_child = 2 ** (TOP_LEVELS - level - 1)
            for (tree, position), node in np.ndenumerate(nodes):
                left_mask = np.uint32(
                    2**paths_per_child - 1 << 2 * paths_per_child * position
                )
                feature_id = self.owners[node]
                goes_right = self.turns[self.offsets[node] + lookup_bins[feature_id]]
                unreachable[feature_id][tree] |= np.where(
                    goes_right, left_mask, left_mask << paths_per_child
                )
            nodes = self.children[nodes].reshape(len(nodes), -1)
        self.exits, self.open_ways = nodes, [
            np.ascontiguousarray(~mask.T) for mask in unreachable
        ]

    def _top_ways(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Return the index of the path taken through the top levels, per tree and row."""
        entries = list(map(np.take, self.entries, bins))
        paths = np.empty((len(self.roots), len(bins[0])), np.uint8)
        for start in range(0, paths.shape[1], LOOKUP_ROWS):
            rows = slice(start, start + LOOKUP_ROWS)
            path_masks = gather(self.open_ways[0], entries[0][rows])
            for table, feature_entries in zip(
                self.open_ways[1:], entries[1:], strict=True
            ):
                path_masks &= gather(table, feature_entries[rows])
            paths[:, rows] = np.bitwise_count(path_masks - 1).T
        return paths

    def _mean_votes(self, values: np.ndarray) -> np.ndarray:
        bins_by_feature = list(map(Feature.bins_of, self.features, values))
        bins = np.column_stack(bins_by_feature).ravel()
        top_paths = self._top_ways(bins_by_feature)
        row_offsets = np.arange(0, len(bins), len(self.features))
        totals = np.zeros((len(row_offsets), self.votes.shape[1]))
        for exit_nodes, paths, depth in zip(
            self.exits, top_paths, self.depths, strict=True
        ):
            nodes = gather(exit_nodes, paths)
            for _ in range(TOP_LEVELS, depth):
                feature_bins = gather(bins, row_offsets + gather(self.owners, nodes))
                goes_right = gather(
                    self.turns, feature_bins + gather(self.offsets, nodes)
                )
                nodes = gather(self.children.ravel(), nodes + nodes + goes_right)
            totals += gather(self.votes, nodes)
        return totals / len(self.roots)


def read_saved_nodes(spark: SparkSession, subforest_path: str) -> pa.Table:
    """Read the nodes of a saved ``pyspark.ml`` forest in the format :class:`FlatForest` expects."""
    saved_df = spark.read.parquet(f"{subforest_path}/data")
    nodes = (
        saved_df.select("treeID", "nodeData.*", "nodeData.split.*")
        .drop("split")
        .toArrow()
    )
    return nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
