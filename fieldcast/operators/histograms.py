"""Executor-side training of one forest level: build per-block histograms, sum them, find splits.

A histogram has one column per bin. For a classifier, its rows are the sample counts of each class.
For a regressor, they are the sample count, the sum of labels and the sum of squared labels.
"""

import pickle
import sys
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from fieldcast.operators.cells import (
    CATEGORY,
    NUMBER,
    ONE_HOT,
    Feature,
    gather,
    narrowed,
)

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The children of node n are 2n and 2n + 1.
ROOT = 1
# Cells with up to this many samples are bootstrapped from a table of 65,536 Poisson quantiles.
TABULATED_COUNTS = 16
# A node's cells are stored as a boolean mask above this fraction of the block, else as indices.
MASK_MIN_FRACTION = 1 / 16
# Levels with more nodes than this are aggregated in one pass over the cells instead of per node.
FEW_NODES = 16
# Cells per batch in the single-pass aggregation, sized to keep its arrays in the CPU cache.
SWEEP_CELLS = 2**14

# The last left bin (numeric), the index that goes right (one-hot), or a bitset of left categories.
SplitValue = int | bytes


class Tree(NamedTuple):
    """The state of a tree during training, keyed by node ID.

    ``splits`` holds the feature index, split value and gain, or None if the node has no valid
    split. ``undecided`` holds the frontier: nodes on the deepest level that may still split, each
    mapped to its candidate features and their candidate slots.
    """

    seed: tuple[int, int]
    totals: dict[int, list[float]]
    splits: dict[int, tuple[int, SplitValue, float] | None]
    undecided: dict[int, dict[int, list[int]]]

    @classmethod
    def from_bytes(cls, data: bytes) -> "Tree":
        return cls(*pickle.loads(data))

    def to_bytes(self) -> bytes:
        return pickle.dumps(tuple(self))

    def cut_back(self, depth: int) -> "Tree":
        """Prune the tree to ``depth``, as if trained with the same seed and that depth limit."""
        splits = {
            node: split
            for node, split in self.splits.items()
            if node.bit_length() <= depth
        }
        return Tree(self.seed, self.totals, splits, {})


class CellBlock:
    """A block of cells deserialized for histogram aggregation. ``classes`` is 0 for a regressor."""

    def __init__(
        self,
        number: int,
        cells: bytes,
        features: Sequence[Feature],
        classes: int,
        bootstrap: bool,
    ) -> None:
        self.number = number
        self.features = features
        self.classes = classes
        self.bootstrap = bootstrap
        self.bins, self.labels, self.counts = pickle.loads(cells)
        self.places = [
            narrowed(self.labels * feature.bins + bins) if classes else bins
            for feature, bins in zip(features, self.bins, strict=True)
        ]
        self.quantiles = _poisson_quantiles()
        self.first_quantile = (
            np.minimum(self.counts, TABULATED_COUNTS).astype(np.intp) - 1
        ) << 16
        self.large_cells = np.flatnonzero(self.counts > TABULATED_COUNTS)

    def draws(self, tree: Tree) -> np.ndarray:
        """Return each cell's sample count for a tree, deterministic across levels and retries.

        Bootstrapping draws each sample Poisson(1) times, so a cell of n samples gets Poisson(n).
        """
        if not self.bootstrap:
            return self.counts
        rng = np.random.default_rng([*tree.seed, 0, self.number])
        uniform = rng.bit_generator.random_raw(len(self.counts) // 4 + 1).view(
            np.uint16
        )
        large_counts = narrowed(rng.poisson(self.counts[self.large_cells]))
        sample_counts = gather(
            self.quantiles, self.first_quantile + uniform[: len(self.counts)]
        )
        sample_counts = sample_counts.astype(large_counts.dtype, copy=False)
        sample_counts[self.large_cells] = large_counts
        return sample_counts

    def histograms(self, tree: Tree) -> bytes:
        """Return the histograms of all frontier nodes' features as one serialized sparse array."""
        has_one_hot = any(feature.kind == ONE_HOT for feature in self.features)
        aggregate = (
            self._by_node
            if has_one_hot or len(tree.undecided) <= FEW_NODES
            else self._sweep
        )
        sums = aggregate(tree, self.draws(tree))
        is_nonzero = sums != 0
        values = sums.compress(is_nonzero)
        return pickle.dumps(
            (np.packbits(is_nonzero), narrowed(values) if self.classes else values)
        )

    @cached_property
    def _bins_by_cell(self) -> np.ndarray:
        return np.column_stack(self.bins).ravel()

    def _sweep(self, tree: Tree, sample_counts: np.ndarray) -> np.ndarray:
        """Build all histograms in a single pass, at a cost nearly independent of tree width."""
        split_features, transitions, frontier_start = self._ways(tree)
        candidates = np.array([list(choices) for choices in tree.undecided.values()])
        widths = np.array([feature.bins for feature in self.features])[
            candidates
        ].ravel()
        bin_offsets = np.cumsum(widths) - widths
        choices = list(
            zip(
                candidates.T.copy(),
                bin_offsets.reshape(candidates.shape).T.copy(),
                strict=True,
            )
        )
        sums = np.zeros((self.classes or 3, widths.sum()))
        bins = self._bins_by_cell
        sampled_cells = np.flatnonzero(sample_counts > 0)
        for cells in np.split(
            sampled_cells, range(SWEEP_CELLS, len(sampled_cells), SWEEP_CELLS)
        ):
            starts, states = cells * len(self.features), 0
            for _ in range(min(tree.undecided).bit_length() - 1):
                states = gather(
                    transitions,
                    states + gather(bins, starts + gather(split_features, states)),
                )
            nodes = states - frontier_start
            if (is_active := nodes < len(candidates)).sum() < len(cells):
                cells = cells[is_active]
                starts = starts[is_active]
                nodes = nodes[is_active]
            weights = self._weights(cells, sample_counts)
            for feature_ids, offsets in choices:
                indices = gather(offsets, nodes) + gather(
                    bins, starts + gather(feature_ids, nodes)
                )
                if self.classes:
                    indices += (
                        gather(self.labels, cells).astype(np.intp) * sums.shape[1]
                    )
                for row, weight in enumerate(weights):
                    np.add.at(sums[row:].ravel(), indices, weight)
        strides = np.repeat(widths, widths)
        flat_sums = np.empty(sums.size)
        indices = np.arange(len(strides)) + np.repeat(
            (len(sums) - 1) * bin_offsets, widths
        )
        for row, row_values in enumerate(sums):
            flat_sums[indices + row * strides] = row_values
        return flat_sums

    def _ways(self, tree: Tree) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the split feature per state, the transition table and the first frontier state.

        The next state is ``transitions[state + bin]``, so each split takes one entry per bin. The
        frontier nodes come next, followed by an absorbing state for cells that have reached a leaf.
        """
        splits = {node: tree.splits[node] for node in _get_ancestor_nodes(tree)}
        feature_ids = [feature_id for feature_id, _, _ in splits.values()]
        widths = [self.features[feature_id].bins for feature_id in feature_ids]
        frontier_start = sum(widths)
        leaf_state = sum(widths) + len(tree.undecided)
        states = dict(zip(splits, np.cumsum(widths) - widths, strict=True))
        states.update(
            zip(tree.undecided, range(frontier_start, leaf_state), strict=True)
        )
        split_features = np.repeat(
            [*feature_ids, 0], [*widths, len(tree.undecided) + self.features[0].bins]
        )
        transitions = np.full(len(split_features), leaf_state)
        for (node, (feature_id, split_value, _)), width in zip(
            splits.items(), widths, strict=True
        ):
            node_transitions = transitions[states[node] : states[node] + width]
            node_transitions[:] = states.get(2 * node + 1, leaf_state)
            is_categorical = self.features[feature_id].kind == CATEGORY
            left_bins = (
                left_categories(split_value)[:width]
                if is_categorical
                else slice(split_value + 1)
            )
            node_transitions[left_bins] = states.get(2 * node, leaf_state)
        return split_features, transitions, frontier_start

    def _weights(
        self, cells: np.ndarray, sample_counts: np.ndarray
    ) -> list[np.ndarray]:
        weights = [gather(sample_counts, cells).astype(float)]
        if not self.classes:
            labels = gather(self.labels, cells)
            weights.append(weights[0] * labels)
            weights.append(weights[1] * labels)
        return weights

    def _by_node(self, tree: Tree, sample_counts: np.ndarray) -> np.ndarray:
        node_cells = {ROOT: sample_counts > 0}
        for node in _get_ancestor_nodes(tree):
            feature_id, split_value, _ = tree.splits[node]
            node_cells[2 * node], node_cells[2 * node + 1] = self._divide(
                node_cells.pop(node), feature_id, split_value
            )
        histograms = []
        for node, choices in tree.undecided.items():
            cells = _to_indices(node_cells[node])
            weights = self._weights(cells, sample_counts)
            histograms += [
                self._histogram(cells, weights, *choice) for choice in choices.items()
            ]
        return np.concatenate(histograms, axis=None)

    def _divide(
        self, cells: np.ndarray, number: int, split_value: SplitValue
    ) -> list[np.ndarray]:
        kind = self.features[number].kind
        bins = self.bins[number]
        if cells.dtype == bool and kind != CATEGORY:
            left_mask = cells & _goes_left(kind, split_value, bins)
            return [
                (
                    mask
                    if np.count_nonzero(mask) > MASK_MIN_FRACTION * len(mask)
                    else _to_indices(mask)
                )
                for mask in (left_mask, cells ^ left_mask)
            ]
        cells = _to_indices(cells)
        goes_left = _goes_left(kind, split_value, gather(bins, cells))
        return [gather(cells, mask.nonzero()[0]) for mask in (goes_left, ~goes_left)]

    def _histogram(
        self,
        cells: np.ndarray,
        weights: list[np.ndarray],
        number: int,
        slots: list[int],
    ) -> np.ndarray:
        feature = self.features[number]
        indices = gather(self.places[number], cells).astype(np.intp)
        length = feature.bins * (self.classes or 1)
        sums = np.concatenate(
            [np.bincount(indices, weight, length) for weight in weights]
        )
        if feature.kind != ONE_HOT:
            return sums
        sums = sums.reshape(-1, feature.bins)
        candidate_sums = sums[:, slots]
        sums[:, slots] = 0
        return np.column_stack([candidate_sums, sums.sum(axis=1)])


class Splitter:
    """Splits nodes by Gini impurity or variance, considering ``choices`` random slots per node."""

    def __init__(
        self,
        features: Sequence[Feature],
        classes: int,
        choices: int,
        max_depth: int,
        max_bins: int,
    ) -> None:
        self.features = features
        self.classes = classes
        self.choices = choices
        self.max_depth = max_depth
        self.max_bins = max_bins
        self.owners = np.repeat(
            np.arange(len(features)), [len(feature.slots) for feature in features]
        )

    def seedling(self, seed: tuple[int, int]) -> Tree:
        """Initialize a tree with only an unsplit root node."""
        return Tree(
            seed, {}, {}, {ROOT: self._choose(np.random.default_rng([*seed, 1, 0]))}
        )

    def deepened(self, tree: Tree, histograms: Iterable[bytes]) -> Tree:
        """Merge the histograms of all blocks and return the tree grown by one level."""
        num_stats = self.classes or 3
        widths = [
            (
                len(slots) + 1
                if self.features[feature_id].kind == ONE_HOT
                else self.features[feature_id].bins
            )
            for choices in tree.undecided.values()
            for feature_id, slots in choices.items()
        ]
        sums = np.zeros(num_stats * sum(widths))
        for is_nonzero, values in map(pickle.loads, histograms):
            sums[np.flatnonzero(np.unpackbits(is_nonzero).view(bool))] += values
        merged_histograms = iter(np.split(sums, num_stats * np.cumsum(widths)))

        rng = np.random.default_rng([*tree.seed, 1, min(tree.undecided)])
        new_tree = Tree(tree.seed, dict(tree.totals), dict(tree.splits), {})
        for node, choices in tree.undecided.items():
            node_sums = {
                feature_id: next(merged_histograms).reshape(num_stats, -1)
                for feature_id in choices
            }
            new_tree.totals.setdefault(
                node, node_sums[min(node_sums)].sum(axis=1).tolist()
            )
            candidates = (
                self._best_cut(feature_id, choices[feature_id], node_sums[feature_id])
                for feature_id in node_sums
            )
            best = max(
                filter(None, candidates),
                key=lambda candidate: candidate[0],
                default=None,
            )
            if best is None:
                new_tree.splits[node] = None
            elif best[0] > 0:
                gain, feature_id, split_value, *child_totals = best
                new_tree.splits[node] = feature_id, split_value, gain
                for child, totals in enumerate(child_totals, start=2 * node):
                    new_tree.totals[child] = totals.tolist()
                    below_max_depth = node.bit_length() < self.max_depth
                    if (
                        below_max_depth
                        and abs(self.impurity(totals)) >= sys.float_info.epsilon
                    ):
                        new_tree.undecided[child] = self._choose(rng)
        return new_tree

    def impurity(self, totals: Sequence) -> float | np.ndarray:
        """Compute the impurity of a node from its totals, or of each bin of a histogram."""
        if self.classes:
            count = sum(totals)
            return 1 - sum((class_count / count) ** 2 for class_count in totals)
        count, label_sum, sum_of_squares = totals
        return (sum_of_squares - label_sum * label_sum / count) / count

    def _choose(self, rng: np.random.Generator) -> dict[int, list[int]]:
        candidates = {}
        for slot in sorted(
            rng.choice(len(self.owners), self.choices, replace=False).tolist()
        ):
            feature_id = int(self.owners[slot])
            candidates.setdefault(feature_id, []).append(
                slot - self.features[feature_id].slots.start
            )
        return candidates

    def _best_cut(
        self, number: int, slots: list[int], sums: np.ndarray
    ) -> tuple | None:
        """Find a feature's best split, or return None if it has no valid split.

        The result is (gain, feature index, split value, left totals, right totals).
        """
        kind = self.features[number].kind
        bins = np.arange(sums.shape[1])
        try_all_subsets = kind == CATEGORY and self.classes > 2
        try_all_subsets &= len(bins) <= (self.max_bins // 2 + 1).bit_length()
        total = sums.sum(axis=1, keepdims=True)
        if kind == ONE_HOT:
            left = total - sums[:, :-1]
        elif try_all_subsets:
            subsets = np.arange(1, 2 ** (len(bins) - 1))[:, None] >> bins & 1
            left = np.einsum("rb,sb->rs", sums, subsets)
        else:
            order = np.flatnonzero(self._points(sums))
            if kind == CATEGORY:
                order = order[
                    np.argsort(self._rank(sums.take(order, axis=1)), kind="stable")
                ]
            left = sums.take(order, axis=1).cumsum(axis=1)

        n_total = self._points(total)
        n_left = self._points(left)
        valid_splits = np.flatnonzero((n_left > 0) & (n_left < n_total))
        if not len(valid_splits):
            return None
        left = left.take(valid_splits, axis=1)
        n_left = n_left[valid_splits]
        right, n_right = total - left, n_total - n_left
        # For both Gini and variance, the gain is the product of the children's sample fractions
        # and the squared distance between their means.
        mean_diff = (left / n_left - right / n_right)[
            slice(None) if self.classes else slice(1, 2)
        ]
        gains = n_left * n_right / n_total**2 * (mean_diff * mean_diff).sum(axis=0)
        best = gains.argmax()
        split_index = valid_splits[best]
        if kind == ONE_HOT:
            split_value = slots[split_index]
        elif kind == NUMBER:
            split_value = int(order[split_index])
        else:
            is_left = (
                subsets[split_index]
                if try_all_subsets
                else np.bincount(order[: split_index + 1], None, len(bins))
            )
            split_value = np.packbits(is_left).tobytes()
        return float(gains[best]), number, split_value, left[:, best], right[:, best]

    def _points(self, sums: np.ndarray) -> np.ndarray:
        return sums.sum(axis=0) if self.classes else sums[0]

    def _rank(self, sums: np.ndarray) -> np.ndarray:
        """Return the category sort key used when not all subsets are tried, as in Spark ML."""
        if self.classes > 2:
            return self.impurity(sums)
        return sums[1] if self.classes else sums[1] / sums[0]


def left_categories(bitset: bytes) -> np.ndarray:
    """Unpack a categorical split into a boolean mask of the category indices that go left."""
    return np.unpackbits(np.frombuffer(bitset, np.uint8)).view(bool)


def _get_ancestor_nodes(tree: Tree) -> list[int]:
    """Return the ancestors of the frontier nodes, ordered from the root down."""
    ancestors, level = [], set(tree.undecided)
    while level := {node // 2 for node in level if node != ROOT}:
        ancestors += level
    return sorted(ancestors)


def _goes_left(kind: str, split_value: SplitValue, bins: np.ndarray) -> np.ndarray:
    if kind == CATEGORY:
        return gather(left_categories(split_value), bins)
    return bins <= split_value if kind == NUMBER else bins != split_value


def _to_indices(cells: np.ndarray) -> np.ndarray:
    return np.flatnonzero(cells) if cells.dtype == bool else cells


def _poisson_quantiles() -> np.ndarray:
    probabilities = (np.arange(2**16) + 0.5) / 2**16
    outcomes = np.arange(1, 256)
    tables = [
        np.searchsorted(
            np.cumsum(np.cumprod([np.exp(-mean), *(mean / outcomes)])), probabilities
        )
        for mean in range(1, TABULATED_COUNTS + 1)
    ]
    return np.concatenate(tables).astype(np.uint8)
