"""Binning and aggregation of training points for tree models.

Points with the same feature bins and label are aggregated into one cell with a count. A one-hot
column is treated as one feature regardless of its slot count, so a cell takes only a few bytes.
"""

import math
import pickle
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    pmod,
    struct,
    unwrap_udt,
    when,
    xxhash64,
)

from fieldcast.columns import FEATURES, LABEL
from fieldcast.functions.evaluation import constant_array
from fieldcast.functions.hashing import hash_uniform
from fieldcast.operators.cleaning import all_finite
from fieldcast.operators.encoding import FEATURE_VALUES, Encoding, FeatureEncoder
from fieldcast.workspace import materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUMBER = "number"
CATEGORY = "category"
ONE_HOT = "one_hot"

# Approximate maximum number of points per block of cells. Each task holds one block.
BLOCK_ROWS = 2**20
# Spread smaller datasets over this many blocks too, unless the blocks would become too small.
SPREAD_BLOCKS = 12
MIN_BLOCK_ROWS = 2**18
# As in Spark ML, thresholds are computed from a sample of max_bins**2 points, or at least this many.
MIN_THRESHOLD_ROWS = 10_000


class Feature(NamedTuple):
    """An input column's binning and its slots in the feature vector."""

    kind: str
    slots: range
    bins: int
    thresholds: Sequence[float] = ()

    def bins_of(self, values: np.ndarray) -> np.ndarray:
        """Return each value's bin: the count of lower thresholds if numeric, else its category index."""
        if self.kind == NUMBER:
            return np.searchsorted(self.thresholds, values)
        return values.astype(np.intp)


class Cells(NamedTuple):
    """Aggregated training data, stored in ``blocks`` with one row and partition per ``block`` ID.

    ``grown`` caches the trees previously trained on these cells, each with its max depth setting.
    """

    features: Sequence[Feature]
    blocks: DataFrame
    block_count: int
    grown: dict[tuple, tuple[int, bytes]]


def aggregate_into_cells(
    points: DataFrame,
    encoder: FeatureEncoder,
    *,
    key: str,
    size: int,
    max_bins: int,
    seed: int,
) -> Cells:
    """Bin and count all ``size`` points. The result is independent of partitioning and row order."""
    min_blocks = min(SPREAD_BLOCKS, math.ceil(size / MIN_BLOCK_ROWS))
    block_count = max(min_blocks, math.ceil(size / BLOCK_ROWS))
    num_partitions = max(
        block_count, points.sparkSession.sparkContext.defaultParallelism
    )
    features_df = points.select(
        key, LABEL, feature_struct(points).alias(FEATURES)
    ).coalesce(num_partitions)
    is_sampled = (
        hash_uniform(key, seed, "bins") < max(max_bins**2, MIN_THRESHOLD_ROWS) / size
    )
    sample_df = features_df.where(is_sampled).select(FEATURES)
    features = _with_thresholds(get_encoder_features(encoder), sample_df, max_bins)
    binned_df = bin_points(features_df.select(LABEL, FEATURES), features)
    bin_dtypes = [np.min_scalar_type(feature.bins) for feature in features]
    cell_dtype = np.dtype(
        [("", dtype) for dtype in (*bin_dtypes, np.float64, np.int64)]
    )

    def pack_partial_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Pack cells of the same block into one row, since shuffle cost is mostly per row.

        Map-side aggregation prevents a very frequent cell from skewing its block.
        """
        for table in _rebatch_to_tables(batches, MIN_BLOCK_ROWS):
            if any(column.null_count for column in table.columns):
                raise ValueError(
                    "Labels and features must not be null, NaN or infinite."
                )
            with_counts = table.append_column(
                "count", pa.array(np.ones(len(table), np.int64))
            )
            (block_ids, *bins), labels, counts = merge_duplicate_cells(with_counts)
            order = np.argsort(narrowed(block_ids), kind="stable")
            cells = np.rec.fromarrays(
                [column[order] for column in (*bins, labels, counts)], cell_dtype
            )
            unique_block_ids, block_sizes = np.unique(block_ids, return_counts=True)
            offsets = np.append(0, np.cumsum(block_sizes) * cell_dtype.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(cells.tobytes())]
            payloads = pa.Array.from_buffers(
                pa.binary(), len(unique_block_ids), buffers
            )
            yield pa.record_batch({"block": unique_block_ids, "cells": payloads})

    def merge_partial_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        payloads = (
            payload for batch in batches for payload in batch["cells"].to_pylist()
        )
        records = np.frombuffer(b"".join(payloads), cell_dtype)
        bins, labels, counts = merge_duplicate_cells(
            pa.table({name: records[name].copy() for name in cell_dtype.names})
        )
        cells = pickle.dumps((list(map(narrowed, bins)), labels, narrowed(counts)))
        yield pa.record_batch(
            [batches[0]["block"][:1], pa.array([cells])], ["block", "cells"]
        )

    block_id = pmod(F.hash(xxhash64(*binned_df.columns)), lit(block_count))
    schema = "block int, cells binary"
    blocks_df = (
        binned_df.select(block_id.alias("block"), "*")
        .mapInArrow(pack_partial_blocks, schema)
        .repartitionById(block_count, "block")
        .mapInArrow(merge_partial_blocks, schema)
    )
    return Cells(features, materialize(blocks_df), block_count, {})


def bin_points(points: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Return one bin column per feature plus the label. Input features must be a :func:`feature_struct`.

    The label is set to null if it or any feature is not finite.
    """
    bin_columns = [f"bin_{i}" for i in range(len(features))]
    fields = points.schema[FEATURES].dataType.names

    def bin_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = feature_values(batch[FEATURES], features)
            labels = batch[LABEL].to_numpy(zero_copy_only=False)
            is_valid = np.isfinite(values).all(axis=0) & np.isfinite(labels)
            bins = [
                feature_bins.astype(np.int32)
                for feature_bins in map(Feature.bins_of, features, values)
            ]
            yield pa.record_batch(
                [*bins, pa.array(labels, mask=~is_valid)], [*bin_columns, LABEL]
            )

    # Adding zero normalizes -0.0 to 0.0.
    points = points.withColumn(LABEL, col(LABEL) + 0.0)
    if "is_sparse" in fields:
        schema = "".join(f"{name} int, " for name in bin_columns) + f"{LABEL} double"
        return points.mapInArrow(bin_vectors, schema)
    binned_df = points.select(LABEL, f"{FEATURES}.*")
    for name, field, feature in zip(bin_columns, fields, features, strict=True):
        binned_df = _with_bin(binned_df, name, col(field), feature)
    return binned_df.select(
        *bin_columns, when(all_finite([*fields, LABEL]), col(LABEL)).alias(LABEL)
    )


def merge_duplicate_cells(
    cells: pa.Table,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Deduplicate cells into bins, labels and summed counts, sorted by label, then bins last to first."""
    *bins, labels, counts = (column.to_numpy() for column in cells.columns)
    keys = np.searchsorted(np.unique(labels), labels)
    for feature_bins in reversed(bins):
        radix = int(feature_bins.max()) + 1
        if (int(keys.max()) + 1) * radix > np.iinfo(keys.dtype).max:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + feature_bins
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    unique_indices = order[group_starts]
    return (
        [feature_bins[unique_indices] for feature_bins in bins],
        labels[unique_indices],
        np.add.reduceat(counts[order], group_starts),
    )


def narrowed(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select elements or rows at indices known to be in bounds, using NumPy's fastest mode."""
    return values.take(indices, axis=0, mode="wrap")


def get_encoder_features(encoder: FeatureEncoder) -> list[Feature]:
    """Return the features with at least one slot, in vector order and without thresholds."""

    def build_feature(column: str, slots: range) -> Feature:
        if encoder.encoding is Encoding.ONE_HOT and column in encoder.roles.categories:
            return Feature(ONE_HOT, slots, len(slots) + 1)
        if slots.start in encoder.arities:
            return Feature(CATEGORY, slots, encoder.arities[slots.start])
        return Feature(NUMBER, slots, 1)

    return [
        build_feature(column, slots) for column, slots in encoder.slots.items() if slots
    ]


def feature_struct(encoded_df: DataFrame) -> Column:
    """Return the input struct for :func:`feature_values`: scalar values if present, else vector fields.

    Dense vectors get empty indices because Spark writes runs of null arrays to Arrow very slowly.
    """
    if FEATURE_VALUES in encoded_df.columns:
        return col(FEATURE_VALUES)
    vector_struct = unwrap_udt(FEATURES)
    return struct(
        vector_struct["indices"].isNotNull().alias("is_sparse"),
        coalesce(vector_struct["indices"], array()).alias("indices"),
        vector_struct["values"].alias("values"),
    )


def feature_values(vectors: pa.StructArray, features: Sequence[Feature]) -> np.ndarray:
    """Extract each feature's value or category index from scalars or vectors, without densifying."""
    if vectors.type.get_field_index("is_sparse") < 0:
        return np.stack(
            [column.to_numpy(zero_copy_only=False) for column in vectors.flatten()]
        )
    elements = vectors.field("values").flatten().to_numpy()
    lengths = vectors.field("values").value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    slots = np.arange(len(row_indices)) - (np.cumsum(lengths) - lengths)[row_indices]
    is_sparse = vectors.field("is_sparse").to_numpy(zero_copy_only=False)
    slots[is_sparse[row_indices]] = vectors.field("indices").flatten().to_numpy()

    widths = np.array([len(feature.slots) for feature in features])
    is_one_hot = np.array([feature.kind == ONE_HOT for feature in features])
    feature_indices = np.repeat(np.arange(len(features)), widths)[slots]
    decoded = np.where(
        is_one_hot[feature_indices],
        slots - (np.cumsum(widths) - widths)[feature_indices],
        elements,
    )
    # An all-zero one-hot column decodes to the index after its last slot.
    values = np.repeat(np.where(is_one_hot, widths, 0.0), len(vectors))
    is_nonzero = elements != 0
    values[(feature_indices * len(vectors) + row_indices)[is_nonzero]] = decoded[
        is_nonzero
    ]
    return values.reshape(len(features), len(vectors))


def _with_bin(
    df: DataFrame, bin_column: str, value: Column, feature: Feature
) -> DataFrame:
    """Add a bin column matching :meth:`Feature.bins_of`. Binary search finds one bit per step."""
    if feature.kind != NUMBER:
        return df.withColumn(bin_column, value.cast("int"))
    df = df.withColumn(bin_column, lit(0))
    thresholds = feature.thresholds
    for bit in reversed(range(len(thresholds).bit_length())):
        pivot = get(
            constant_array(thresholds[2**bit - 1 :: 2 ** (bit + 1)], "double"),
            bin_column,
        )
        df = df.withColumn(
            bin_column, 2 * col(bin_column) + when(pivot < value, 1).otherwise(0)
        )
    return df


def _rebatch_to_tables(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables of roughly ``target_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _with_thresholds(
    features: list[Feature], sample_df: DataFrame, max_bins: int
) -> list[Feature]:
    numeric_indices = [
        i for i, feature in enumerate(features) if feature.kind == NUMBER
    ]
    schema = "feature bigint, numbers binary"

    def pack_by_feature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                column.tobytes()
                for column in feature_values(batch[FEATURES], features)[numeric_indices]
            ]
            yield pa.record_batch({"feature": numeric_indices, "numbers": values})

    def compute_thresholds(group: pa.Table) -> pa.Table:
        thresholds = _compute_bin_thresholds(
            np.frombuffer(b"".join(group["numbers"].to_pylist())), max_bins
        )
        return pa.table(
            {"feature": group["feature"][:1], "numbers": [thresholds.tobytes()]}
        )

    binned_features = list(features)
    if numeric_indices:
        thresholds_df = (
            sample_df.mapInArrow(pack_by_feature, schema)
            .groupBy("feature")
            .applyInArrow(compute_thresholds, schema)
        )
        for i, threshold_bytes in thresholds_df.collect():
            thresholds = np.frombuffer(threshold_bytes)
            binned_features[i] = Feature(
                NUMBER, binned_features[i].slots, len(thresholds) + 1, thresholds
            )
    return binned_features


def _compute_bin_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, or approximate quantiles if there are too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < max_bins:
        return midpoints
    steps = np.arange(1, max_bins)
    midranks = (np.cumsum(counts) - counts / 2)[1:]
    nearest_indices = np.searchsorted(
        midranks, steps * (len(values) / max_bins), side="right"
    )
    # If a frequent value spans several bins, shift their thresholds to the following values.
    selected_indices = np.maximum.accumulate(nearest_indices - steps) + steps
    return midpoints[selected_indices[selected_indices < len(midpoints)]]
