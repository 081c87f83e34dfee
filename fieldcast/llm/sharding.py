"""Deterministic shuffling of a corpus into shards with equal row counts.

Rows are numbered in ``doc_id`` order, and a keyed Feistel network permutes the row numbers. A row's
shard and slot depend only on its row number, the row count and the seed. The mapping is invertible.
"""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, call_function, lit, xxhash64

from fieldcast.llm.arrays import HASH_MULTIPLIER
from fieldcast.llm.corpus import DOC_ID, TEXT
from fieldcast.llm.numbering import add_row_numbers
from fieldcast.llm.tasks import ship_library

FEISTEL_STEPS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)`` that needs no lookup table.

    The network's domain size is a power of four. Out-of-range results are permuted again until
    they are below ``size`` (cycle walking), which takes fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def apply(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._keys)

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position."""
        return self._walk(positions, self._keys[::-1])

    @property
    def _keys(self) -> np.ndarray:
        digest = blake2b(
            str(self.seed).encode(), digest_size=8 * FEISTEL_STEPS
        ).digest()
        return np.frombuffer(digest, "<u8")

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        left = values >> half_bits
        right = values & (2**half_bits - 1)
        for key in round_keys:
            mixed = (right ^ key) * HASH_MULTIPLIER
            mixed = (mixed ^ mixed >> 32) * HASH_MULTIPLIER
            left, right = right, left ^ mixed >> (64 - half_bits)
        return right << half_bits | left


def assign_shards(
    df: DataFrame, num_shards: int, *, seed: int = 0, tie_break: str = TEXT
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, replacing any existing columns with those names.

    Shard sizes differ by at most one row, and slots are contiguous from 0. Rows with duplicate text
    are shuffled independently. Null ids sort first. Rows with the same id are ordered by a hash of
    the ``tie_break`` column, and remaining ties are broken arbitrarily.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered_df, row_count = add_row_numbers(
        df, "row_number", DOC_ID, xxhash64(tie_break)
    )
    ship_library(df.sparkSession)
    position = _make_permutation_function(FeistelPermutation(row_count, seed))(
        "row_number"
    )
    slot = call_function("div", position, lit(num_shards))
    return numbered_df.withColumns(
        {"shard": (position % num_shards).cast("int"), "slot": slot}
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` as a new Parquet dataset partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in filename order yields rows in
    slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _make_permutation_function(
    permutation: FeistelPermutation,
) -> Callable[[str], Column]:
    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    return permute
