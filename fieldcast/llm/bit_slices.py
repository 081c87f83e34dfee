"""Bit-sliced Hamming comparison: one machine word holds the same bit of 64 fingerprints.

A fingerprint is compared with a block of 64 others using one XOR per bit plane. The 64 distances
are stored in bit-sliced counters, which a carry-save adder updates two planes at a time.
A block is pruned once all its distances exceed the radius.
"""

from collections.abc import Iterator

import numpy as np

from fieldcast.llm.arrays import bounded_slices, concat_ranges

BITS = 64
ALL_ONES = ~np.uint64(0)
BLOCKS_PER_BATCH = 2**14
PLANES_BETWEEN_CHECKS = 8


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits.

    Pairs are yielded in bounded batches so that the caller can reduce them incrementally.
    """
    planes = to_bit_planes(fingerprints)
    query_indices = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    first_blocks = (query_indices + 1) // BITS
    block_counts = (ends[query_indices] - 1) // BITS - first_blocks + 1
    for batch in bounded_slices(block_counts, BLOCKS_PER_BATCH):
        indices = np.repeat(query_indices[batch], block_counts[batch])
        blocks = concat_ranges(first_blocks[batch], block_counts[batch])
        first_lanes = indices + 1 - blocks * BITS
        end_lanes = ends[indices] - blocks * BITS
        lane_masks = _lane_mask_from(first_lanes) & ~_lane_mask_from(end_lanes)
        matched, match_masks = _filter_within_radius(
            planes, fingerprints[indices], blocks, lane_masks, radius
        )
        rows, lane_indices = np.nonzero(_unpack_bits(match_masks))
        yield indices[matched][rows], blocks[matched][rows] * BITS + lane_indices


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Bit ``lane`` of ``planes[bit, block]`` is bit ``bit`` of fingerprint ``64 * block + lane``.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < BITS, ALL_ONES << np.clip(start, 0, BITS - 1).astype(np.uint64), 0
    )


def _filter_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of query-block pairs with a match within ``radius``."""
    # Bias the counters so that they overflow as soon as a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(blocks), ALL_ONES * (bias >> bit & 1)) for bit in range(width)
    ]
    queries, indices = queries.astype(np.uint64), np.arange(len(blocks))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[n][blocks] ^ (queries >> n & 1) * ALL_ONES for n in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for level in range(1, width):
            counters[level], carry = counters[level] ^ carry, counters[level] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            state = (lane_masks, queries, blocks, indices, *counters)
            lane_masks, queries, blocks, indices, *counters = (
                array[active] for array in state
            )
            if not len(active):
                break
    return indices, lane_masks
