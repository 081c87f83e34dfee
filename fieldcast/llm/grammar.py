"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999).

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass replaces many
distinct pairs; where two overlap, the more frequent one takes priority.
"""

from dataclasses import dataclass

import numpy as np

from fieldcast.llm.arrays import (
    HASH_MULTIPLIER,
    find_equal_runs,
    lengths_to_offsets,
    concat_ranges,
)

# A rule costs three integers to store and saves one per use.
MIN_USES = 4
# Stop after a pass that shortens the sequence by no more than this fraction.
MIN_GAIN = 0.002


@dataclass(frozen=True)
class Grammar:
    """A ``sequence`` of symbols and the rules that expand it.

    Symbols below ``first_rule`` are token ids. Symbol ``first_rule + n`` expands to ``left[n]``
    followed by ``right[n]``, for a total of ``expansion_lengths[n]`` token ids.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> "Grammar":
        """Build a grammar that expands to exactly ``token_ids``. The result is deterministic."""
        sequence = token_ids.astype(np.uint32)
        first_rule = int(sequence.max(initial=0)) + 1
        left = right = np.empty(0, np.uint32)
        lengths = np.ones(first_rule, np.uint32)
        # Rare pairs stay rare, so only recount frequent pairs and those containing a new symbol.
        is_candidate = np.ones(len(sequence), bool)
        while len(sequence) > MIN_USES:
            ranks = _pair_ranks(sequence, is_candidate, len(lengths))
            positions, rules, sample_positions = _select_replacements(ranks)
            new_left = sequence[sample_positions]
            new_right = sequence[sample_positions + 1]
            sequence[positions] = rules + len(lengths)
            left = np.append(left, new_left)
            right = np.append(right, new_right)
            lengths = np.append(lengths, lengths[new_left] + lengths[new_right])

            is_merged = np.zeros(len(sequence) + 2, bool)
            is_merged[positions + 1] = True
            is_candidate = (ranks > 0) | is_merged[1:-1] | is_merged[2:]
            remaining = np.flatnonzero(~is_merged[:-2])
            sequence = sequence[remaining]
            is_candidate = is_candidate[remaining]
            if len(positions) <= MIN_GAIN * len(sequence):
                break
        return cls(first_rule, left, right, lengths[first_rule:], sequence)

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, expanding only overlapping symbols."""
        lengths = np.append(np.ones(self.first_rule, np.int64), self.expansion_lengths)
        offsets = lengths_to_offsets(lengths[self.sequence])
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return np.empty(0, np.uint32)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        token_ids = np.empty(offsets[last] - offsets[first], np.uint32)
        while len(symbols):
            token_ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.first_rule)
            rules = symbols[nonterminals].astype(np.int64) - self.first_rule
            positions = positions[nonterminals]
            left = self.left[rules]
            symbols = np.concatenate((left, self.right[rules]))
            positions = np.concatenate((positions, positions + lengths[left]))
        return token_ids[start - offsets[first] : stop - offsets[first]]


def _pair_ranks(
    sequence: np.ndarray, is_candidate: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Rank the pair starting at each position: higher if more frequent, 0 if rare."""
    positions = np.flatnonzero(is_candidate[:-1] & ~_overlapping_pair_mask(sequence))
    pairs = sequence[positions].astype(np.uint64) * n_symbols + sequence[1:][positions]
    pairs, positions = _sort_pairs_with_positions(pairs, positions)
    starts, counts = find_equal_runs(pairs)
    frequent = np.flatnonzero(counts >= MIN_USES)
    starts = starts[frequent]
    counts = counts[frequent]
    # Break ties by hash so that a third of the pairs in a repeated passage outrank both neighbours.
    tie_breakers = pairs[starts] * HASH_MULTIPLIER >> 32
    count_order = np.argsort(counts.astype(np.uint64) << 32 | tie_breakers, stable=True)
    pair_ranks = np.empty(len(starts), np.int32)
    pair_ranks[count_order] = np.arange(1, len(starts) + 1)
    ranks = np.zeros(len(sequence), np.int32)
    ranks[positions[concat_ranges(starts, counts)]] = np.repeat(pair_ranks, counts)
    return ranks


def _overlapping_pair_mask(sequence: np.ndarray) -> np.ndarray:
    """Flag every second pair in a run of one symbol; overlapping pairs cannot both be replaced."""
    repeats = np.flatnonzero(sequence[:-1] == sequence[1:])
    starts, lengths = find_equal_runs(repeats - np.arange(len(repeats)))
    overlaps = np.zeros(len(sequence) - 1, bool)
    overlaps[repeats] = (repeats - np.repeat(repeats[starts], lengths)) % 2
    return overlaps


def _sort_pairs_with_positions(
    pairs: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by pair. A packed 64-bit key, when it fits, sorts several times faster."""
    position_bits = int(positions.max(initial=0)).bit_length()
    if int(pairs.max(initial=0)).bit_length() + position_bits > 64:
        order = np.argsort(pairs)
        return pairs[order], positions[order]
    packed = pairs << position_bits | positions.view(np.uint64)
    packed.sort()
    return packed >> position_bits, (packed & (2**position_bits - 1)).view(np.int64)


def _select_replacements(
    ranks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions to replace, their new rule indices, and a sample position per rule."""
    is_local_max = ranks[:-1] > ranks[1:]
    is_local_max[1:] &= ranks[1:-1] > ranks[:-2]
    positions = np.flatnonzero(is_local_max)
    candidate_ranks = ranks[positions].astype(np.int64)
    is_frequent = np.bincount(candidate_ranks) >= MIN_USES
    selected = np.flatnonzero(is_frequent[candidate_ranks])
    positions = positions[selected]
    rules = (np.cumsum(is_frequent) - 1)[candidate_ranks[selected]]
    sample_positions = np.empty(np.count_nonzero(is_frequent), np.int64)
    sample_positions[rules] = positions
    return positions, rules, sample_positions
