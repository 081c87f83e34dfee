"""A fixed-size cache from words to token ids, with vectorized lookups."""

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from fieldcast.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
)

SLOT_BITS = 20
POOL_IDS = 2**23

# A key is a word's bytes padded with 0xFF, which UTF-8 never uses. Longer words are not cached.
KEY_BYTES = 24
KEY_PADDING_MASKS = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)


class WordCache:
    """A 64 MB direct-mapped cache of ``encode`` results. A hash collision evicts the older word.

    Each slot stores the full word, so lookups are exact, and the location of its token ids in a
    shared pool. The whole cache is cleared when the pool is nearly full.
    """

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        self._encode = encode
        self._forget()

    def look_up(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and token counts for the UTF-8 words delimited by ``word_offsets``."""
        sizes = np.diff(word_offsets)
        keys = _keys(data, word_offsets[:-1], sizes)
        slots = np.zeros(len(keys), np.uint64)
        for key_chunk in keys.T:
            slots = (slots ^ slots >> 29 ^ key_chunk) * HASH_MULTIPLIER
        slots = (slots >> (64 - SLOT_BITS)).view(np.int64)

        entries = self._slots.take(slots, axis=0)
        is_miss = sizes > KEY_BYTES
        for key_chunk, cached_chunk in zip(keys.T, entries.T):
            is_miss |= key_chunk != cached_chunk
        misses = np.flatnonzero(is_miss)
        entries[misses, :-1] = keys[misses]
        entries[misses, -1] = self._learn(
            to_binary_array(data, word_offsets).take(misses)
        )
        cacheable = misses[sizes[misses] <= KEY_BYTES]
        self._slots[slots[cacheable]] = entries[cacheable]

        packed_spans = entries[:, -1].astype(np.int64)
        lengths = packed_spans & 0xFFFFFFFF
        ids = self._pool[concat_ranges(packed_spans >> 32, lengths)]
        if self._used > 0.9 * POOL_IDS:
            self._forget()
        return ids, lengths

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode words into the pool and return their packed offsets and lengths, 32 bits each."""
        encoded = words.dictionary_encode()
        ids = list(
            map(
                self._encode, encoded.dictionary.cast(pa.large_string()).to_numpy(False)
            )
        )
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        offsets = self._used + lengths_to_offsets(lengths)
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(ids), np.uint32
        )
        self._used = offsets[-1]
        return (offsets[:-1] << 32 | lengths)[encoded.indices.to_numpy()]

    def _forget(self) -> None:
        self._slots = np.full((2**SLOT_BITS, KEY_BYTES // 8 + 1), ~np.uint64(0))
        self._pool = np.empty(POOL_IDS, "<u4")
        self._used = 0


def _keys(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    padded = np.pad(data, (0, KEY_BYTES))
    sliding_windows = np.ndarray(len(data), f"V{KEY_BYTES}", padded, strides=(1,))
    keys = sliding_windows[starts].view(np.uint64).reshape(-1, KEY_BYTES // 8)
    return keys | KEY_PADDING_MASKS.take(np.minimum(sizes, KEY_BYTES), axis=0)
