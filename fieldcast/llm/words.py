"""Vectorized splitting of texts into lowercase words."""

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldcast.llm.arrays import (
    to_binary_array,
    to_utf8_buffers,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

SPACE = ord(" ")

# ASCII regex character classes for use as word separators.
WHITE_SPACE = r"[\x20\x09-\x0D]"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
NOT_ALPHABETIC = r"[\x00-\x40\x5B-\x60\x7B-\x7F]"


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order.

    ``data`` holds each word's UTF-8 bytes followed by one space, and ``offsets`` indexes into it.
    ``sources`` holds each word's byte offset in its source text. The words of text ``n`` have
    indices in ``[first[n], first[n + 1])``.
    """

    data: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: str) -> "Words":
        """Lowercase A-Z and split on an ASCII character class, which must include the space."""
        padded, text_offsets = to_utf8_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        normalized = np.frombuffer(
            padded.tobytes().translate(_build_normalization_table(separators)), np.uint8
        )
        in_word = np.concatenate(([False], normalized != SPACE))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = boundaries[::2], boundaries[1::2]
        first_word_indices = np.searchsorted(starts, text_offsets)
        source_offsets = starts - np.repeat(
            text_offsets[:-1], np.diff(first_word_indices)
        )
        data = normalized[in_word[1:] | in_word[:-1]]
        return cls(
            data,
            lengths_to_offsets(ends - starts + 1),
            source_offsets,
            first_word_indices,
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase runs of Unicode letters, marks and digits."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
        return cls.split(pc.utf8_lower(cleaned), NOT_ALPHANUMERIC)

    @classmethod
    def alphabetic(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase runs of Unicode letters and marks."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " ")
        return cls.split(pc.utf8_lower(cleaned), NOT_ALPHABETIC)

    @property
    def per_text(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return lengths_to_parent_indices(self.per_text)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the unique values and each word's index."""
        encoded = to_binary_array(self.data, self.offsets).dictionary_encode()
        unique_words = pc.ascii_rtrim(encoded.dictionary.cast(pa.string()), " ")
        return unique_words, encoded.indices.to_numpy()


@dataclass(frozen=True)
class Paragraphs:
    """A batch of paragraphs, each with its source text index and start offset in code points."""

    texts: pa.Array
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separator: str) -> "Paragraphs":
        """Split texts on ``separator`` and drop empty paragraphs."""
        split_texts = pc.split_pattern(texts, separator)
        parts = split_texts.flatten()
        text_indices = split_texts.value_parent_indices().to_numpy()
        lengths = pc.utf8_length(parts).to_numpy()
        offsets = lengths_to_offsets(lengths + len(separator))
        starts = offsets[:-1] - offsets[split_texts.offsets.to_numpy()[text_indices]]
        nonempty = np.flatnonzero(lengths)
        return cls(
            parts.take(nonempty),
            text_indices[nonempty],
            starts[nonempty],
            lengths[nonempty],
        )


def count_pairs(
    parent_indices: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (parent index, item) pairs and their counts."""
    pairs, counts = np.unique(
        parent_indices.astype(np.int64, copy=False) << 32 | items, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def lookup_vocabulary_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary, or -1 if it is out of vocabulary."""
    return pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()


@cache
def _build_normalization_table(separators: str) -> bytes:
    return re.sub(separators.encode(), b" ", bytes(range(256))).lower()
