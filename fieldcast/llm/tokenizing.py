"""Tokenize texts with a ``tokenizers`` vocabulary, caching the token ids of each distinct word."""

import json
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fieldcast.llm.arrays import to_utf8_buffers, lengths_to_offsets
from fieldcast.llm.corpus import DOC_ID, TEXT
from fieldcast.llm.tasks import SLICE_BYTES, text_slices
from fieldcast.llm.word_memory import WordCache
from fieldcast.llm.words import SPACE

# Columns named ``ids`` are binary and hold token ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Bytes that cannot start UTF-8 whitespace: visible ASCII and all but four of the lead bytes.
IS_VISIBLE_LEAD_BYTE = np.isin(
    range(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
IS_ASCII_LETTER = np.isin(range(256), list(string.ascii_letters.encode()))
# Latin, Greek and Cyrillic letters, whose normalization does not depend on adjacent letters.
PLAIN_LETTERS = tuple(filter(str.isalpha, map(chr, range(0x500))))

# Tokenizer steps that process the text after a space independently of the text before it.
WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
# Word-local steps that also force a token boundary before a word's leading space.
WORD_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class EncodedTexts(NamedTuple):
    """The concatenated token ids of a batch of documents, with each document's token count."""

    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Tokenization:
    """A tokenizer's JSON ``definition`` and the end token id appended to every document.

    No other special tokens are added. A special token that appears literally in a text is encoded
    as its special id, unless ``specials_as_text`` is set.
    """

    definition: str
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, *, specials_as_text: bool = False
    ) -> "Tokenization":
        """Load the definition. It is serialized with the job, so executors don't need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, specials_as_text)

    def encode(
        self, batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
    ) -> Iterator[EncodedTexts]:
        """Encode batches of ``doc_id`` and non-null ``text`` in order, one slice at a time."""
        encoder = _get_cached_encoder(self.definition, self.specials_as_text)
        for batch in batches:
            for row_slice in text_slices(batch[TEXT], slice_bytes):
                ids, offsets = encoder.encode(batch[TEXT][row_slice])
                terminated_ids = np.insert(ids, offsets[1:], self.end_id)
                yield EncodedTexts(
                    batch[DOC_ID][row_slice], terminated_ids, np.diff(offsets) + 1
                )


class _CachingWordEncoder:
    """An encoder that produces the same ids as the tokenizer but calls it only on cache misses.

    If the tokenizer is not known to encode words independently, each text is treated as one word.
    """

    def __init__(self, definition: str, specials_as_text: bool) -> None:
        self._splits_words = _supports_word_caching(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._model = self._tokenizer.model
        self._spellings = self._letter_spellings() if self._splits_words else {}
        self._letters = frozenset(map(chr, self._spellings)) - {" "}
        self._memory = WordCache(self._ids_of)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = to_utf8_buffers(texts)
        word_offsets = (
            _find_word_boundaries(data, text_offsets)
            if self._splits_words
            else np.unique(text_offsets)
        )
        ids, lengths = self._memory.look_up(data, word_offsets)
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, word: str) -> list[int]:
        if self._spellings and self._letters.issuperset(word.removeprefix(" ")):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _letter_spellings(self) -> dict[int, str]:
        """Map letters and the leading space to model input, so plain words skip preprocessing."""

        def preprocess(text: str) -> list[str]:
            normalizer = self._tokenizer.normalizer
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [
                piece
                for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalized
                )
            ]

        pieces_by_code = {ord(letter): preprocess(letter) for letter in PLAIN_LETTERS}
        char_map = {
            code: pieces[0]
            for code, pieces in pieces_by_code.items()
            if len(pieces) == 1
        }
        return {**char_map, SPACE: preprocess(" a")[0].removesuffix("a")}


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span.

    Boundaries fall at the start and end of each text, before a word's leading space, between a
    letter and a period or comma, and after a single newline between a period and a word.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == SPACE)
    is_boundary[spaces] = IS_VISIBLE_LEAD_BYTE[data[spaces + 1]]
    is_boundary[text_offsets[text_offsets > 0] - 1] = False
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punctuation] = IS_ASCII_LETTER[data[punctuation - 1]]
    line_starts = np.flatnonzero(data[1:-1] == ord("\n")) + 2
    is_boundary[line_starts] |= (
        data[line_starts - 2] == ord(".")
    ) & IS_VISIBLE_LEAD_BYTE[data[line_starts]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str, specials_as_text: bool) -> _CachingWordEncoder:
    """Return one encoder per Python worker, so that its word cache is reused across tasks."""
    return _CachingWordEncoder(definition, specials_as_text)


def _supports_word_caching(definition: dict) -> bool:
    def matches_any(step: dict, known_steps: Iterable[dict]) -> bool:
        return any(settings.items() <= step.items() for settings in known_steps)

    steps = [
        step
        for stage in ("normalizer", "pre_tokenizer")
        if definition[stage]
        for step in definition[stage].get(
            f"{stage.replace('_', '')}s", [definition[stage]]
        )
    ]
    may_span_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or {*" .,"} & {*token["content"]}
        for token in definition["added_tokens"]
    )
    return (
        any(matches_any(step, WORD_SPLITTING_STEPS) for step in steps)
        and all(
            matches_any(step, WORD_SPLITTING_STEPS + WORD_LOCAL_STEPS) for step in steps
        )
        and not any(may_span_boundary)
        and not definition["model"].get("dropout")
    )
