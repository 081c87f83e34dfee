"""Tests for batch tokenization within a task, using per-text regex matching as the reference."""

import re

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from fieldcast.llm.arrays import to_list_array
from fieldcast.llm.tasks import ROW_BYTES, text_slices
from fieldcast.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Paragraphs, Words

TEXTS = st.lists(st.text(" \n\t\x00\xa0.-_aZ9É中\U0001f600", max_size=12), max_size=6)
HYPOTHESIS_SETTINGS = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)


def to_sliced_array(texts, arrow_type=pa.string()):
    """Return the texts as a slice of a larger Arrow array, which is how tasks receive them."""
    return pa.array(["before", *texts, "after"], arrow_type)[1:-1]


def decode_words(words):
    vocabulary, indices = words.distinct()
    return to_list_array(vocabulary.take(indices), words.per_text).to_pylist()


@pytest.mark.parametrize("separators", [WHITE_SPACE, NOT_ALPHANUMERIC])
@HYPOTHESIS_SETTINGS
@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
@example([""], pa.string())
def test_words_and_offsets_match_regex_search(separators, texts, arrow_type):
    words = Words.split(to_sliced_array(texts, arrow_type), separators)
    pattern = f"[^{separators[1:]}+".encode()
    matches_per_text = [
        list(re.finditer(pattern, text.encode().lower())) for text in texts
    ]
    assert decode_words(words) == [
        [match[0].decode() for match in matches] for matches in matches_per_text
    ]
    assert list(words.sources) == [
        match.start() for matches in matches_per_text for match in matches
    ]


def test_splits_multilingual_text_on_unicode_punctuation():
    texts = to_sliced_array(["ÉCOLE—naïve«Да»2B。中文", "…"])
    assert decode_words(Words.alphanumeric(texts)) == [
        ["école", "naïve", "да", "2b", "中文"],
        [],
    ]
    assert decode_words(Words.alphabetic(texts)) == [
        ["école", "naïve", "да", "b", "中文"],
        [],
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.sampled_from(["\n", "\n\n"]))
def test_paragraph_spans_match_source_text(texts, separator):
    paragraphs = Paragraphs.split(to_sliced_array(texts), separator)
    spans = zip(paragraphs.owners, paragraphs.starts, paragraphs.lengths, strict=True)
    expected = [part for text in texts for part in text.split(separator) if part]
    assert [
        texts[text_index][start:][:length] for text_index, start, length in spans
    ] == expected
    assert paragraphs.texts.to_pylist() == expected


def test_slices_cover_all_texts_without_splitting_any():
    texts = to_sliced_array(["", "", "x" * 9 * ROW_BYTES, "", "", ""])
    assert text_slices(texts, 2 * ROW_BYTES) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
