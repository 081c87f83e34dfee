"""Exact round-trip tests for tokenization, grammar compression and the token store."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from fieldcast.llm import queries, word_memory
from fieldcast.llm.arrays import to_utf8_buffers
from fieldcast.llm.grammar import MIN_USES, Grammar
from fieldcast.llm.token_store import TokenStore
from fieldcast.llm.tokenizing import ID_TYPE, Tokenization
from fieldcast.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    make_clean_text,
)

# Tokenizer edge cases: whitespace variants, contractions, combining marks, case and special tokens.
TRICKY_PIECES = [
    *" \t\n\r\x1c\x85\xa0 　.,'aBsİΣßé́·1²中\U0001f600\x00",
    *("  ", ".\n", "'ll", "word", " word", "<|endoftext|>", "x" * 30),
]
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def encode(tokenization, texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return [
        ids.tolist()
        for encoded_batch in tokenization.encode([batch])
        for ids in np.split(encoded_batch.ids, np.cumsum(encoded_batch.lengths)[:-1])
    ]


def reference_encode(tokenizer, texts, end_id=2):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def as_bytes(ids):
    return np.array(ids, ID_TYPE).tobytes()


@pytest.fixture(scope="module")
def tokenization(tokenizer_dir):
    return Tokenization.from_file(tokenizer_dir / "byte_bpe_50k.json", end_id=2)


@pytest.fixture(scope="module")
def tokenizer(tokenization):
    return Tokenizer.from_str(tokenization.definition)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(tokenizer_dir, name):
    rng = np.random.default_rng(0)
    index_samples = (
        rng.integers(len(TRICKY_PIECES), size=i % 12) for i in range(20_000)
    )
    texts = ["".join(TRICKY_PIECES[i] for i in indices) for indices in index_samples]
    texts += [f"a{char}{char} {char}b" for char in map(chr, range(0x600))]
    tokenization = Tokenization.from_file(tokenizer_dir / name, end_id=2)
    expected = reference_encode(Tokenizer.from_str(tokenization.definition), texts)
    assert encode(tokenization, texts) == expected


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tokenization):
    tokenizer = Tokenizer.from_str(tokenization.definition)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = ["First, second. Third", ""]
    assert encode(Tokenization(tokenizer.to_str(), 2), texts) == reference_encode(
        tokenizer, texts
    )


def test_special_tokens_can_be_encoded_as_plain_text(tokenization):
    plain_text_tokenization = Tokenization(
        tokenization.definition, 2, specials_as_text=True
    )
    assert encode(tokenization, ["<|endoftext|>"]) == [[50256, 2]]
    assert 50256 not in encode(plain_text_tokenization, ["<|endoftext|>"])[0]


def test_word_cache_handles_slot_collisions_and_pool_overflow(monkeypatch):
    monkeypatch.setattr(word_memory, "SLOT_BITS", 3)
    monkeypatch.setattr(word_memory, "POOL_IDS", 500)
    cache = word_memory.WordCache(lambda word: list(word.encode()))
    for seed in range(30):
        words = [
            *make_clean_text(seed % 4, 5 * seed).split(),
            "y" * 24,
            "y" * 25,
            "y" * 26,
        ]
        ids, _ = cache.look_up(*to_utf8_buffers(pa.array(words)))
        assert bytes(ids.tolist()).decode() == "".join(words)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=60),
    st.integers(1, 9),
    st.data(),
)
def test_any_grammar_slice_expands_to_original_ids(motif, repeats, data):
    ids = np.array(motif * repeats, np.uint32)
    grammar = Grammar.compress(ids)
    start, stop = (data.draw(st.integers(0, len(ids) + 1)) for _ in range(2))
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_replaces_all_frequent_pairs_in_frequency_order():
    ids = [token_id for filler in range(10, 15) for token_id in (1, 2, 3, filler)] + [
        2,
        3,
        20,
        2,
        3,
    ]
    grammar = Grammar.compress(np.array(ids))
    assert list(zip(grammar.left, grammar.right)) == [(2, 3), (1, grammar.first_rule)]
    assert list(grammar.expansion_lengths) == [2, 3]
    assert max(Counter(pairwise(grammar.sequence)).values()) < MIN_USES


@pytest.mark.parametrize("motif", [[7], range(1000)])
def test_repeated_pattern_compresses_to_about_one_copy(motif):
    ids = np.resize(np.array(motif), 200_000)
    grammar = Grammar.compress(ids)
    assert len(grammar.sequence) + len(grammar.left) < len(motif) + 100
    assert np.array_equal(grammar.expand(), ids)


def test_compresses_shard_too_large_for_packed_sort_keys():
    ids = np.resize(np.array([2**24, 5, 2**24 - 1]), 200_000)
    assert np.array_equal(Grammar.compress(ids).expand(), ids)


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_store_round_trips_edge_case_documents_in_doc_id_order(
    odd, tokenization, tokenizer, tmp_path
):
    rows = (
        TokenStore.write(odd, str(tmp_path), tokenization)
        .documents()
        .sort("start")
        .collect()
    )
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    expected = zip(doc_ids, map(as_bytes, reference_encode(tokenizer, texts)))
    assert to_sorted_tuples(
        (row.doc_id, bytes(row.ids)) for row in rows
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in rows] == [None, None, *sorted(filter(None, doc_ids))]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_store_reads_by_doc_id_and_token_range(
    spark, tokenization, tokenizer, tmp_path
):
    texts = [make_clean_text(i % 7) for i in range(60)]
    store = TokenStore.write(
        documents(spark, texts), str(tmp_path), tokenization, shard_bytes=8000
    )
    expected = reference_encode(tokenizer, texts)
    assert [row.ids for row in store.document(17).collect()] == [as_bytes(expected[17])]
    segments = sorted(store.stretch(1234, 9876).collect())
    assert len(segments) > 1
    assert b"".join(segment.ids for segment in segments) == as_bytes(
        sum(expected, [])[1234:9876]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(documents(spark, texts), str(tmp_path), tokenization)


def test_empty_input_produces_empty_store(nothing, tokenization, tmp_path):
    assert TokenStore.write(nothing, str(tmp_path), tokenization).documents().isEmpty()


def test_round_trip_report_checksums_match_reference_tokenizer(
    spark, small_dir, tokenizer
):
    corpus_pdf = pd.read_parquet(table_path(small_dir, "documents")).sort_values(
        "doc_id"
    )
    ids = reference_encode(tokenizer, corpus_pdf.text)
    start_offsets = accumulate(map(len, ids), initial=0)
    checksums = map(zlib.crc32, map(as_bytes, ids))
    expected = list(zip(corpus_pdf.doc_id, start_offsets, map(len, ids), checksums))
    assert (
        sorted(queries.token_store_round_trip(spark, small_dir).collect()) == expected
    )
