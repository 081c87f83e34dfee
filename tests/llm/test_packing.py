"""Tests for sequence packing, using a reference implementation and document round trips."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fieldcast.llm import queries
from fieldcast.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
    plan_patterns,
)
from fieldcast.llm.tokenizing import Tokenization
from fieldcast.sources.tables import table_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, to_sorted_tuples
from tests.llm.test_tokens import as_bytes, reference_encode


@pytest.fixture(scope="module")
def tokenization(tokenizer_dir):
    return Tokenization.from_file(tokenizer_dir / "word_bpe_49k.json", end_id=1)


@pytest.fixture(scope="module")
def tokenizer(tokenization):
    return Tokenizer.from_str(tokenization.definition)


def reference_pack(lengths, capacity):
    """Pack chunks using worst-fit decreasing and return the sorted sequence lengths."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        if sequence_lengths and min(sequence_lengths) + length <= capacity:
            sequence_lengths[sequence_lengths.index(min(sequence_lengths))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def assert_gapless(chunks_pdf, capacity):
    chunks_pdf = chunks_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = chunks_pdf.groupby("sequence_id").length.cumsum()
    assert list(chunks_pdf.offset) == list(end_offsets - chunks_pdf.length)
    assert end_offsets.max() <= capacity
    assert list(chunks_pdf.sequence_id.unique()) == list(
        range(chunks_pdf.sequence_id.nunique())
    )


@pytest.mark.parametrize("seed", range(20))
def test_patterns_match_reference_packing(seed):
    lengths = np.random.default_rng(seed).integers(1, 4 + 3 * seed, 300).tolist()
    patterns = plan_patterns(Counter(lengths), 64)
    sequences = [pattern for pattern in patterns for _ in range(pattern.sequences)]
    packed_lengths = [
        length
        for sequence in sequences
        for length, repeats in sequence.runs
        for _ in range(repeats)
    ]
    assert sorted(sequence.used for sequence in sequences) == reference_pack(
        lengths, 64
    )
    assert sorted(packed_lengths) == sorted(lengths)


def test_plan_size_is_bounded_for_trillions_of_chunks():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    patterns = plan_patterns(histogram)
    assert len(patterns) <= 2 * 2048
    assert sum(p.used * p.sequences for p in patterns) == sum(
        length * count for length, count in histogram.items()
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_chunk_length_raises(length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_patterns({length: 1}, 8)


def test_sequences_contain_each_edge_case_token_exactly_once(
    odd, tokenization, tokenizer
):
    assigned_df = assign_chunks_to_sequences(
        chunk_documents(odd, tokenization, 100), 100
    )
    actual = []
    for sequence in assemble_sequences(assigned_df, pad_id=9, capacity=100).collect():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        assert sequence.ids[4 * sequence.n_tokens :] == as_bytes([9] * padding)
        for offset, doc_id, start, length in sequence.pieces:
            actual.append(
                (doc_id, start, bytes(sequence.ids[4 * offset : 4 * (offset + length)]))
            )
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, start, as_bytes(ids[start : start + 100]))
        for doc_id, ids in zip(doc_ids, reference_encode(tokenizer, texts, end_id=1))
        for start in range(0, len(ids), 100)
    )


def test_sequence_with_power_of_two_length_is_not_padded(spark, tokenization):
    assigned_df = assign_chunks_to_sequences(
        chunk_documents(documents(spark, [None, "", "", None]), tokenization)
    )
    assert assemble_sequences(assigned_df, pad_id=9).first().ids == as_bytes([1] * 4)


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_duplicate_chunks_get_distinct_positions(spark):
    column_values = {
        "doc_id": 1,
        "start": 0,
        "length": 3,
        "offset": "old",
        "_rank_0": "kept",
    }
    literal_columns = {name: lit(value) for name, value in column_values.items()}
    chunks_df = spark.range(5000, numPartitions=4).withColumns(literal_columns)
    assigned_pdf = assign_chunks_to_sequences(chunks_df, 10).toPandas()
    assert_gapless(assigned_pdf, 10)
    assert (assigned_pdf.id.nunique(), set(assigned_pdf["_rank_0"])) == (5000, {"kept"})


def test_empty_input_produces_no_sequences(nothing, tokenization):
    assert assemble_sequences(
        assign_chunks_to_sequences(chunk_documents(nothing, tokenization)), 0
    ).isEmpty()


def test_corpus_is_packed_with_little_padding(spark, small_dir, tokenizer):
    chunks_pdf = queries.sequence_packing(spark, small_dir).toPandas()
    corpus_pdf = pd.read_parquet(table_path(small_dir, "documents"))
    tokens_by_doc = dict(
        zip(corpus_pdf.doc_id, reference_encode(tokenizer, corpus_pdf.text, end_id=1))
    )
    assert_gapless(chunks_pdf, 2048)
    assert chunks_pdf.length.sum() == sum(map(len, tokens_by_doc.values()))
    assert chunks_pdf.length.sum() > 0.98 * 2048 * chunks_pdf.sequence_id.nunique()
    for chunk in chunks_pdf.itertuples():
        token_ids = tokens_by_doc[chunk.doc_id]
        assert chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[chunk.start :][: chunk.length])
        )
