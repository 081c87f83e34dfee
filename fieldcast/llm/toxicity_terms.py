"""Training example and feature selection for toxicity scoring.

Abuse is often a few words in a long text, so similarity over all words mostly reflects topic.
The vectors therefore use only terms associated with the toxic label (Yang and Pedersen, 1997). A
term is either a whole word or a prefix, such as ``idiot*``, that groups longer word forms.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, posexplode, when
from xxhash import xxh64_intdigest

from fieldcast.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from fieldcast.llm.corpus import DOC_ID, TEXT, text_or_empty
from fieldcast.llm.tasks import Columns, map_batches, map_text_to_struct, text_slices
from fieldcast.llm.words import Words, count_pairs, lookup_vocabulary_indices
from fieldcast.workspace import materialize

LABEL = "is_toxic"
PREFIX_LENGTHS = range(3, 9)

SKETCH_KEYS = 4
SKETCH_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class TermSelectionSettings:
    """Settings for selecting up to ``max_terms`` terms with the highest log-likelihood ratio.

    A term must be at least ``min_lift`` times as frequent in toxic examples as in clean ones. Its
    log-likelihood ratio against equal rates in both classes must reach ``margin`` plus the log of
    the example count, since more examples produce more terms that could pass by chance.
    """

    max_terms: int = 5_000
    min_lift: float = 8.0
    margin: float = 1.0

    def evidence(
        self, toxic: Column, clean: Column, class_counts: Mapping[bool, int]
    ) -> Column:
        """Return the log-likelihood ratio of a term's per-class counts, or null if not eligible."""
        n_toxic, n_clean = (
            max(class_counts.get(label, 0), 1) for label in (True, False)
        )

        def class_llr(observed: Column, n_examples: int) -> Column:
            expected = (toxic + clean) * (n_examples / (n_toxic + n_clean))
            return when(observed > 0, observed * log(observed / expected)).otherwise(
                0.0
            )

        llr = class_llr(toxic, n_toxic) + class_llr(clean, n_clean)
        meets_min_lift = toxic / n_toxic >= self.min_lift * clean / n_clean
        is_significant = llr >= self.margin + math.log(n_toxic + n_clean)
        return when(meets_min_lift & is_significant, llr)


def get_deduplicated_examples(
    documents: DataFrame, sampled_labels: DataFrame
) -> DataFrame:
    """Return ``doc_id``, label and one text per document for a bounded sample of labels.

    Near-duplicates are removed with MinHash; otherwise all their words would appear significant.
    """
    examples = materialize(
        documents.select(DOC_ID, text_or_empty().alias(TEXT))
        .join(broadcast(sampled_labels), DOC_ID)
        .groupBy(DOC_ID, LABEL)
        .agg(F.max(TEXT).alias(TEXT))
    )
    signature = map_text_to_struct(
        documents.sparkSession, _min_hashes, "keys array<long>"
    )
    buckets = examples.select(DOC_ID, LABEL, posexplode(signature["keys"])).groupBy(
        LABEL, "pos", "col"
    )
    first_seen_counts = buckets.agg(F.min(DOC_ID).alias(DOC_ID)).groupBy(DOC_ID).count()
    canonical_ids = first_seen_counts.where(2 * col("count") > SKETCH_KEYS)
    return materialize(examples.join(broadcast(canonical_ids), DOC_ID, "left_semi"))


def count_examples_by_term(
    examples: DataFrame, group: Column, n_groups: int
) -> DataFrame:
    """Count the examples containing each ``term``, one column per group: ``n0``, ``n1``, etc."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in text_slices(batch[TEXT]):
                words = Words.alphanumeric(batch[TEXT][row_slice])
                unique_words, word_ids = words.distinct()
                terms, term_word_ids = _extract_terms(unique_words)
                terms = terms.dictionary_encode()
                text_indices, term_ids, _ = _count_terms_by_text(
                    words, word_ids, terms.indices.to_numpy(), term_word_ids
                )
                bins = (
                    term_ids * n_groups
                    + batch["group"][row_slice].to_numpy()[text_indices]
                )
                counts = np.bincount(bins, minlength=n_groups * len(terms.dictionary))
                yield terms.dictionary, *counts.reshape(-1, n_groups).T

    count_columns = [f"n{i}" for i in range(n_groups)]
    schema = ", ".join(["term string", *(f"{name} int" for name in count_columns)])
    counts_df = map_batches(
        examples.select(TEXT, group.alias("group")), count_partition, schema
    )
    return counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def term_counts(spark: SparkSession, vocabulary: pa.Array) -> Column:
    """Return a struct of each text's ``terms``, as vocabulary indices, and their ``counts``."""
    vocab_prefixes = _shortest_prefixes(vocabulary).unique()

    def count_terms(texts: pa.Array) -> Columns:
        words = Words.alphanumeric(texts)
        unique_words, word_ids = words.distinct()
        candidates = np.flatnonzero(
            lookup_vocabulary_indices(vocab_prefixes, _shortest_prefixes(unique_words))
            >= 0
        )
        terms, candidate_indices = _extract_terms(unique_words.take(candidates))
        term_ids = lookup_vocabulary_indices(vocabulary, terms)
        matches = term_ids[term_ids >= 0], candidates[candidate_indices[term_ids >= 0]]
        text_indices, terms, counts = _count_terms_by_text(words, word_ids, *matches)
        lengths = np.bincount(text_indices, minlength=len(texts))
        return to_list_array(terms, lengths), to_list_array(counts, lengths)

    return map_text_to_struct(
        spark, count_terms, "terms array<int>, counts array<long>"
    )


def _shortest_prefixes(words: pa.Array) -> pa.Array:
    """Return each word's minimum-length prefix, which all of its terms share."""
    return pc.utf8_slice_codeunits(words, 0, min(PREFIX_LENGTHS))


def _extract_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the whole-word and prefix terms in word order, with each term's source word index."""
    lengths = pc.utf8_length(words).to_numpy()
    terms = [words]
    word_indices = [np.arange(len(words))]
    for length in PREFIX_LENGTHS:
        word_indices.append(np.flatnonzero(lengths > length))
        prefixes = pc.utf8_slice_codeunits(words.take(word_indices[-1]), 0, length)
        terms.append(pc.binary_join_element_wise(prefixes, "*", ""))
    word_indices = np.concatenate(word_indices)
    order = np.argsort(word_indices, stable=True)
    return pa.concat_arrays(terms).take(order), word_indices[order]


def _count_terms_by_text(
    words: Words, word_ids: np.ndarray, term_ids: np.ndarray, term_word_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count (text, term) pairs, given the mapping between distinct words and their terms."""
    terms_per_word = np.bincount(term_word_ids, minlength=word_ids.max(initial=0) + 1)
    matches = np.flatnonzero(terms_per_word[word_ids])
    counts = terms_per_word[word_ids[matches]]
    matched_terms = term_ids[
        concat_ranges(lengths_to_offsets(terms_per_word)[word_ids[matches]], counts)
    ]
    return count_pairs(np.repeat(words.owners[matches], counts), matched_terms)


def _min_hashes(texts: pa.Array) -> Columns:
    """Compute each text's MinHash signature over its word shingles."""
    words = Words.alphanumeric(texts)
    unique_words, word_ids = words.distinct()
    word_bytes = unique_words.cast(pa.binary()).to_numpy(False)
    word_hashes = np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64)[word_ids]
    shingle_counts = np.clip(
        words.per_text - SKETCH_SHINGLE_WORDS + 1, words.per_text > 0, None
    )
    starts = concat_ranges(words.first[:-1], shingle_counts)
    text_indices = words.owners[starts]
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(SKETCH_SHINGLE_WORDS):
        word_indices = np.minimum(starts + offset, words.first[text_indices + 1] - 1)
        shingle_hashes = shingle_hashes * HASH_MULTIPLIER + word_hashes[word_indices]
    signatures = np.full((SKETCH_KEYS, len(texts)), ~np.uint64(0))
    for min_hashes in signatures:
        shingle_hashes = (shingle_hashes ^ shingle_hashes >> 32) * HASH_MULTIPLIER
        np.minimum.at(min_hashes, text_indices, shingle_hashes)
    return [
        to_list_array(
            signatures.T.ravel().view(np.int64), np.full(len(texts), SKETCH_KEYS)
        )
    ]
