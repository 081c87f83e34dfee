"""Language identification with support for multilingual documents.

Per-language word likelihoods are computed from byte n-grams. Each document is modelled as a
mixture in which every word is drawn from one language. Expectation-maximisation (EM) estimates the
mixture weights, and a language is added only if it improves the log likelihood by more than a
penalty (based on Lui, Lau and Baldwin, 2014).
"""

from collections import defaultdict
from collections.abc import Iterator, Sized
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fieldcast.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    to_utf8_buffers,
    find_equal_runs,
    lengths_to_offsets,
    concat_ranges,
)
from fieldcast.llm.calibration import softmax
from fieldcast.llm.corpus import TEXT, select_document_report, text_or_empty
from fieldcast.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_batches,
    map_text_to_struct,
    text_slices,
)
from fieldcast.llm.words import Words, count_pairs
from fieldcast.workspace import materialize

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
# The last bucket is reserved for n-grams that would cross a word boundary.
BUCKETS = 2**BUCKET_BITS + 1
# The model uses 0.5 MB per language and is held in memory by every task.
MAX_LANGUAGES = 256

# Weight of the pooled n-gram distribution when smoothing each language's distribution.
SMOOTHING = 0.01
# Lower bound on a word's likelihood in any language, relative to its most likely language.
MIN_LIKELIHOOD = 1e-4
# EM has converged for a text once a step changes no mixture weight by more than this.
TOLERANCE = 1e-4
STEPS_BETWEEN_CHECKS = 4
# Minimum expected word count in the unrestricted fit for a language to be a candidate.
MIN_WORDS = 0.5

REPORT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier based on per-language log probabilities of hashed n-grams.

    A document can be assigned any number of languages. Each language after the first incurs a
    log-likelihood cost of ``penalty * log(1 + word count)``.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    penalty: float = 2.0

    @classmethod
    def fit(
        cls, documents: DataFrame, language_column: str = "lang"
    ) -> "LanguageModel":
        """Fit on the n-gram counts of rows with a language label and at least one letter.

        Counts are pre-aggregated per task, so a dominant language does not skew the shuffle.
        """
        label = col(language_column).cast("string").alias("lang")
        labelled_df = documents.select(label, text_or_empty().alias(TEXT))
        schema = "lang string, bucket int, count double"
        partial_counts_df = map_batches(
            labelled_df.where(col("lang").isNotNull()), _count_ngrams, schema
        )
        totals_df = materialize(
            partial_counts_df.groupBy("lang", "bucket").agg(
                F.sum("count").alias("count")
            )
        )
        languages = sorted(
            row[0]
            for row in totals_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        _validate_language_count(languages)

        totals_table = totals_df.toArrow()
        counts = np.zeros((BUCKETS, len(languages)))
        lang_indices = pc.index_in(
            totals_table["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[totals_table["bucket"].to_numpy(), lang_indices] = totals_table[
            "count"
        ].to_numpy()
        frequencies = counts / counts.sum(axis=0)
        pooled = (frequencies.sum(axis=1, keepdims=True) + 1 / BUCKETS) / (
            len(languages) + 1
        )
        smoothed = (1 - SMOOTHING) * frequencies + SMOOTHING * pooled
        return cls(tuple(languages), np.log(smoothed, dtype=np.float32))

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and ``mixture`` for each row.

        The mixture is sorted by descending share, with ties broken by language name. The score is
        the primary language's share of the words, discounted by the probability that the true
        language is not in the mixture. Null texts and texts without letters get ``und`` with
        score 0, as do all texts if the model has no languages.
        """
        spark = documents.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)

        def identify_batch(texts: pa.Array) -> Columns:
            return broadcast_model.value._report(texts)

        # Memory per slice grows with the number of languages, so shrink the slices to compensate.
        slice_bytes = 8 * SLICE_BYTES // (len(self.languages) + 4)
        return select_document_report(
            documents,
            map_text_to_struct(spark, identify_batch, REPORT_SCHEMA, slice_bytes),
        )

    def _report(self, texts: pa.Array) -> Columns:
        labels = np.array([*self.languages, UNDETERMINED], object)
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        shares = np.zeros((len(texts), len(self.languages)))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").to_numpy(False)
        )
        if self.languages and len(valid_indices):
            shares[valid_indices], confidence = self._mixtures(
                self._read(texts.take(valid_indices))
            )
            predictions[valid_indices] = shares[valid_indices].argmax(axis=1)
            scores[valid_indices] = np.minimum(
                shares[valid_indices].max(axis=1) * confidence, 1
            )

        order = np.argsort(-shares, stable=True)
        shares = np.take_along_axis(shares, order, axis=1)
        fields = [pa.array(labels[order[shares > 0]], pa.string()), shares[shares > 0]]
        mixture = pa.StructArray.from_arrays(fields, ["lang", "share"])
        return (
            labels[predictions],
            scores,
            to_list_array(mixture, np.count_nonzero(shares, axis=1)),
        )

    def _read(self, texts: pa.Array) -> "WordLikelihoods":
        words = Words.alphabetic(texts)
        vocabulary, word_ids = words.distinct()
        buckets_by_length, offsets = _ngram_buckets(vocabulary)
        byte_log_probs = sum(
            self.log_probabilities.take(buckets, axis=0)
            for buckets in buckets_by_length
        )
        # Normalise, since each byte was counted once per n-gram length.
        word_log_probs = (
            np.add.reduceat(byte_log_probs, offsets[:-1]).T / MAX_NGRAM_LENGTH
        )
        likelihoods = np.maximum(
            np.exp(word_log_probs - word_log_probs.max(axis=0)), MIN_LIKELIHOOD
        )
        text_indices, vocab_indices, counts = count_pairs(words.owners, word_ids)
        word_stats = likelihoods.take(vocab_indices, axis=1), counts.astype(np.float32)
        return WordLikelihoods(*word_stats, *find_equal_runs(text_indices))

    def _mixtures(self, words: "WordLikelihoods") -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mixture weights and the confidence that no language is missing.

        Uses greedy forward selection: languages are tried in order of their weight in the
        unrestricted fit, and added if the log-likelihood gain exceeds the cost. The unrestricted
        fit is an upper bound, so the search stops once a text is within one cost of it. Most texts
        stop after the first language.
        """
        unrestricted_shares, upper_bound = words.fit_shares()
        top_language, *candidates = np.argsort(
            -unrestricted_shares, axis=0, stable=True
        )
        n_words = words.per_text(1)
        monolingual_loglik = words.per_text(np.log(words.likelihoods))
        text_indices = np.arange(len(n_words))
        cost = self.penalty * np.log1p(n_words)
        best_shares = np.zeros(unrestricted_shares.shape)
        best_loglik = monolingual_loglik[top_language, text_indices]
        best_shares[top_language, text_indices] = 1
        for candidate in candidates:
            is_present = (
                unrestricted_shares[candidate, text_indices] * n_words >= MIN_WORDS
            )
            active = np.flatnonzero(is_present & (upper_bound - best_loglik > cost))
            if not len(active):
                break
            allowed = best_shares > 0
            allowed[candidate, text_indices] = True
            shares, loglik = words.of_texts(active).fit_shares(allowed[:, active])
            accepted = loglik - best_loglik[active] > cost[active]
            best_shares[:, active[accepted]], best_loglik[active[accepted]] = (
                shares[:, accepted],
                loglik[accepted],
            )
        return best_shares.T, (
            softmax(monolingual_loglik.T.astype(np.float64)) * (best_shares.T > 0)
        ).sum(axis=1)


@dataclass(frozen=True)
class WordLikelihoods:
    """``likelihoods[language, word]`` and ``counts`` of each text's distinct words, concatenated."""

    likelihoods: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def per_text(self, values: np.ndarray | int) -> np.ndarray:
        """Sum ``values`` over the words of each text, weighted by word count."""
        return np.add.reduceat(values * self.counts, self.starts, axis=-1)

    def of_texts(self, text_indices: np.ndarray) -> "WordLikelihoods":
        """Return the word likelihoods of the selected texts."""
        lengths = self.lengths[text_indices]
        word_indices = concat_ranges(self.starts[text_indices], lengths)
        likelihoods = self.likelihoods.take(word_indices, axis=1)
        return WordLikelihoods(
            likelihoods,
            self.counts[word_indices],
            lengths_to_offsets(lengths)[:-1],
            lengths,
        )

    def fit_shares(
        self, allowed: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return the weights ``shares[language, text]`` and each text's log likelihood.

        The ``allowed[language, text]`` mask restricts the languages. Convergence is checked per
        text, so a result does not depend on the other texts in the batch.
        """
        if allowed is None:
            allowed = np.ones((len(self.likelihoods), len(self.starts)), bool)
        shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
        active, words = np.arange(len(self.starts)), self
        while len(active):
            current = shares[:, active]
            for _ in range(STEPS_BETWEEN_CHECKS):
                previous = current
                current = words._improved(current)
            shares[:, active] = current
            unconverged = np.flatnonzero(
                np.abs(current - previous).max(axis=0) > TOLERANCE
            )
            active = active[unconverged]
            words = words.of_texts(unconverged)
        return shares, self.per_text(np.log(self._joint(shares).sum(axis=0)))

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * shares.repeat(self.lengths, axis=1)

    def _improved(self, shares: np.ndarray) -> np.ndarray:
        joint = self._joint(shares)
        expected_counts = self.per_text(joint / joint.sum(axis=0))
        # Clamp tiny weights to avoid slow arithmetic on subnormal floats.
        return np.maximum(expected_counts / expected_counts.sum(axis=0), 1e-12) * (
            shares > 0
        )


def _ngram_buckets(vocabulary: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the byte n-grams of space-padded words; return buckets by length and word offsets."""
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise("", vocabulary, "", " ")
    )
    padded = np.pad(data, (0, MAX_NGRAM_LENGTH))
    hashes = np.ones(len(data), np.uint64)
    buckets_by_length = []
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (
            hashes + padded[length - 1 : length - 1 + len(data)]
        ) * HASH_MULTIPLIER
        buckets_by_length.append((hashes >> (64 - BUCKET_BITS)).view(np.int64))
        buckets_by_length[-1][offsets[1:, None] - np.arange(1, length)] = BUCKETS - 1
    return buckets_by_length, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(BUCKETS))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch[TEXT].filter(pc.equal(batch["lang"], language))
            for text_slice in text_slices(texts):
                vocabulary, word_ids = Words.alphabetic(texts[text_slice]).distinct()
                buckets_by_length, offsets = _ngram_buckets(vocabulary)
                weights = np.repeat(
                    np.bincount(word_ids).astype(np.float64), np.diff(offsets)
                )
                for buckets in buckets_by_length:
                    totals[language] += np.bincount(buckets, weights, BUCKETS)
            _validate_language_count(totals)
    for language, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts[:-1])
        yield pa.repeat(language, len(nonzero_buckets)), nonzero_buckets, counts[
            nonzero_buckets
        ]


def _validate_language_count(languages: Sized) -> None:
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model cannot hold more than {MAX_LANGUAGES} languages.")
