"""Licence notice detection using a paragraph classifier and template matching.

A multinomial logistic regression on word unigrams and bigrams classifies each paragraph as a
licence family, ``unknown`` or no licence, and predictions are checked against the templates. It is
trained on notices generated from those templates and on a bounded sample of ordinary corpus text.
Scanning requires no shuffle.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    lit,
    octet_length,
    pmod,
    split,
    struct,
    transform,
    xxhash64,
)

from fieldcast.functions.evaluation import with_pushdown_barrier
from fieldcast.llm.arrays import to_list_array
from fieldcast.llm.calibration import fit_temperature, softmax, find_precision_threshold
from fieldcast.llm.corpus import DOC_ID, select_document_report, text_or_empty
from fieldcast.llm.license_templates import (
    FAMILIES,
    HARD_NEGATIVES,
    NO_LICENSE,
    UNKNOWN,
    LicenseFamily,
    generate_labelled_paragraphs,
)
from fieldcast.llm.sampling import sample_by_id
from fieldcast.llm.tasks import Columns, map_text_to_struct
from fieldcast.llm.words import (
    Paragraphs,
    Words,
    count_pairs,
    lookup_vocabulary_indices,
)

# Matching lines may be licence notices, so they are excluded from the negative examples.
LICENSE_KEYWORD_PATTERN = re.compile(
    "(?i)licen[sc]|copyright|permi[st]|public domain|r[eé]serv|vorbehalten"
)
MAX_PROSE_BYTES = 2_000
HOLDOUT_INTERVAL = 5
FAMILY_PRECISION = 0.99
# Class order: no licence, unknown licence, then the families.
FIRST_FAMILY_INDEX = 2

FINDINGS_SCHEMA = (
    "findings array<struct<start: long, end: long, family: string, probability: double, "
    "similarity: double, confirmed: boolean>>"
)


@dataclass(frozen=True)
class NgramFeatures:
    """Feature vocabulary of unigrams (``words``) and sorted, integer-encoded bigrams (``pairs``)."""

    words: pa.Array
    pairs: np.ndarray

    @classmethod
    def of(cls, notices: Sequence[str]) -> "NgramFeatures":
        """Build the vocabulary from all unigrams and bigrams in the notices."""
        tokens = Words.alphanumeric(pa.array(notices))
        vocabulary, word_ids = tokens.distinct()
        bigram_codes = word_ids[:-1].astype(np.int64) * len(vocabulary) + word_ids[1:]
        return cls(vocabulary, np.unique(bigram_codes[np.diff(tokens.owners) == 0]))

    @property
    def size(self) -> int:
        """The number of features."""
        return len(self.words) + len(self.pairs)

    def present_in(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (paragraph, feature) index pairs as two arrays."""
        tokens = Words.alphanumeric(paragraphs)
        batch_vocabulary, batch_word_ids = tokens.distinct()
        word_ids = lookup_vocabulary_indices(self.words, batch_vocabulary)[
            batch_word_ids
        ]
        known_positions = np.flatnonzero(word_ids >= 0)
        paragraph_indices = tokens.owners[known_positions]
        word_ids = word_ids[known_positions].astype(np.int64)
        bigram_starts = np.flatnonzero(
            (np.diff(known_positions) == 1) & (np.diff(paragraph_indices) == 0)
        )
        bigram_codes = (
            word_ids[bigram_starts] * len(self.words) + word_ids[bigram_starts + 1]
        )
        bigram_ids = np.searchsorted(self.pairs[:-1], bigram_codes)
        is_known_bigram = self.pairs[bigram_ids] == bigram_codes
        paragraph_indices = np.append(
            paragraph_indices, paragraph_indices[bigram_starts[is_known_bigram]]
        )
        return count_pairs(
            paragraph_indices,
            np.append(word_ids, len(self.words) + bigram_ids[is_known_bigram]),
        )[:2]


@dataclass(frozen=True)
class LicenseScanner:
    """Trained licence classifier. ``weights`` has one row per feature, then a row of intercepts.

    A notice is labelled ``unknown`` unless its top family's probability exceeds
    ``family_threshold``. It is confirmed if it contains at least ``min_similarity`` of the bigrams
    in one of that family's templates.
    """

    families: Mapping[str, LicenseFamily]
    features: NgramFeatures
    weights: np.ndarray
    family_threshold: float = 0.5
    min_similarity: float = 0.75

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        families: Mapping[str, LicenseFamily] = FAMILIES,
        *,
        max_negative_lines: int = 1_500,
        examples_per_class: int = 150,
        seed: int = 0,
    ) -> "LicenseScanner":
        """Train on synthetic notices and up to ``max_negative_lines`` lines from the corpus.

        A fifth of the examples is held out for temperature scaling and threshold selection.
        """
        negative_lines = _sample_negative_lines(documents, max_negative_lines, seed)
        examples = list(
            generate_labelled_paragraphs(
                families, negative_lines, examples_per_class, seed
            )
        )
        labels = np.array(
            [_class_names(families).index(label) for label, _ in examples]
        )
        texts = pa.array([text for _, text in examples])
        # Keep corpus words and the random names of unknown licences out of the vocabulary.
        template_examples = generate_labelled_paragraphs(
            families, (), examples_per_class, seed
        )
        notices = [text for label, text in template_examples if label in families]
        features = NgramFeatures.of([*notices, *HARD_NEGATIVES])

        is_train = (
            np.random.default_rng(seed).integers(HOLDOUT_INTERVAL, size=len(texts)) > 0
        )
        train, holdout = (
            (texts.filter(mask), labels[mask]) for mask in (is_train, ~is_train)
        )
        weights = _fit_logistic_regression(documents.sparkSession, features, *train)
        return cls(families, features, weights)._calibrated(*holdout)

    def logits(self, paragraphs: pa.Array) -> np.ndarray:
        """Return each paragraph's logits for no licence, ``unknown`` and every family."""
        paragraph_indices, feature_indices = self.features.present_in(paragraphs)
        sums = [
            np.bincount(paragraph_indices, column[feature_indices], len(paragraphs))
            for column in self.weights.T
        ]
        return np.stack(sums, axis=1) + self.weights[-1]

    def scan(self, documents: DataFrame, separator: str = "\n") -> DataFrame:
        """Return ``doc_id``, ``license``, ``probability``, ``confirmed`` and ``findings`` per row.

        Paragraphs are split on ``separator``; pass two newlines for hard-wrapped text. Offsets are
        in code points, with an exclusive end. A document's licence comes from its top finding,
        ranked by confirmation, then probability, then earliest position. Documents without
        findings, including null or empty texts, get ``none`` with a null probability.
        """
        spark = documents.sparkSession
        broadcast_scanner = spark.sparkContext.broadcast(self)

        def scan_batch(texts: pa.Array) -> Columns:
            return broadcast_scanner.value._findings(texts, separator)

        report = map_text_to_struct(spark, scan_batch, FINDINGS_SCHEMA)
        top_finding = array_max(transform("findings", _finding_sort_key))
        return select_document_report(documents, report).select(
            DOC_ID,
            coalesce(top_finding["family"], lit(NO_LICENSE)).alias("license"),
            top_finding["probability"].alias("probability"),
            coalesce(top_finding["confirmed"], lit(False)).alias("confirmed"),
            "findings",
        )

    def _calibrated(
        self, holdout_texts: pa.Array, labels: np.ndarray
    ) -> "LicenseScanner":
        logits = self.logits(holdout_texts)
        temperature = fit_temperature(logits, labels)
        predictions = logits.argmax(axis=1)
        probabilities = softmax(logits / temperature).max(axis=1)
        is_family = predictions >= FIRST_FAMILY_INDEX
        threshold = find_precision_threshold(
            FAMILY_PRECISION,
            probabilities[is_family],
            (predictions == labels)[is_family],
        )
        return replace(
            self, weights=self.weights / temperature, family_threshold=threshold
        )

    def _findings(self, texts: pa.Array, separator: str) -> Columns:
        paragraphs = Paragraphs.split(texts, separator)
        probabilities = softmax(self.logits(paragraphs.texts))
        notice_indices = np.flatnonzero(probabilities[:, 0] < 0.5)
        findings = [[] for _ in range(len(texts))]
        for index, words in zip(
            notice_indices,
            _tokenize_texts(paragraphs.texts.take(notice_indices)),
            strict=True,
        ):
            start = paragraphs.starts[index]
            length = paragraphs.lengths[index]
            prediction = self._verdict(probabilities[index], words)
            findings[paragraphs.owners[index]].append(
                (start, start + length, *prediction)
            )
        return [findings]

    def _verdict(
        self, probabilities: np.ndarray, words: list[str]
    ) -> tuple[str, float, float, bool]:
        top_index = FIRST_FAMILY_INDEX + probabilities[FIRST_FAMILY_INDEX:].argmax()
        if probabilities[top_index] <= self.family_threshold:
            return UNKNOWN, 1 - probabilities[0] - probabilities[top_index], 0.0, False
        family = _class_names(self.families)[top_index]
        similarity = max(
            _bigram_containment(template, words) for template in self._templates[family]
        )
        return (
            family,
            probabilities[top_index],
            similarity,
            similarity >= self.min_similarity,
        )

    @cached_property
    def _templates(self) -> dict[str, list[list[str]]]:
        return {
            name: _tokenize_texts(pa.array(family.templates))
            for name, family in self.families.items()
        }


def _class_names(families: Mapping[str, LicenseFamily]) -> list[str]:
    return [NO_LICENSE, UNKNOWN, *families]


def _tokenize_texts(texts: pa.Array) -> list[list[str]]:
    words = Words.alphanumeric(texts)
    vocabulary, word_ids = words.distinct()
    return to_list_array(vocabulary.take(word_ids), words.per_text).to_pylist()


def _bigram_containment(template: list[str], words: list[str]) -> float:
    """Return the fraction of template bigrams in ``words``. One-word templates match as unigrams."""
    if len(template) == 1:
        return float(template[0] in words)
    template_bigrams = set(pairwise(template))
    return len(template_bigrams.intersection(pairwise(words))) / len(template_bigrams)


def _finding_sort_key(finding: Column) -> Column:
    """Build a sort key that ranks confirmed, then more probable, then earlier findings higher."""
    confirmed, probability, family = (
        finding[name].alias(name) for name in ("confirmed", "probability", "family")
    )
    return struct(
        confirmed, probability, (-finding["start"]).alias("earliness"), family
    )


def _sample_negative_lines(
    documents: DataFrame, max_lines: int, seed: int
) -> list[str]:
    """Take one line per sampled document, dropping duplicates, long lines and possible notices."""
    lines = split(text_or_empty(), "\n")
    line = get(lines, pmod(xxhash64(DOC_ID), F.size(lines)).cast("int"))
    lines_df = documents.select(DOC_ID, with_pushdown_barrier(line).alias("line"))
    short_lines_df = lines_df.where(octet_length("line") <= MAX_PROSE_BYTES)
    sample = {
        row["line"]
        for row in sample_by_id(
            short_lines_df, max_lines, documents.count(), seed
        ).collect()
    }
    return sorted(filterfalse(LICENSE_KEYWORD_PATTERN.search, sample))


def _fit_logistic_regression(
    spark: SparkSession, features: NgramFeatures, texts: pa.Array, labels: np.ndarray
) -> np.ndarray:
    text_indices, feature_indices = features.present_in(texts)
    features_by_text = np.split(
        feature_indices, np.searchsorted(text_indices, np.arange(1, len(texts)))
    )
    rows = [
        (float(label), SparseVector(features.size, indices, np.ones(len(indices))))
        for label, indices in zip(labels, features_by_text, strict=True)
    ]
    # There are only a few thousand examples regardless of corpus size, and a single partition
    # makes training reproducible across clusters.
    train_df = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    model = estimator.fit(train_df)
    return np.vstack(
        (model.coefficientMatrix.toArray().T, model.interceptVector.toArray())
    )
