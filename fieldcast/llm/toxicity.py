"""k-nearest-neighbour (k-NN) toxicity scoring that returns the labelled neighbours as evidence.

Texts are encoded as TF-IDF vectors over discriminative terms selected from the labels, with
document frequencies from the whole corpus. The examples with the highest exact cosine similarity
cast similarity-weighted votes. Platt scaling fitted on out-of-fold votes gives the probability.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, desc, explode

from fieldcast.llm.arrays import to_list_array, find_equal_runs, lengths_to_offsets
from fieldcast.llm.block_max import BlockMaxIndex, Neighbours, SparseRows
from fieldcast.llm.calibration import PlattScale
from fieldcast.llm.corpus import DOC_ID, select_document_report
from fieldcast.llm.sampling import sample_by_id
from fieldcast.llm.tasks import Columns, map_batches
from fieldcast.llm.toxicity_terms import (
    LABEL,
    TermSelectionSettings,
    count_examples_by_term,
    get_deduplicated_examples,
    term_counts,
)
from fieldcast.operators.splitting import assign_fold
from fieldcast.workspace import materialize

FOLDS = 5
# Additive smoothing for both classes' vote totals, so a few distant neighbours have little effect.
ABSTAINING_WEIGHT = 0.1
FALLBACK_CALIBRATION = PlattScale(slope=0.0, intercept=-np.inf)

SCORE_SCHEMA = (
    "doc_id long, score double, terms array<string>, "
    "neighbours array<struct<doc_id: long, is_toxic: boolean, cosine: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """The number of voting ``neighbours`` and the limits that bound per-task memory.

    At most ``max_examples`` labelled documents per class are indexed. Calibration weights them by
    their inverse sampling rate, so the limit does not bias the probabilities.
    """

    neighbours: int = 30
    max_examples: int = 10_000
    terms: TermSelectionSettings = TermSelectionSettings()


@dataclass(frozen=True)
class Electorate:
    """A weighted k-NN classifier backed by an index of labelled examples."""

    index: BlockMaxIndex
    idf: np.ndarray
    doc_ids: np.ndarray
    is_toxic: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, examples: pa.Table, idf: np.ndarray) -> "Electorate":
        """Index the examples that have at least one term, sorted by their top-weighted term."""
        vectors, norms = tf_idf(examples, idf)
        by_weight = np.lexsort((-vectors.weights, vectors.owners))
        top_idx = by_weight[find_equal_runs(vectors.owners)[0]]
        top_idx = top_idx[
            np.lexsort((vectors.weights[top_idx], vectors.terms[top_idx]))
        ]
        order = vectors.owners[top_idx]
        doc_ids, is_toxic = (
            examples[name].to_numpy()[order] for name in (DOC_ID, LABEL)
        )
        index = BlockMaxIndex.build(vectors.take(order), len(idf))
        return cls(index, idf, doc_ids, is_toxic, norms[order])

    def vote(self, doc_terms: pa.Table, k: int) -> tuple[np.ndarray, Neighbours]:
        """Return each row's log ratio of toxic to clean votes and its nearest neighbours.

        Cosine similarity ignores magnitude, so it cannot distinguish one isolated term from many.
        Votes are therefore weighted by both the similarity and the ratio of the two vectors' norms
        before normalization.
        """
        vectors, norms = tf_idf(doc_terms, self.idf)
        nearest = self.index.nearest(vectors, k)
        query_rows, ranks = np.nonzero(nearest.rows >= 0)
        neighbour_rows = nearest.rows[query_rows, ranks]
        ratios = norms[query_rows] / self.norms[neighbour_rows]
        weights = (
            nearest.cosines[query_rows, ranks] * np.minimum(ratios, 1 / ratios)
        ) ** 2
        masks = self.is_toxic[neighbour_rows], ~self.is_toxic[neighbour_rows]
        toxic, clean = (
            np.bincount(query_rows, weights * mask, len(doc_terms)) for mask in masks
        )
        return (
            np.log((toxic + ABSTAINING_WEIGHT) / (clean + ABSTAINING_WEIGHT)),
            nearest,
        )


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1], matched ``terms`` and ``neighbours`` for each row.

    ``labels`` has a ``doc_id`` and a ``toxic`` value of 0 or 1. Other rows are ignored, and an id
    with conflicting labels counts as toxic. A score depends only on the text. Texts with no
    vocabulary terms, including null and empty ones, have no neighbours and score roughly the toxic
    rate among such examples. Ties in cosine similarity are broken deterministically.
    If there are no toxic examples, every score is 0.
    """
    spark = documents.sparkSession
    valid_df = labels.where(
        col(DOC_ID).isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    labels = materialize(
        valid_df.groupBy(DOC_ID).agg(F.max("toxic").cast("boolean").alias(LABEL))
    )
    class_counts = {True: 0, False: 0} | dict(labels.groupBy(LABEL).count().collect())
    class_samples = (
        sample_by_id(labels.where(col(LABEL) == label), settings.max_examples, total)
        for label, total in class_counts.items()
    )
    examples = get_deduplicated_examples(documents, DataFrame.union(*class_samples))
    examples = examples.withColumn("fold", assign_fold(DOC_ID, FOLDS))
    vocabulary = _select_vocabulary(examples, settings.terms)
    vocab_terms = vocabulary["term"].combine_chunks().cast(pa.string())

    counts_col = term_counts(spark, vocab_terms)
    doc_terms = materialize(select_document_report(documents, counts_col))
    idf = _inverse_document_frequencies(doc_terms, len(vocab_terms))
    train_set = examples.select(DOC_ID, LABEL, "fold", counts_col.alias("found"))
    train_set = (
        train_set.select(DOC_ID, LABEL, "fold", "found.*").toArrow().sort_by(DOC_ID)
    )
    calibrator = _calibrate(
        train_set, vocabulary, idf, class_counts, settings.neighbours
    )
    broadcast_model = spark.sparkContext.broadcast(Electorate.of(train_set, idf))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            votes, nearest = broadcast_model.value.vote(
                pa.table(batch), settings.neighbours
            )
            terms = to_list_array(
                vocab_terms.take(batch["terms"].flatten()),
                _list_lengths(batch["terms"]),
            )
            neighbours = _build_neighbour_lists(broadcast_model.value, nearest)
            yield batch[DOC_ID], calibrator.probability(votes), terms, neighbours

    return map_batches(doc_terms, score_batches, SCORE_SCHEMA)


def tf_idf(doc_terms: pa.Table, idf: np.ndarray) -> tuple[SparseRows, np.ndarray]:
    """Return (1 + log count) * idf as unit vectors and L2 norms, dropping terms with zero idf."""
    terms, counts = (
        pc.list_flatten(doc_terms[name]).to_numpy() for name in ("terms", "counts")
    )
    row_indices = np.repeat(
        np.arange(len(doc_terms)), _list_lengths(doc_terms["terms"])
    )
    has_weight = idf[terms] > 0
    row_indices = row_indices[has_weight]
    terms = terms[has_weight]
    weights = (1 + np.log(counts[has_weight])) * idf[terms]
    norms = np.sqrt(np.bincount(row_indices, weights**2, len(doc_terms)))
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(doc_terms)))
    return SparseRows(offsets, terms, weights / norms[row_indices]), norms


def _select_vocabulary(
    examples: DataFrame, settings: TermSelectionSettings
) -> pa.Table:
    """Select terms. ``chosen_without[i]`` is true if a ``term`` also qualifies without fold i."""
    group = 2 * col("fold") + col(LABEL).cast("int")
    sizes = dict(examples.groupBy(group).count().collect())

    def term_score(held_out_fold: int | None = None) -> Column:
        folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
        toxic, clean = (
            sum(col(f"n{2 * n + label}") for n in folds) for label in (True, False)
        )
        totals = {
            label: sum(sizes.get(2 * n + label, 0) for n in folds)
            for label in (True, False)
        }
        return settings.evidence(toxic, clean, totals)

    qualifies_by_fold = array(*(term_score(fold).isNotNull() for fold in range(FOLDS)))
    return (
        count_examples_by_term(examples, group, 2 * FOLDS)
        .withColumn("evidence", term_score())
        .where(col("evidence").isNotNull())
        .orderBy(desc("evidence"), "term")
        .limit(settings.max_terms)
        .select("term", qualifies_by_fold.alias("chosen_without"))
        .toArrow()
    )


def _inverse_document_frequencies(doc_terms: DataFrame, n_terms: int) -> np.ndarray:
    """Compute smoothed IDF in one pass, adding a sentinel term to each row to count documents."""
    terms = doc_terms.select(explode(array_append("terms", n_terms)).alias("term"))
    counts = terms.groupBy("term").count().toArrow()
    frequencies = np.bincount(
        counts["term"].to_numpy(), counts["count"].to_numpy(), n_terms + 1
    )
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _calibrate(
    examples: pa.Table,
    vocabulary: pa.Table,
    idf: np.ndarray,
    class_counts: Mapping[bool, int],
    k: int,
) -> PlattScale:
    """Fit Platt scaling on out-of-fold votes, using terms that qualify in the training folds."""
    folds = examples["fold"].to_numpy()
    is_toxic = examples[LABEL].to_numpy()
    if not is_toxic.any():
        return FALLBACK_CALIBRATION
    term_masks = (
        pc.list_flatten(vocabulary["chosen_without"]).to_numpy().reshape(-1, FOLDS)
    )
    votes = np.zeros(len(examples))
    for fold in range(FOLDS):
        fold_model = Electorate.of(
            examples.filter(folds != fold), idf * term_masks[:, fold]
        )
        votes[folds == fold], _ = fold_model.vote(examples.filter(folds == fold), k)
    population_sizes = np.where(is_toxic, class_counts[True], class_counts[False])
    sample_weights = population_sizes / np.where(
        is_toxic, is_toxic.sum(), (~is_toxic).sum()
    )
    return PlattScale.fit(votes, is_toxic, sample_weights)


def _build_neighbour_lists(model: Electorate, nearest: Neighbours) -> pa.Array:
    is_valid = nearest.rows >= 0
    rows = nearest.rows[is_valid]
    fields = [model.doc_ids[rows], model.is_toxic[rows], nearest.cosines[is_valid]]
    neighbours = pa.StructArray.from_arrays(fields, [DOC_ID, LABEL, "cosine"])
    return to_list_array(neighbours, is_valid.sum(axis=1))


def _list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()
