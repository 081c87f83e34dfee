"""Tests for the block-max index against brute force, and for toxicity scores on held-out texts."""

import zlib

import numpy as np
import pandas as pd
import pytest

from fieldcast.llm import queries
from fieldcast.llm.arrays import lengths_to_offsets
from fieldcast.llm.block_max import BlockMaxIndex, SparseRows
from fieldcast.llm.calibration import (
    PlattScale,
    fit_temperature,
    softmax,
    find_precision_threshold,
)
from fieldcast.llm.toxicity import ToxicitySettings, score_toxicity
from fieldcast.sources.tables import create_local_dataframe, table_path
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, make_clean_text
from tests.support import assert_same_rows

# Synthetic placeholders for abusive terms.
INSULTS = ["grumpkin", "snarfler", "blorthead"]


def make_unit_vectors(count, seed, num_terms=60):
    """Generate mostly-zero unit vectors with skewed term frequencies, including zero vectors and duplicates."""
    rng = np.random.default_rng(seed)
    term_mask = rng.random((count, num_terms)) < 1 / np.arange(2, num_terms + 2)
    dense = rng.integers(1, 4, term_mask.shape) * term_mask
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)


def to_sparse_rows(dense):
    row_ids, term_ids = np.nonzero(dense)
    return SparseRows(
        lengths_to_offsets(np.count_nonzero(dense, axis=1)),
        term_ids,
        dense[row_ids, term_ids],
    )


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


def make_document_text(doc_id):
    return make_clean_text(doc_id) + (
        f" {INSULTS[doc_id % 3]}" if doc_id % 5 == 0 else ""
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(100, 500)]
    ).coalesce(2)


@pytest.fixture(scope="module")
def labels(spark):
    return make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 400)]
    )


@pytest.mark.parametrize(("examples", "k"), [(0, 3), (5, 10), (3000, 1), (3000, 15)])
def test_index_neighbours_match_brute_force(examples, k):
    indexed_vectors = make_unit_vectors(examples, 0)
    query_vectors = make_unit_vectors(200, 1)
    result = BlockMaxIndex.build(to_sparse_rows(indexed_vectors), 60).nearest(
        to_sparse_rows(query_vectors), k
    )
    cosines = sum(
        np.outer(query_vectors[:, term], indexed_vectors[:, term]) for term in range(60)
    )
    for query_cosines, actual_rows, actual_cosines in zip(
        cosines, result.rows, result.cosines, strict=True
    ):
        top_k = [
            row
            for row in np.argsort(-query_cosines, stable=True)[:k]
            if query_cosines[row] > 0
        ]
        assert actual_rows.tolist() == top_k + [-1] * (k - len(top_k))
        assert actual_cosines[: len(top_k)] == pytest.approx(query_cosines[top_k])


def test_index_prunes_most_blocks_when_similar_rows_are_adjacent():
    vectors = make_unit_vectors(8000, 0)
    index = BlockMaxIndex.build(to_sparse_rows(vectors[np.lexsort(vectors.T)]), 60)
    assert (
        index.nearest(to_sparse_rows(make_unit_vectors(200, 1)), 3).opened_blocks.mean()
        < index.n_blocks / 2
    )


def test_detects_unlabelled_toxicity_with_evidence_even_at_end_of_long_text(
    spark, corpus, labels, odd
):
    docs_df = corpus.union(documents(spark, [(500, f"{LONG_TEXT} SNARFLERS!")]))
    docs_df = odd.unionByName(docs_df, allowMissingColumns=True)
    scored = score_toxicity(docs_df, labels, ToxicitySettings(neighbours=15)).collect()
    assert len(scored) == 401 + len(EDGE_CASE_ROWS)
    assert sorted(row.doc_id for row in scored if row.score >= 0.5) == list(
        range(100, 501, 5)
    )
    by_id = {row.doc_id: row for row in scored}
    assert by_id[1][1:] == by_id[2][1:] == (pytest.approx(0, abs=0.02), [], [])
    assert INSULTS[450 % 3] in by_id[450].terms
    assert len(by_id[450].neighbours) == 15
    for doc_id, is_toxic, cosine in by_id[450].neighbours:
        assert (doc_id % 15, doc_id < 400, is_toxic, cosine) == (
            0,
            True,
            True,
            pytest.approx(1),
        )


def test_scores_are_unaffected_by_invalid_or_duplicate_labels_and_partitioning(
    spark, corpus, labels
):
    edge_case_labels = make_labels_df(
        spark, [(None, 1), (401, None), (402, 7), (100, 0), (101, 0)]
    )
    settings = ToxicitySettings(max_examples=50)
    scored = score_toxicity(corpus, labels, settings)
    rescored = score_toxicity(
        corpus.repartition(3), labels.union(edge_case_labels), settings
    )
    assert_same_rows(scored, rescored)
    neighbour_ids = {
        neighbour.doc_id for row in scored.collect() for neighbour in row.neighbours
    }
    assert 0 < len(neighbour_ids) <= 50


def test_toxic_near_duplicates_do_not_inflate_scores_of_benign_words(
    spark, corpus, labels
):
    base_text = make_clean_text("copied", 300, "xa xe xi xo xu ya ye")
    near_duplicates = [
        (1000 + n, f"{base_text} {INSULTS[0]} {make_clean_text(n, 2)}")
        for n in range(60)
    ]
    docs_df = corpus.union(
        documents(spark, [*near_duplicates, (2000, base_text)]).coalesce(1)
    )
    all_labels = labels.union(
        make_labels_df(spark, [(doc_id, 1) for doc_id, _ in near_duplicates])
    )
    scores = dict(
        score_toxicity(docs_df, all_labels).select("doc_id", "score").collect()
    )
    assert scores[2000] < 0.1 < 0.9 < scores[1059]


def test_scores_are_zero_without_toxic_examples(spark, labels, nothing):
    scored = score_toxicity(documents(spark, ["text", None]), labels.limit(0))
    assert [row.score for row in scored.collect()] == [0, 0]
    assert score_toxicity(nothing, labels).isEmpty()


def test_classifies_held_out_documents_with_high_precision_and_recall(spark, large_dir):
    scored = queries.toxicity_scores(spark, large_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored.doc_id
    ]
    neighbour_ids = {
        int(n) for ids_csv in scored.neighbours if ids_csv for n in ids_csv.split(",")
    }
    assert neighbour_ids.isdisjoint(scored.doc_id[scored.held_out])
    test_df = scored[scored.held_out].merge(
        pd.read_parquet(table_path(large_dir, "labels"))
    )
    assert test_df.predicted[test_df.toxic == 1].mean() > 0.85
    assert test_df.toxic[test_df.predicted == 1].mean() > 0.95
    assert test_df.score.mean() == pytest.approx(test_df.toxic.mean(), abs=0.02)


def test_calibration_recovers_true_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    labels = rng.random(len(scores)) < PlattScale(2, -1).probability(scores)
    fitted = PlattScale.fit(scores, labels)
    assert (fitted.slope, fitted.intercept) == pytest.approx((2, -1), abs=0.1)

    logits = rng.normal(size=(20_000, 3)) * 4
    classes = (rng.random((20_000, 1)) > softmax(logits / 2).cumsum(axis=1)).sum(axis=1)
    assert fit_temperature(logits, classes) == pytest.approx(2, abs=0.2)


def test_threshold_increases_only_enough_to_meet_target_precision():
    probabilities = np.array([0.4, 0.6, 0.7, 0.8, 0.9])
    is_correct = np.array([1, 0, 0, 1, 1], bool)
    assert [
        find_precision_threshold(p, probabilities, is_correct) for p in (0.5, 0.6, 1)
    ] == [0.5, 0.6, 0.7]
