"""Tests for language mixture estimation on synthetic languages and for held-out accuracy."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from fieldcast.llm import queries
from fieldcast.llm.languages import LanguageModel, WordLikelihoods
from fieldcast.sources.tables import create_local_dataframe, table_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents

SYLLABLES = {"aa": "ba do ki lu me", "bb": "schö tz ung ach me", "cc": "жа ни ко ту ле"}
SCHEMA = "doc_id long, text string, lang string"


def make_language_text(language, num_words, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return (
        " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words)) + " "
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, make_language_text(language, 500, "training"), language)
        for language in SYLLABLES
    ]
    rows += [
        (2, make_language_text("aa", 500), None),
        (3, None, "null text"),
        (4, "123", "no letter"),
    ]
    return LanguageModel.fit(create_local_dataframe(spark, rows, SCHEMA).coalesce(2))


def identify(spark, model, texts):
    return sorted(model.identify(documents(spark, texts).coalesce(1)).collect())


def test_fit_ignores_rows_without_label_or_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_recovers_language_shares_of_mixed_documents(spark, model):
    mixtures = [{"bb": 200}, {"aa": 140, "bb": 60}, {"cc": 100, "bb": 60, "aa": 40}]
    texts = [
        "".join(make_language_text(*item) for item in reversed(word_counts.items()))
        for word_counts in mixtures
    ]
    for row, word_counts in zip(identify(spark, model, texts), mixtures, strict=True):
        assert [component.lang for component in row.mixture] == list(word_counts)
        assert [component.share * 200 for component in row.mixture] == pytest.approx(
            [*word_counts.values()], abs=4
        )
        assert (row.lang_pred, row.score) == pytest.approx(tuple(row.mixture[0]))


def test_detects_many_languages_in_one_document(spark):
    alphabets = {
        "a": "abcd",
        "b": "efgh",
        "c": "ijkl",
        "d": "αβγδ",
        "e": "абвг",
        "f": "wxyz",
    }

    def make_text(language, num_words):
        rng = random.Random(num_words)
        return (
            " ".join(
                "".join(rng.choices(alphabets[language], k=5)) for _ in range(num_words)
            )
            + " "
        )

    rows = [(1, make_text(language, 300), language) for language in alphabets]
    multilingual_model = LanguageModel.fit(
        create_local_dataframe(spark, rows, SCHEMA).coalesce(1)
    )
    word_counts = {"e": 35, "a": 25, "d": 20, "b": 12, "c": 8}
    (row,) = identify(
        spark,
        multilingual_model,
        ["".join(make_text(*item) for item in word_counts.items())],
    )
    assert {
        component.lang: round(component.share * 100) for component in row.mixture
    } == word_counts


def test_detects_minority_language_when_redundant_language_is_rejected():
    # Ninety words are equally likely in the first two languages; ten belong to the third.
    likelihoods = np.array([[1, 1e-4], [1, 1e-4], [1e-4, 1]])
    word_likelihoods = WordLikelihoods(
        likelihoods, np.array([90, 10]), np.array([0]), np.array([2])
    )
    shares, _ = LanguageModel(("a", "b", "c"), np.empty(0))._mixtures(word_likelihoods)
    assert shares[0] == pytest.approx([0.9, 0, 0.1], abs=0.001)


def test_similar_language_shares_converge_independently_of_batch():
    # The first text's two words occur in a 60:40 ratio, which a share of 0.8 fits exactly.
    likelihoods = np.array([[1, 0.5, 1], [0.5, 1, 1e-4]])
    word_likelihoods = WordLikelihoods(
        likelihoods, np.array([60, 40, 9]), np.array([0, 2]), np.array([2, 1])
    )
    batch_shares = word_likelihoods.fit_shares()[0]
    single_shares = word_likelihoods.of_texts(np.array([0])).fit_shares()[0]
    assert batch_shares[0] == pytest.approx([0.8, 1], abs=0.005)
    assert batch_shares[:, 0].tolist() == single_shares[:, 0].tolist()


def test_penalty_suppresses_language_with_single_word(spark, model):
    text = make_language_text("aa", 300) + make_language_text("cc", 1)
    assert [
        component.lang for component in identify(spark, model, [text])[0].mixture
    ] == ["aa"]
    low_penalty_row = identify(spark, replace(model, penalty=0.1), [text])[0]
    assert [component.lang for component in low_penalty_row.mixture] == ["aa", "cc"]


def test_prediction_does_not_truncate_long_text(spark, model):
    (row,) = identify(
        spark,
        model,
        [make_language_text("aa", 100) * 1600 + make_language_text("bb", 100) * 1700],
    )
    assert row.lang_pred == "bb"


def test_estimated_shares_match_grid_search():
    rng = np.random.default_rng(0)
    likelihoods = rng.random((2, 50)) ** [[4], [9]]
    counts = rng.integers(1, 9, 50)
    shares, _ = WordLikelihoods(
        likelihoods, counts, np.array([0]), np.array([50])
    ).fit_shares()
    grid = np.linspace(0, 1, 1001)
    log_likelihoods = np.log(np.stack((grid, 1 - grid), axis=1) @ likelihoods) @ counts
    assert shares[0, 0] == pytest.approx(grid[log_likelihoods.argmax()], abs=0.005)


def test_only_rows_without_letters_are_undetermined(model, odd, nothing):
    rows = model.identify(odd).collect()
    undetermined = [row for row in rows if row.lang_pred == "und"]
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in undetermined} == {1, 2, 3, None, -(2**63)}
    assert all((row.score, row.mixture) == (0, []) for row in undetermined)
    assert all(0 <= row.score <= 1 for row in rows)
    assert model.identify(nothing).isEmpty()


def test_ties_are_broken_alphabetically(spark):
    tied_model = LanguageModel.fit(
        create_local_dataframe(spark, [(1, "word", "y"), (2, "word", "x")], SCHEMA)
    )
    assert identify(spark, tied_model, ["word"])[0][1:3] == ("x", pytest.approx(0.5))


def test_model_fit_on_empty_data_predicts_undetermined(spark, nothing):
    empty_model = LanguageModel.fit(nothing.withColumn("lang", lit("aa")))
    assert identify(spark, empty_model, ["word"]) == [(0, "und", 0, [])]


def test_accuracy_on_held_out_documents(spark, medium_dir):
    corpus_pdf = pd.read_parquet(table_path(medium_dir, "documents"))
    result_pdf = (
        queries.language_mixtures(spark, medium_dir).toPandas().merge(corpus_pdf)
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert len(result_pdf) == len(corpus_pdf)
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.98
