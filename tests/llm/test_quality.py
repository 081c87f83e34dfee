"""Tests for the quality rules against reference counts and corpus labels."""

import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import unhex

from fieldcast.llm import queries
from fieldcast.llm.corpus import read_corpus_table
from fieldcast.llm.quality import QualityRule, assess_quality, filter_by_quality
from fieldcast.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    make_clean_text,
)
from tests.support import physical_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(odd):
    actual = assess_quality(odd).select("doc_id", *COUNT_COLUMNS).collect()
    expected = [
        (doc_id, *compute_reference_counts(text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_each_rule_rejects_text_that_violates_it(spark):
    lines = [make_clean_text(i, 10) for i in range(8)]
    text_by_failed_rules = {
        (): make_clean_text(0, 50),
        ("too_short",): make_clean_text(0, 49),
        ("repeated_words",): make_clean_text(0, 49) + " the" * 51,
        ("word_length",): make_clean_text(0) + " " + "x" * 900,
        ("symbols",): make_clean_text(0) + " #########",
        ("digits",): make_clean_text(0) + " " + "7" * 300,
        ("shouting",): make_clean_text(0, 40) + " " + make_clean_text(1, 40).upper(),
        ("stop_words",): " ".join(make_clean_text(i, 4) for i in range(20)),
        ("repeated_lines",): make_clean_text(0) + "\nagain" * 4,
        ("bullet_lines",): "\n".join(f"- {line}" for line in lines),
        ("ellipsis_lines",): "\n".join(f"{line}... " for line in lines),
    }
    rows = (
        assess_quality(documents(spark, text_by_failed_rules.values()))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row.broken_rules) for row in rows] == list(text_by_failed_rules)
    assert [row.kept for row in rows] == [True] + [False] * 10
    assert [row.doc_id for row in rows if row.base_failed] == [1, 2]


def test_custom_thresholds_are_inclusive_and_base_rules_still_apply(spark):
    texts = [make_clean_text(0, 50) + " #" * 50, make_clean_text(0, 101), "short"]
    filtered_df = filter_by_quality(
        documents(spark, texts), [QualityRule("too_long", "n_words", at_most=100)]
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_filter_preserves_columns_and_valid_rows_including_duplicates(odd, nothing):
    filtered_df = filter_by_quality(odd)
    assert filtered_df.columns == odd.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        10: 2,
        11: 1,
        12: 2,
        None: 1,
    }
    assert filter_by_quality(nothing).isEmpty()


def test_invalid_utf8_byte_counts_as_one_character(spark):
    invalid_utf8_df = documents(spark, ["61FF"]).withColumn(
        "text", unhex("text").cast("string")
    )
    assert assess_quality(invalid_utf8_df).select("n_words", "word_chars").first() == (
        1,
        2,
    )


def test_plan_has_no_python_udf_shuffle_or_generator(spark, small_dir):
    plan = physical_plan(
        assess_quality(read_corpus_table(spark, small_dir, "documents"))
    )
    assert not re.search("Python|Exchange|Generate", plan)


def test_results_match_labels_for_texts_meeting_min_length(spark, medium_dir):
    labels_pdf = pd.read_parquet(table_path(medium_dir, "labels"))
    result_pdf = (
        queries.quality_rules(spark, medium_dir)
        .toPandas()
        .merge(labels_pdf)
        .query("n_words >= 50")
    )
    assert (result_pdf.kept == result_pdf.quality).mean() == pytest.approx(1, abs=0.01)
