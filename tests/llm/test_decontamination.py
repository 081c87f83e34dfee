"""Tests for benchmark contamination detection and span offsets, using synthetic items."""

import pyarrow as pa
import pytest

from fieldcast.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from fieldcast.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    make_clean_text,
)
from tests.support import physical_plan

TWELVE_WORDS = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"
BENCHMARK_ITEMS = [
    (9, TWELVE_WORDS),
    (9, TWELVE_WORDS),
    (10, "W3, w4!"),
    (11, "café 中文"),
    (12, None),
    (13, " ... "),
    (14, "w13"),
    (None, "final words"),
]


@pytest.fixture(scope="module")
def items(spark):
    return create_local_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("automaton_bytes", [2**20, 30])
def test_match_offsets_refer_to_original_text(spark, items, automaton_bytes):
    passage = "W2 w3\n w4--w5 w6 (w7) w8 w9 w10 w11 w12 w13"
    cases = {
        f"\U0001f600é before: {passage}. After": (15, 12, ["10", "14", "9"], [passage]),
        "w1 w2 w3 w4 w5 w6 w7 w8 w9": (9, 2, ["10"], ["w3 w4"]),
        "w10 w11 w12 xw3 w4 w3 w4x w3": (8, 0, [], []),
        "w4 CAFÉ 中文": (3, 0, [], []),
        "Café_中文 ö final words": (5, 4, ["11"], ["Café_中文", "final words"]),
        "final words": (2, 2, [], ["final words"]),
    }
    corpus_df = documents(spark, cases)
    benchmark = Benchmark(items, automaton_bytes=automaton_bytes)
    rows = find_contamination(corpus_df.coalesce(1), benchmark).collect()
    for row, (text, expected) in zip(sorted(rows), cases.items(), strict=True):
        matched_texts = [text[span.start : span.end] for span in row.spans]
        assert (row.n_words, row.n_hit, row.item_ids, matched_texts) == expected
    clean_df = drop_contaminated(corpus_df.coalesce(1), benchmark)
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]


def test_question_and_answer_columns_are_matched_separately(spark):
    schema = "item_id string, question string, answer string"
    items_df = create_local_dataframe(
        spark, [("q1", "what is it called", "a blue whale")], schema
    )
    corpus_df = documents(spark, ["it called a", "is it called", "A blue whale!"])
    result_df = find_contamination(
        corpus_df, Benchmark(items_df, ("question", "answer"), window_words=3)
    )
    assert [row.item_ids for row in sorted(result_df.collect())] == [[], ["q1"], ["q1"]]


def test_drops_only_contaminated_rows_without_shuffle(odd, items):
    clean_df = drop_contaminated(odd, Benchmark(items))
    assert clean_df.columns == odd.columns
    assert "Exchange" not in physical_plan(clean_df)
    expected = [row for row in EDGE_CASE_ROWS if row[1] != LONG_TEXT]
    assert to_sorted_tuples(
        clean_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_large_benchmark_is_matched_in_single_scan(spark):
    texts = [make_clean_text(i, 100) for i in range(4000)]
    items_df = spark.createDataFrame(
        pa.table({"item_id": range(len(texts)), "text": texts})
    )
    excerpt = " ".join(texts[-1].split()[40:55])
    result_df = find_contamination(
        documents(spark, [f"As in {excerpt}", make_clean_text("new")]),
        Benchmark(items_df),
    )
    assert sum(map(len, texts)) > 2 * 2**20
    assert "Join" not in physical_plan(result_df)
    assert [row[1:4] for row in sorted(result_df.collect())] == [
        (17, 15, ["3999"]),
        (80, 0, []),
    ]


def test_handles_empty_corpus_or_benchmark(spark, nothing, items):
    assert find_contamination(nothing, Benchmark(items)).isEmpty()
    result_df = find_contamination(
        documents(spark, [make_clean_text(0), None]), Benchmark(items.limit(0))
    )
    assert sorted(result_df.collect()) == [(0, 80, 0, [], []), (1, 0, 0, [], [])]
