"""Benchmark contamination detection using an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A to Z are lowercased, and words are
split on non-alphanumeric ASCII characters. The automaton holds every sliding window of words
(n-gram) of every benchmark item. Its symbols are whole words, so a window needs one state per word
rather than per byte. Each document is scanned once within its partition, without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from fieldcast.llm.arrays import to_utf8_buffers, find_equal_runs, concat_ranges
from fieldcast.llm.automaton import Automaton
from fieldcast.llm.corpus import (
    DOC_ID,
    TEXT,
    document_key,
    text_or_empty,
    unique_column_name,
)
from fieldcast.llm.tasks import Columns, map_text_to_struct
from fieldcast.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    count_pairs,
    lookup_vocabulary_indices,
)
from fieldcast.workspace import materialize

REPORT_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "spans array<struct<first_word: long, end_word: long, start: long, end: long>>"
)


@dataclass(frozen=True)
class Benchmark:
    """Test items with an ``item_id`` and text ``fields``, such as a question and its answer.

    A window never spans two fields. A field with fewer than ``window_words`` words yields one
    window, and one that is null or has no words yields none. Rows that share an id form one item.
    Windows of an item with a null id are still matched, but no item id is reported for them.

    The automaton is broadcast to every task and is about 20 times the size of the distinct texts.
    If those texts exceed ``automaton_bytes``, they are hash-partitioned across several automata,
    each requiring its own scan; the result is the same.
    """

    items: DataFrame
    fields: Sequence[str] = (TEXT,)
    window_words: int = 10
    automaton_bytes: int = 16 * 2**20

    def reports(self) -> Iterator[Column]:
        """Yield one struct column per automaton, holding its matches in each row's ``text``."""
        spark = self.items.sparkSession
        fields = array(*map(text_or_empty, self.fields))
        item_id = col("item_id").cast("string")
        texts = self.items.select(item_id, explode(fields).alias(TEXT)).distinct()
        n_bytes = texts.agg(
            F.sum(octet_length(concat_ws(" ", "item_id", TEXT)))
        ).first()[0]
        n_shards = math.ceil((n_bytes or 1) / self.automaton_bytes)
        for shard in range(n_shards):
            shard_df = texts.where(
                pmod(xxhash64("item_id", TEXT), lit(n_shards)) == shard
            )
            windows = spark.sparkContext.broadcast(
                ItemWindows.of(shard_df.toArrow(), self.window_words)
            )
            yield map_text_to_struct(spark, partial(_scan, windows), REPORT_SCHEMA)


@dataclass(frozen=True)
class ItemWindows:
    """Benchmark windows indexed in an ``automaton`` whose symbols are ``vocabulary`` indices.

    ``finals`` and ``owners`` are parallel arrays of sorted pairs: a window's final state and an
    item containing that window, given as an index into the sorted ``item_ids``.
    """

    vocabulary: pa.Array
    automaton: Automaton
    item_ids: pa.Array
    finals: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "ItemWindows":
        """Build the index from a table of ``item_id`` and non-null ``text``."""
        words = Words.split(items[TEXT].combine_chunks(), NOT_ALPHANUMERIC)
        vocabulary, symbols = words.distinct()
        widths = np.minimum(words.per_text, window_words)
        counts = np.where(widths > 0, words.per_text - widths + 1, 0)
        starts = concat_ranges(words.first[:-1], counts)
        automaton, final_states = Automaton.build(
            symbols, starts, np.repeat(widths, counts)
        )
        item_ids = pc.unique(items["item_id"]).drop_null().sort()
        item_indices = np.repeat(
            lookup_vocabulary_indices(item_ids, items["item_id"].combine_chunks()),
            counts,
        )
        final_states, item_indices, _ = count_pairs(
            final_states[item_indices >= 0], item_indices[item_indices >= 0]
        )
        return cls(vocabulary, automaton, item_ids, final_states, item_indices)

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text index, start words, end words, final states) for each text with a match."""
        unique_words, inverse = words.distinct()
        matches = np.stack(
            self.automaton.matches(
                lookup_vocabulary_indices(self.vocabulary, unique_words)[inverse]
            )
        )
        text_indices = np.searchsorted(words.first, matches[1]) - 1
        is_within_text = matches[0] >= words.first[text_indices]
        text_indices = text_indices[is_within_text]
        matches = matches[:, is_within_text]
        for start, size in zip(*find_equal_runs(text_indices), strict=True):
            yield int(text_indices[start]), *matches[:, start : start + size]

    def items_of(self, final_states: np.ndarray) -> list[str]:
        """Return the sorted ids of items with a window that ends in one of ``final_states``."""
        final_states = np.unique(final_states)
        start, end = (
            np.searchsorted(self.finals, final_states, side)
            for side in ("left", "right")
        )
        return self.item_ids.take(
            np.unique(self.owners[concat_ranges(start, end - start)])
        ).to_pylist()


def find_contamination(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for each row.

    ``n_hit`` counts the words covered by any matched window, each once. ``item_ids`` lists the
    matched items, sorted as strings. ``spans`` holds the contiguous ranges of matched words, as
    word indices and as code point offsets into the original text, with exclusive ends. A null or
    empty text has no words, and an empty benchmark matches nothing.
    """
    scans = map(partial(_scan_documents, documents), benchmark.reports())
    result_df = next(scans)
    if additional_hits := [
        materialize(scan.where(F.size("spans") > 0)) for scan in scans
    ]:
        result_df = materialize(result_df)
        merged_df = _merge_scan_results(
            reduce(DataFrame.union, additional_hits, result_df)
        )
        array_cols = {name: coalesce(name, array()) for name in ("item_ids", "spans")}
        result_df = (
            result_df.drop(*array_cols)
            .join(merged_df, "identity", "left")
            .withColumns(array_cols)
        )

    def add_span_length(acc: Column, span: Column) -> Column:
        return acc + span["end_word"] - span["first_word"]

    n_hit = aggregate("spans", lit(0).cast("long"), add_span_length)
    return result_df.select(
        DOC_ID, "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )


def drop_contaminated(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop rows that contain any benchmark window, preserving all columns."""
    join_key = unique_column_name(documents, "identity")
    predicates = (F.size(report["spans"]) == 0 for report in benchmark.reports())
    clean_df = documents.where(next(predicates)).withColumn(join_key, document_key())
    for is_clean in predicates:
        matched_df = materialize(
            documents.where(~is_clean).select(document_key().alias(join_key))
        )
        clean_df = clean_df.join(matched_df.distinct(), join_key, "left_anti")
    return clean_df.drop(join_key)


def _scan_documents(documents: DataFrame, report: Column) -> DataFrame:
    report_df = documents.select(
        DOC_ID, document_key().alias("identity"), report.alias("report")
    )
    return report_df.select(DOC_ID, "identity", "report.*")


def _merge_scan_results(scans: DataFrame) -> DataFrame:
    """Combine each document's matches across automata, merging overlapping or adjacent spans."""
    window_spec = Window.partitionBy("identity").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_aggs = {"first_word": F.min, "end_word": F.max, "start": F.min, "end": F.max}
    spans = (
        scans.select("identity", inline("spans"))
        .distinct()
        .withColumn("follows_gap", col("first_word") > prev_max_end)
        .withColumn("stretch", count_if("follows_gap").over(window_spec))
        .groupBy("identity", "stretch")
        .agg(
            struct(*(agg(name).alias(name) for name, agg in span_aggs.items())).alias(
                "span"
            )
        )
        .groupBy("identity")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
    items = (
        scans.select("identity", explode("item_ids").alias("item_id"))
        .groupBy("identity")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return spans.join(items, "identity", "left")


def _scan(windows: Broadcast, texts: pa.Array) -> Columns:
    words = Words.split(texts, NOT_ALPHANUMERIC)
    item_ids = [[]] * len(texts)
    spans = [[]] * len(texts)
    for index, starts, ends, final_states in windows.value.occurrences(words):
        word_spans = _merge_intervals(starts, ends)
        char_offsets = _to_char_offsets(texts[index : index + 1], words, *word_spans)
        item_ids[index] = windows.value.items_of(final_states)
        spans[index] = list(
            zip(*(word_spans - words.first[index]), *char_offsets, strict=True)
        )
    return words.per_text, item_ids, spans


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals. The input must be sorted by end."""
    starts = np.minimum.accumulate(starts[::-1])[::-1]
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.stack((starts[np.append(0, gaps + 1)], ends[np.append(gaps, -1)]))


def _to_char_offsets(
    text: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Convert word ranges to start and end code point offsets in ``text``."""
    char_starts = np.flatnonzero(to_utf8_buffers(text)[0] & 0xC0 != 0x80)
    last_word_lengths = words.offsets[ends] - words.offsets[ends - 1] - 1
    byte_offsets = words.sources[starts], words.sources[ends - 1] + last_word_lengths
    return np.searchsorted(char_starts, byte_offsets)
