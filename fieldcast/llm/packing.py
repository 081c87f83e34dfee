"""Pack documents into fixed-length training sequences with little padding.

Implements shortest-pack-first histogram packing (Krell et al., 2021). The packing is planned on a
histogram of chunk lengths, whose size is independent of the corpus size. Each chunk is then
assigned a sequence and offset based on its rank among chunks of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from fieldcast.llm.corpus import DOC_ID, TEXT, text_or_empty, unique_column_name
from fieldcast.llm.numbering import add_row_numbers
from fieldcast.llm.tasks import Columns, map_batches
from fieldcast.llm.tokenizing import ID_TYPE, Tokenization
from fieldcast.sources.tables import create_local_dataframe
from fieldcast.workspace import materialize_as_parquet

SEQUENCE_LENGTH = 2048

CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
RUN_SCHEMA = "length long, first_rank long, end_rank long, repeats long, first_sequence long, offset long"


class Pattern(NamedTuple):
    """A sequence layout made of (length, repeats) ``runs`` that total ``used`` tokens.

    ``sequences`` is the number of sequences with this layout.
    """

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def plus(self, length: int, repeats: int, n_sequences: int) -> "Pattern":
        """Return a pattern for ``n_sequences`` with ``repeats`` chunks of ``length`` appended."""
        *previous_runs, (last_length, last_repeats) = self.runs or [(length, 0)]
        if last_length == length:
            runs = (*previous_runs, (length, last_repeats + repeats))
        else:
            runs = (*self.runs, (length, repeats))
        return Pattern(self.used + length * repeats, runs, n_sequences)


EMPTY_PATTERN = Pattern(0, (), 0)


def chunk_documents(
    documents: DataFrame, tokenization: Tokenization, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents and split them into chunks of ``capacity`` tokens plus any remainder.

    Each chunk has its ``doc_id``, ``start`` offset, ``length``, token ``ids`` and the document's
    token count, ``doc_tokens``. A null or empty text yields one chunk with only the end token.
    """
    texts_df = documents.select(col(DOC_ID).cast("long"), text_or_empty().alias(TEXT))
    return map_batches(
        texts_df, partial(_chunk_batches, tokenization, capacity), CHUNK_SCHEMA
    )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_LENGTH
) -> list[Pattern]:
    """Plan the packing by assigning chunks, longest first, to the currently shortest sequences.

    Chunks that do not fit start new sequences. Each distinct length adds at most two patterns, so
    there are at most ``2 * capacity`` patterns regardless of the counts.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    patterns: list[Pattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.plus(length, 1, n_assigned))
            if n_assigned < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - n_assigned),
                )
            n_remaining -= n_assigned
        n_full_sequences, remainder = divmod(n_remaining, capacity // length)
        if n_full_sequences:
            heapq.heappush(
                patterns,
                EMPTY_PATTERN.plus(length, capacity // length, n_full_sequences),
            )
        if remainder:
            heapq.heappush(patterns, EMPTY_PATTERN.plus(length, remainder, 1))
    return sorted(patterns, reverse=True)


def assign_chunks_to_sequences(
    chunks_df: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to the chunks, replacing any existing ones.

    Both start at 0 and leave no gaps. Chunks of equal length are ranked by a hash of ``doc_id`` and
    ``start``, which separates related documents and spreads the most common length across many
    tasks. Duplicate chunks each get their own position.

    The chunks are materialized once. Only their keys are ranked, so token ids are shuffled only in
    the final join.
    """
    row_id_column = unique_column_name(chunks_df, "row")
    materialized_df = materialize_as_parquet(
        chunks_df.withColumn(row_id_column, monotonically_increasing_id()), "pieces"
    )
    patterns = plan_patterns(
        dict(materialized_df.groupBy("length").count().collect()), capacity
    )
    keys_df = materialized_df.select(
        row_id_column, "length", xxhash64(DOC_ID, "start").alias("draw")
    )
    ranked_df, _ = add_row_numbers(keys_df, "rank", "length", "draw")

    # Safe to broadcast: at most 2 * capacity patterns of sqrt(2 * capacity) distinct lengths each.
    runs_df = broadcast(
        create_local_dataframe(
            chunks_df.sparkSession, _runs_by_rank(patterns), RUN_SCHEMA
        )
    )
    rank_in_run = col("rank") - col("first_rank")
    repeats = col("repeats")
    sequence_id = col("first_sequence") + call_function("div", rank_in_run, repeats)
    offset = col("offset") + rank_in_run % repeats * col("length")
    assignments_df = (
        ranked_df.join(runs_df, "length")
        .where((rank_in_run >= 0) & (col("rank") < col("end_rank")))
        .select(row_id_column, sequence_id.alias("sequence_id"), offset.alias("offset"))
    )
    return (
        materialized_df.drop("sequence_id", "offset")
        .join(assignments_df, row_id_column)
        .drop(row_id_column)
    )


def assemble_sequences(
    assigned_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ordered ``pieces`` and ``ids`` for each sequence.

    Token ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    chunk = struct("offset", DOC_ID, "start", "length", "ids")
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(chunk)).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_bytes = (_padded_length(col("n_tokens"), capacity) * ID_TYPE.itemsize).cast(
        "int"
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        rpad(ids, padded_bytes, lit(np.array(pad_id, ID_TYPE).tobytes())).alias("ids"),
    )


def _chunk_batches(
    tokenization: Tokenization, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for doc_ids, ids, doc_tokens in tokenization.encode(batches):
        n_chunks = -(-doc_tokens // capacity)
        doc_indices = lengths_to_parent_indices(n_chunks)
        starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        chunk_token_ids = to_binary_array(ids, lengths_to_offsets(lengths))
        yield doc_ids.take(doc_indices), starts, lengths, doc_tokens[
            doc_indices
        ], chunk_token_ids


def _runs_by_rank(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Assign a rank range to every run in the patterns, in ascending order of chunk length."""
    runs, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            runs.append(
                (length, first_sequence, offset, repeats, repeats * pattern.sequences)
            )
            offset += length * repeats
        first_sequence += pattern.sequences
    rank = 0
    for length, first_sequence, offset, repeats, n_chunks in sorted(runs):
        yield length, rank, rank + n_chunks, repeats, first_sequence, offset
        rank += n_chunks


def _padded_length(n_tokens: Column, capacity: int) -> Column:
    return when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
