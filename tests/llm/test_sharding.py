"""Tests for the Feistel permutation and shard assignment."""

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from fieldcast.llm import queries
from fieldcast.llm.numbering import add_row_numbers
from fieldcast.llm.sharding import FeistelPermutation, assign_shards, write_shards
from fieldcast.sources.tables import table_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, to_sorted_tuples


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=3)
    indices = np.arange(size)
    positions = permutation.apply(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.invert(positions), indices)


def test_large_permutation_supports_random_access():
    permutation = FeistelPermutation(10**15)
    indices = np.array([0, 1, 10**15 - 1])
    assert np.array_equal(permutation.invert(permutation.apply(indices)), indices)
    with pytest.raises(ValueError, match="Only the numbers"):
        permutation.apply([10**15])


def test_positions_are_uncorrelated_across_seeds_and_adjacent_indices():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).apply(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef([first, second, indices, np.roll(first, 1)])[0, 1:]
    assert np.abs(correlations).max() < 0.03


def test_shard_assignment_is_independent_of_partitioning(odd):
    original_rows, repartitioned_rows = (
        assign_shards(df, 4).select("doc_id", "text", "shard", "slot").collect()
        for df in (odd, odd.repartition(5, "text"))
    )
    assert to_sorted_tuples(original_rows) == to_sorted_tuples(repartitioned_rows)
    assert to_sorted_tuples(row[:2] for row in original_rows) == to_sorted_tuples(
        EDGE_CASE_ROWS
    )
    assert sorted(4 * row.slot + row.shard for row in original_rows) == list(
        range(len(EDGE_CASE_ROWS))
    )


def test_assign_shards_preserves_columns_and_handles_empty_input(odd, nothing):
    assigned_df = assign_shards(odd.withColumn("shard", lit("old")), 4)
    assert assigned_df.columns == [*odd.columns, "shard", "row_number", "slot"]
    assert assign_shards(nothing, 4).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(nothing, 0)


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_row_numbering_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(4000, numPartitions=8).withColumn("key", col("id") * 0)
    numbered_df, row_count = add_row_numbers(skewed_df, "number", "key")
    result_pdf = numbered_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(result_pdf.number) == list(range(row_count)) == list(range(4000))
    assert result_pdf.task.value_counts().max() <= 1500


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ["text"] * 300), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert list(pd.concat(map(pd.read_parquet, files)).slot) == list(range(100))


def test_report_matches_local_reference(spark, small_dir):
    result_pdf = queries.shuffled_shards(spark, small_dir).orderBy("doc_id").toPandas()
    corpus_pdf = pd.read_parquet(table_path(small_dir, "documents")).sort_values(
        "doc_id"
    )
    encoded_texts = [text.encode() for text in corpus_pdf.text]
    slots, shards = np.divmod(
        FeistelPermutation(len(encoded_texts)).apply(np.arange(len(encoded_texts))), 40
    )
    assert (list(result_pdf.shard), list(result_pdf.slot)) == (
        list(shards),
        list(slots),
    )
    assert list(result_pdf["size"]) == [len(text) + 16 for text in encoded_texts]
    assert list(result_pdf.text_crc32) == list(map(zlib.crc32, encoded_texts))
    assert (set(result_pdf.law), result_pdf.grown_shard.count()) == ({"rows"}, 0)
