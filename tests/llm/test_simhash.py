"""Tests for SimHash near-duplicate detection against brute-force pairwise comparison."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, lit, sequence
from xxhash import xxh64_intdigest

from fieldcast.llm import queries
from fieldcast.llm.bit_slices import find_close_pairs
from fieldcast.llm.components import connected_components
from fieldcast.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from fieldcast.sources.tables import create_local_dataframe, table_path
from fieldcast.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    make_clean_text,
)


def fingerprint_by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def pairwise_within_radius(fingerprints, radius=3):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius


def min_per_component(adjacency, values):
    values = np.array(values)
    while not np.array_equal(
        propagated := np.where(adjacency, values, values.max()).min(1), values
    ):
        values = propagated
    return values.tolist()


def make_clustered_fingerprints(size, max_flips, seed=0):
    """Generate distinct fingerprints, each within `max_flips` bits of one of three centers."""
    rng = np.random.default_rng(seed)
    centers = rng.choice(rng.integers(2**64, size=3, dtype=np.uint64), size)
    bit_masks = np.uint64(1) << rng.integers(
        64, size=(max_flips, size), dtype=np.uint64
    )
    return np.unique(
        centers ^ np.bitwise_xor.reduce(bit_masks * (rng.random(bit_masks.shape) < 0.7))
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_brute_force_within_buckets(radius):
    fingerprints = np.random.default_rng(1).choice(
        make_clustered_fingerprints(400, 5), 500
    )
    bucket_sizes = [1, 63, 64, 2, 200, 170]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    indices = np.arange(500)
    actual = [
        pair
        for batch in find_close_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(*batch)
    ]
    expected_mask = (
        pairwise_within_radius(fingerprints, radius)
        & (indices[:, None] < indices)
        & (indices < bucket_ends[:, None])
    )
    assert sorted(actual) == list(zip(*np.nonzero(expected_mask)))


@pytest.mark.parametrize("bucket_size", [2**15, 100])
def test_splitting_oversized_buckets_preserves_components(spark, bucket_size):
    fingerprints = make_clustered_fingerprints(1800, 6)
    signed_fingerprints = fingerprints.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": signed_fingerprints})
    )
    edges_df = materialize(
        link_fingerprints(fingerprints_df, SimHash(bucket_size=bucket_size))
    )
    root_by_node = dict(connected_components(edges_df).collect())
    expected = min_per_component(
        pairwise_within_radius(fingerprints), signed_fingerprints
    )
    assert [root_by_node.get(node, node) for node in signed_fingerprints] == expected
    assert 3 < len(set(expected)) < len(signed_fingerprints) / 2


def test_compares_bucket_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    fingerprints = make_clustered_fingerprints(150, 4)
    signed_fingerprints = fingerprints.view(np.int64).tolist()
    fingerprints_df = session.createDataFrame(
        pa.table({"fingerprint": signed_fingerprints})
    )
    adjacency = np.eye(len(signed_fingerprints), dtype=bool)
    for edge in link_fingerprints(fingerprints_df).collect():
        src, dst = map(signed_fingerprints.index, edge)
        adjacency[src, dst] = adjacency[dst, src] = True
    expected = min_per_component(
        pairwise_within_radius(fingerprints), signed_fingerprints
    )
    assert min_per_component(adjacency, signed_fingerprints) == expected


def test_long_chain_is_one_component(spark):
    nodes = np.random.default_rng(0).permutation(200).tolist()
    edges = [sorted(pair, reverse=True) for pair in zip(nodes, nodes[1:])]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "node long, parent long")
    )
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 200)]


def test_edge_case_rows_have_expected_fingerprints_and_components(odd, nothing):
    rows = find_near_duplicates(odd).collect()
    component_ids = [
        1,
        1,
        1,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        10,
        10,
        12,
        12,
        None,
        1,
        -(2**63),
        2**63 - 1,
    ]
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    expected = zip(doc_ids, map(fingerprint_by_hand, texts), component_ids, strict=True)
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in rows
    ]
    assert to_sorted_tuples(unsigned_rows) == to_sorted_tuples(expected)
    assert find_near_duplicates(nothing).isEmpty()


def test_deduplication_keeps_one_row_per_component(odd):
    deduplicated_df = drop_near_duplicates(odd)
    expected = set(EDGE_CASE_ROWS) - {
        *EDGE_CASE_ROWS[1:3],
        (11, make_clean_text(10)),
        (None, None),
    }
    assert deduplicated_df.columns == odd.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_handles_skewed_duplicate_group_without_broadcast(spark):
    text = make_clean_text(0, 3000)
    corpus_df = documents(
        spark, [text + " end", text, text.upper(), make_clean_text(1)]
    )
    exploded_ids = explode(sequence("doc_id", col("doc_id") + 40, lit(4)))
    grouped = find_near_duplicates(
        corpus_df.withColumn("doc_id", exploded_ids)
    ).groupBy("component_id")
    assert sorted(grouped.count().collect()) == [(0, 33), (3, 11)]


def test_report_matches_brute_force_comparison(spark, medium_dir):
    corpus_pdf = pd.read_parquet(table_path(medium_dir, "documents")).sort_values(
        "doc_id"
    )
    fingerprints = list(map(fingerprint_by_hand, corpus_pdf.text))
    component_ids = min_per_component(
        pairwise_within_radius(fingerprints), corpus_pdf.doc_id
    )
    expected = list(
        zip(
            corpus_pdf.doc_id,
            (f"{value:016x}" for value in fingerprints),
            component_ids,
        )
    )
    assert sorted(queries.simhash_groups(spark, medium_dir).collect()) == expected
