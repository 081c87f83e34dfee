"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints are deduplicated first, so heavily duplicated text is compared only once. The bits are
then split into ``radius + 1`` bands; fingerprints within the Hamming radius match on at least one
band and so share a bucket. Oversized buckets are split the same way on their remaining bits, with
no loss of recall. Comparisons within a bucket are bit-sliced, and each task emits spanning trees
instead of all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    struct,
)
from xxhash import xxh64_intdigest

from fieldcast.llm.arrays import (
    find_equal_runs,
    lengths_to_parent_indices,
    concat_ranges,
    substrings,
)
from fieldcast.llm.bit_slices import BITS, find_close_pairs
from fieldcast.llm.components import connected_components, union_components
from fieldcast.llm.corpus import DOC_ID, document_key, unique_column_name
from fieldcast.llm.tasks import Columns, map_batches, map_text_to_struct
from fieldcast.llm.words import WHITE_SPACE, Words
from fieldcast.operators.lookup import LookupTable
from fieldcast.workspace import materialize

SHINGLES_PER_BATCH = 2**13
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHash:
    """SimHash settings, where ``radius`` is the maximum Hamming distance for a match.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words`` words
    is hashed with XXH64; shorter texts form a single shingle. A fingerprint bit is set if it is set
    in more than half of the hashes, so ties and texts with no words produce 0.

    Buckets larger than ``bucket_size`` are split, which affects performance but not results.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    bucket_size: int = 2**15

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.radius < self.bucket_size.bit_length()
        ):
            raise ValueError(
                "A shingle needs a word, and a bucket room for 2**radius members."
            )

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Compute the fingerprint of each text as a signed 64-bit integer."""
        words = Words.split(texts, WHITE_SPACE)
        widths = np.minimum(words.per_text, self.shingle_words)
        shingle_counts = np.where(widths > 0, words.per_text - widths + 1, 0)
        first_words = concat_ranges(words.first[:-1], shingle_counts)
        ends = words.offsets[first_words + np.repeat(widths, shingle_counts)] - 1
        starts = words.offsets[first_words]
        text_indices = lengths_to_parent_indices(shingle_counts)

        # Per-text histograms of byte values, one for each byte position in the hash.
        histograms = np.zeros((BITS // 8, len(texts) * 256), np.int32)
        for offset in range(0, len(starts), SHINGLES_PER_BATCH):
            batch = slice(offset, offset + SHINGLES_PER_BATCH)
            shingles = (
                substrings(words.data, starts[batch], ends[batch])
                .to_numpy(False)
                .tolist()
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
            )
            for hist, byte in zip(
                histograms, hashes.view(np.uint8).reshape(-1, 8).T, strict=True
            ):
                np.add.at(hist, text_indices[batch] * 256 + byte, np.int32(1))
        bit_counts = np.hstack(
            [hist.reshape(-1, 256) @ BYTE_TO_BITS for hist in histograms]
        )
        is_set = 2 * bit_counts > shingle_counts[:, None]
        return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def find_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Each group is a connected component of matching fingerprints, identified by its minimum
    ``doc_id``. Null and empty texts have fingerprint zero and are matched normally. Grouping
    depends only on text, even for rows with the same id. ``component_id`` is null if all ids in the
    group are null.
    """
    fingerprints = materialize(
        documents.select(DOC_ID, _fingerprint(documents, simhash))
    )
    return _with_group_minimum(fingerprints, DOC_ID, simhash).withColumnRenamed(
        "least", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each group, preserving all columns.

    Null ids sort last. Ties on id are broken by a hash of the text, and remaining ties are broken
    arbitrarily.
    """
    key_expr = document_key()
    key_col = unique_column_name(documents, "identity")
    fingerprints = materialize(
        documents.select(key_expr.alias(key_col), _fingerprint(documents, simhash))
    )
    canonical_df = _with_group_minimum(fingerprints, key_col, simhash).where(
        col(key_col) == col("least")
    )
    deduped_df = documents.withColumn(key_col, key_expr).dropDuplicates([key_col])
    return deduped_df.join(
        canonical_df.select(key_col).distinct(), key_col, "left_semi"
    ).drop(key_col)


def link_fingerprints(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return (``node``, ``parent``) edges with the same connected components as all matching pairs.

    The input must have one row per distinct ``fingerprint``.
    """
    sorted_df = (
        _bounded_buckets(fingerprints.select("fingerprint"), simhash)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
    )
    return map_batches(
        sorted_df, partial(_spanning_links, simhash.radius), "node long, parent long"
    )


def _fingerprint(documents: DataFrame, simhash: SimHash) -> Column:
    spark = documents.sparkSession
    result = map_text_to_struct(
        spark, lambda texts: [simhash.fingerprints(texts)], "fingerprint long"
    )
    return result["fingerprint"].alias("fingerprint")


def _with_group_minimum(
    fingerprints: DataFrame, column: str, simhash: SimHash
) -> DataFrame:
    """Add ``least``, the minimum of ``column`` within each row's near-duplicate group.

    Only duplicated or linked fingerprints are looked up. All other rows are singleton groups.
    """
    fingerprint = col("fingerprint")
    fingerprint_stats = materialize(
        fingerprints.groupBy(fingerprint).agg(
            F.min(column).alias("own"), count("*").alias("rows")
        )
    )
    roots = connected_components(
        materialize(link_fingerprints(fingerprint_stats, simhash))
    )
    roots = roots.union(roots.select(col("parent").alias("node"), "parent").distinct())
    grouped_df = materialize(
        fingerprint_stats.join(roots, fingerprint == col("node"), "left")
        .where(col("node").isNotNull() | (col("rows") > 1))
        .select(fingerprint, "own", coalesce("parent", fingerprint).alias("root"))
    )
    min_by_root = LookupTable.measured(
        grouped_df.groupBy("root").agg(F.min("own").alias("least")), "root"
    )
    minima = min_by_root.attach(grouped_df, col("root")).select(fingerprint, "least")
    joined_df = LookupTable.measured(minima, "fingerprint").attach(
        fingerprints, fingerprint
    )
    return joined_df.withColumn("least", coalesce("least", column))


def _bounded_buckets(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Assign fingerprints to size-limited buckets so that every matching pair shares a bucket."""
    bucket_dfs, pending_df = [], fingerprints.withColumn("mask", lit(0).cast("long"))
    masks = [0]
    while masks:
        pending_df = pending_df.withColumn(
            "mask", explode(_extend_masks(masks, simhash.radius + 1))
        )
        masked_bits = col("fingerprint").bitwiseAND(col("mask"))
        # Deduplicate, since two oversized buckets can produce the same sub-bucket.
        members = (pending_df.distinct() if bucket_dfs else pending_df).withColumn(
            "bucket", struct("mask", masked_bits.alias("bits"))
        )
        sizes = (
            members.groupBy("bucket").count().where(col("count") > simhash.bucket_size)
        )
        oversized_buckets = LookupTable.measured(sizes, "bucket")
        if not oversized_buckets.size_bytes:
            bucket_dfs.append(members.select("bucket", "fingerprint"))
            break
        joined_df = materialize(oversized_buckets.attach(members, col("bucket")))
        bucket_dfs.append(
            joined_df.where(col("count").isNull()).select("bucket", "fingerprint")
        )
        pending_df = joined_df.where(col("count").isNotNull()).select(
            "fingerprint", "mask"
        )
        masks = [row["mask"] for row in pending_df.select("mask").distinct().collect()]
    return reduce(DataFrame.union, bucket_dfs)


def _extend_masks(masks: list[int], num_bands: int) -> Column:
    """Return an array of masks, each extending the row's ``mask`` by one band of its unset bits."""

    def extend_mask(mask: int) -> Column:
        unset_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
        band_masks = (
            np.bitwise_or.reduce(1 << band)
            for band in np.array_split(unset_bits, num_bands)
        )
        return array(*(lit(mask | int(band)).cast("long") for band in band_masks))

    mask_keys = array(*(lit(mask).cast("long") for mask in masks))
    return map_from_arrays(mask_keys, array(*map(extend_mask, masks)))[col("mask")]


def _spanning_links(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for masks, bits, fingerprints in _rebatch_by_bucket(batches):
        starts, sizes = find_equal_runs(masks, bits)
        roots = np.arange(len(fingerprints))
        for left, right in find_close_pairs(
            fingerprints, np.repeat(starts + sizes, sizes), radius
        ):
            union_components(roots, left, right)
        child_indices = np.flatnonzero(roots != np.arange(len(roots)))
        yield fingerprints[child_indices], fingerprints[roots[child_indices]]


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield arrays of masks, masked bits and fingerprints, split only at bucket boundaries."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        if buffer.size and (last_bucket_start := find_equal_runs(*buffer[:2])[0][-1]):
            yield buffer[:, :last_bucket_start]
            buffer = buffer[:, last_bucket_start:]
        columns = [*batch["bucket"].flatten(), batch["fingerprint"]]
        buffer = np.hstack((buffer, [column.to_numpy() for column in columns]))
    if buffer.size:
        yield buffer
