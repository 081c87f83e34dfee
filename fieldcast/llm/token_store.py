"""Store a corpus as one stream of token ids in grammar-compressed shards with random access.

A store is a directory with two Parquet tables. ``shards`` has one row per shard: its document ids
and lengths, and its :class:`~fieldcast.llm.grammar.Grammar`. ``parts`` holds the stream offset at
which each write partition starts. It is written last, so it also serves as the completion marker.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from fieldcast.llm.arrays import to_binary_array, lengths_to_offsets
from fieldcast.llm.corpus import DOC_ID, TEXT, text_or_empty
from fieldcast.llm.grammar import Grammar
from fieldcast.llm.tasks import Columns, map_batches
from fieldcast.llm.tokenizing import ID_TYPE, Tokenization
from fieldcast.operators.lookup import LookupTable

SHARD_TEXT_BYTES = 2**20

# Grammar arrays are stored as byte planes: the low byte of every 32-bit value, then the next, etc.
GRAMMAR_ARRAYS = ("left", "right", "expansion_lengths", "sequence")
SHARD_SCHEMA = (
    "start_in_part long, n_tokens long, min_doc_id long, max_doc_id long, doc_ids array<long>, "
    "doc_lengths array<long>, first_rule long, left binary, right binary, "
    "expansion_lengths binary, sequence binary"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Rows are large, so check sizes after every row. Readers then buffer only a few rows at a time.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class TokenStore:
    """A token store in ``folder``. Read methods return ``ids`` as little-endian uint32 values."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenization: Tokenization,
        shard_bytes: int = SHARD_TEXT_BYTES,
    ) -> "TokenStore":
        """Tokenize the documents and write them to a new directory in ascending ``doc_id`` order.

        A null or empty text is stored as just the end token. Null ids sort first, ties on id are
        broken by a hash of the text, and duplicate rows are retained. A shard ends with the
        document that takes it past ``shard_bytes`` of text, so documents never span shards.
        """
        sort_keys = [DOC_ID, xxhash64(TEXT)]
        sorted_df = (
            documents.select(col(DOC_ID).cast("long"), text_or_empty().alias(TEXT))
            .withColumn("origin", spark_partition_id())
            .repartitionByRange(*sort_keys, "origin")
            .sortWithinPartitions(*sort_keys)
        )
        shards = map_batches(
            sorted_df,
            partial(_compress_shards, tokenization, shard_bytes),
            SHARD_SCHEMA,
        )
        shards_with_part = shards.withColumn("part", spark_partition_id())
        shards_with_part.write.options(**PARQUET_OPTIONS).parquet(f"{folder}/shards")

        store = cls(documents.sparkSession, folder)
        part_sizes = (
            store._stored_shards().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        # There is only one row per write partition, so an unpartitioned window is safe.
        part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        part_sizes.select("part", part_start.alias("part_start")).write.parquet(
            f"{folder}/parts"
        )
        return store

    def shards(self) -> DataFrame:
        """Return the stored shards, each with its ``start`` offset in the token stream."""
        parts = LookupTable.measured(
            self.spark.read.parquet(f"{self.folder}/parts"), "part"
        )
        shards = parts.attach(self._stored_shards(), col("part"))
        return shards.withColumn("start", col("part_start") + col("start_in_part"))

    def documents(self) -> DataFrame:
        """Decode all documents to ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``."""
        return map_batches(
            self.shards(), partial(_decode_documents, None), DOCUMENT_SCHEMA
        )

    def document(self, doc_id: int) -> DataFrame:
        """Return the rows of :meth:`documents` for ``doc_id`` without decoding other documents."""
        in_id_range = lit(doc_id).between(col("min_doc_id"), col("max_doc_id"))
        shards = self.shards().where(in_id_range)
        return map_batches(shards, partial(_decode_documents, doc_id), DOCUMENT_SCHEMA)

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Decode token range ``[start, stop)`` as ``start`` and ``ids`` per overlapping shard."""
        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        decode = partial(_decode_token_range, start, stop)
        return map_batches(
            self.shards().where(overlaps), decode, "start long, ids binary"
        )

    def _stored_shards(self) -> DataFrame:
        return self.spark.read.schema(f"{SHARD_SCHEMA}, part int").parquet(
            f"{self.folder}/shards"
        )


def _compress_shards(
    tokenization: Tokenization, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    start = 0
    for doc_ids, ids, lengths in tokenization.encode(batches, shard_bytes):
        grammar = Grammar.compress(ids)
        doc_index = [
            *pc.min_max(doc_ids).as_py().values(),
            doc_ids.to_pylist(),
            lengths,
        ]
        arrays = [_to_byte_planes(getattr(grammar, name)) for name in GRAMMAR_ARRAYS]
        yield [
            [value]
            for value in (start, len(ids), *doc_index, grammar.first_rule, *arrays)
        ]
        start += len(ids)


def _decode_documents(
    only: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard, grammar in _iter_shard_grammars(batches):
        matches = [
            i for i, doc_id in enumerate(shard["doc_ids"]) if only in (None, doc_id)
        ]
        if matches:
            doc_start, doc_stop = matches[0], matches[-1] + 1
            offsets = lengths_to_offsets(shard["doc_lengths"])[doc_start : doc_stop + 1]
            ids = grammar.expand(offsets[0], offsets[-1]).astype(ID_TYPE, copy=False)
            starts = shard["start"] + offsets[:-1]
            packed_ids = to_binary_array(ids, offsets - offsets[0])
            yield shard["doc_ids"][doc_start:doc_stop], starts, np.diff(
                offsets
            ), packed_ids


def _decode_token_range(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard, grammar in _iter_shard_grammars(batches):
        overlap_start = max(start, shard["start"])
        ids = grammar.expand(overlap_start - shard["start"], stop - shard["start"])
        yield [overlap_start], [ids.astype(ID_TYPE, copy=False).tobytes()]


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in batch.to_struct_array():
            shard = row.as_py()
            arrays = (_from_byte_planes(shard[name]) for name in GRAMMAR_ARRAYS)
            yield shard, Grammar(shard["first_rule"], *arrays)


def _to_byte_planes(values: np.ndarray) -> bytes:
    planes = values.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
    return np.ascontiguousarray(planes).tobytes()


def _from_byte_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(ID_TYPE.itemsize, -1)
    return np.stack(planes, axis=1).ravel().view(ID_TYPE)
