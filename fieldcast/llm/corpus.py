"""Corpus table readers and the column conventions shared by all operators."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
    zeroifnull,
)

from fieldcast.concurrency import ensure_min_partitions
from fieldcast.sources.tables import table_path

DOC_ID = "doc_id"
TEXT = "text"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` with enough partitions to use all cores, even from one small file."""
    return ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents"), DOC_ID
    )


def text_or_empty(column: str = TEXT) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_document_report(documents: DataFrame, report: Column) -> DataFrame:
    """Select ``doc_id`` and the fields of the ``report`` struct, evaluating it once per row."""
    return documents.select(DOC_ID, report.alias("report")).select(DOC_ID, "report.*")


def document_key() -> Column:
    """Build a null-safe composite key from the id and text hash. It sorts by id, nulls last."""
    doc_id = col(DOC_ID).cast("long")
    return struct(
        doc_id.isNull().alias("has_no_id"),
        zeroifnull(doc_id).alias("id"),
        xxhash64(TEXT).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_{base_name}_{suffix}") not in existing
    )
