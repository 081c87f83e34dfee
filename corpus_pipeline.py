"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from fieldcast.llm.corpus import read_corpus_table, read_documents
from fieldcast.llm.decontamination import Benchmark, drop_contaminated
from fieldcast.llm.packing import assign_chunks_to_sequences
from fieldcast.llm.pii import standard_detector
from fieldcast.llm.quality import filter_by_quality
from fieldcast.llm.queries import checked_pieces
from fieldcast.llm.simhash import drop_near_duplicates
from fieldcast.workspace import materialize_as_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a 10-word n-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, Benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    return standard_detector(spark).redact(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2048-token sequence."""
    return assign_chunks_to_sequences(checked_pieces(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
