"""Predefined reports that run each operator on a data directory with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from fieldcast.llm.corpus import (
    DOC_ID,
    read_corpus_table,
    read_documents,
    text_or_empty,
)
from fieldcast.llm.decontamination import Benchmark, find_contamination
from fieldcast.llm.languages import LanguageModel
from fieldcast.llm.licenses import LicenseScanner
from fieldcast.llm.packing import chunk_documents, assign_chunks_to_sequences
from fieldcast.llm.pii import standard_detector
from fieldcast.llm.pii_candidates import HIGH_CONFIDENCE_PATTERNS, Span
from fieldcast.llm.quality import assess_quality
from fieldcast.llm.sharding import assign_shards
from fieldcast.llm.simhash import find_near_duplicates
from fieldcast.llm.token_store import TokenStore
from fieldcast.llm.tokenizing import Tokenization
from fieldcast.llm.toxicity import score_toxicity
from fieldcast.workspace import new_scratch_path

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
SHARDS = 40
# Per-document storage overhead for the id and length fields.
RECORD_OVERHEAD_BYTES = 16


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on labels from 80% of the ids."""
    held_out = _doc_id_fold(5) == 0
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    return score_toxicity(read_documents(spark, data_dir), labels).select(
        DOC_ID,
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join("terms", ",").alias("terms"),
        _listed(col("neighbours"), DOC_ID).alias("neighbours"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license family and the paragraphs containing license notices."""
    documents = read_documents(spark, data_dir)
    licenses_df = LicenseScanner.fit(documents).scan(documents)
    return licenses_df.withColumn(
        "findings", _listed(col("findings"), "family", "start", "end")
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix, training on 75% of the ids."""
    documents = read_documents(spark, data_dir)
    held_out = _doc_id_fold(4) == 2
    predictions_df = LanguageModel.fit(documents.where(~held_out)).identify(documents)
    rounded = transform(
        "mixture", lambda x: x.withField("share", F.round(x["share"], 3))
    )
    mixture = _listed(rounded, "lang", "share").alias("mixture")
    return predictions_df.select(
        DOC_ID, held_out.alias("held_out"), "lang_pred", "score", mixture
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality rule results."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = assess_quality(read_documents(spark, data_dir))
    broken_rules = array_join("broken_rules", ",").alias("broken_rules")
    return quality_df.select(DOC_ID, *count_cols, "base_failed", "kept", broken_rules)


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and checksum each document."""
    tokenization = _load_tokenization(tokenizer_dir, "byte_bpe_50k.json", end_id=2)
    documents = read_documents(spark, data_dir)
    decoded_df = TokenStore.write(
        documents, new_scratch_path(spark, "tokens"), tokenization
    ).documents()
    return decoded_df.select(
        DOC_ID, "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position."""
    chunks = checked_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return assign_chunks_to_sequences(chunks.drop("ids"))


def checked_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into chunks for packing, each with its token ids and their checksum."""
    chunks = chunk_documents(
        documents, _load_tokenization(tokenizer_dir, "word_bpe_49k.json", end_id=1)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(DOC_ID, "start", "length", checksum, "doc_tokens", "ids")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a deterministic shuffle balanced by row count."""
    text = text_or_empty().cast("binary")
    checksums_df = read_corpus_table(spark, data_dir, "documents").select(
        DOC_ID,
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(checksums_df, SHARDS, tie_break="text_crc32").select(
        *checksums_df.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of the high-confidence spans."""
    pii_df = standard_detector(spark).find(read_documents(spark, data_dir))
    high_confidence = F.filter("spans", lambda span: span["is_certain"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(high_confidence, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii_df.select(
        DOC_ID,
        *(count_spans(kind).alias(f"n_{kind}") for kind in HIGH_CONFIDENCE_PATTERNS),
        sha2(_listed(high_confidence, *Span._fields), 256).alias("base_sha256"),
        _listed(col("spans"), *Span._fields).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count and spans of each document's 10-gram overlap with the benchmark."""
    benchmark = Benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        DOC_ID,
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _listed(col("spans"), "start", "end").alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select(DOC_ID, fingerprint_hex.alias("fingerprint"), "component_id")


def _doc_id_fold(num_folds: int) -> Column:
    """Assign folds by CRC32 of the id so any tool can reproduce them. Null ids get a null fold."""
    return crc32(col(DOC_ID).cast("string")) % num_folds


def _load_tokenization(
    tokenizer_dir: str | None, file_name: str, end_id: int
) -> Tokenization:
    """Load a tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ[TOKENIZER_FOLDER_VARIABLE], file_name)
    return Tokenization.from_file(path, end_id)


def _listed(structs: Column, *fields: str) -> Column:
    """Serialize an array of structs as comma-separated entries with colon-separated fields."""
    serialized = transform(
        structs, lambda x: concat_ws(":", *(x[name] for name in fields))
    )
    return array_join(serialized, ",")
