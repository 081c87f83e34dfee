"""Load raw job exports into a typed table, rejecting bad lines (lenient) or files (strict)."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, min_by, when, zeroifnull

from fieldcast.operators.lookup import LookupTable
from fieldcast.sources import delimited
from fieldcast.sources.delimited import (
    BAD_NUMBER,
    VALIDATION_COLUMNS,
    HEADER,
    RECORD,
    ExportLayout,
)
from fieldcast.sources.files import list_names
from fieldcast.sources.tables import JOB_FIELDS, LINE_COLUMNS, to_ddl
from fieldcast.sources.text_lines import LineSource, read_header_line, load_lines
from fieldcast.sources.versioned import VersionedFolder
from fieldcast.workspace import materialize

logger = logging.getLogger(__name__)

TYPED = "typed"
QUARANTINE = "quarantine"
HEADERS = "headers"


class LoadFailed(RuntimeError):
    """Raised when a load is aborted without publishing any output."""


@dataclass(frozen=True)
class StoredLines:
    """Reader for the output of :func:`store_lines` in one or more folders."""

    spark: SparkSession
    folders: Sequence[str]

    def typed(self) -> DataFrame:
        """Return valid records with their source position and typed fields."""
        return delimited.select_records(self._read(TYPED))

    def quarantine(self) -> DataFrame:
        """Return rejected lines with their raw text and rejection reason."""
        return delimited.select_rejects(self._read(QUARANTINE))

    def everything(self) -> DataFrame:
        """Return every input line with its ``verdict``."""
        return self._read(TYPED, QUARANTINE, HEADERS)

    def _read(self, *sections: str) -> DataFrame:
        partition_dirs = {f"section={section}" for section in sections}
        paths = [
            f"{folder}/{name}"
            for folder in self.folders
            for name in list_names(self.spark, folder)
            if name in partition_dirs
        ]
        return self.spark.read.schema(
            to_ddl(LINE_COLUMNS | VALIDATION_COLUMNS | JOB_FIELDS)
        ).parquet(*paths)


def store_lines(lines: DataFrame, header: str, folder: str) -> None:
    """Parse the lines once and write records, rejected lines and headers to separate partitions.

    Raises :class:`LoadFailed` if the output row count does not match the input.
    """
    is_record = col("verdict") == RECORD
    section = when(is_record, TYPED).when(col("verdict") == HEADER, HEADERS)
    input_metrics = Observation()
    observed_df = lines.observe(input_metrics, count("*").alias("lines"))
    # Store typed fields for valid records and raw text for all other lines, never both.
    output_df = delimited.parse_lines(
        observed_df, ExportLayout(header, JOB_FIELDS)
    ).withColumns(
        {
            **{field: when(is_record, col(field)) for field in JOB_FIELDS},
            "line_text": when(~is_record, col("line_text")),
            "section": section.otherwise(QUARANTINE),
        }
    )
    output_df.write.partitionBy("section").parquet(folder)

    written_df = lines.sparkSession.read.schema(output_df.schema).parquet(folder)
    section_counts = dict(written_df.groupBy("section").count().collect())
    # Spark collects no observed metrics for a plan it has optimized to an empty relation.
    expected_count = input_metrics.get["lines"] if section_counts else lines.count()
    if sum(section_counts.values()) != expected_count:
        raise LoadFailed(
            f"The input has {expected_count} lines, but the load stored {section_counts}."
        )
    logger.info("Stored %d lines: %s", expected_count, section_counts)


def load_exports(spark: SparkSession, source: LineSource, output: str) -> StoredLines:
    """Load valid records and quarantine invalid lines. A rerun replaces both tables together."""
    lines = load_lines(spark, source)
    header = read_header_line(spark, source)
    folder = VersionedFolder(spark, output).publish(
        lambda path: store_lines(lines, header, path)
    )
    return StoredLines(spark, [folder])


def load_exports_strictly(
    spark: SparkSession,
    source: LineSource,
    output: str,
    *,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Load records from files with no malformed numbers and return a report covering every file.

    The report's ``failure`` column identifies the line and field where a file failed. With
    ``all_or_nothing``, any failed file raises :class:`LoadFailed` before output is written.
    """
    lines = load_lines(spark, source)
    layout = ExportLayout(read_header_line(spark, source), JOB_FIELDS)
    report_df = materialize(_build_file_report(delimited.parse_lines(lines, layout)))
    failed_files_df = report_df.where(col("failure").isNotNull())

    failure_count, sample_failure = failed_files_df.agg(
        count("*"), F.min("failure")
    ).first()
    if failure_count:
        message = f"{failure_count} file(s) failed to load, among them {sample_failure}"
        if all_or_nothing:
            raise LoadFailed(message)
        logger.warning(message)

    failure_lookup = LookupTable.measured(
        failed_files_df.select("file_name", "first_bad_line_no"), "file_name"
    )
    accepted_df = failure_lookup.attach(lines, col("file_name")).where(
        isnull("first_bad_line_no")
    )
    records_df = delimited.select_records(delimited.parse_lines(accepted_df, layout))
    written_df = VersionedFolder(spark, output).write(records_df)

    return report_df.join(
        written_df.groupBy("file_name").count(), "file_name", "left"
    ).select(
        "file_name",
        "candidate_lines",
        when(col("failure").isNull(), "loaded").otherwise("failed").alias("outcome"),
        "first_bad_line_no",
        zeroifnull("count").alias("loaded_rows"),
        "failure",
    )


def _build_file_report(parsed_df: DataFrame) -> DataFrame:
    has_bad_number = col("verdict") == BAD_NUMBER
    bad_line_no = when(has_bad_number, col("line_no")).alias("bad_line_no")
    failure = when(has_bad_number, delimited.describe_bad_number()).alias("failure")
    # Selecting the failure message requires a sort. Pre-aggregate so only bad lines need sorting.
    counts_df = parsed_df.groupBy("file_name", bad_line_no, failure).agg(
        count_if(col("verdict").isin(RECORD, BAD_NUMBER)).alias("candidates")
    )
    return counts_df.groupBy("file_name").agg(
        F.sum("candidates").alias("candidate_lines"),
        F.min("bad_line_no").alias("first_bad_line_no"),
        min_by("failure", "bad_line_no").alias("failure"),
    )
