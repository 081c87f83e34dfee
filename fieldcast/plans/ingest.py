"""Queries that load, audit and export raw text files."""

from pyspark.sql import DataFrame, SparkSession

from fieldcast.columns import FEATURES
from fieldcast.jobs.export_load import load_exports, load_exports_strictly
from fieldcast.operators.cleaning import fill_missing
from fieldcast.operators.encoding import Assembler
from fieldcast.operators.horizon import SENSOR_ROLES
from fieldcast.sources import delimited, quoted_csv
from fieldcast.sources.csv_export import read_csv, write_csv
from fieldcast.sources.delimited import ExportLayout
from fieldcast.sources.tables import JOB_FIELDS, SENSOR_FIELDS, read_table
from fieldcast.workspace import new_scratch_path


def job_header_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each job export's schema from its first line and flag header mismatches."""
    return delimited.infer_header_schemas(*_read_job_exports(spark, data_dir))


def job_lines_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split export lines into raw fields, keeping non-header lines with exactly 18 fields."""
    return delimited.split_lines(*_read_job_exports(spark, data_dir))


def job_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected export lines with their source location and rejection reason."""
    parsed_df = delimited.parse_lines(*_read_job_exports(spark, data_dir))
    return delimited.select_rejects(parsed_df).drop("line_text")


def job_lines_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports, quarantine rejected lines and return the typed table."""
    lines = read_table(spark, data_dir, "job_lines")
    load_result = load_exports(spark, lines, new_scratch_path(spark, "loaded-exports"))
    return load_result.typed().select("line_id", *JOB_FIELDS)


def job_files_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the exports with no invalid numbers and return each file's load status."""
    lines = read_table(spark, data_dir, "job_lines")
    return load_exports_strictly(
        spark, lines, new_scratch_path(spark, "strict-exports")
    ).drop("failure")


def sensor_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw sensor files into typed readings, keeping the valid fields of malformed lines."""
    lines = read_table(spark, data_dir, "sensor_lines")
    return quoted_csv.read_records(spark, lines, SENSOR_FIELDS)


def sensor_csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines a strict or drop-malformed read would reject, by sensor file and reason."""
    lines = read_table(spark, data_dir, "sensor_lines")
    return quoted_csv.audit_files(spark, lines, SENSOR_FIELDS)


def jobs_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed jobs as CSV and read them back, unchanged in every column."""
    return _round_trip_csv(read_table(spark, data_dir, "tool_jobs"), "jobs-csv")


def feature_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each reading's numeric feature vector as a single CSV field and read it back."""
    readings_df = fill_missing(
        read_table(spark, data_dir, "sensor_readings"), SENSOR_ROLES
    )
    features_df = Assembler(SENSOR_ROLES.numbers).transform(readings_df)
    return _round_trip_csv(
        features_df.select("reading_id", "sub_component", FEATURES), "features-csv"
    )


def _read_job_exports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ExportLayout]:
    lines = read_table(spark, data_dir, "job_lines")
    return lines, ExportLayout.of(lines, JOB_FIELDS)


def _round_trip_csv(rows: DataFrame, scratch_name: str) -> DataFrame:
    output_dir = new_scratch_path(rows.sparkSession, scratch_name)
    write_csv(rows, output_dir)
    return read_csv(rows.sparkSession, output_dir, rows.schema)
