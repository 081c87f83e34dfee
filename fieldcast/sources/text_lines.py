"""Read raw text as a table of numbered lines: ``line_id, file_name, line_no, line_text``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    struct,
    when,
    zeroifnull,
)

from fieldcast.operators.lookup import (
    LOOKUP_KEY,
    ROW_OVERHEAD_BYTES,
    LookupTable,
    fits_in_memory,
)
from fieldcast.operators.ranking import with_preceding_total
from fieldcast.sources.files import list_data_files
from fieldcast.workspace import materialize

# A DataFrame of numbered lines, or the path to a directory of text files.
LineSource = DataFrame | str

# If unset, this defaults to the number of cores, so file split boundaries vary with cluster size.
SPLITS_SETTING = "spark.sql.files.minPartitionNum"
# Multiplier on the broadcast size limit for the block offset table. Broadcasting it can avoid
# shuffling hundreds of terabytes of text.
BLOCK_TABLE_ALLOWANCE = 16


def load_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Return the numbered lines of a DataFrame or directory source."""
    return source if isinstance(source, DataFrame) else read_lines(spark, str(source))


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of text files and number the lines from 1, ordering files by path.

    Large files are read in parallel blocks. An initial scan counts the lines per block, and each
    action on the result rescans the files, so the text is never copied or shuffled. The action
    fails if a config change has altered the file splits since the initial scan.
    """
    if spark.conf.get(SPLITS_SETTING, None) is None:
        spark.conf.set(SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    block = struct("_metadata.file_path", "_metadata.file_block_start")
    lines_df = spark.read.text(input_dir).select(
        block.alias("block"),
        monotonically_increasing_id().alias("counter"),
        col("value").alias("line_text"),
    )
    block_line_no = col("counter") - col("first") + 1
    split_error = raise_error(
        lit(f"{input_dir} is no longer split as when its lines were counted.")
    )
    validated_line_no = when(
        block_line_no.between(1, col("size")), block_line_no
    ).otherwise(split_error)
    return (
        _compute_block_offsets(lines_df, input_dir)
        .attach(lines_df, col("block"))
        .select(
            (col("before") + validated_line_no).alias("line_id"),
            col("block.file_path").alias("file_name"),
            (col("before") - col("before_file") + validated_line_no).alias("line_no"),
            "line_text",
        )
    )


def read_header_line(spark: SparkSession, source: LineSource) -> str:
    """Return the source's first line, or an empty string. Reads only one block of a directory."""
    if isinstance(source, DataFrame):
        return get_first_line(source)
    first_file = list_data_files(spark, str(source)).agg(F.min("path")).first()[0]
    is_first_file = col("_metadata.file_path") == first_file
    block_df = spark.read.text(str(source)).where(
        is_first_file & (col("_metadata.file_block_start") == 0)
    )
    return next((row.value for row in block_df.take(1)), "")


def get_first_line(lines_df: DataFrame) -> str:
    """Return the text with the lowest ``line_id``, or an empty string if there are no lines.

    Looking up the ID first lets the scan skip the text in all other row groups.
    """
    min_line_id = lines_df.agg(F.min("line_id")).first()[0]
    first_line = (
        lines_df.where(col("line_id") == min_line_id).agg(F.min("line_text")).first()[0]
    )
    return first_line or ""


def get_first_line_per_file(lines_df: DataFrame) -> DataFrame:
    """Return each ``file_name`` with the ``line_text`` at its lowest ``line_no``.

    The largest starting line number across files (usually 1) is an upper bound for every first
    line. It is computed without reading the text and filters out most rows before aggregation.
    """
    starts_df = lines_df.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    max_start_line_no = starts_df.agg(F.max("line_no")).first()[0]
    return (
        lines_df.where(col("line_no") <= max_start_line_no)
        .groupBy("file_name")
        .agg(min_by("line_text", struct("line_no", "line_id")).alias("line_text"))
    )


def _compute_block_offsets(lines_df: DataFrame, input_dir: str) -> LookupTable:
    """Build a lookup of each block's line count, first counter, and block and file line offsets."""
    line_count = col("size")
    blocks_df = lines_df.groupBy("block").agg(
        count("*").alias("size"), F.min("counter").alias("first")
    )
    file_offset = {
        "before_file": F.min("before").over(Window.partitionBy("block.file_path"))
    }

    # Each block ends a file or fills a partition, so the table size can be bounded without a scan.
    spark = lines_df.sparkSession
    max_path_length = zeroifnull(F.max(octet_length("path")))
    num_files, path_bytes = (
        list_data_files(spark, input_dir).agg(count("*"), max_path_length).first()
    )
    size_bytes = (num_files + lines_df.rdd.getNumPartitions()) * (
        path_bytes + ROW_OVERHEAD_BYTES
    )
    if fits_in_memory(spark, size_bytes):
        offsets_df = blocks_df.withColumn(
            "before", F.sum(line_count).over(Window.orderBy("block")) - line_count
        )
        lookup_df = offsets_df.withColumns(file_offset).withColumnRenamed(
            "block", LOOKUP_KEY
        )
        return LookupTable(
            spark.createDataFrame(lookup_df.toArrow(), lookup_df.schema), size_bytes
        )
    offsets_df = with_preceding_total(
        materialize(blocks_df), "before", weight=line_count, order=["block"]
    )
    return LookupTable.measured(
        offsets_df.withColumns(file_offset), "block", BLOCK_TABLE_ALLOWANCE
    )
