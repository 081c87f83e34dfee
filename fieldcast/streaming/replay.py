"""Backfill a streaming job from a stored table."""

import math
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.functions import struct

from fieldcast.operators.splitting import random_split
from fieldcast.sources.files import list_data_files
from fieldcast.sources.tables import read_table, table_path
from fieldcast.streaming.inbox import Inbox
from fieldcast.workspace import new_scratch_path

Result = TypeVar("Result")


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: Callable[[Inbox], Result],
    num_batches: int = 3,
) -> Result:
    """Run a job over a whole table in roughly ``num_batches`` or more batches; return its result.

    A table with enough files is streamed in place, capped at the source's default files per batch.
    Otherwise the rows are split and written to a landing directory one split at a time, and the
    job resumes from its checkpoint for each split, as it would in scheduled runs.
    """
    num_files = list_data_files(spark, table_path(data_dir, table_name)).count()
    if num_files >= num_batches:
        files_per_batch = min(math.ceil(num_files / num_batches), Inbox.files_per_batch)
        return job(Inbox(spark, table_path(data_dir, table_name), files_per_batch))

    df = read_table(spark, data_dir, table_name)
    source = Inbox(spark, new_scratch_path(spark, "inbox"))
    row_key = struct("_metadata.file_path", "_metadata.row_index")
    for split_df in random_split(df, row_key, [1] * num_batches):
        split_df.write.mode("append").parquet(source.folder)
        result = job(source)
    return result
