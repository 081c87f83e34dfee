"""Shared storage for intermediate results, so that jobs can survive executor loss."""

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    If unset, a local session falls back to a temporary directory that is removed on process
    exit. The setting is required on a cluster, since executors do not share a local disk.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so later steps and retries do not recompute it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so later steps benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _temporary_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="fieldcast-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
