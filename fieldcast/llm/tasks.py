"""Helpers for running vectorized code in Spark tasks, slicing text batches to bound memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldcast.llm.arrays import bounded_slices
from fieldcast.llm.corpus import text_or_empty
from fieldcast.sources.files import qualify_path, write_bytes
from fieldcast.workspace import new_scratch_path

SLICE_BYTES = 2**20
# Per-row overhead added to each text's size, so that slices of empty texts are also bounded.
ROW_BYTES = 256

# One Arrow array, NumPy array or list for each column of a schema.
Columns = Sequence[Sequence]


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about ``slice_bytes`` that cover all texts without splitting any text."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + ROW_BYTES, slice_bytes)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches to any number of rows with the given DDL schema."""
    ship_library(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(df.sparkSession, schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(map_partition, schema)


def map_text_to_struct(
    spark: SparkSession,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column and return a struct with the given DDL schema.

    ``func`` receives an array of complete, non-null texts and must return one row per text.
    """
    ship_library(spark)
    arrow_schema = _ddl_to_arrow_schema(spark, schema)

    @arrow_udf(StructType.fromDDL(schema))
    def text_to_struct(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[row_slice]) for row_slice in text_slices(texts, slice_bytes)
        )
        batches = [_to_record_batch(columns, arrow_schema) for columns in results]
        return pa.concat_batches(batches).to_struct_array()

    return text_to_struct(text_or_empty())


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, zip_path))


def _ddl_to_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )
    return to_arrow_schema(StructType.fromDDL(schema), prefers_large_types=large_types)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
