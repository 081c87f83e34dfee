"""Input tables and their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Job export schema, in source column order.
JOB_FIELDS = {
    "job_ref": "string",
    "district": "string",
    "terrain": "string",
    "job_type": "string",
    "tool_size": "string",
    "tool_model": "string",
    "customer_code": "string",
    "shift_hours": "int",
    "planned_days": "int",
    "distance_km": "double",
    "temp_c": "double",
    "pressure_mpa": "double",
    "tool_days": "double",
    "start_date": "string",
    "crew_code": "string",
    "rig_code": "string",
    "job_status": "string",
    "remarks": "string",
}

# Sensor file schema, in source column order.
SENSOR_FIELDS = {
    "vibration": "bigint",
    "failed_folder": "int",
    "acq_time": "bigint",
    "site": "string",
    "op_mode": "string",
    "sub_component": "string",
    "fail_utc": "double",
    "temperature": "int",
}

# Raw text schema, one row per line: ID in read order, source file, line number in the file and text.
LINE_COLUMNS = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

TABLE_SCHEMAS = {
    "job_lines": LINE_COLUMNS,
    "tool_jobs": {"record_id": "bigint", **JOB_FIELDS},
    "new_jobs": {"record_id": "bigint", **JOB_FIELDS},
    "sensor_lines": LINE_COLUMNS,
    "sensor_readings": {"reading_id": "bigint", **SENSOR_FIELDS},
    "live_readings": {
        "reading_id": "bigint",
        "received_at": "timestamp_ntz",
        "vibration": "bigint",
        "acq_time": "bigint",
        "site": "string",
        "op_mode": "string",
        "temperature": "int",
    },
    "failure_calls": {
        "call_id": "bigint",
        "called_at": "timestamp_ntz",
        "site": "string",
        "caller": "string",
        "called_class": "string",
        "true_class": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{column}` {data_type}" for column, data_type in columns.items())


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as weights or scores, and a DDL schema.

    The rows are passed via Arrow, so they are embedded in the query plan and need no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), names=struct_type.names), struct_type
    )
