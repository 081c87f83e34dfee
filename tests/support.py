"""Helpers for building test inputs and comparing results."""

import math
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import pytest
from pyspark.sql import DataFrame

from fieldcast.sources.tables import (
    LINE_COLUMNS,
    TABLE_SCHEMAS,
    to_ddl,
    create_local_dataframe,
    table_path,
)
from tests.awkward_rows import make_line_rows


def run_sql(statement, data_dir):
    """Run a SQL statement in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert _are_close(actual_row, expected_row)


def make_lines_df(spark, files):
    rows = [tuple(row.values()) for row in make_line_rows(files)]
    return create_local_dataframe(spark, rows, to_ddl(LINE_COLUMNS))


def write_files(output_dir, files):
    """Write each file's lines as text into a new directory and return its path."""
    output_dir.mkdir()
    for name, lines in files.items():
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


def export_lines(data_dir, table, output_dir):
    """Reconstruct the source text files from a table of lines and return the directory path."""
    statement = (
        f"SELECT file_name, list(line_text ORDER BY line_no) FROM {table} GROUP BY 1"
    )
    file_names, lines = run_sql(statement, data_dir).to_pydict().values()
    return write_files(output_dir, dict(zip(file_names, lines, strict=True)))


def physical_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def approx_proportion(proportion, sample_size):
    """Match a proportion within five standard errors, assuming independent samples."""
    return pytest.approx(
        proportion, abs=5 * math.sqrt(proportion * (1 - proportion) / sample_size)
    )


def _to_sorted_rows(table):
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _are_close(found, wanted):
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_are_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-8)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return type(found) is type(wanted) and found == wanted
