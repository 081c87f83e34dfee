"""Parsing and validation of comma-delimited exports that do not use quoting.

A line is a valid record if it has the declared field count and all its numeric fields parse.
The header may be repeated anywhere. Spark's CSV reader cannot be used for these files: it
interprets quotes, pads short lines, and converts empty strings to nulls.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, islice, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    get,
    lit,
    posexplode,
    raise_error,
    size,
    split,
    trim,
    when,
)

from fieldcast.columns import ADDED_COLUMNS, UnusableColumn, sanitize_column_names
from fieldcast.functions.evaluation import constant_array, with_pushdown_barrier
from fieldcast.functions.numbers import finite_or_null, parse_number
from fieldcast.sources.tables import LINE_COLUMNS
from fieldcast.sources.text_lines import get_first_line, get_first_line_per_file

SEPARATOR = ","

# Validation statuses for a line. The last two are rejection reasons.
RECORD = "record"
HEADER = "header"
WRONG_WIDTH = "width"
BAD_NUMBER = "number"

# Validation metadata columns added during parsing.
VALIDATION_COLUMNS = {
    "verdict": "string",
    "field_count": "int",
    "bad_field": "int",
    "bad_text": "string",
}


@dataclass(frozen=True)
class ExportLayout:
    """A dataset's header line and its ordered field names and types."""

    header: str
    fields: Mapping[str, str]

    @classmethod
    def of(cls, lines: DataFrame, fields: Mapping[str, str]) -> "ExportLayout":
        """Create a layout using the dataset's first line as the header."""
        return cls(get_first_line(lines), fields)

    @classmethod
    def typed(cls, header: str, types: Sequence[str]) -> "ExportLayout":
        """Create a layout with one field per type, using header names where they do not conflict."""
        header_names = islice(chain(header.split(SEPARATOR), repeat("")), len(types))
        names = sanitize_column_names(
            map(column_name, header_names),
            (*LINE_COLUMNS, *VALIDATION_COLUMNS, *ADDED_COLUMNS),
        )
        return cls(header, dict(zip(names, types, strict=True)))

    def column_under(self, heading: str) -> str:
        """Return the field name for ``heading``, which must match exactly one header entry."""
        header_names = self.header.split(SEPARATOR)
        if header_names.count(heading) > 1:
            raise UnusableColumn(f"The header repeats the name {heading!r}.")
        if heading not in header_names[: len(self.fields)]:
            raise UnusableColumn(f"The header lacks the name {heading!r}.")
        return list(self.fields)[header_names.index(heading)]

    def named_by_header(self, reserved: Collection[str] = ()) -> "ExportLayout":
        """Return a layout using normalized header names: ``Tool Days`` becomes ``tool_days``.

        Keeps the declared names unless the header provides exactly one unique, non-empty,
        unreserved name per field.
        """
        names = list(map(column_name, self.header.split(SEPARATOR)))
        valid_names = set(names) - {"", *LINE_COLUMNS, *VALIDATION_COLUMNS, *reserved}
        if not len(valid_names) == len(names) == len(self.fields):
            return self
        return replace(self, fields=dict(zip(names, self.fields.values(), strict=True)))


def column_name(heading: str) -> str:
    """Normalize a header name to snake_case. Already normalized names are unchanged."""
    return "_".join(re.findall(r"[^\W_]+", heading.lower()))


def infer_header_schemas(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Return one row per field in each file's first line.

    Types are assigned by position, and names are compared with the expected header.
    """
    field_no = col("field_no")
    name = col("column_name")
    declared_type = get(constant_array(layout.fields.values(), "string"), field_no)
    expected_name = get(_split_fields(lit(layout.header)), field_no)
    return (
        get_first_line_per_file(lines)
        .select(
            "file_name",
            posexplode(_split_fields("line_text")).alias("field_no", "column_name"),
        )
        .withColumn("data_type", coalesce(declared_type, lit("string")))
        .withColumn("matches_header", name.eqNullSafe(expected_name))
    )


def split_lines(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Return ``line_id`` and raw ``fields`` for non-header lines with the expected field count."""
    return (
        _with_raw_fields(lines.where(col("line_text") != layout.header))
        .where(size("_pieces") == len(layout.fields))
        .select("line_id", col("_pieces").alias("fields"))
    )


def parse_lines(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Parse each line into typed fields and a validation status (``verdict``). Supports streaming.

    Numbers must be finite and may be padded with spaces. ``bad_field`` and ``bad_text`` hold the
    zero-based position and raw text of the first invalid numeric field, if any.
    """
    raw_fields = col("_pieces")
    bad_field = col("bad_field")
    field_exprs = {}
    error_positions = [lit(None).cast("int")]
    for position, (name, data_type) in enumerate(layout.fields.items()):
        field_exprs[name] = get(raw_fields, position)
        if data_type != "string":
            field_exprs[name] = parse_number(trim(field_exprs[name]), data_type)
            error_positions.append(when(finite_or_null(col(name)).isNull(), position))

    is_header = col("line_text") == layout.header
    field_count_matches = size(raw_fields) == len(layout.fields)
    status = (
        when(is_header, HEADER)
        .when(~field_count_matches, WRONG_WIDTH)
        .when(bad_field.isNotNull(), BAD_NUMBER)
        .otherwise(RECORD)
    )
    return (
        _with_raw_fields(lines)
        .withColumns(field_exprs)
        .withColumn(
            "bad_field",
            with_pushdown_barrier(
                when(~is_header & field_count_matches, coalesce(*error_positions))
            ),
        )
        .withColumns(
            {"field_count": size(raw_fields), "bad_text": get(raw_fields, bad_field)}
        )
        .withColumn("verdict", status)
        .select(*LINE_COLUMNS, *VALIDATION_COLUMNS, *layout.fields)
    )


def select_records(parsed_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return valid records with their source location and typed fields.

    If ``strict``, an invalid number fails the Spark job that evaluates the result. Lines with the
    wrong field count are always dropped.
    """
    is_record = col("verdict") == RECORD
    if strict:
        has_bad_number = col("verdict") == BAD_NUMBER
        is_record = when(has_bad_number, raise_error(describe_bad_number())).otherwise(
            is_record
        )
    return parsed_df.where(is_record).drop("line_text", *VALIDATION_COLUMNS)


def select_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their source location, raw text and rejection reason."""
    reason = col("verdict").alias("reason")
    rejected_df = parsed_df.where(col("verdict").isin(WRONG_WIDTH, BAD_NUMBER))
    return rejected_df.select(
        *LINE_COLUMNS, "field_count", reason, "bad_field", "bad_text"
    )


def describe_bad_number() -> Column:
    """Build an error message identifying the file, line and field of an invalid number."""
    template = "%s, line %d, field %d: '%s' is not a readable number"
    return format_string(template, "file_name", "line_no", "bad_field", "bad_text")


def _split_fields(text: Column | str) -> Column:
    return split(text, SEPARATOR)


def _with_raw_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "_pieces", with_pushdown_barrier(_split_fields("line_text"))
    )
