"""Tests for numeric, vector and hashing column expressions."""

import math
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fieldcast.functions.hashing import fingerprint
from fieldcast.functions.numbers import (
    INT_MAX,
    INT_MIN,
    floor_divide,
    parse_number,
    truncate,
    truncate_to_int,
)
from fieldcast.functions.vectors import sparse_vector
from fieldcast.sources.tables import create_local_dataframe


def evaluate(spark, column_fn, values, data_type):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {"+12": 12, "024": 24, "-0": 0},
            ["12.0", "2147483648", "", "1e2", "1\n"],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "1L"]),
        (
            "double",
            {".5": 0.5, "40.": 40.0, "1.2E2": 120.0},
            ["14d", "0x1p3", "Infinity", "."],
        ),
        ("float", {"0.1": float(np.float32(0.1))}, ["1f"]),
    ],
)
def test_parse_number_accepts_only_plain_numbers(
    spark, data_type, readable, unreadable
):
    parse = partial(parse_number, data_type=data_type)
    assert evaluate(spark, parse, readable, "string") == list(readable.values())
    assert set(evaluate(spark, parse, unreadable, "string")) == {None}


def test_truncation_rounds_toward_zero_without_overflow(spark):
    values = [7.9, 0.6, -2.7, 1e300, -1e300]
    assert evaluate(spark, truncate, values, "double") == [7, 0, -2, 1e300, -1e300]
    assert evaluate(spark, truncate_to_int, values, "double") == [
        7,
        0,
        -2,
        INT_MAX,
        INT_MIN,
    ]


def test_floor_division_is_exact_across_bigint_range(spark):
    values = [0, 86399, 86400, -1, -86400, -86401, 2**63 - 1, -(2**63)]
    days = evaluate(spark, partial(floor_divide, divisor=86400), values, "bigint")
    assert days == [value // 86400 for value in values]


def test_sparse_vector_omits_zeros_and_preserves_precision(spark):
    def to_vector(value):
        return sparse_vector(5000, [(2, value), (4999, lit(1.0))])

    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf]
    expected = [
        *((5000, [2, 4999], [value, 1]) for value in values),
        (5000, [4999], [1]),
    ]
    assert evaluate(spark, to_vector, [*values, 0.0], "double") == expected


def test_fingerprint_ignores_order_but_not_duplicates(spark):
    def compute_fingerprint(values):
        return evaluate(spark, lambda _: fingerprint("value"), values, "int")

    assert compute_fingerprint([1, 2, 3]) == compute_fingerprint([3, 1, 2])
    assert compute_fingerprint([1, 1, 2]) != compute_fingerprint([1, 2, 2])
