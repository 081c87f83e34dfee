"""Numeric parsing and arithmetic that safely handle nulls, NaN and extreme values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

# Stricter than Spark's casts, which also accept "14d", hexadecimal floats and control characters.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\z"
)

DECIMAL_TYPES = ("float", "double")
NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint", *DECIMAL_TYPES)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# Doubles of this magnitude or greater have no fractional part.
EXACT_INTEGER_LIMIT = float(2**53)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, null for null. Uses a range filter to allow pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def truncate(value: Column) -> Column:
    """Truncate toward zero without overflow: 7.9 becomes 7.0 and -2.7 becomes -2.0."""
    value = value.cast("double")
    return when(
        F.abs(value) < EXACT_INTEGER_LIMIT, value.cast("long").cast("double")
    ).otherwise(value)


def truncate_to_int(value: Column) -> Column:
    """Cast a finite double to a 32-bit integer, truncating toward zero and clamping on overflow."""
    return (
        when(value >= INT_MAX, INT_MAX)
        .when(value <= INT_MIN, INT_MIN)
        .otherwise(value.cast("int"))
    )


def floor_divide(value: Column, divisor: int) -> Column:
    """Floor-divide an integer by a positive divisor. Exact over the full 64-bit range."""
    truncated_quotient = call_function("div", value, lit(divisor))
    return truncated_quotient - (value % divisor < 0).cast("long")


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a string as one of the ``NUMBER_TYPES``, returning null if it is invalid.

    Integers consist of an optional sign and ASCII digits, and must fit their type. Floating-point
    values may also have a decimal point and an exponent, or be the literal NaN.
    """
    pattern = DECIMAL_PATTERN if data_type in DECIMAL_TYPES else INTEGER_PATTERN
    return when(text.rlike(pattern), text.try_cast(data_type))
