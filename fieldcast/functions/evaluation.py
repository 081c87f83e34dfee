"""Helpers that control how often Spark evaluates an expression."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so downstream filters reuse it.

    Predicate pushdown moves a filter below an ordinary projection and re-evaluates the expression
    for every reference. A filter on a generator's output cannot be pushed down.
    """
    return explode(array(expr))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array from one JSON literal. ``lit`` would make a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
