"""Helpers for feature vectors represented as native SQL types, ``pyspark.ml`` vectors or text.

The native representations are an array of doubles (dense) and a struct of ``vector_size``,
``slots`` and ``slot_values`` (sparse). Both support code generation and can be stored in any
table, so they are converted to ``pyspark.ml`` vectors only when passed to a model.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    coalesce,
    col,
    lit,
    map_from_arrays,
    regexp_extract,
    split,
    struct,
    substring_index,
    transform,
    when,
)


def dense_vector(elements: Iterable[Column | str]) -> Column:
    """Assemble numeric and boolean columns into an array of doubles."""
    columns = (
        col(element) if isinstance(element, str) else element for element in elements
    )
    return array(*(column.cast("double") for column in columns))


def sparse_vector(size: int, elements: Sequence[tuple[Column | int, Column]]) -> Column:
    """Build a sparse vector from (index, double) pairs, dropping zeros. Indices must be sorted."""
    indices = array(
        *(when(value != 0, index).otherwise(-1) for index, value in elements)
    )
    values = array(*(value for _, value in elements))
    return struct(
        lit(size).alias("vector_size"),
        array_remove(indices, -1).alias("slots"),
        array_remove(values, 0.0).alias("slot_values"),
    )


def slot_metadata(size: int, cardinalities: Mapping[int, int]) -> dict:
    """Build ``pyspark.ml`` column metadata with a vector's size and categorical features."""
    nominal = [
        {"idx": index, "num_vals": num_vals}
        for index, num_vals in cardinalities.items()
    ]
    return {
        "ml_attr": {
            "num_attrs": size,
            **({"attrs": {"nominal": nominal}} if nominal else {}),
        }
    }


def class_metadata(num_classes: int) -> dict:
    """Build ``pyspark.ml`` metadata with the cardinality of a label or categorical column."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_classes}}


def vector_to_text(vector: Column) -> Column:
    """Serialize a vector as ``[1.0,0.0,3.0]`` (dense or array) or ``(3,[0,2],[1.0,3.0])`` (sparse).

    Elements are written with enough precision to round-trip exactly.
    """
    return vector.cast("string")


def text_to_array(text: Column) -> Column:
    """Parse the output of :func:`vector_to_text` into a dense array."""
    indices_text = substring_index(substring_index(text, "]", 1), "[", -1)
    values_text = substring_index(substring_index(text, "[", -1), "]", 1)
    values = _parse_number_array(values_text, "double")
    size = regexp_extract(text, r"^\((\d+)", 1).cast("int")
    densified = _sparse_to_dense(
        map_from_arrays(_parse_number_array(indices_text, "int"), values), size
    )
    return when(text.startswith("("), densified).otherwise(values)


def _parse_number_array(text: Column, data_type: str) -> Column:
    return array_remove(split(text, ","), "").cast(f"array<{data_type}>")


def _sparse_to_dense(value_by_index: Column, size: Column) -> Column:
    def densify(value_map: Column) -> Column:
        zeros = array_repeat(lit(0.0), size)
        return transform(zeros, lambda zero, index: coalesce(value_map[index], zero))

    # Pass the map as a lambda argument so it is built once per row instead of once per element.
    return transform(array(value_by_index), densify)[0]
