"""Inspect trained trees using the original input column and category names."""

import operator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from fieldcast.operators.encoding import Encoding, FeatureEncoder
from fieldcast.operators.trees import TreeModel, get_subforest_path
from fieldcast.operators.vocabulary import ENTRY_KEY, lookup_by_column_name
from fieldcast.sources.tables import create_local_dataframe
from fieldcast.workspace import materialize

# The subset of Spark's saved tree ensemble schema that describes the nodes.
SAVED_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, gain: double,
        leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int
        >
    >
"""
NODE_KEY = ["tree_id", "node_id"]


def compute_column_importances(model: TreeModel) -> dict[str, float]:
    """Compute normalized impurity-based importance per input column, summing its one-hot slots."""
    importances = np.zeros(model.encoder.size)
    for subforest, weight in zip(model.groves, model.shares, strict=True):
        importances += weight * subforest.featureImportances.toArray()
    importances /= importances.sum() or 1.0
    return {
        column: float(importances[slots].sum())
        for column, slots in model.encoder.slots.items()
    }


def describe_one_hot_layout(encoder: FeatureEncoder) -> DataFrame:
    """Map each ``slot`` of a one-hot vector to its ``column_name`` and ``category``."""
    vocabulary_df = encoder.vocabulary.entries
    slots = encoder.slots
    first_slot = lookup_by_column_name(
        {column: slot_range.start for column, slot_range in slots.items()}
    )
    width = lookup_by_column_name(
        {column: len(slot_range) for column, slot_range in slots.items()}
    )
    one_hot_df = vocabulary_df.where(col("category_index") < width).select(
        (first_slot + col("category_index")).alias("slot"), *ENTRY_KEY
    )
    numeric_rows = [
        (slots[c].start, c, None) for c in slots if c not in encoder.roles.categories
    ]
    schema = "slot int, column_name string, category string"
    return create_local_dataframe(
        vocabulary_df.sparkSession, numeric_rows, schema
    ).unionByName(one_hot_df)


def read_tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Read a saved :class:`TreeModel` into a DataFrame with one row per node.

    A sample goes to ``left_child`` if its ``split_column`` is at most ``threshold`` or is in
    ``left_categories``. A one-hot split instead sends only ``right_category`` to the right.
    ``rule`` is the condition as text, and ``path`` lists the conditions from the root to the node.
    """
    model = TreeModel.load(spark, model_path)
    saved_df = spark.createDataFrame([], SAVED_NODES_SCHEMA)
    tree_offset = 0
    for index, subforest in enumerate(model.groves):
        subforest_df = spark.read.schema(SAVED_NODES_SCHEMA).parquet(
            f"{get_subforest_path(model_path, index)}/data"
        )
        saved_df = saved_df.union(
            subforest_df.withColumn("treeID", col("treeID") + tree_offset)
        )
        tree_offset += subforest.getNumTrees
    nodes_df = materialize(
        _with_rules(_with_split_names(_flatten_nodes(saved_df, model), model.encoder))
    )
    prediction = col("prediction")
    if model.classes:
        prediction = model.classes.name_of(prediction).alias("predicted_class")
    max_depth = max((subforest.getMaxDepth() for subforest in model.groves), default=0)
    return _with_paths(nodes_df, max_depth).select(
        *NODE_KEY,
        "parent_id",
        size("path").alias("depth"),
        col("left_child").isNull().alias("is_leaf"),
        *("split_column", "threshold", "left_categories", "right_category", "rule"),
        *("left_child", "right_child", "training_rows", "impurity", "gain"),
        prediction,
        "path",
    )


def _flatten_nodes(saved_df: DataFrame, model: TreeModel) -> DataFrame:
    node = col("nodeData")
    split = col("nodeData.split")
    has_split = node["leftChild"] >= 0
    split_value = split["leftCategoriesOrThreshold"]
    is_categorical = split["numCategories"] >= 0
    # Classifier stats are per-class row counts; regressor stats start with the total row count.
    stats = node["impurityStats"]
    row_count = aggregate(stats, lit(0.0), operator.add) if model.classes else stats[0]
    return saved_df.select(
        col("treeID").alias("tree_id"),
        node["id"].alias("node_id"),
        when(has_split, node["leftChild"]).alias("left_child"),
        when(has_split, node["rightChild"]).alias("right_child"),
        when(has_split, split["featureIndex"]).alias("slot"),
        when(has_split & ~is_categorical, get(split_value, 0)).alias("threshold"),
        when(has_split & is_categorical, split_value.cast("array<int>")).alias(
            "left_levels"
        ),
        when(has_split, node["gain"]).alias("gain"),
        F.round(row_count).cast("long").alias("training_rows"),
        # Spark stores -1 for a leaf where it found no valid split.
        nullif(node["impurity"], lit(-1.0)).alias("impurity"),
        node["prediction"].alias("prediction"),
    )


def _with_split_names(nodes_df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Resolve slots to column names and category indices to category names."""
    slot = col("slot")
    column_name = lit(None).cast("string")
    one_hot_index = lit(None).cast("int")
    for column, slot_range in encoder.slots.items():
        in_range = slot.between(slot_range.start, slot_range.stop - 1)
        column_name = when(in_range, column).otherwise(column_name)
        if encoder.encoding is Encoding.ONE_HOT and column in encoder.roles.categories:
            one_hot_index = when(in_range, slot - slot_range.start).otherwise(
                one_hot_index
            )
    nodes_df = nodes_df.withColumns(
        {"column_name": column_name, "hot_level": one_hot_index}
    )

    is_one_hot = col("hot_level").isNotNull()
    levels = when(is_one_hot, array("hot_level")).otherwise(col("left_levels"))
    # Each collected list is bounded by the category list the model already stores for that node.
    names_df = (
        nodes_df.select(
            *NODE_KEY, "column_name", explode(levels).alias("category_index")
        )
        .join(_build_category_lookup(encoder), ["column_name", "category_index"])
        .groupBy(NODE_KEY)
        .agg(sort_array(collect_list("category")).alias("names"))
    )
    return nodes_df.join(names_df, NODE_KEY, "left").withColumns(
        {
            "split_column": col("column_name"),
            "threshold": when(~is_one_hot, col("threshold")),
            "left_categories": when(~is_one_hot, col("names")),
            "right_category": when(is_one_hot, get("names", 0)),
        }
    )


def _build_category_lookup(encoder: FeatureEncoder) -> DataFrame:
    names_df = encoder.vocabulary.entries.select(
        "column_name", "category_index", "category"
    )
    levels = encoder.slot_index.levels if encoder.slot_index else {}
    numeric_rows = [
        (encoder.roles.features[slot], index, repr(value))
        for slot, values in levels.items()
        if encoder.roles.features[slot] not in encoder.roles.categories
        for index, value in enumerate(values)
    ]
    schema = "column_name string, category_index int, category string"
    return names_df.union(
        create_local_dataframe(names_df.sparkSession, numeric_rows, schema)
    )


def _with_rules(nodes_df: DataFrame) -> DataFrame:
    def format_rule(threshold_op: str, membership_op: str, equality_op: str) -> Column:
        category_list = array_join("left_categories", "', '")
        return concat(
            "split_column",
            coalesce(
                concat(lit(f" {threshold_op} "), col("threshold").cast("string")),
                concat(lit(f" {membership_op} ('"), category_list, lit("')")),
                concat(lit(f" {equality_op} '"), "right_category", lit("'")),
            ),
        )

    return nodes_df.withColumns(
        {"rule": format_rule("<=", "in", "!="), "else": format_rule(">", "not in", "=")}
    )


def _with_paths(nodes_df: DataFrame, max_depth: int) -> DataFrame:
    """Add ``parent_id`` and ``path`` using pointer jumping.

    Each self-join prepends the path of the highest ancestor reached so far, so the paths double
    in length and a depth of d takes about log2(d) joins.
    """
    branches = array(
        struct(col("left_child").alias("node_id"), array("rule").alias("path")),
        struct(col("right_child").alias("node_id"), array("else").alias("path")),
    )
    paths_df = (
        nodes_df.where(col("left_child").isNotNull())
        .select("tree_id", col("node_id").alias("parent_id"), inline(branches))
        .withColumn("reached", col("parent_id"))
    )
    for _ in range(max(max_depth - 1, 0).bit_length()):
        ancestors_df = paths_df.select("tree_id", "node_id", "path", "reached").toDF(
            "tree_id", "reached", "path_above", "reached_above"
        )
        paths_df = paths_df.join(ancestors_df, ["tree_id", "reached"], "left").select(
            *NODE_KEY,
            "parent_id",
            coalesce(concat("path_above", "path"), "path").alias("path"),
            coalesce("reached_above", "reached").alias("reached"),
        )
    return nodes_df.join(paths_df, NODE_KEY, "left").withColumn(
        "path", coalesce("path", array())
    )
