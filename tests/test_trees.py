"""Tests for tree training, persistence, tuning and inspection on synthetic data."""

from collections import defaultdict
from functools import partial
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, isnotnull, when

from fieldcast.columns import FEATURES, PREDICTED_CLASS, PREDICTION
from fieldcast.functions.hashing import hash_uniform
from fieldcast.operators.classes import ClassIndex
from fieldcast.operators.cleaning import ColumnRoles
from fieldcast.operators.encoding import Encoding, FeatureEncoder
from fieldcast.operators.estimators import (
    boosted_trees,
    classification_forest,
    regression_forest,
)
from fieldcast.operators.inspection import compute_column_importances, read_tree_nodes
from fieldcast.operators.learners import TreeLearner
from fieldcast.operators.training import TrainingSet
from fieldcast.operators.trees import TreeModel
from fieldcast.operators.tuning import (
    DEFAULT_PARAM_GRID,
    RMSE,
    ForestSize,
    GridSearchResult,
    cross_validate,
)
from fieldcast.workspace import materialize
from tests.support import assert_same_rows

ROLES = ColumnRoles(("kind", "amount", "noise"), ("kind",))
SMALL_GRID = (ForestSize(1, 1), ForestSize(10, 5))


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows where odd kinds add 50 to `value`, making it non-monotonic in the kind index."""
    kind = col("id") % 12
    amount = col("id") * 7 % 41
    value = kind % 2 * 50 + amount
    return spark.range(4000).withColumns(
        {
            "kind": format_string("kind %02d", kind),
            "amount": amount,
            "noise": hash_uniform("id", 0, "noise"),
            "value": value,
            "level": when(value > 70, "high")
            .when(value > 20, "middle")
            .otherwise("low"),
        }
    )


def make_training_set(rows, label, encoding=Encoding.INDEXED):
    classes = ClassIndex.fit(rows, label) if label == "level" else None
    encoder = FeatureEncoder.fit(rows, ROLES, encoding)
    return TrainingSet.build(rows, encoder, key="id", label=label, classes=classes)


@pytest.fixture(scope="module")
def levels(rows):
    return make_training_set(rows, "level")


def test_regressor_trained_as_sub_forests_predicts_mean_of_all_trees(rows):
    model = make_training_set(rows, "value").fit(
        regression_forest(21, 6, max_bins=1024)
    )
    trees = [tree for sub_forest in model.groves for tree in sub_forest.trees]
    assert (len(model.groves), len(trees)) == (2, 21)
    for row in model.score(rows).take(4):
        assert row.prediction == pytest.approx(
            fmean(tree.predict(row.features) for tree in trees)
        )
    importances = compute_column_importances(model)
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["kind"] > importances["amount"] > importances["noise"]


def test_one_split_can_separate_any_set_of_categories(rows):
    model = make_training_set(rows, "value").fit(regression_forest(1, 1))
    by_parity_df = (
        model.score(rows).select(col("id") % 2, F.round(PREDICTION)).distinct()
    )
    assert sorted(by_parity_df.collect()) == [(0, 20), (1, 70)]


@pytest.mark.parametrize(
    ("most_partitions", "bins"), [(20_000, 120), (20_000, 2048), (2, 120)]
)
def test_seeded_training_is_independent_of_partitioning(
    rows, monkeypatch, most_partitions, bins
):
    monkeypatch.setattr("fieldcast.operators.training.MAX_PARTITIONS", most_partitions)
    layouts = rows.repartitionByRange(4, "id"), rows.repartition(
        3
    ).sortWithinPartitions("noise")
    forest = regression_forest(20, max_bins=bins)
    first_df, second_df = (
        make_training_set(materialize(df), "value")
        .fit(forest)
        .score(rows)
        .select("id", PREDICTION)
        for df in layouts
    )
    assert_same_rows(first_df, second_df)


def test_sub_forest_sizes_and_seeds_are_independent_of_training_data(rows, levels):
    forest = classification_forest(20, 6, max_bins=1024)
    full_params, subset_params = (
        [
            (sub_forest.getNumTrees, sub_forest.getSeed())
            for sub_forest in training_set.fit(forest).groves
        ]
        for training_set in (levels, make_training_set(rows.where("id < 30"), "level"))
    )
    assert full_params == subset_params == [(10, 0), (10, 20_000)]


def test_detects_one_percent_minority_class_in_over_a_million_rows(spark):
    is_overheated = col("id") % 100 == 0
    readings_df = spark.range(1_050_000).withColumns(
        {
            "temperature": when(is_overheated, 120).otherwise(50 + col("id") % 21),
            "state": when(is_overheated, "overheated").otherwise("fine"),
        }
    )
    forest = classification_forest(3, 2)
    roles = ColumnRoles(["temperature"])
    scored_df = (
        TreeLearner(forest, roles, key="id", label="state")
        .fit(readings_df)
        .transform(readings_df)
    )
    confusion_counts = scored_df.groupBy("state", PREDICTED_CLASS).count().collect()
    assert sorted(confusion_counts) == [
        ("fine", "fine", 1_039_500),
        ("overheated", "overheated", 10_500),
    ]


@pytest.mark.parametrize(
    ("label", "encoding", "trees"),
    [
        (
            "level",
            Encoding.VECTOR_INDEX,
            partial(classification_forest, 20, 8, max_bins=256),
        ),
        ("value", Encoding.ONE_HOT, boosted_trees),
    ],
)
def test_loaded_model_predictions_match_original(
    spark, rows, tmp_path, label, encoding, trees
):
    model = make_training_set(
        rows.where("kind != 'kind 03' AND amount != 5"), label, encoding
    ).fit(trees())
    model.save(spark, str(tmp_path))
    scored_df = TreeModel.load(spark, str(tmp_path)).score(rows).drop(FEATURES)
    assert_same_rows(scored_df, model.score(rows).drop(FEATURES))
    assert scored_df.where(isnotnull(PREDICTION)).count() == 4000


def test_trains_with_fewer_rows_than_categories(rows, levels):
    model = levels.where(col("id") == 0).fit(classification_forest(5))
    assert model.score(rows).select(PREDICTED_CLASS).distinct().collect() == [("low",)]


def test_forest_trained_on_a_single_row_predicts_its_label(rows):
    model = make_training_set(rows.where("id = 1"), "value").fit(regression_forest(100))
    assert model.score(rows).select(PREDICTION).distinct().collect() == [
        (pytest.approx(57),)
    ]


def test_rejects_label_with_too_many_classes(rows):
    with pytest.raises(ValueError, match="more than 1000 classes"):
        ClassIndex.fit(rows, "id")


def test_resumed_grid_search_runs_only_missing_fits(levels, tmp_path):
    def get_checkpoint_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in tmp_path.rglob("measures.json")
        }

    run_search = partial(
        cross_validate, forest=classification_forest, journal=str(tmp_path)
    )
    initial_result = run_search(levels, grid=SMALL_GRID[:1])
    initial_mtimes = get_checkpoint_mtimes()
    resumed_result = run_search(levels, grid=SMALL_GRID)
    assert (len(initial_mtimes), len(get_checkpoint_mtimes())) == (3, 6)
    assert initial_mtimes.items() <= get_checkpoint_mtimes().items()
    assert all(
        resumed_result.scores[key] == metrics
        for key, metrics in initial_result.scores.items()
    )

    run_search(levels.where(col("id") > 0), grid=SMALL_GRID[:1])
    assert len(get_checkpoint_mtimes()) == 9


def test_fold_with_empty_training_set_is_not_evaluated(levels):
    result = cross_validate(
        levels.where(col("id") == 0), classification_forest, SMALL_GRID[:1]
    )
    assert result.means("accuracy") == {SMALL_GRID[0]: None}


def test_grid_search_breaks_ties_by_fewer_trees_then_lower_depth():
    scores = dict(zip(DEFAULT_PARAM_GRID, [0.5, 0.7, 0.7, 0.5], strict=True))
    result = GridSearchResult(
        {(size, 0): {"accuracy": v, RMSE: v} for size, v in scores.items()}
    )
    assert result.best("accuracy") == (10, 10)
    assert result.best(RMSE) == (10, 5)


def goes_left(node, row):
    value = row[node.split_column]
    if node.threshold is not None:
        return value <= node.threshold
    if node.right_category is not None:
        return value != node.right_category
    return (
        value if isinstance(value, str) else repr(float(value))
    ) in node.left_categories


@pytest.mark.parametrize("encoding", Encoding)
def test_node_table_reproduces_predictions(spark, rows, tmp_path, encoding):
    model = make_training_set(rows, "value", encoding).fit(
        regression_forest(20, 6, max_bins=1024)
    )
    model.save(spark, str(tmp_path))
    trees = defaultdict(dict)
    for node in read_tree_nodes(spark, str(tmp_path)).collect():
        trees[node.tree_id][node.node_id] = node

    def traverse_tree(tree, row):
        node = tree[0]
        while not node.is_leaf:
            child = tree[node.left_child if goes_left(node, row) else node.right_child]
            assert (child.parent_id, child.path[:-1]) == (node.node_id, node.path)
            assert (child.path[-1] == node.rule) == (child.node_id == node.left_child)
            node = child
        return node.prediction

    assert sorted(trees) == list(range(20))
    for row in model.score(rows).take(100):
        assert row.prediction == pytest.approx(
            fmean(traverse_tree(tree, row) for tree in trees.values())
        )


@pytest.mark.parametrize("size", [3, 15, 4000])
def test_node_table_counts_each_row_once_even_with_fewer_rows_than_categories(
    spark, rows, tmp_path, size
):
    training_set = make_training_set(rows, "value").where(col("id") < size)
    training_set.fit(boosted_trees(rounds=1)).save(spark, str(tmp_path))
    leaves_df = read_tree_nodes(spark, str(tmp_path)).where("is_leaf")
    assert leaves_df.agg(F.sum("training_rows")).first()[0] == size
