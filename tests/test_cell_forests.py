"""Tests comparing forests trained on cells (binned rows) with Spark ML forests on synthetic data."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import (
    array,
    col,
    floor,
    format_string,
    get,
    lit,
    struct,
    when,
)

from fieldcast.columns import FEATURES, LABEL, PREDICTION, PROBABILITY
from fieldcast.functions.hashing import hash_uniform
from fieldcast.operators.cells import NUMBER, Feature, bin_points, merge_duplicate_cells
from fieldcast.operators.classes import ClassIndex
from fieldcast.operators.cleaning import ColumnRoles
from fieldcast.operators.encoding import Encoding, FeatureEncoder
from fieldcast.operators.estimators import (
    boosted_trees,
    classification_forest,
    regression_forest,
)
from fieldcast.operators.flat_forests import read_saved_nodes
from fieldcast.operators.training import TrainingSet
from fieldcast.operators.trees import TreeModel

ROLES = ColumnRoles(("kind", "amount", "shift", "noise"), ("kind", "shift"))
NUM_ROWS = 4000


@pytest.fixture(autouse=True)
def few_rows_fill_several_blocks(monkeypatch):
    monkeypatch.setattr("fieldcast.operators.training.MIN_ROWS_FOR_CELLS", 1)
    monkeypatch.setattr("fieldcast.operators.cells.BLOCK_ROWS", 1500)


@pytest.fixture(scope="module")
def rows(spark):
    kind, amount, shift = (
        floor(hash_uniform("id", 0, name) * cardinality)
        for name, cardinality in {"kind": 12, "amount": 41, "shift": 4}.items()
    )
    value = (
        kind % 3 * 25 + amount + shift % 2 * 20 + hash_uniform("id", 0, "error") * 30
    )
    return spark.range(NUM_ROWS).withColumns(
        {
            "kind": format_string("kind %02d", kind),
            "amount": amount,
            "shift": format_string("shift %d", shift),
            "noise": hash_uniform("id", 0, "noise"),
            "value": value,
            "level": when(value > 90, "high")
            .when(value > 50, "middle")
            .otherwise("low"),
            "side": when(value > 70, "above").otherwise("below"),
        }
    )


def make_training_set(df, label, encoding=Encoding.INDEXED, roles=ROLES):
    classes = None if label == "value" else ClassIndex.fit(df, label)
    encoder = FeatureEncoder.fit(df, roles, encoding)
    return TrainingSet.build(df, encoder, key="id", label=label, classes=classes)


def make_forest(label, *args, **kwargs):
    return (regression_forest if label == "value" else classification_forest)(
        *args, **kwargs
    )


def collect_predictions(model, df):
    scored = model.score(df).select("id", PROBABILITY if model.classes else PREDICTION)
    return np.array([prediction for _, prediction in sorted(scored.collect())])


@pytest.mark.parametrize(
    ("label", "encoding"),
    [
        ("value", Encoding.INDEXED),
        ("side", Encoding.INDEXED),
        *(("level", e) for e in Encoding),
    ],
)
def test_single_tree_without_bootstrap_matches_spark_ml(
    spark, rows, tmp_path, monkeypatch, label, encoding
):
    training = make_training_set(rows, label, encoding)
    tree = make_forest(label, 1, 4).setBootstrap(False)
    (actual,) = training.fit(tree).groves.nodes
    monkeypatch.setattr("fieldcast.operators.training.MIN_ROWS_FOR_CELLS", NUM_ROWS + 1)
    training.fit(tree).groves[0].save(str(tmp_path / "grove"))
    expected = read_saved_nodes(spark, str(tmp_path / "grove"))
    assert len(actual) == len(expected) > 7
    for actual_node, expected_node in zip(
        actual.to_pylist(), expected.to_pylist(), strict=True
    ):
        assert actual_node == {
            name: pytest.approx(value) for name, value in expected_node.items()
        }


@pytest.mark.parametrize(
    ("label", "encoding"),
    [
        ("value", Encoding.INDEXED),
        ("level", Encoding.ONE_HOT),
        ("level", Encoding.VECTOR_INDEX),
    ],
)
def test_flat_forest_predictions_match_spark_ml_before_and_after_reload(
    spark, rows, tmp_path, label, encoding
):
    training = make_training_set(
        rows.where("kind != 'kind 03' AND amount != 5"), label, encoding
    )
    model = training.fit(make_forest(label, 21, 6, max_bins=1024))
    model.save(spark, str(tmp_path))
    loaded = TreeModel.load(spark, str(tmp_path))
    assert [subforest.getNumTrees for subforest in loaded.groves] == [10, 11]
    assert loaded.flat

    edge_value = get(
        array(*map(lit, [None, float("nan"), float("inf"), -1.0])), col("id") % 50
    )
    input_df = rows.withColumn(
        "noise", when(col("id") % 50 < 4, edge_value).otherwise(col("noise"))
    )
    actual = collect_predictions(model, input_df)
    np.testing.assert_array_equal(collect_predictions(loaded, input_df), actual)
    expected = collect_predictions(replace(model, flat=None), input_df)
    np.testing.assert_allclose(actual.astype(float), expected.astype(float), rtol=1e-12)


@pytest.mark.parametrize("features", [["noise", "amount"], ["amount"]])
def test_bootstrap_samples_points_within_a_cell_independently(rows, features):
    training = make_training_set(rows, "side", roles=ColumnRoles(features))
    (nodes,) = training.fit(classification_forest(400, 1)).groves.nodes
    sample_sizes = nodes.to_pandas().query("id == 0").rawCount
    assert sample_sizes.mean() == pytest.approx(NUM_ROWS, rel=0.003)
    assert sample_sizes.std() == pytest.approx(NUM_ROWS**0.5, rel=0.12)


def test_seed_determines_trees_regardless_of_partitioning_and_row_order(rows):
    by_id = make_training_set(rows, "value")
    by_noise = make_training_set(
        rows.repartition(3).sortWithinPartitions("noise"), "value"
    )
    first, second, reseeded = (
        training.fit(regression_forest(5, 3, seed=seed)).groves.nodes
        for training, seed in [(by_id, 0), (by_noise, 0), (by_id, -1)]
    )
    assert first == second != reseeded


def test_unsupported_settings_fall_back_to_spark_ml(rows):
    training = make_training_set(rows, "value")
    assert training.uses_cells(regression_forest())
    assert not training.uses_cells(regression_forest().setMinInstancesPerNode(5))
    assert not training.uses_cells(boosted_trees())


def test_smaller_forest_is_pruned_from_larger_one_without_retraining(rows, monkeypatch):
    expected = (
        make_training_set(rows, "value").fit(regression_forest(3, 2)).groves.nodes
    )
    training = make_training_set(rows, "value")
    training.fit(regression_forest(6, 4))
    monkeypatch.delattr("fieldcast.operators.cell_forests._next_level")
    assert training.fit(regression_forest(3, 2)).groves.nodes == expected


@pytest.mark.parametrize("label", ["value", "level"])
def test_level_wide_and_per_node_histograms_produce_same_trees(
    rows, monkeypatch, label
):
    monkeypatch.setattr("fieldcast.operators.histograms.SWEEP_CELLS", 300)
    forests = []
    for node_threshold in (1, 2**7):
        monkeypatch.setattr("fieldcast.operators.histograms.FEW_NODES", node_threshold)
        forests.append(
            make_training_set(rows, label).fit(make_forest(label, 3, 7)).groves.nodes
        )
    assert forests[0] == forests[1]


@pytest.mark.parametrize("encoding", Encoding)
def test_scalar_feature_columns_produce_same_vectors_and_predictions(rows, encoding):
    partitioned_set = make_training_set(rows, "level", encoding)
    scalar_set = TrainingSet.for_classifier(
        rows, ROLES, encoding, key="id", label="level"
    )
    assert not scalar_set.is_placed
    forest = classification_forest(3, 2)
    actual, expected = (
        training.predicted_by(training.fit(forest)).collect()
        for training in (scalar_set, partitioned_set)
    )
    assert sorted(actual) == sorted(expected)


def test_scalar_training_set_is_repartitioned_before_spark_ml_sampling(rows):
    scalar_set = TrainingSet.for_classifier(
        rows, ROLES, Encoding.INDEXED, key="id", label="level"
    )
    forest = classification_forest(3, 3).setMinInstancesPerNode(5)
    expected = collect_predictions(make_training_set(rows, "level").fit(forest), rows)
    np.testing.assert_array_equal(
        collect_predictions(scalar_set.fit(forest), rows), expected
    )


@pytest.mark.parametrize("encoding", [Encoding.INDEXED, Encoding.ONE_HOT])
def test_depth_five_trees_are_scored_by_lookup_without_traversal(rows, encoding):
    training = make_training_set(rows.where("kind != 'kind 03'"), "level", encoding)
    model = training.fit(classification_forest(8, 5))
    del model.flat.turns
    expected = collect_predictions(replace(model, flat=None), rows)
    np.testing.assert_allclose(collect_predictions(model, rows), expected, rtol=1e-12)


def test_scoring_builds_feature_vectors_only_when_selected(rows, capsys):
    scored = (
        make_training_set(rows, "level", Encoding.ONE_HOT)
        .fit(classification_forest(2, 1))
        .score(rows)
    )
    scored.select(PROBABILITY).explain()
    assert "UDF(" not in capsys.readouterr().out
    scored.select("features").explain()
    assert "UDF(" in capsys.readouterr().out


@pytest.mark.parametrize("last_bin", [1, 2**30])
def test_duplicate_cells_are_merged_and_sorted_for_any_bin_bit_width(last_bin):
    rng = np.random.default_rng(0)
    bins = rng.choice([0, last_bin], (6, 900))
    labels = rng.choice([-1.5, 0, 7], 900)
    table = pa.table([*bins, labels, np.full(900, 3)], list("abcdefgh"))
    expected = Counter(zip(labels, *bins[::-1], strict=True))
    bins, labels, counts = merge_duplicate_cells(table)
    actual = list(zip(labels, *bins[::-1], counts, strict=True))
    assert actual == sorted(
        (*cell, 3 * row_count) for cell, row_count in expected.items()
    )


@pytest.mark.parametrize("encoding", Encoding)
def test_unmaterialized_training_set_produces_same_sizes_and_trees(rows, encoding):
    materialized, unmaterialized = (
        TrainingSet.for_classifier(
            rows, ROLES, encoding, key="id", label="level", single_fit=single_fit
        )
        for single_fit in (False, True)
    )
    assert (unmaterialized.size, unmaterialized.where(col("id") < 10).size) == (
        NUM_ROWS,
        10,
    )
    forest = classification_forest(3, 2)
    assert (
        unmaterialized.fit(forest).groves.nodes == materialized.fit(forest).groves.nodes
    )


@pytest.mark.parametrize("size", [0, 1, 8, 1549])
def test_scalar_features_are_binned_correctly_at_threshold_boundaries(spark, size):
    thresholds = np.sort(np.random.default_rng(0).integers(-900, 900, size) / 7)
    adjacent_values = [
        np.nextafter(thresholds, direction) for direction in (-np.inf, np.inf)
    ]
    values = np.concatenate([thresholds, *adjacent_values, [-0.0, 0.0, -1e308, 1e308]])
    values_df = spark.createDataFrame(pa.table({LABEL: values})).repartition(2)
    points = values_df.withColumn(FEATURES, struct(col(LABEL).alias("slot_0")))
    binned = bin_points(
        points, [Feature(NUMBER, range(1), size + 1, thresholds)]
    ).toPandas()
    assert len(binned) == len(values)
    np.testing.assert_array_equal(
        binned.bin_0, np.searchsorted(thresholds, binned[LABEL])
    )


@pytest.mark.parametrize("is_plain", [False, True])
@pytest.mark.parametrize(
    ("column", "odd"), [("noise", float("nan")), ("value", float("inf"))]
)
def test_rejects_non_finite_features_and_labels(rows, is_plain, column, odd):
    rows = rows.withColumn(column, when(col("id") == 7, odd).otherwise(col(column)))
    encoder = FeatureEncoder.fit(rows, ROLES, Encoding.INDEXED)
    training = TrainingSet.build(
        rows, encoder, key="id", label="value", for_forests=is_plain
    )
    with pytest.raises(PythonException, match="must not be null, NaN or infinite"):
        training.fit(regression_forest(2, 1))
