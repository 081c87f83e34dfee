"""Tests for category indexing with small and large vocabularies, standalone and in pipelines."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import col, spark_partition_id, when

from fieldcast.columns import FEATURES, INDEXED_FEATURES
from fieldcast.jobs.durations import JOB_ROLES
from fieldcast.operators.chains import verify_and_transform, build_fitted_index_pipeline
from fieldcast.operators.cleaning import ColumnRoles
from fieldcast.operators.vocabulary import CategoryIndexer, Vocabulary, index_column
from fieldcast.plans import categories
from fieldcast.sources.tables import read_table, create_local_dataframe
from tests.support import assert_same_rows, physical_plan


def make_categories_df(spark, values):
    return create_local_dataframe(spark, enumerate(values), "id int, kind string")


def indices(indexed_df):
    return [row.kind_index for row in indexed_df.orderBy("id").collect()]


def test_indices_match_spark_string_indexer(spark, small_dir):
    columns = list(JOB_ROLES.categories)
    jobs_df = read_table(spark, small_dir, "tool_jobs")
    indexer = StringIndexer(
        inputCols=columns, outputCols=list(map(index_column, columns))
    )
    entries = (
        Vocabulary.fit(jobs_df, columns).entries.orderBy("category_index").collect()
    )
    for column, labels in zip(columns, indexer.fit(jobs_df).labelsArray, strict=True):
        assert [
            entry.category for entry in entries if entry.column_name == column
        ] == list(labels)


@pytest.mark.parametrize(
    ("on_unseen", "expected"),
    [("keep", [2, 3, 3, 0]), ("skip", [2, 0]), ("null", [2, None, None, 0])],
)
def test_unseen_and_null_values_follow_the_policy(spark, on_unseen, expected):
    vocabulary = Vocabulary.fit(
        make_categories_df(spark, ["a", "b", "c", "c", None]), ["kind"]
    )
    assert (
        indices(
            vocabulary.index(
                make_categories_df(spark, ["b", "z", None, "c"]), on_unseen
            )
        )
        == expected
    )


def test_strict_indexing_error_reports_unseen_value(spark, awkward_dir):
    with pytest.raises(
        SparkRuntimeException, match="tool_model has no entry for 'new'"
    ):
        categories.prefit_index_transfer_job(spark, awkward_dir, strict=True).collect()


def test_pipeline_fit_preserves_fitted_stage_when_input_column_is_missing(spark):
    stage = CategoryIndexer(["kind"]).fit(make_categories_df(spark, "abcc"))
    pipeline_model = Pipeline(stages=[stage]).fit(spark.range(3))
    assert indices(pipeline_model.transform(make_categories_df(spark, "bbc"))) == [
        2,
        2,
        0,
    ]


def test_pipeline_fitted_on_union_indexes_values_from_both_tables(spark):
    schema = "first string, amount bigint, last string"
    history_df = create_local_dataframe(
        spark, [("q", 9, "x"), ("q", 4, "x"), ("r", 9, "y")], schema
    )
    new_df = create_local_dataframe(spark, [("p", 4, "z"), ("r", 9, "z")], schema)
    roles = ColumnRoles(("first", "amount", "last"), ("first", "last"))
    pipeline = build_fitted_index_pipeline(
        history_df.union(new_df), roles, max_categories=2
    )
    encoded_df = verify_and_transform(
        pipeline, pipeline.fit(history_df), new_df
    ).orderBy("first")
    assert encoded_df.select(FEATURES, INDEXED_FEATURES).collect() == [
        ([2, 4, 1], [2, 0, 1]),
        ([1, 9, 1], [1, 1, 1]),
    ]


def test_loaded_pipeline_output_matches_original(spark, tmp_path):
    df = make_categories_df(spark, "abcc")
    roles = ColumnRoles(("kind", "id"), ("kind",))
    pipeline_model = build_fitted_index_pipeline(df, roles, max_categories=3).fit(df)
    pipeline_model.save(str(tmp_path / "chain"))
    loaded_model = PipelineModel.load(str(tmp_path / "chain"))
    assert_same_rows(loaded_model.transform(df), pipeline_model.transform(df))


def test_rejects_pipeline_model_whose_output_differs_from_stages(spark):
    stage, other_stage = (
        CategoryIndexer(["kind"]).fit(make_categories_df(spark, values))
        for values in ("aab", "abb")
    )
    with pytest.raises(RuntimeError, match="other rows than its stages"):
        verify_and_transform(
            Pipeline(stages=[stage]),
            PipelineModel([other_stage]),
            make_categories_df(spark, "ab"),
        )


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_large_vocabulary_ranks_exactly_and_distributes_skewed_key(spark):
    kind = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 2477).cast("string"))
    df = spark.range(0, 30_000, numPartitions=16).withColumn("kind", kind)
    indexed_df = (
        Vocabulary.fit(df, ["kind"]).index(df).withColumn("task", spark_partition_id())
    )
    indexed_pdf = indexed_df.toPandas()

    counts = Counter(indexed_pdf.kind)
    ranked_categories = sorted(counts, key=lambda value: (-counts[value], value))
    assert len(indexed_pdf) == 30_000
    assert [ranked_categories[index] for index in indexed_pdf.kind_index] == list(
        indexed_pdf.kind
    )
    assert (
        indexed_pdf[indexed_pdf.kind == "hot"].task.value_counts(normalize=True).max()
        < 0.5
    )
    assert "Broadcast" not in physical_plan(indexed_df)
