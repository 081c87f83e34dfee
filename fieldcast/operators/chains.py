"""Pipelines of pre-fitted stages that can be reused on other DataFrames without refitting."""

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from fieldcast.functions.hashing import fingerprint
from fieldcast.operators.cleaning import ColumnRoles
from fieldcast.operators.encoding import Assembler
from fieldcast.operators.slot_index import SlotIndex
from fieldcast.operators.vocabulary import CategoryIndexer, index_column


def build_fitted_index_pipeline(
    df: DataFrame, roles: ColumnRoles, max_categories: int
) -> Pipeline:
    """Build a pipeline of a category indexer, assembler and slot index, pre-fitted on ``df``.

    The pipeline adds ``features`` and ``indexed_features``, and fails on values not seen in
    ``df``. Fitting it on another DataFrame is a no-op that reads no data.
    """
    category_indexer = CategoryIndexer(roles.categories).fit(df)
    assembler = Assembler(
        [index_column(c) if c in roles.categories else c for c in roles.features]
    )
    assembled_df = assembler.transform(category_indexer.transform(df))
    slot_index = SlotIndex.fit(assembled_df, len(roles.features), max_categories)
    return Pipeline(stages=[category_indexer, assembler, slot_index])


def verify_and_transform(
    pipeline: Pipeline, model: PipelineModel, df: DataFrame
) -> DataFrame:
    """Apply a fitted pipeline, verifying that its original stages produce the same rows.

    The two results are compared by fingerprint to avoid shuffling the rows.
    """
    transformed_df = model.transform(df)
    stepwise_df = reduce(
        lambda acc, stage: stage.transform(acc), pipeline.getStages(), df
    )
    digest = fingerprint(*transformed_df.columns)
    actual, expected = (
        transformed_df.agg(digest).union(stepwise_df.agg(digest)).collect()
    )
    if actual != expected:
        raise RuntimeError(
            "The fitted chain gives other rows than its stages do one by one."
        )
    return transformed_df
