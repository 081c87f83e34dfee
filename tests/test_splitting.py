"""Tests for random splits and cross-validation folds."""

import pytest
from pyspark.sql.functions import lit

from fieldcast.columns import IS_TEST
from fieldcast.operators.splitting import random_split, with_holdout
from fieldcast.plans import preparation
from fieldcast.sources.tables import read_table
from tests.support import approx_proportion

NUM_ROWS = 20_000


def ids(df):
    return set(df.toPandas().id)


def test_splits_are_disjoint_complete_and_proportional_to_weights(spark):
    df = spark.range(NUM_ROWS).withColumn("other", lit("kept"))
    splits = random_split(df, "id", [6, 3, 1])
    assert sorted(key for split_df in splits for key in ids(split_df)) == list(
        range(NUM_ROWS)
    )
    for split_df, fraction in zip(splits, [0.6, 0.3, 0.1], strict=True):
        assert split_df.columns == df.columns
        assert split_df.count() / NUM_ROWS == approx_proportion(fraction, NUM_ROWS)


def test_split_depends_on_seed_but_not_partitioning(spark):
    def get_holdout_ids(df, seed):
        return ids(random_split(df, "id", [0.8, 0.2], seed)[1])

    df = spark.range(NUM_ROWS)
    assert get_holdout_ids(df, 0) == get_holdout_ids(df.repartition(7), 0)
    assert get_holdout_ids(df, 0) == ids(
        with_holdout(df, "id", [0.8, 0.2]).where(IS_TEST)
    )
    assert len(
        get_holdout_ids(df, 0) & get_holdout_ids(df, 1)
    ) / NUM_ROWS == approx_proportion(0.04, NUM_ROWS)


@pytest.mark.parametrize("weights", [[], [0, 0], [2, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        random_split(spark.range(1), "id", weights)


def test_holdout_fraction_is_uniform_across_id_modulo_buckets(spark, medium_dir):
    split_pdf = preparation.train_test_split(spark, medium_dir).toPandas()
    assert len(split_pdf) == read_table(spark, medium_dir, "tool_jobs").count()
    for _, bucket_pdf in split_pdf.groupby(split_pdf.record_id % 5):
        assert bucket_pdf.is_test.mean() == approx_proportion(0.2, len(bucket_pdf))


def test_every_reading_is_either_held_out_or_in_one_fold(spark, medium_dir):
    assignments_pdf = preparation.holdout_and_folds(spark, medium_dir).toPandas()
    assert assignments_pdf.fold.isna().equals(assignments_pdf.is_test)
    assert assignments_pdf.is_test.mean() == approx_proportion(
        0.1, len(assignments_pdf)
    )
    for fold in range(3):
        assert (assignments_pdf.fold == fold).mean() == approx_proportion(
            0.3, len(assignments_pdf)
        )
