"""Train a random forest on sensor readings to predict which component is about to fail."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when, zeroifnull

from fieldcast.columns import FAILURE_PROBABILITY, FEATURES, IS_TEST, PREDICTED_CLASS
from fieldcast.concurrency import ensure_min_partitions
from fieldcast.operators.class_metrics import MEASURES, accuracy
from fieldcast.operators.cleaning import ColumnRoles, fill_missing
from fieldcast.operators.encoding import Encoding, FeatureEncoder
from fieldcast.operators.estimators import classification_forest
from fieldcast.operators.horizon import (
    DEFAULT_RULE,
    FAILURE_CLASS,
    HEALTHY_CLASS,
    SENSOR_ROLES,
    FailureRule,
    filter_pre_failure_readings,
    build_labelled_readings,
)
from fieldcast.operators.slot_index import MAX_CATEGORIES
from fieldcast.operators.splitting import with_holdout
from fieldcast.operators.training import TrainingSet
from fieldcast.operators.trees import TreeModel
from fieldcast.operators.tuning import DEFAULT_PARAM_GRID, ForestSize, cross_validate
from fieldcast.operators.vocabulary import count_categories
from fieldcast.sources.csv_export import write_csv
from fieldcast.sources.quoted_csv import read_records
from fieldcast.sources.tables import SENSOR_FIELDS, create_local_dataframe
from fieldcast.sources.text_lines import LineSource
from fieldcast.sources.versioned import VersionedFolder
from fieldcast.workspace import materialize, materialize_as_parquet

logger = logging.getLogger(__name__)

# Train/test split proportions.
SPLIT_WEIGHTS = (0.9, 0.1)
# Forest hyperparameters used when no grid search is run.
UNTUNED_SIZE = ForestSize(num_trees=100, max_depth=5)
# The forest's max_bins setting for each encoding.
FOREST_BINS = {Encoding.ONE_HOT: 32, Encoding.VECTOR_INDEX: MAX_CATEGORIES}
# Features available before a failure occurs. A live model may use only these.
LIVE_ROLES = ColumnRoles(
    ("vibration", "temperature", "site", "op_mode"), ("site", "op_mode")
)


class NoEncodingChosen(ValueError):
    """Raised when the failure job is run with both encoding flags disabled."""


@dataclass(frozen=True)
class FailureResult:
    """A trained forest, its predictions for all filtered readings, and its test error rate.

    ``test`` is the held-out subset of ``scored``. ``cv_score`` is the mean cross-validation metric
    of the best hyperparameters, if a grid search was run.
    """

    model: TreeModel
    scored: DataFrame
    test: DataFrame
    test_error: float | None
    size: ForestSize = UNTUNED_SIZE
    cv_score: float | None = None

    def preview(self, num_rows: int = 5) -> DataFrame:
        """Return the predicted class, true class and features for a few test rows."""
        return self.test.select(PREDICTED_CLASS, FAILURE_CLASS, FEATURES).limit(
            num_rows
        )


@dataclass(frozen=True)
class FailureJob:
    """The failure classifier's entry point.

    ``source`` is a folder of sensor CSV files, a table of their lines, or a table of typed
    readings with a ``reading_id``. Each encoding writes to its own folder.

    ``fields`` defines the input schema. It may list any fields in any order, but must include
    ``failed_folder``, ``acq_time``, ``sub_component`` and ``fail_utc``.

    Without ``roles``, all fields are features, including those the label is derived from, so
    target leakage inflates the scores. Use :func:`publish_live_forest` to train a model that can
    be applied before a failure occurs.
    """

    source: LineSource
    one_hot_output: str
    vector_index_output: str
    rule: FailureRule = DEFAULT_RULE
    roles: ColumnRoles | None = None
    do_one_hot: bool = True
    do_vector_index: bool = False
    seed: int = 0
    fields: Mapping[str, str] = field(default_factory=SENSOR_FIELDS.copy)

    @property
    def encoding(self) -> Encoding:
        """The encoding selected by the flags. One-hot takes precedence if both are set."""
        if self.do_one_hot:
            return Encoding.ONE_HOT
        if self.do_vector_index:
            return Encoding.VECTOR_INDEX
        raise NoEncodingChosen(
            "Nothing to train: switch on one-hot encoding or vector indexing."
        )

    @property
    def output(self) -> str:
        """The encoding's output folder. Its latest version has ``model`` and ``predictions``."""
        is_one_hot = self.encoding is Encoding.ONE_HOT
        return self.one_hot_output if is_one_hot else self.vector_index_output

    def dry_run(self, spark: SparkSession) -> DataFrame:
        """Return a one-row summary of the training setup without training or writing output."""
        encoding = self.encoding
        column_name = col("column_name")
        feature_count = lit(len(self._roles.features))
        if encoding is Encoding.ONE_HOT:
            for column in self._roles.categories:
                feature_count += (
                    greatest(count_if(column_name == column) - 1, lit(0)) - 1
                )
        labelled_df, _ = self._kept_readings(spark)
        is_label = column_name == FAILURE_CLASS
        return count_categories(
            labelled_df, [*self._roles.categories, FAILURE_CLASS]
        ).agg(
            lit(encoding.value).alias("encoding"),
            zeroifnull(F.sum(when(is_label, col("frequency")))).alias("kept_rows"),
            count_if(is_label).cast("int").alias("class_count"),
            feature_count.cast("int").alias("feature_count"),
        )

    def run(
        self,
        spark: SparkSession,
        grid: Sequence[ForestSize] = DEFAULT_PARAM_GRID,
        measure: str = "accuracy",
    ) -> FailureResult:
        """Cross-validate the grid on the training set, refit the best model and write the results.

        An interrupted run resumes the grid search from its checkpoint.
        """
        _validate_metric(measure)
        forest_factory = self._forest()
        dataset = self._encoded_readings(spark)
        train_set = dataset.where(~col(IS_TEST))
        checkpoint_dir = f"{self.output}/search"
        cv_results = cross_validate(
            train_set, forest_factory, grid, seed=self.seed, journal=checkpoint_dir
        )
        best_params = cv_results.best(measure)
        model = train_set.fit(forest_factory(*best_params))
        result = publish_forest(
            model, dataset.predicted_by(model), self.output, best_params
        )
        return replace(result, cv_score=cv_results.means(measure)[best_params])

    def run_untuned(
        self, spark: SparkSession, *, single_file: bool = True
    ) -> FailureResult:
        """Train one forest and write the results. Predictions go to a single file by default."""
        forest_factory = self._forest()
        dataset = self._encoded_readings(spark)
        model = dataset.where(~col(IS_TEST)).fit(forest_factory(*UNTUNED_SIZE))
        scored_df = dataset.predicted_by(model)
        return publish_forest(model, scored_df, self.output, single_file=single_file)

    @property
    def _roles(self) -> ColumnRoles:
        return self.roles or ColumnRoles.by_type(self.fields)

    def _forest(self) -> partial:
        return partial(
            classification_forest, max_bins=FOREST_BINS[self.encoding], seed=self.seed
        )

    def _kept_readings(self, spark: SparkSession) -> tuple[DataFrame, str]:
        readings, key = _load_readings(spark, self.source, self.fields)
        labelled_df = build_labelled_readings(
            readings, self.rule, ColumnRoles.by_type(self.fields)
        )
        return fill_missing(labelled_df, self._roles), key

    def _encoded_readings(self, spark: SparkSession) -> TrainingSet:
        """Encode the training and test readings using indices fitted on both splits."""
        labelled_df, key = self._kept_readings(spark)
        labelled_df = materialize(
            with_holdout(labelled_df, key, SPLIT_WEIGHTS, self.seed)
        )
        return build_training_set(
            labelled_df, self._roles, self.encoding, key=key, keep=labelled_df.columns
        )


def store_training_table(
    readings: DataFrame, output: str, rule: FailureRule = DEFAULT_RULE
) -> DataFrame:
    """Store filtered, labelled and imputed readings for repeated fits. A rerun replaces them."""
    return VersionedFolder(readings.sparkSession, output).write(
        build_labelled_readings(readings, rule)
    )


def build_training_set(
    labelled_df: DataFrame,
    roles: ColumnRoles,
    encoding: Encoding,
    *,
    key: str = "reading_id",
    keep: Sequence[str] = (),
    single_fit: bool = False,
) -> TrainingSet:
    """Encode labelled, imputed readings, fitting label and category indices on these rows only."""
    return TrainingSet.for_classifier(
        labelled_df,
        roles,
        encoding,
        key=key,
        label=FAILURE_CLASS,
        keep=keep,
        single_fit=single_fit,
    )


def train_live_forest(labelled_df: DataFrame, seed: int = 0) -> TreeModel:
    """Train a forest using only the features available in the live feed.

    The input is scanned up to three times, so materialize it first if it is expensive to compute.
    """
    train_set = build_training_set(
        labelled_df, LIVE_ROLES, Encoding.INDEXED, single_fit=True
    )
    return train_set.fit(classification_forest(*UNTUNED_SIZE, seed=seed))


def score_leak_free(
    readings: DataFrame,
    rule: FailureRule = DEFAULT_RULE,
    seed: int = 0,
    split_by: Column | str = "reading_id",
) -> tuple[TreeModel, DataFrame]:
    """Train the live forest and return it with its predictions for the filtered readings.

    Test rows are not used to fit the trees or the vocabularies. Readings with the same ``split_by``
    value are held out together. Re-filtering a table on each pass is cheaper than writing a copy,
    so materialize the readings first only if they are expensive to compute.
    """
    labelled_df = with_holdout(
        build_labelled_readings(readings, rule), split_by, SPLIT_WEIGHTS, seed
    )
    model = train_live_forest(labelled_df.where(~col(IS_TEST)), seed)
    return model, model.score(ensure_min_partitions(labelled_df, "reading_id"))


def run_leak_free_job(
    readings: DataFrame, rule: FailureRule = DEFAULT_RULE, seed: int = 0
) -> FailureResult:
    """Train the live forest and evaluate it on the test set."""
    model, scored_df = score_leak_free(readings, rule, seed)
    return _measured(model, scored_df, filter_test_rows(scored_df))


def publish_live_forest(
    spark: SparkSession,
    source: LineSource,
    output: str,
    rule: FailureRule = DEFAULT_RULE,
    seed: int = 0,
) -> FailureResult:
    """Train and evaluate the live forest, and publish its ``model`` and ``predictions``.

    The source is parsed once, and only readings that match the rule are materialized.
    """
    readings, key = _load_readings(spark, source, SENSOR_FIELDS)
    pre_failure_df = filter_pre_failure_readings(
        readings.withColumnRenamed(key, "reading_id"), rule.classes
    )
    model, scored_df = score_leak_free(
        materialize_as_parquet(pre_failure_df, "readings"), rule, seed
    )
    return publish_forest(model, scored_df, output)


def publish_forest(
    model: TreeModel,
    scored_df: DataFrame,
    output: str,
    size: ForestSize = UNTUNED_SIZE,
    *,
    single_file: bool = False,
) -> FailureResult:
    """Publish a forest's ``model`` and test ``predictions`` (as CSV), then evaluate it."""
    spark = scored_df.sparkSession
    test_df = materialize(filter_test_rows(scored_df))

    def write_artifacts(folder: str) -> None:
        write_csv(test_df, f"{folder}/predictions", single_file=single_file)
        model.save(spark, f"{folder}/model")

    folder = VersionedFolder(spark, output).publish(write_artifacts)
    logger.info("Wrote the forest and its test predictions to %s", folder)
    return replace(_measured(model, scored_df, test_df), size=size)


def compute_grid_search_scores(
    readings: DataFrame,
    journal: str,
    *,
    measure: str = "accuracy",
    rule: FailureRule = DEFAULT_RULE,
    grid: Sequence[ForestSize] = DEFAULT_PARAM_GRID,
    seed: int = 0,
) -> DataFrame:
    """Return all four metrics of the one-hot forest for each parameter combination and fold.

    ``measure`` is the metric used to select the best combination. Completed fits are checkpointed
    in the ``journal`` folder and skipped when an interrupted search resumes.
    """
    _validate_metric(measure)
    train_set = build_training_set(
        build_labelled_readings(readings, rule), SENSOR_ROLES, Encoding.ONE_HOT
    )
    forest_factory = partial(classification_forest, seed=seed)
    cv_results = cross_validate(
        train_set, forest_factory, grid, seed=seed, journal=journal
    )
    best_params = cv_results.best(measure)
    return create_local_dataframe(
        readings.sparkSession,
        [
            (
                *params,
                fold,
                cv_results.rows,
                metrics["rows"],
                *map(metrics.get, MEASURES),
                params == best_params,
            )
            for (params, fold), metrics in cv_results.scores.items()
        ],
        "num_trees int, max_depth int, fold int, kept_rows bigint, fold_rows bigint, "
        + "".join(f"{name} double, " for name in MEASURES)
        + "is_best boolean",
    )


def failure_probability(model: TreeModel) -> Column:
    """Return a column with the predicted probability that any component is about to fail."""
    return (1 - model.probability_of(HEALTHY_CLASS)).alias(FAILURE_PROBABILITY)


def filter_test_rows(scored_df: DataFrame) -> DataFrame:
    """Return the test split of the scored readings."""
    return scored_df.where(col(IS_TEST)).drop(IS_TEST)


def _validate_metric(measure: str) -> None:
    if measure not in MEASURES:
        raise ValueError(
            f"Cannot tune by {measure!r}; choose one of {', '.join(MEASURES)}."
        )


def _load_readings(
    spark: SparkSession, source: LineSource, fields: Mapping[str, str]
) -> tuple[DataFrame, str]:
    """Return the source's typed readings and the name of their key column."""
    if isinstance(source, DataFrame) and "reading_id" in source.columns:
        return source, "reading_id"
    return read_records(spark, source, fields), "line_id"


def _measured(
    model: TreeModel, scored_df: DataFrame, test_df: DataFrame
) -> FailureResult:
    """Evaluate the model on the test set and log its summary and metrics."""
    accuracy_expr = accuracy(FAILURE_CLASS, PREDICTED_CLASS)
    test_accuracy, test_error = test_df.agg(accuracy_expr, 1 - accuracy_expr).first()
    logger.info("Forest: %s", model.summary())
    logger.info("Test accuracy: %s, test error: %s", test_accuracy, test_error)
    return FailureResult(model, scored_df, test_df, test_error)
