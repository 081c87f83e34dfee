"""Train tool rental duration models on raw job exports and evaluate them on held-out jobs."""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldcast.columns import (
    FEATURES,
    IS_TEST,
    LABEL,
    PREDICTION,
    UNSEEN_VALUES,
    WEIGHT,
)
from fieldcast.concurrency import map_concurrently
from fieldcast.functions.numbers import truncate
from fieldcast.operators.cleaning import ColumnRoles
from fieldcast.operators.encoding import Encoding, FeatureEncoder
from fieldcast.operators.estimators import boosted_trees, regression_forest
from fieldcast.operators.linear import (
    DEFAULT_DESCENT_CONFIG,
    GradientDescentConfig,
    LinearModel,
    Moments,
    fit_gradient_descent,
)
from fieldcast.operators.splitting import with_holdout
from fieldcast.operators.training import TrainingSet
from fieldcast.operators.trees import TreeModel
from fieldcast.operators.vocabulary import Vocabulary
from fieldcast.sources import delimited
from fieldcast.sources.delimited import ExportLayout, column_name
from fieldcast.sources.tables import JOB_FIELDS
from fieldcast.sources.text_lines import LineSource, read_header_line, load_lines
from fieldcast.workspace import materialize

logger = logging.getLogger(__name__)

# Positions of the categorical features, numeric features and label in an export line.
CATEGORY_POSITIONS = (1, 2, 3, 4, 5)
NUMBER_POSITIONS = (7, 9, 10, 11)
LABEL_POSITION = 12

# Train/test split proportions.
SPLIT_WEIGHTS = (0.8, 0.2)
# Default max_bins for gradient-boosted trees, by encoding.
BOOSTING_BINS = {Encoding.ONE_HOT: 32, Encoding.INDEXED: 120}


def roles_by_position(names: Sequence[str]) -> ColumnRoles:
    """Select an export's feature columns by position: categorical first, then numeric."""
    categorical_columns = tuple(names[position] for position in CATEGORY_POSITIONS)
    numeric_columns = tuple(names[position] for position in NUMBER_POSITIONS)
    return ColumnRoles(categorical_columns + numeric_columns, categorical_columns)


JOB_ROLES = roles_by_position(list(JOB_FIELDS))
TOOL_DAYS = list(JOB_FIELDS)[LABEL_POSITION]


@dataclass(frozen=True)
class DurationResult:
    """A fitted model, its relative error on the test set, and predictions for all records.

    ``scored`` has ``line_id, label, is_test, prediction``; ``set_aside`` holds the rejected lines.
    """

    model: LinearModel | TreeModel
    relative_error: float | None
    scored: DataFrame
    set_aside: DataFrame

    @classmethod
    def measured(
        cls,
        name: str,
        model: LinearModel | TreeModel,
        scored_df: DataFrame,
        rejected_df: DataFrame,
        *,
        relative_to: str,
    ) -> "DurationResult":
        """Compute and log the model's relative error on the test set, and build the result."""
        scored_df = scored_df.select("line_id", LABEL, IS_TEST, PREDICTION)
        metric = relative_error(
            col(PREDICTION), col(LABEL), relative_to=col(relative_to)
        )
        error = scored_df.where(col(IS_TEST)).agg(metric).first()[0]
        logger.info("Relative error of the %s: %s", name, error)
        return cls(model, error, scored_df, rejected_df)

    def scored_with_error(self) -> DataFrame:
        """Return the scored records with the job's ``relative_error`` as a constant column."""
        return self.scored.withColumn(
            "relative_error", lit(self.relative_error).cast("double")
        )

    def save(self, output_dir: str) -> None:
        """Write ``model``, ``predictions`` and ``set_aside`` to a new directory."""
        self.model.save(self.scored.sparkSession, f"{output_dir}/model")
        self.scored_with_error().write.parquet(f"{output_dir}/predictions")
        self.set_aside.write.parquet(f"{output_dir}/set_aside")


@dataclass(frozen=True)
class _Records:
    """An export's labelled records with their train/test split, plus its rejected lines."""

    rows: DataFrame
    roles: ColumnRoles
    set_aside: DataFrame

    def fit_trees(
        self, name: str, encoder: FeatureEncoder, estimator: Estimator
    ) -> DurationResult:
        dataset = TrainingSet.build(
            self.rows, encoder, key="line_id", label=LABEL, keep=[IS_TEST]
        )
        model = dataset.where(~col(IS_TEST)).fit(estimator)
        scored_df = model.predict(dataset.points)
        return DurationResult.measured(
            name, model, scored_df, self.set_aside, relative_to=PREDICTION
        )


@dataclass(frozen=True)
class DurationJob:
    """Entry point for training the duration models.

    ``source`` is a directory of exports or a table of their lines. Lines with a malformed number
    are quarantined, or fail the job in ``strict`` mode. Column names come from the header, and
    ``roles`` and ``label`` can select columns by name instead of by their default positions. Names
    may use the header spelling (``Tool Days``) or the normalized column name (``tool_days``).
    """

    source: LineSource
    roles: ColumnRoles | None = None
    strict: bool = False
    seed: int = 0
    label: str | None = None

    def run_linear(
        self,
        spark: SparkSession,
        config: GradientDescentConfig = DEFAULT_DESCENT_CONFIG,
    ) -> DurationResult:
        """Fit on the numeric features by gradient descent. The error is relative to the label."""
        records = self._read(spark, for_trees=False)
        moments = Moments.of(
            records.rows.where(~col(IS_TEST)), records.roles.numbers, LABEL
        )
        model, steps = fit_gradient_descent(moments, config)
        logger.info(
            "Weights after %s steps on %d records: %s", steps, moments.rows, model
        )
        scored_df = model.score(records.rows)
        rejected_df = records.set_aside
        return DurationResult.measured(
            "linear model", model, scored_df, rejected_df, relative_to=LABEL
        )

    def run_forest(self, spark: SparkSession, **params: int) -> DurationResult:
        """Fit a random forest on whole-day durations. The error is relative to the prediction.

        ``params`` accepts ``num_trees`` (default 10), ``max_depth`` (5) and ``max_bins`` (120).
        """
        estimator = regression_forest(**params, seed=self.seed)
        records = self._read(spark, for_trees=True)
        encoder = FeatureEncoder.fit(records.rows, records.roles, Encoding.INDEXED)
        return records.fit_trees("forest", encoder, estimator)

    def run_boosting(
        self, spark: SparkSession, **params: int
    ) -> dict[Encoding, DurationResult]:
        """Fit gradient-boosted trees on whole-day durations, once per encoding.

        Both models share the same train/test split and vocabulary. ``params`` accepts ``rounds``
        (default 3), ``max_depth`` (3) and ``max_bins`` (depends on the encoding).
        """
        records = self._read(spark, for_trees=True)
        vocabulary = Vocabulary.fit(records.rows, records.roles.categories)
        logger.info("Distinct values per category: %s", vocabulary.sizes)

        def fit_with_encoding(encoding: Encoding) -> tuple[Encoding, DurationResult]:
            encoder = FeatureEncoder(records.roles, encoding, vocabulary)
            merged_params = {"max_bins": BOOSTING_BINS[encoding]} | params
            estimator = boosted_trees(**merged_params, seed=self.seed)
            return encoding, records.fit_trees(
                f"{encoding} boosted trees", encoder, estimator
            )

        return dict(map_concurrently(spark, fit_with_encoding, BOOSTING_BINS))

    def _read(self, spark: SparkSession, *, for_trees: bool) -> _Records:
        """Parse the lines once and select only the columns the model needs."""
        lines = load_lines(spark, self.source)
        layout = ExportLayout(
            read_header_line(spark, self.source), JOB_FIELDS
        ).named_by_header(
            reserved=(LABEL, WEIGHT, IS_TEST, FEATURES, UNSEEN_VALUES, PREDICTION)
        )
        roles, days = self._choose_columns(layout)
        features, label = (
            (roles.features, truncate(days)) if for_trees else (roles.numbers, days)
        )

        parsed_df = delimited.parse_lines(lines, layout)
        valid_df = delimited.select_records(parsed_df, strict=self.strict)
        labelled_df = valid_df.select("line_id", label.alias(LABEL), *features)
        split_df = with_holdout(labelled_df, "line_id", SPLIT_WEIGHTS, self.seed)
        return _Records(
            materialize(split_df), roles, delimited.select_rejects(parsed_df)
        )

    def _choose_columns(self, layout: ExportLayout) -> tuple[ColumnRoles, Column]:
        names = list(layout.fields)
        label = column_name(self.label) if self.label else names[LABEL_POSITION]
        if layout.fields.get(label, "string") == "string":
            numeric = [
                name
                for name, data_type in layout.fields.items()
                if data_type != "string"
            ]
            raise ValueError(
                f"The label must be one of {', '.join(numeric)}, not {self.label!r}."
            )
        role_columns = astuple(self.roles or roles_by_position(names))
        roles = (
            [c for c in map(column_name, columns) if c != label]
            for columns in role_columns
        )
        return ColumnRoles(*roles), col(label)
