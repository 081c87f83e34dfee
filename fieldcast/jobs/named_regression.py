"""Train tree regressors on raw exports, selecting labels and features by header name."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldcast.columns import IS_TEST, PREDICTION, UnusableColumn
from fieldcast.concurrency import map_concurrently
from fieldcast.functions.numbers import truncate
from fieldcast.jobs.durations import SPLIT_WEIGHTS, DurationResult
from fieldcast.operators.cleaning import ColumnRoles
from fieldcast.operators.encoding import Encoding, FeatureEncoder
from fieldcast.operators.estimators import boosted_trees, regression_forest
from fieldcast.operators.splitting import with_holdout
from fieldcast.operators.training import TrainingSet
from fieldcast.sources import delimited
from fieldcast.sources.delimited import SEPARATOR, ExportLayout, column_name
from fieldcast.sources.tables import JOB_FIELDS
from fieldcast.sources.text_lines import LineSource, read_header_line, load_lines
from fieldcast.workspace import materialize

ESTIMATORS = {"forest": regression_forest, "boosted": boosted_trees}


@dataclass(frozen=True)
class RegressorSpec:
    """Configuration for a random forest (``forest``) or gradient-boosted (``boosted``) regressor.

    ``trees`` is the number of trees or boosting rounds. The target is the integer part of the
    column whose header name is ``label``. ``max_bins`` is raised automatically if a categorical
    feature has a higher cardinality.
    """

    kind: str
    label: str
    trees: int
    max_depth: int
    max_bins: int

    def __post_init__(self) -> None:
        if self.kind not in ESTIMATORS:
            raise ValueError(
                f"A regressor is {' or '.join(ESTIMATORS)}, not {self.kind!r}."
            )

    def estimator(self, seed: int) -> Estimator:
        """Build a Spark ML estimator with these settings."""
        return ESTIMATORS[self.kind](
            self.trees, self.max_depth, max_bins=self.max_bins, seed=seed
        )


@dataclass(frozen=True)
class NamedRegressionJob:
    """A job that trains several named ``models`` on the same features and train/test split.

    ``source`` is a folder of exports or a table of their lines. Labels, ``categories`` and
    ``numbers`` must match header names exactly, and may appear at any position. Names that are
    missing from or duplicated in the header are rejected.

    ``types`` lists the field types by position. If omitted, types are looked up by name in the job
    export schema and default to string. String fields used as labels or numeric features are
    parsed as doubles. Lines with a malformed number are quarantined, or fail a ``strict`` job.
    """

    source: LineSource
    models: Mapping[str, RegressorSpec]
    categories: Sequence[str] = ()
    numbers: Sequence[str] = ()
    types: Sequence[str] | None = None
    strict: bool = False
    seed: int = 0

    def __post_init__(self) -> None:
        features = [*self.categories, *self.numbers]
        if not features or not self.models:
            raise UnusableColumn(
                "At least one feature and one model's label must be chosen."
            )
        for header_name in features:
            if features.count(header_name) > 1 or header_name in self._labels:
                raise UnusableColumn(
                    f"{header_name!r} is chosen for more than one role."
                )

    def run(self, spark: SparkSession) -> dict[str, DurationResult]:
        """Train each model and compute its test error relative to the predicted value.

        The lines are parsed, split and encoded once, regardless of the number of models.
        """
        lines = load_lines(spark, self.source)
        layout = self._layout(spark, lines)
        categorical_cols = [
            layout.column_under(header_name) for header_name in self.categories
        ]
        numeric_cols = [
            layout.column_under(header_name) for header_name in self.numbers
        ]
        label_cols = [layout.column_under(header_name) for header_name in self._labels]

        parsed_df = delimited.parse_lines(lines, layout)
        selected_df = delimited.select_records(parsed_df, strict=self.strict).select(
            "line_id",
            *(col(column).cast("string") for column in categorical_cols),
            *numeric_cols,
            *(truncate(col(column)).alias(column) for column in label_cols),
        )
        split_df = materialize(
            with_holdout(selected_df, "line_id", SPLIT_WEIGHTS, self.seed)
        )
        roles = ColumnRoles(categorical_cols + numeric_cols, categorical_cols)
        encoder = FeatureEncoder.fit(split_df, roles, Encoding.INDEXED)
        dataset = TrainingSet.build(
            split_df,
            encoder,
            key="line_id",
            label=label_cols[0],
            keep=[IS_TEST, *label_cols],
        )
        rejected_df = delimited.select_rejects(parsed_df)

        def train_and_evaluate(name: str) -> DurationResult:
            spec = self.models[name]
            labelled_set = dataset.labelled_by(layout.column_under(spec.label))
            model = labelled_set.where(~col(IS_TEST)).fit(spec.estimator(self.seed))
            scored_df = model.predict(labelled_set.points)
            title = f"model {name!r}"
            return DurationResult.measured(
                title, model, scored_df, rejected_df, relative_to=PREDICTION
            )

        results = map_concurrently(
            spark, train_and_evaluate, self.models, dataset.concurrent_fits
        )
        return dict(zip(self.models, results, strict=True))

    @property
    def _labels(self) -> list[str]:
        return list(dict.fromkeys(spec.label for spec in self.models.values()))

    def _layout(self, spark: SparkSession, lines: DataFrame) -> ExportLayout:
        header = read_header_line(spark, self.source)
        types = self.types
        numeric_names = [*self.numbers, *self._labels]
        if not header and lines.isEmpty():
            # Empty input has no header to validate and no training data, so synthesize a header.
            header = SEPARATOR.join([*self.categories, *numeric_names])
            types = None
        header_names = header.split(SEPARATOR)
        types = list(
            types
            or (JOB_FIELDS.get(column_name(name), "string") for name in header_names)
        )
        for position, header_name in enumerate(header_names[: len(types)]):
            if header_name in numeric_names and types[position] == "string":
                types[position] = "double"
        return ExportLayout.typed(header, types)
