"""Train the failure classifier on CSV files with a user-defined schema and column roles."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from fieldcast.columns import (
    ADDED_COLUMNS,
    IS_TEST,
    UnusableColumn,
    sanitize_column_names,
)
from fieldcast.functions.numbers import DECIMAL_TYPES, NUMBER_TYPES, finite_or_null
from fieldcast.jobs.failures import (
    SPLIT_WEIGHTS,
    UNTUNED_SIZE,
    FailureResult,
    publish_forest,
    build_training_set,
)
from fieldcast.operators.cleaning import ColumnRoles, fill_missing
from fieldcast.operators.encoding import Encoding
from fieldcast.operators.estimators import classification_forest
from fieldcast.operators.horizon import (
    DEFAULT_RULE,
    FAILURE_CLASS,
    DEFAULT_LABEL_COLUMNS,
    FailureRule,
    LabelColumns,
    failure_class,
)
from fieldcast.operators.splitting import with_holdout
from fieldcast.operators.tuning import ForestSize
from fieldcast.sources.quoted_csv import FIELD_TYPES, read_records
from fieldcast.sources.text_lines import LineSource
from fieldcast.workspace import materialize_as_parquet


@dataclass(frozen=True)
class DeclaredSchemaJob:
    """Train a random forest to predict the failing component from arbitrary CSV readings.

    ``source`` is a directory of CSV files or a table of their lines, and ``fields`` maps each
    field name to its type. ``roles`` selects the feature columns, and ``label`` selects the three
    columns used to derive the class. A missing or mistyped column raises an error naming it at
    construction. Any name is accepted; the output uses names from :func:`sanitize_column_names`.

    All readings for the rule's components are kept. Readings from healthy recordings are labelled
    healthy, and readings taken after the failure are labelled failing.
    """

    source: LineSource
    output: str
    fields: Mapping[str, str]
    roles: ColumnRoles
    label: LabelColumns = DEFAULT_LABEL_COLUMNS
    rule: FailureRule = DEFAULT_RULE
    seed: int = 0

    def __post_init__(self) -> None:
        type_constraints = {
            "field": (self.fields, FIELD_TYPES),
            "number": (self.roles.numbers, NUMBER_TYPES),
            "flag": (self.roles.flags, ("boolean",)),
            "category": (self.roles.categories, ("string",)),
            "component": ((self.label.component,), ("string",)),
            "time": ((self.label.taken, self.label.failed), NUMBER_TYPES),
        }
        for role, (columns, allowed_types) in type_constraints.items():
            for column in columns:
                if column not in self.fields:
                    raise UnusableColumn(f"The schema lacks the {role} {column!r}.")
                if self.fields[column] not in allowed_types:
                    actual = self.fields[column]
                    expected = " or ".join(allowed_types)
                    raise UnusableColumn(
                        f"The {role} {column!r} is {actual}, not {expected}."
                    )
        if not self.roles.features:
            raise UnusableColumn("No column is chosen as a feature.")

    def run(
        self, spark: SparkSession, size: ForestSize = UNTUNED_SIZE
    ) -> FailureResult:
        """Train on a 90/10 split and publish the ``model`` and test set ``predictions``."""
        columns = sanitize_column_names(
            self.fields, reserved=("line_id", FAILURE_CLASS, *ADDED_COLUMNS)
        )
        name_map = dict(zip(self.fields, columns, strict=True))
        fields = {name_map[name]: data_type for name, data_type in self.fields.items()}
        roles = ColumnRoles(
            *([name_map[name] for name in role] for role in astuple(self.roles))
        )
        label_columns = LabelColumns(*map(name_map.get, self.label))

        float_columns = (
            name for name, data_type in fields.items() if data_type in DECIMAL_TYPES
        )
        labelled_df = (
            read_records(spark, self.source, fields)
            .where(col(label_columns.component).isin(list(self.rule.classes)))
            .withColumns({name: finite_or_null(col(name)) for name in float_columns})
            .withColumn(
                FAILURE_CLASS, failure_class(self.rule.horizon_seconds, label_columns)
            )
        )
        split_df = with_holdout(
            fill_missing(labelled_df, roles), "line_id", SPLIT_WEIGHTS, self.seed
        )
        readings_df = materialize_as_parquet(split_df, "readings")
        dataset = build_training_set(
            readings_df, roles, Encoding.INDEXED, key="line_id", keep=split_df.columns
        )
        model = dataset.where(~col(IS_TEST)).fit(
            classification_forest(*size, seed=self.seed)
        )
        return publish_forest(model, model.predict(dataset.points), self.output, size)
