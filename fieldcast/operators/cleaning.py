"""Column roles and role-based handling of missing values."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from fieldcast.functions.numbers import finite_or_null, is_finite
from fieldcast.operators.stages import FittedStage
from fieldcast.sources.files import read_json, write_json

# Placeholder category for null strings.
MISSING_CATEGORY = "empty"


@dataclass(frozen=True)
class ColumnRoles:
    """A model's input columns in vector order, and which of them are categorical or boolean."""

    features: Sequence[str]
    categories: Sequence[str] = ()
    flags: Sequence[str] = ()

    def __post_init__(self) -> None:
        unknown_columns = {*self.categories, *self.flags} - set(self.features)
        if unknown_columns:
            raise ValueError(
                f"Columns with a role must be features too: {sorted(unknown_columns)}"
            )

    @classmethod
    def by_type(cls, dtypes: Mapping[str, str]) -> "ColumnRoles":
        """Infer roles from data types, ordering features as numeric, boolean, then string (categorical)."""
        boolean_columns, categorical_columns = (
            tuple(name for name in dtypes if dtypes[name] == dtype)
            for dtype in ("boolean", "string")
        )
        numeric_columns = tuple(
            name for name in dtypes if name not in boolean_columns + categorical_columns
        )
        return cls(
            numeric_columns + boolean_columns + categorical_columns,
            categorical_columns,
            boolean_columns,
        )

    @property
    def numbers(self) -> tuple[str, ...]:
        """The numeric features: those that are neither categorical nor boolean."""
        return tuple(
            c for c in self.features if c not in self.categories and c not in self.flags
        )


class FeatureFiller(FittedStage):
    """A pipeline stage that applies :func:`fill_missing`, also treating NaN and infinity as missing."""

    def __init__(self, roles: ColumnRoles) -> None:
        super().__init__()
        self.roles = roles

    @classmethod
    def load_state(cls, spark: SparkSession, path: str) -> "FeatureFiller":
        return cls(ColumnRoles(**read_json(spark, f"{path}/roles.json")))

    def save_state(self, spark: SparkSession, path: str) -> None:
        write_json(spark, f"{path}/roles.json", asdict(self.roles))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        finite_exprs = {
            column: finite_or_null(col(column)) for column in self.roles.numbers
        }
        return fill_missing(dataset.withColumns(finite_exprs), self.roles)


def fill_null_category(column: str) -> Column:
    """Replace nulls in a string column with the placeholder category, keeping the column name."""
    return coalesce(column, lit(MISSING_CATEGORY)).alias(column)


def fill_categories(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls in the string columns with the placeholder. Empty strings are preserved."""
    return df.withColumns({column: fill_null_category(column) for column in columns})


def fill_missing(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Fill null features by role: 0, false or the placeholder. Unlike ``fillna``, preserves NaN."""
    defaults = {**dict.fromkeys(roles.numbers, 0), **dict.fromkeys(roles.flags, False)}
    fill_exprs = {
        column: coalesce(column, lit(value)) for column, value in defaults.items()
    }
    return fill_categories(df.withColumns(fill_exprs), roles.categories)


def all_finite(columns: Sequence[str]) -> Column:
    """Whether none of a row's columns is null, NaN or infinite."""
    condition = lit(True)
    for column in columns:
        condition &= is_finite(col(column))
    return condition


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only the rows where all the given columns are finite."""
    return df.where(all_finite(columns))
