"""Names of the columns added during splitting, encoding, training and scoring."""

import re
from collections.abc import Iterable

IS_TEST = "is_test"

FEATURES = "features"
INDEXED_FEATURES = "indexed_features"
UNSEEN_VALUES = "unseen_values"
HAS_UNSEEN = "has_unseen"

LABEL = "label"
WEIGHT = "row_weight"
PREDICTION = "prediction"
PREDICTED_CLASS = "predicted_class"
PROBABILITY = "probability"
FAILURE_PROBABILITY = "failure_probability"

ADDED_COLUMNS = (
    IS_TEST,
    FEATURES,
    INDEXED_FEATURES,
    UNSEEN_VALUES,
    HAS_UNSEEN,
    LABEL,
    WEIGHT,
    PREDICTION,
    PREDICTED_CLASS,
    PROBABILITY,
    FAILURE_PROBABILITY,
)


class UnusableColumn(ValueError):
    """Raised when a configured column is missing, ambiguous or of the wrong type."""


def sanitize_column_names(names: Iterable[str], reserved: Iterable[str]) -> list[str]:
    """Return unique, Spark-safe column names, changing them only where necessary.

    Dots and backticks become underscores. Empty, reserved or duplicate names (compared
    case-insensitively) are suffixed with underscores until they no longer collide.
    """
    used_names = {"", *map(str.lower, reserved)}
    sanitized_names = []
    for name in names:
        candidate = re.sub(r"[.`]", "_", name)
        while candidate.lower() in used_names:
            candidate += "_"
        used_names.add(candidate.lower())
        sanitized_names.append(candidate)
    return sanitized_names
