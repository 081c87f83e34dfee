"""DuckDB reference SQL for the feature queries."""

from fieldcast.plans.shared_sql import (
    FINISHED_JOBS,
    JOB_CATEGORIES,
    JOB_NUMBERS,
    LABELLED_READINGS,
    SENSOR_CATEGORIES,
    SENSOR_NUMBERS,
    fill_nulls_sql,
    index_of,
    vocabulary_size_sql,
    vocabulary,
)


def _indices(columns: str) -> str:
    return f"[{', '.join(map(index_of, columns.split(', ')))}]"


def _block_widths(columns: str) -> str:
    widths = (
        f"greatest({vocabulary_size_sql(column)} - 1, 0)"
        for column in columns.split(", ")
    )
    return f"[{', '.join(widths)}]"


def _one_hot_sql(table: str, columns: str) -> str:
    """Build a subquery adding the one-hot blocks' total ``width`` and active indices (``hot``)."""
    return f"""(
        SELECT *, list_sum(widths)::INT AS width, [
            (list_sum(widths[:block]) - widths[block] + indices[block])::INT
            FOR block IN range(1, len(widths) + 1) IF indices[block] < widths[block]] AS hot
        FROM (SELECT *, {_indices(columns)} AS indices, {_block_widths(columns)} AS widths
            FROM {table}))"""


def _slots(table: str) -> str:
    return f"""(
        SELECT id, unnest(range(len(features)))::INT AS slot, unnest(features) AS slot_value
        FROM {table})"""


def _slot_levels_sql(table: str, max_categories: int) -> str:
    """Build a subquery mapping values to indices for the low-cardinality slots of ``features``."""
    return f"""(
        SELECT slot, slot_value,
            (row_number() OVER (PARTITION BY slot ORDER BY slot_value <> 0, slot_value) - 1)::INT
                AS category_index
        FROM (SELECT DISTINCT slot, slot_value FROM {_slots(table)})
        QUALIFY count(*) OVER (PARTITION BY slot) <= {max_categories})"""


def _index_slots_sql(table: str, training_table: str, max_categories: int) -> str:
    """Build a subquery returning ``id``, ``indexed_features`` and ``has_unseen`` for each row."""
    return f"""(
        SELECT id, bool_or(coalesce(size, 0) <= {max_categories} AND category_index IS NULL) AS has_unseen,
            list(CASE WHEN size > {max_categories} THEN slot_value ELSE coalesce(category_index, size, 0) END
                ORDER BY slot) AS indexed_features
        FROM {_slots(table)} slots
        LEFT JOIN {_slot_levels_sql(training_table, max_categories)} levels USING (slot, slot_value)
        LEFT JOIN (
            SELECT slot, count(DISTINCT slot_value) AS size FROM {_slots(training_table)} GROUP BY slot
        ) sizes USING (slot)
        GROUP BY id)"""


INDEXED_FEATURE_VECTORS = f"""
WITH {FINISHED_JOBS}, vocabulary AS {vocabulary("finished", JOB_CATEGORIES)}
SELECT record_id, trunc(tool_days) AS label,
    {_indices(JOB_CATEGORIES)}::DOUBLE[] || [{JOB_NUMBERS}] AS features
FROM finished
"""

ONE_HOT_FEATURE_VECTORS = f"""
WITH {FINISHED_JOBS}, vocabulary AS {vocabulary("finished", JOB_CATEGORIES)}
SELECT record_id, trunc(tool_days) AS label, width + 4 AS vector_size,
    hot || [(width + n)::INT FOR n IN range(4) IF [{JOB_NUMBERS}][n + 1] <> 0] AS slots,
    [1::DOUBLE FOR slot IN hot] || [x FOR x IN [{JOB_NUMBERS}] IF x <> 0] AS slot_values
FROM {_one_hot_sql("finished", JOB_CATEGORIES)}
"""

SAVED_ENCODER_REUSE = f"""
WITH vocabulary AS {vocabulary(fill_nulls_sql("tool_jobs", JOB_CATEGORIES), JOB_CATEGORIES)}
SELECT record_id, width AS vector_size, hot AS slots,
    (5 - list_count(indices))::INT AS unseen_values
FROM {_one_hot_sql(fill_nulls_sql("new_jobs", JOB_CATEGORIES), JOB_CATEGORIES)}
"""

UNION_VOCABULARY_FEATURES = f"""
WITH jobs AS (SELECT *, false AS is_new FROM tool_jobs UNION ALL SELECT *, true FROM new_jobs),
pool AS (SELECT * FROM {fill_nulls_sql("jobs", "district, tool_model")} WHERE shift_hours IS NOT NULL),
vocabulary AS {vocabulary("pool", "district, tool_model")},
vectors AS (
    SELECT record_id AS id, is_new,
        [{index_of("district")}, shift_hours, {index_of("tool_model")}]::DOUBLE[] AS features
    FROM pool),
new_vectors AS (SELECT * FROM vectors WHERE is_new)
SELECT id AS record_id, features, indexed_features
FROM new_vectors JOIN {_index_slots_sql("new_vectors", "vectors", 2)} indexed USING (id)
"""

FAILURE_ONE_HOT_FEATURES = f"""
WITH {LABELLED_READINGS}, vocabulary AS {vocabulary("labelled", SENSOR_CATEGORIES)}
SELECT reading_id, failure_class, width + 5 AS vector_size,
    [n::INT FOR n IN range(5) IF [{SENSOR_NUMBERS}][n + 1] <> 0] || [slot + 5 FOR slot IN hot]
        AS slots,
    [x FOR x IN [{SENSOR_NUMBERS}] IF x <> 0] || [1::DOUBLE FOR slot IN hot] AS slot_values
FROM {_one_hot_sql("labelled", SENSOR_CATEGORIES)}
"""

FAILURE_ONE_HOT_LAYOUT = f"""
WITH {LABELLED_READINGS},
elements AS (
    SELECT unnest(string_split('{SENSOR_NUMBERS}', ', ')) AS column_name
    UNION ALL BY NAME
    SELECT * FROM {vocabulary("labelled", SENSOR_CATEGORIES)} WHERE category_index < size - 1),
placed AS (
    SELECT *, position(column_name IN '{SENSOR_NUMBERS}, {SENSOR_CATEGORIES}') AS place
    FROM elements)
SELECT (row_number() OVER (ORDER BY place, category_index) - 1)::INT AS slot, column_name, category
FROM placed
"""

FAILURE_VECTOR_INDEX_FEATURES = f"""
WITH {LABELLED_READINGS}, vocabulary AS {vocabulary("labelled", SENSOR_CATEGORIES)},
vectors AS (
    SELECT reading_id AS id,
        [{SENSOR_NUMBERS}] || {_indices(SENSOR_CATEGORIES)}::DOUBLE[] AS features
    FROM labelled)
SELECT id AS reading_id, indexed_features,
    (SELECT list(DISTINCT slot ORDER BY slot) FROM {_slot_levels_sql("vectors", 1550)})
        AS categorical_slots
FROM {_index_slots_sql("vectors", "vectors", 1550)}
"""

VECTOR_SLOT_CATEGORIES = f"""
WITH vectors AS (
    SELECT reading_id AS id,
        [CASE WHEN isfinite(x) THEN x ELSE 0 END FOR x IN [{SENSOR_NUMBERS}]] AS features
    FROM sensor_readings)
SELECT slot, string_split('{SENSOR_NUMBERS}', ', ')[slot + 1] AS column_name, slot_value,
    category_index
FROM {_slot_levels_sql("vectors", 1550)}
"""

VECTOR_INDEX_UNSEEN_VALUES = f"""
WITH history AS (
    SELECT reading_id AS id,
        [coalesce(vibration, 0), coalesce(temperature, 0)]::DOUBLE[] AS features
    FROM sensor_readings),
live AS (
    SELECT DISTINCT reading_id AS id,
        [coalesce(vibration, 0), coalesce(temperature, 0)]::DOUBLE[] AS features
    FROM live_readings)
SELECT id AS reading_id, indexed_features, has_unseen FROM {_index_slots_sql("live", "history", 1550)}
"""
