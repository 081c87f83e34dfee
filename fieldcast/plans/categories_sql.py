"""DuckDB reference SQL for the category queries."""

from fieldcast.plans.shared_sql import (
    JOB_CATEGORIES,
    FILTERED_READINGS,
    SENSOR_CATEGORIES,
    cells,
    fill_nulls_sql,
    index_of,
    vocabulary_size_sql,
    vocabulary,
)

LIVE_CATEGORIES = "site, op_mode"

CATEGORY_ARITY = f"""
WITH declared (table_name, column_name, declared_values) AS (VALUES
    ('tool_jobs', 'district', 24), ('tool_jobs', 'terrain', 3), ('tool_jobs', 'job_type', 4),
    ('tool_jobs', 'tool_size', 5), ('tool_jobs', 'tool_model', 107),
    ('sensor_readings', 'site', 1550), ('sensor_readings', 'op_mode', 1550),
    ('sensor_readings', 'sub_component', 1550)),
found AS (
    SELECT column_name, category FROM {cells("tool_jobs", JOB_CATEGORIES)}
    UNION SELECT column_name, category FROM {cells("sensor_readings", SENSOR_CATEGORIES)})
SELECT table_name, column_name, count(found.column_name) AS distinct_values, declared_values,
    distinct_values <= declared_values AS fits
FROM declared LEFT JOIN found USING (column_name) GROUP BY table_name, column_name, declared_values
"""

CATEGORY_VOCABULARY = (
    f"SELECT * EXCLUDE (size) FROM {vocabulary('tool_jobs', JOB_CATEGORIES)}"
)

UNION_VOCABULARY = f"""
WITH history AS (SELECT site, op_mode FROM {fill_nulls_sql("sensor_readings", LIVE_CATEGORIES)}),
pool AS (
    SELECT * FROM history
    UNION ALL SELECT site, op_mode FROM {fill_nulls_sql("live_readings", LIVE_CATEGORIES)})
SELECT column_name, category, coalesce(past.frequency, 0) AS history_rows,
    pooled.frequency - history_rows AS live_rows, pooled.category_index AS union_index,
    past.category_index AS history_index
FROM {vocabulary("pool", LIVE_CATEGORIES)} pooled
LEFT JOIN {vocabulary("history", LIVE_CATEGORIES)} past USING (column_name, category)
"""

VOCABULARY_EXTEND = f"""
SELECT column_name, category,
    coalesce(
        past.category_index,
        count(past.category_index) OVER (PARTITION BY column_name) - 1 + row_number() OVER (
            PARTITION BY column_name, past.category_index IS NULL
            ORDER BY batch.frequency DESC, category))::INT AS category_index,
    coalesce(past.frequency, 0) + coalesce(batch.frequency, 0) AS frequency,
    past.category_index IS NULL AS is_new
FROM {vocabulary(fill_nulls_sql("tool_jobs", JOB_CATEGORIES), JOB_CATEGORIES)} past
FULL JOIN {vocabulary(fill_nulls_sql("new_jobs", JOB_CATEGORIES), JOB_CATEGORIES)} batch
    USING (column_name, category)
"""

UNSEEN_CATEGORY_REPORT = f"""
SELECT column_name, category, CASE WHEN category IS NULL THEN 'missing' ELSE 'unseen' END AS reason,
    count(*) AS job_rows, min(record_id) AS first_record_id
FROM {cells("new_jobs", JOB_CATEGORIES)} batch
ANTI JOIN {vocabulary("tool_jobs", JOB_CATEGORIES)} past USING (column_name, category)
GROUP BY column_name, category
"""

INDEX_KEEP_UNSEEN = f"""
WITH vocabulary AS {vocabulary("sensor_readings", LIVE_CATEGORIES)}
SELECT DISTINCT reading_id, coalesce({index_of("site")}, {vocabulary_size_sql("site")}) AS site_index,
    coalesce({index_of("op_mode")}, {vocabulary_size_sql("op_mode")}) AS mode_index
FROM live_readings
"""

INDEX_SKIP_UNSEEN = f"""
WITH vocabulary AS {vocabulary("tool_jobs", JOB_CATEGORIES)},
indexed AS (
    SELECT record_id, {index_of("district")} AS district_index,
        {index_of("terrain")} AS terrain_index, {index_of("job_type")} AS job_type_index,
        {index_of("tool_size")} AS tool_size_index, {index_of("tool_model")} AS tool_model_index
    FROM new_jobs)
SELECT * FROM indexed WHERE COLUMNS(*) IS NOT NULL
"""

PREFIT_INDEX_TRANSFER = f"""
WITH vocabulary AS {vocabulary("tool_jobs", "tool_model")}
SELECT record_id, tool_model, {index_of("tool_model")} AS model_index FROM new_jobs
"""

CLASS_INDEX_ROUND_TRIP = f"""
WITH {FILTERED_READINGS}, vocabulary AS {vocabulary("kept", "failure_class")}
SELECT reading_id, {index_of("failure_class")} AS class_index, failure_class AS restored_class
FROM kept
"""
