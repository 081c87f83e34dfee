"""DuckDB batch queries that define the expected output of each streaming job."""

from fieldcast.plans.shared_sql import (
    CONFIRMED_CALLS,
    CLASSIFIED_EXPORT_LINES,
    FILTERED_READINGS,
    cells,
    fill_nulls_sql,
    vocabulary,
)

EXPORT_LINES_PER_FILE = f"""
WITH {CLASSIFIED_EXPORT_LINES}
SELECT file_name, count(*) FILTER (verdict = 'header') AS header_lines,
    count(*) FILTER (verdict = 'width') AS width_rejects,
    count(*) FILTER (verdict = 'number') AS number_rejects,
    count(*) FILTER (verdict = 'record') AS loaded_rows,
    sum(try_cast(f[13] AS DOUBLE)) FILTER (verdict = 'record') AS total_tool_days
FROM judged GROUP BY file_name
"""

DAILY_CLASS_COUNTS = f"""
WITH {FILTERED_READINGS}
SELECT acq_time // 86400 - (acq_time % 86400 < 0)::INT AS epoch_day, failure_class,
    count(*) AS readings,
    count(*) FILTER (vibration IS NULL OR temperature IS NULL OR site IS NULL OR op_mode IS NULL)
        AS filled_readings
FROM kept GROUP BY 1, 2
"""

UNSEEN_LIVE_CATEGORIES = f"""
WITH live AS (SELECT DISTINCT * FROM {fill_nulls_sql("live_readings", "site, op_mode")})
SELECT column_name, category, count(*) AS readings, min(received_at) AS first_received,
    max(received_at) AS last_received
FROM {cells("live", "site, op_mode")} seen
ANTI JOIN {vocabulary(fill_nulls_sql("sensor_readings", "site, op_mode"), "site, op_mode")} known
    USING (column_name, category)
GROUP BY column_name, category
"""

DAILY_ACCURACY = f"""
WITH {CONFIRMED_CALLS}
SELECT called_at::DATE AS call_day, count(*) AS calls,
    count(*) FILTER (called_class = true_class) AS correct_calls, correct_calls / calls AS accuracy
FROM confirmed WHERE called_at IS NOT NULL GROUP BY 1
"""
