"""DuckDB reference SQL for the data preparation queries."""

from fieldcast.plans.shared_sql import (
    FINISHED_JOBS,
    JOB_NUMBERS,
    FILTERED_READINGS,
    LABELLED_READINGS,
    READING_GAPS,
)

PRE_FAILURE_READINGS = (
    f"WITH {FILTERED_READINGS} SELECT * EXCLUDE (gap, failure_class) FROM kept"
)

FAILURE_HORIZON_LABELS = f"""
WITH {READING_GAPS}
SELECT reading_id,
    CASE WHEN gap <= 86400 THEN coalesce(sub_component, 'empty') ELSE 'all_good' END
        AS failure_class
FROM gaps
"""

READINGS_NULL_FILL = """
SELECT reading_id, coalesce(vibration, 0) AS vibration, coalesce(failed_folder, 0) AS failed_folder,
    coalesce(acq_time, 0) AS acq_time, coalesce(site, 'empty') AS site,
    coalesce(op_mode, 'empty') AS op_mode, coalesce(sub_component, 'empty') AS sub_component,
    coalesce(fail_utc, 0) AS fail_utc, coalesce(temperature, 0) AS temperature
FROM sensor_readings
"""

FAILURE_TRAINING_TABLE = f"WITH {LABELLED_READINGS} SELECT * FROM labelled"

FAILURE_FILTER_FUNNEL = f"""
WITH {READING_GAPS}
SELECT *, sub_component IN ('label1', 'label3', 'label6') AS is_selected FROM (
    SELECT coalesce(sub_component, 'empty') AS sub_component, count(*) AS readings,
        count(*) FILTER (failed_folder = 1) AS in_failed_folder,
        count(*) FILTER (failed_folder = 1 AND gap >= 0) AS before_failure,
        count(*) FILTER (failed_folder = 1 AND gap BETWEEN 0 AND 86400) AS within_horizon
    FROM gaps GROUP BY 1)
"""

FAILURE_CLASS_BALANCE = f"""
WITH {FILTERED_READINGS},
counts AS (
    SELECT horizon_seconds, coalesce(site, 'empty') AS site,
        CASE WHEN gap <= horizon_seconds THEN sub_component ELSE 'all_good' END AS failure_class,
        count(*) AS readings
    FROM (SELECT *, unnest([21600, 86400, 172800]) AS horizon_seconds FROM kept) GROUP BY 1, 2, 3)
SELECT *, readings / sum(readings) OVER (PARTITION BY horizon_seconds, site) AS share FROM counts
"""

TOOL_DAYS_LABELED_POINTS = f"""
WITH {FINISHED_JOBS}
SELECT record_id, [{JOB_NUMBERS}] AS features, tool_days AS label,
    greatest(-2147483648, least(2147483647, trunc(tool_days)))::INT AS whole_label
FROM finished
"""

STABLE_KEY_SPLIT = """
SELECT record_id,
    (('0x' || md5(coalesce(job_ref, record_id::VARCHAR))[1:8])::BIGINT % 10)::INT AS bucket,
    bucket >= 8 AS is_test
FROM tool_jobs
"""
