"""DuckDB reference SQL for the ingest queries."""

from fieldcast.plans.shared_sql import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    CLASSIFIED_EXPORT_LINES,
    SENSOR_NUMBERS,
)

JOB_HEADER_SCHEMA = """
WITH files AS (
    SELECT file_name, string_split(arg_min(line_text, (line_no, line_id)), ',') AS names
    FROM job_lines GROUP BY file_name),
pieces AS (
    SELECT file_name, unnest(range(len(names)))::INT AS field_no, unnest(names) AS column_name
    FROM files)
SELECT *,
    CASE WHEN field_no IN (7, 8) THEN 'int' WHEN field_no BETWEEN 9 AND 12 THEN 'double'
        ELSE 'string' END AS data_type,
    column_name IS NOT DISTINCT FROM
        (SELECT string_split(arg_min(line_text, line_id), ',') FROM job_lines)[field_no + 1]
        AS matches_header
FROM pieces
"""

JOB_LINES_SPLIT = f"""
WITH {CLASSIFIED_EXPORT_LINES}
SELECT line_id, f AS fields FROM judged WHERE verdict IN ('record', 'number')
"""

JOB_LINES_REJECTS = f"""
WITH {CLASSIFIED_EXPORT_LINES}
SELECT line_id, file_name, line_no, field_count, verdict AS reason, bad_field,
    f[bad_field + 1] AS bad_text
FROM judged WHERE verdict IN ('width', 'number')
"""

JOB_LINES_TYPED_LOAD = f"""
WITH {CLASSIFIED_EXPORT_LINES}
SELECT line_id, f[1] AS job_ref, f[2] AS district, f[3] AS terrain, f[4] AS job_type,
    f[5] AS tool_size, f[6] AS tool_model, f[7] AS customer_code, f[8]::INT AS shift_hours,
    f[9]::INT AS planned_days, f[10]::DOUBLE AS distance_km, f[11]::DOUBLE AS temp_c,
    f[12]::DOUBLE AS pressure_mpa, f[13]::DOUBLE AS tool_days, f[14] AS start_date,
    f[15] AS crew_code, f[16] AS rig_code, f[17] AS job_status, f[18] AS remarks
FROM judged WHERE verdict = 'record'
"""

JOB_FILES_STRICT_LOAD = f"""
WITH {CLASSIFIED_EXPORT_LINES}
SELECT file_name, count(*) FILTER (verdict IN ('record', 'number')) AS candidate_lines,
    CASE WHEN bool_or(verdict = 'number') THEN 'failed' ELSE 'loaded' END AS outcome,
    min(line_no) FILTER (verdict = 'number') AS first_bad_line_no,
    CASE WHEN outcome = 'failed' THEN 0 ELSE candidate_lines END AS loaded_rows
FROM judged GROUP BY file_name
"""

SENSOR_DATA_LINES = f"""split AS (
    SELECT *, [
        nullif(trim(field, '"'), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1)] AS f
    FROM sensor_lines WHERE line_no <> 1 AND line_text <> ''),
data_lines AS (
    SELECT line_id, f,
        CASE WHEN regexp_full_match(f[1], {INTEGER_PATTERN}) THEN try_cast(f[1] AS BIGINT) END AS vibration,
        CASE WHEN regexp_full_match(f[2], {INTEGER_PATTERN}) THEN try_cast(f[2] AS INT) END
            AS failed_folder,
        CASE WHEN regexp_full_match(f[3], {INTEGER_PATTERN}) THEN try_cast(f[3] AS BIGINT) END AS acq_time,
        f[4] AS site, f[5] AS op_mode, f[6] AS sub_component,
        CASE WHEN f[7] = 'NaN' OR regexp_full_match(f[7], {DECIMAL_PATTERN})
            THEN try_cast(f[7] AS DOUBLE) END AS fail_utc,
        CASE WHEN regexp_full_match(f[8], {INTEGER_PATTERN}) THEN try_cast(f[8] AS INT) END AS temperature
    FROM split)"""

SENSOR_CSV_LOAD = f"WITH {SENSOR_DATA_LINES} SELECT * EXCLUDE (f) FROM data_lines"

SENSOR_CSV_FILE_AUDIT = f"""
WITH {SENSOR_DATA_LINES},
kinds AS (
    SELECT line_id, CASE WHEN len(f) < 8 THEN 'short' WHEN len(f) > 8 THEN 'long'
        WHEN [f[n] IS NULL FOR n IN [1, 2, 3, 7, 8]] <> [vibration IS NULL, failed_folder IS NULL,
            acq_time IS NULL, fail_utc IS NULL, temperature IS NULL] THEN 'bad'
        ELSE 'clean' END AS kind
    FROM data_lines)
SELECT file_name, count(kind) AS data_lines, count(*) FILTER (kind = 'short') AS short_lines,
    count(*) FILTER (kind = 'long') AS long_lines,
    count(*) FILTER (kind = 'bad') AS bad_number_lines,
    count(*) FILTER (kind = 'clean') AS clean_lines, clean_lines = data_lines AS is_clean
FROM sensor_lines LEFT JOIN kinds USING (line_id) GROUP BY file_name
"""

JOBS_CSV_ROUND_TRIP = "SELECT * FROM tool_jobs"

FEATURE_CSV_EXPORT = f"""
SELECT reading_id, coalesce(sub_component, 'empty') AS sub_component,
    [coalesce(x, 0) FOR x IN [{SENSOR_NUMBERS}]] AS features
FROM sensor_readings
"""
