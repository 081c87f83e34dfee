"""CTEs and SQL fragments shared by the DuckDB reference queries."""

JOB_CATEGORIES = "district, terrain, job_type, tool_size, tool_model"
JOB_NUMBERS = "shift_hours, distance_km, temp_c, pressure_mpa"
SENSOR_NUMBERS = "vibration, failed_folder, acq_time, fail_utc, temperature"
SENSOR_CATEGORIES = "site, op_mode, sub_component"

INTEGER_PATTERN = "'[+-]?[0-9]+'"
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def fill_nulls_sql(table: str, columns: str) -> str:
    """Build a subquery that fills nulls in the comma-separated columns with the placeholder."""
    replacements = ", ".join(
        f"coalesce({name}, 'empty') AS {name}" for name in columns.split(", ")
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def cells(table: str, columns: str) -> str:
    """Build a subquery that unpivots the columns into ``column_name`` and ``category``."""
    selects = (
        f"SELECT '{name}' AS column_name, {name} AS category, * FROM {table}"
        for name in columns.split(", ")
    )
    return f"({' UNION ALL '.join(selects)})"


def vocabulary(table: str, columns: str) -> str:
    """Build a subquery of each column's non-null values with frequency, index and vocabulary size."""
    return f"""(
        SELECT column_name, category, count(*) AS frequency,
            (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT
                AS category_index,
            (count(*) OVER (PARTITION BY column_name))::INT AS size
        FROM {cells(table, columns)} WHERE category IS NOT NULL GROUP BY column_name, category)"""


def index_of(column: str) -> str:
    """Build an expression that looks up the column's category index in the ``vocabulary`` table."""
    return f"""(SELECT category_index FROM vocabulary
        WHERE column_name = '{column}' AND category = {column})"""


def vocabulary_size_sql(column: str) -> str:
    """Build an expression that counts the column's categories in the ``vocabulary`` table."""
    return f"(SELECT count(*)::INT FROM vocabulary WHERE column_name = '{column}')"


CLASSIFIED_EXPORT_LINES = f"""judged AS (
    SELECT *, string_split(line_text, ',') AS f, len(f)::INT AS field_count,
        CASE WHEN field_count = 18 THEN list_min([
            n FOR n IN range(7, 13) IF NOT CASE
                WHEN n < 9 THEN regexp_full_match(trim(f[n + 1], ' '), {INTEGER_PATTERN})
                    AND try_cast(f[n + 1] AS INT) IS NOT NULL
                ELSE regexp_full_match(trim(f[n + 1], ' '), {DECIMAL_PATTERN})
                    AND coalesce(isfinite(try_cast(f[n + 1] AS DOUBLE)), false) END
        ])::INT END AS bad_field,
        CASE WHEN line_text = header THEN 'header' WHEN field_count <> 18 THEN 'width'
            WHEN bad_field IS NOT NULL THEN 'number' ELSE 'record' END AS verdict
    FROM (
        SELECT *, (SELECT arg_min(line_text, line_id) FROM job_lines) AS header FROM job_lines))"""

READING_GAPS = """gaps AS (
    SELECT *, CASE WHEN isfinite(fail_utc) THEN trunc(fail_utc) - acq_time END AS gap
    FROM sensor_readings)"""

FILTERED_READINGS = f"""{READING_GAPS}, kept AS (
    SELECT *, CASE WHEN gap <= 86400 THEN sub_component ELSE 'all_good' END AS failure_class
    FROM gaps
    WHERE sub_component IN ('label1', 'label3', 'label6') AND failed_folder = 1 AND gap >= 0)"""

LABELLED_READINGS = f"""{FILTERED_READINGS}, labelled AS (
    SELECT * EXCLUDE (gap)
        REPLACE (coalesce(vibration, 0) AS vibration, coalesce(temperature, 0) AS temperature)
    FROM {fill_nulls_sql("kept", "site, op_mode")})"""

FINISHED_JOBS = f"""finished AS (
    SELECT * FROM {fill_nulls_sql("tool_jobs", JOB_CATEGORIES)}
    WHERE shift_hours IS NOT NULL AND isfinite(distance_km) AND isfinite(temp_c)
        AND isfinite(pressure_mpa) AND isfinite(tool_days))"""

CONFIRMED_CALLS = f"""confirmed AS (
    SELECT DISTINCT * FROM {fill_nulls_sql("failure_calls", "caller, called_class")}
    WHERE true_class IS NOT NULL)"""
