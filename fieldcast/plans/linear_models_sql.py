"""DuckDB reference SQL for the gradient descent queries."""

from fieldcast.plans.shared_sql import FINISHED_JOBS, JOB_NUMBERS

# All iterations of three runs. Row j of the moment matrix holds the mean products of column j with
# the four features and the label, so its dot product with [*weights, -1] is a gradient component.
DESCENT_STEPS = f"""{FINISHED_JOBS},
points AS (SELECT [{JOB_NUMBERS}, tool_days] AS z, unnest(range(25)) AS cell FROM finished),
means AS (SELECT cell, avg(z[cell // 5 + 1] * z[cell % 5 + 1]) AS mean FROM points GROUP BY cell),
matrix_rows AS (SELECT cell // 5 AS j, list(mean ORDER BY cell) AS products FROM means GROUP BY j),
steps (run, step_size, matrix, iteration, w, before) AS (
    SELECT unnest([1, 2, 3]), unnest([0.000001, 0.00001, 0.0001]::DOUBLE[]), matrix, 0,
        [0, 0, 0, 0]::DOUBLE[], [0, 0, 0, 0]::DOUBLE[]
    FROM (SELECT list(products ORDER BY j) AS matrix FROM matrix_rows HAVING count(*) > 0)
    UNION ALL
    SELECT run, step_size, matrix, iteration + 1, [
        w[j] - step_size / sqrt(iteration + 1) * list_dot_product(matrix[j], w || [-1::DOUBLE])
        FOR j IN range(1, 5)], w
    FROM steps WHERE iteration < 500),
judged_steps AS (
    SELECT *, iteration > 1 AND isfinite(list_dot_product(w, w))
        AND list_distance(w, before) < 0.001 * greatest(sqrt(list_dot_product(w, w)), 1) AS is_short
    FROM steps WHERE iteration > 0)"""

LINEAR_DESCENT_WEIGHTS = f"""
WITH RECURSIVE {DESCENT_STEPS},
last_step AS (
    SELECT * FROM judged_steps WHERE run = 2 AND (is_short OR iteration = 500)
    ORDER BY iteration LIMIT 1)
SELECT (SELECT count(*) FROM finished) AS training_rows, min(iteration) AS iterations,
    min(w[1]) AS w_shift_hours, min(w[2]) AS w_distance_km, min(w[3]) AS w_temp_c,
    min(w[4]) AS w_pressure_mpa
FROM last_step WHERE isfinite(list_sum(w))
"""

LINEAR_DESCENT_STEP_CURVES = f"""
WITH RECURSIVE {DESCENT_STEPS},
losses AS (
    SELECT *, list_dot_product(
        w || [-1::DOUBLE], [list_dot_product(r, w || [-1::DOUBLE]) FOR r IN matrix]) AS loss
    FROM judged_steps)
SELECT run, iteration, step_size, CASE WHEN is_sound THEN loss END AS mse,
    is_sound AND is_short AS meets_stop
FROM (
    SELECT *, bool_and(isfinite(loss)) OVER (PARTITION BY run ORDER BY iteration) AS is_sound
    FROM losses)
"""
