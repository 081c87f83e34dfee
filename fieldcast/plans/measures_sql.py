"""DuckDB reference SQL for the evaluation metric queries."""

from fieldcast.plans.shared_sql import CONFIRMED_CALLS

PLANNED_JOBS = """planned AS (
    SELECT * FROM tool_jobs WHERE planned_days IS NOT NULL AND isfinite(tool_days))"""

RELATIVE_ERROR_BY_LABEL = f"""
WITH {PLANNED_JOBS}
SELECT count(*) AS scored_rows, count(*) FILTER (tool_days = 0) AS zero_rows,
    sum(abs(planned_days - tool_days) / nullif(tool_days, 0)) / count(*) AS relative_error
FROM planned
"""

RELATIVE_ERROR_BY_PREDICTION = f"""
WITH {PLANNED_JOBS}
SELECT count(*) AS scored_rows, count(*) FILTER (planned_days = 0) AS zero_rows,
    sum(abs(trunc(tool_days) - planned_days) / nullif(planned_days, 0)) / count(*) AS relative_error
FROM planned
"""

SEGMENT_PERCENTAGE_ERROR = f"""
WITH {PLANNED_JOBS}
SELECT coalesce(district, 'empty') AS district, coalesce(tool_model, 'empty') AS tool_model,
    count(*) AS scored_rows,
    sum(abs(planned_days - tool_days) / nullif(tool_days, 0)) / count(*) AS relative_error,
    avg(abs((planned_days - tool_days) / nullif(tool_days, 0))) AS mape
FROM planned GROUP BY 1, 2
"""

CALL_ACCURACY = f"""
WITH {CONFIRMED_CALLS}
SELECT caller, count(*) AS calls, count(*) FILTER (called_class = true_class) AS correct_calls,
    correct_calls / calls AS accuracy, 1 - accuracy AS test_error
FROM confirmed GROUP BY caller
"""

CALL_CLASS_METRICS = f"""
WITH {CONFIRMED_CALLS},
found AS (
    SELECT true_class AS class_name, count(*) AS n,
        count(*) FILTER (called_class = true_class) AS ok
    FROM confirmed GROUP BY 1),
made AS (SELECT called_class AS class_name, count(*) AS n FROM confirmed GROUP BY 1)
SELECT class_name, coalesce(found.n, 0) AS true_calls, coalesce(made.n, 0) AS made_calls,
    coalesce(ok, 0) AS hits, coalesce(hits / made.n, 0) AS class_precision,
    coalesce(hits / found.n, 0) AS class_recall, 2 * hits / (made_calls + true_calls) AS class_f1
FROM found FULL JOIN made USING (class_name)
"""

CALL_WEIGHTED_METRICS = f"""
SELECT coalesce(sum(true_calls), 0)::BIGINT AS calls, sum(hits) / calls AS accuracy,
    sum(class_precision * true_calls) / calls AS weighted_precision,
    sum(class_recall * true_calls) / calls AS weighted_recall,
    sum(class_f1 * true_calls) / calls AS weighted_f1
FROM ({CALL_CLASS_METRICS})
"""

CALL_CONFUSION_MATRIX = f"""
WITH {CONFIRMED_CALLS}
SELECT true_class, called_class, count(*) AS calls,
    count(*) / sum(count(*)) OVER (PARTITION BY true_class) AS share_of_true
FROM confirmed GROUP BY true_class, called_class
"""
