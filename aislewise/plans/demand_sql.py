"""DuckDB reference query for the demand features."""

from aislewise.plans.shared_sql import utc_date

DEMAND_FEATURES = f"""
WITH daily AS (
    SELECT department, {utc_date("event_time")} AS event_date, count(*) AS lines FROM order_facts GROUP BY ALL),
grid AS (
    SELECT department,
           unnest((SELECT generate_series(min(event_date), max(event_date), INTERVAL 1 DAY) FROM daily))::DATE
               AS event_date
    FROM (SELECT DISTINCT department FROM daily)),
series AS (SELECT department, event_date, coalesce(lines, 0) AS line_count FROM grid NATURAL LEFT JOIN daily)
SELECT department, event_date, dayofweek(event_date)::INT AS day_of_week, line_count,
       lag(line_count) OVER days AS lag_1, lag(line_count, 7) OVER days AS lag_7,
       CASE WHEN count(*) OVER week = 7 THEN avg(line_count) OVER week END AS mean_7
FROM series
WINDOW days AS (PARTITION BY department ORDER BY event_date),
       week AS (PARTITION BY department ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""
