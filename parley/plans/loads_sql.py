"""DuckDB statement that states which days each logged load fetches.

Written independently of the Spark plan over the ``load_runs`` view; the
tests compare both.
"""

LOAD_WINDOW_DAYS = """
WITH runs AS (
  SELECT run_id, mode, date_from, date_to,
         CAST(timezone(coalesce(time_zone, 'America/New_York'), started_at) AS DATE) - 1 AS yesterday
  FROM load_runs
), spans AS (
  SELECT run_id, mode,
         CASE mode WHEN 'incremental' THEN yesterday WHEN 'full' THEN DATE '2023-01-01'
                   WHEN 'manual' THEN date_from END AS first_day,
         CASE mode WHEN 'incremental' THEN yesterday WHEN 'full' THEN yesterday
                   WHEN 'manual' THEN date_to END AS last_day
  FROM runs
)
SELECT run_id, mode, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
FROM spans
WHERE first_day IS NOT NULL AND last_day IS NOT NULL AND first_day <= last_day
"""
