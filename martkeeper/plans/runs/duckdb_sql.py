"""DuckDB SQL equivalents of the run monitoring queries, run against views named after the tables."""

_DETAILS = """'Workflow: ' || dag_id, 'Run: ' || run_id, 'Task: ' || task_id,
    'Due at (UTC): ' || strftime(execution_date, '%Y-%m-%d %H:%M:%S'), 'Log: ' || log_url"""

LAST_TASK_PER_RUN = """
SELECT dag_id, run_id, task_id, t.execution_date, log_url
FROM dag_runs d LEFT JOIN task_runs t USING (dag_id, run_id)
WHERE d.state = 'running' AND NOT is_paused
QUALIFY row_number() OVER (PARTITION BY dag_id, run_id ORDER BY task_seq DESC, task_id DESC) = 1
"""

OVERDUE_RUN_ALERTS = f"""
SELECT *, concat_ws(chr(10), 'Run overdue', {_DETAILS}) AS message
FROM ({LAST_TASK_PER_RUN})
SEMI JOIN (FROM dag_runs WHERE start_date <= TIMESTAMP '2024-04-01 11:40:00') USING (dag_id, run_id)
"""

FAILED_TASK_ALERTS = f"""
SELECT DISTINCT dag_id, run_id, task_id, execution_date, log_url,
       concat_ws(chr(10), 'Task failed', {_DETAILS}) AS message
FROM task_runs WHERE state = 'failed'
"""

OVERDUE_ALERT_HISTORY = """
WITH overdue AS (
    SELECT dag_id, run_id, start_date + INTERVAL 20 MINUTE AS since, coalesce(end_date, 'infinity') AS until
    FROM dag_runs WHERE NOT is_paused AND (end_date IS NOT NULL OR state = 'running')),
checked AS (
    SELECT *, list_filter(generate_series(date_trunc('hour', since), TIMESTAMP '2024-04-01 12:00:00', INTERVAL 1 HOUR),
                          lambda moment: moment >= since AND moment < until) AS checks
    FROM overdue WHERE since < until AND since <= TIMESTAMP '2024-04-01 12:00:00')
SELECT dag_id, run_id, len(checks) AS alerts, checks[1] AS first_alert_at, checks[-1] AS last_alert_at FROM checked
"""

DAG_DAILY_RELIABILITY = """
WITH tasks AS (
    SELECT dag_id, run_id, count(*) FILTER (state = 'failed') AS failed, count(*) FILTER (try_number > 1) AS retried
    FROM (SELECT DISTINCT * FROM task_runs) GROUP BY ALL),
timed AS (
    SELECT *, IF(end_date >= start_date, date_diff('microsecond', start_date, end_date) / 1e6, NULL) AS lasted
    FROM dag_runs LEFT JOIN tasks USING (dag_id, run_id))
SELECT dag_id, execution_date::DATE AS run_date, count(*) AS runs, count(*) FILTER (state = 'failed') AS failed_runs,
       count(*) FILTER (lasted >= 1200) AS slow_runs, avg(lasted) AS mean_seconds,
       coalesce(sum(failed), 0)::BIGINT AS failed_tasks, coalesce(sum(retried), 0)::BIGINT AS retried_tasks
FROM timed GROUP BY ALL
"""

TASK_FAILURE_STREAKS = """
WITH outcomes AS (SELECT DISTINCT * FROM task_runs WHERE state IN ('success', 'failed')),
ahead AS (
    SELECT *, min({'due': execution_date, 'run': run_id}) FILTER (state = 'success')
              OVER (PARTITION BY dag_id, task_id ORDER BY execution_date DESC, run_id DESC) AS recovery
    FROM outcomes)
SELECT dag_id, task_id, first(run_id ORDER BY execution_date, run_id) AS first_run_id, count(*) AS failures,
       min(execution_date) AS first_failed_at, max(execution_date) AS last_failed_at, recovery.due AS recovered_at
FROM ahead WHERE state = 'failed' GROUP BY dag_id, task_id, recovery
"""

TASK_CONCURRENCY_PEAKS = """
WITH tasks AS (SELECT DISTINCT * FROM task_runs WHERE start_date < end_date),
steps AS (
    SELECT start_date AS moment, 1 AS step FROM tasks
    UNION ALL SELECT end_date, -1 FROM tasks
    UNION ALL SELECT unnest(generate_series(min(start_date)::DATE, max(end_date), INTERVAL 1 DAY)), 0 FROM tasks),
levels AS (SELECT DISTINCT moment, sum(step) OVER (ORDER BY moment) AS running FROM steps)
SELECT moment::DATE AS run_date, running::BIGINT AS peak_tasks, moment AS peak_at FROM levels WHERE running > 0
QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY running DESC, moment) = 1
"""

TASK_DURATIONS = """
SELECT DISTINCT dag_id, run_id, task_id, date_diff('microsecond', start_date, end_date) / 1e6 AS duration_seconds
FROM task_runs WHERE state = 'success' AND end_date >= start_date
"""

TASK_DURATION_OUTLIERS = f"""
WITH centred AS (
    SELECT *, median(duration_seconds) OVER (PARTITION BY dag_id, task_id) AS median_seconds FROM ({TASK_DURATIONS}))
SELECT *, median(abs(duration_seconds - median_seconds)) OVER task AS mad_seconds FROM centred
WINDOW task AS (PARTITION BY dag_id, task_id)
QUALIFY count(*) OVER task >= 10 AND mad_seconds > 0 AND duration_seconds > median_seconds + 5 * mad_seconds
"""
