"""Reliability, concurrency and overdue alert metrics computed from the run history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.functions.times import (
    epoch_seconds,
    from_epoch,
    timestamp_literal,
    interval_literal,
    seconds_between,
)
from martkeeper.operators.ordered import SortedGroups
from martkeeper.plans.runs.alerts import RUN, TASK_RUN


def deduplicate_task_runs(tasks: DataFrame, *columns: str) -> DataFrame:
    """Return one row per task run with its key and ``columns``. Assumes rows of the same task run are identical."""
    return tasks.select(*TASK_RUN, *columns).distinct()


def compute_overdue_history(
    runs: DataFrame, now: datetime, threshold: timedelta, check_every: timedelta
) -> DataFrame:
    """Return each run that was ever overdue, with the number of periodic checks that detected it (possibly zero).

    Checks are indexed from the Unix epoch, so a run's alerts form an index range and no calendar join is needed.
    """
    interval_seconds = int(check_every.total_seconds())
    overdue_runs = (
        runs.where("NOT is_paused AND (end_date IS NOT NULL OR state = 'running')")
        .withColumns(
            {
                "since": F.col("start_date") + interval_literal(threshold),
                "now": timestamp_literal(now),
            }
        )
        .where("since <= now AND (end_date IS NULL OR end_date > since)")
    )
    first_check = F.ceil(epoch_seconds("since") / interval_seconds)
    last_check = F.least(
        F.ceil(epoch_seconds("end_date") / interval_seconds) - 1,
        F.floor(epoch_seconds("now") / interval_seconds),
    )
    has_alerts = F.expr("first <= last")
    return overdue_runs.withColumns(
        {"first": first_check.cast("bigint"), "last": last_check.cast("bigint")}
    ).select(
        *RUN,
        F.expr("greatest(last - first + 1, 0) AS alerts"),
        F.when(has_alerts, from_epoch(F.expr(f"first * {interval_seconds}"))).alias(
            "first_alert_at"
        ),
        F.when(has_alerts, from_epoch(F.expr(f"last * {interval_seconds}"))).alias(
            "last_alert_at"
        ),
    )


def compute_daily_reliability(
    runs: DataFrame, tasks: DataFrame, slow_from: timedelta
) -> DataFrame:
    """Summarize failed and slow runs, mean duration, and failed and retried tasks per workflow and day."""
    task_counts = (
        deduplicate_task_runs(
            tasks.where("state = 'failed' OR try_number > 1"), "state", "try_number"
        )
        .groupBy(*RUN)
        .agg(
            F.expr("count_if(state = 'failed') AS failed"),
            F.expr("count_if(try_number > 1) AS retried"),
        )
    )
    duration_seconds = F.when(
        F.expr("end_date >= start_date"), seconds_between("start_date", "end_date")
    )
    return (
        runs.join(task_counts, RUN, "left")
        .withColumn("seconds", duration_seconds)
        .groupBy("dag_id", F.expr("CAST(execution_date AS date) AS run_date"))
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("count_if(state = 'failed') AS failed_runs"),
            F.expr(f"count_if(seconds >= {slow_from.total_seconds():f}) AS slow_runs"),
            F.expr(
                "try_divide(CAST(sum(seconds) AS double), count(seconds)) AS mean_seconds"
            ),
            F.expr("coalesce(sum(failed), 0) AS failed_tasks"),
            F.expr("coalesce(sum(retried), 0) AS retried_tasks"),
        )
    )


def find_failure_streaks(tasks: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive task failures, with the time of the success that ended it, if any."""
    outcomes = deduplicate_task_runs(
        tasks.where("state IN ('success', 'failed')"), "execution_date", "state"
    )
    outcomes = outcomes.withColumn(
        "success", F.expr("IF(state = 'success', 1, 0)")
    ).drop("state")
    sorted_outcomes = SortedGroups.of(
        outcomes, ["dag_id", "task_id"], ["execution_date", "run_id"]
    )
    # Gaps and islands: a streak and the success that ends it have the same number of preceding successes.
    return (
        sorted_outcomes.with_running_sum("successes", F.col("success"))
        .rows.groupBy("dag_id", "task_id", F.expr("successes - success AS incident"))
        .agg(
            F.expr("min_by(run_id, struct(execution_date, run_id)) AS first_run_id"),
            F.expr("count_if(success = 0) AS failures"),
            F.expr("min(execution_date) AS first_failed_at"),
            F.expr("max(execution_date) FILTER (WHERE success = 0) AS last_failed_at"),
            F.expr("max(execution_date) FILTER (WHERE success = 1) AS recovered_at"),
        )
        .where("failures > 0")
        .drop("incident")
    )


def compute_peak_concurrency(tasks: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent tasks and the time it was first reached.

    Task intervals are split at midnight so that each day's running count starts from zero, independent of other days.
    """
    run_dates_sql = "sequence(CAST(start_date AS date), CAST(end_date - INTERVAL 1 MICROSECOND AS date))"
    changes = (
        deduplicate_task_runs(
            tasks.where("start_date < end_date"), "start_date", "end_date"
        )
        .selectExpr("start_date", "end_date", f"explode({run_dates_sql}) AS run_date")
        .selectExpr(
            "run_date",
            "stack(2, greatest(start_date, CAST(run_date AS timestamp_ntz)), 1, end_date, -1) AS (at, change)",
        )
        .where("CAST(at AS date) = run_date")
        .groupBy("run_date", "at")
        .agg(F.expr("sum(change) AS change"))
    )
    concurrency = (
        SortedGroups.of(changes, ["run_date"], ["at"])
        .with_running_sum("running", F.col("change"))
        .rows
    )
    peaks = concurrency.groupBy("run_date").agg(
        F.expr("min(struct(-running AS idle, at)) AS peak")
    )
    return peaks.selectExpr(
        "run_date", "-peak.idle AS peak_tasks", "peak.at AS peak_at"
    )
