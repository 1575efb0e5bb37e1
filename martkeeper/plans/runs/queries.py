"""Run-monitoring jobs and reports that read from the data directory ``sf_dir``."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martkeeper.plans import defaults
from martkeeper.plans.runs import durations, history, monitor
from martkeeper.sources.inputs import read_table
from martkeeper.sources.workspace import create_workspace


def overdue_alert_history(
    spark: SparkSession, sf_dir: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Count the hourly check's alerts for each overdue run, and identify runs missed between two checks."""
    dag_runs = read_table(spark, sf_dir, "dag_runs")
    return history.compute_overdue_history(
        dag_runs, now, defaults.OVERDUE_AFTER, check_every=monitor.HOURLY
    )


def dag_daily_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report failures, retries and slow runs per DAG and day."""
    dag_runs = read_table(spark, sf_dir, "dag_runs")
    task_runs = read_table(spark, sf_dir, "task_runs")
    return history.compute_daily_reliability(
        dag_runs, task_runs, slow_from=defaults.OVERDUE_AFTER
    )


def task_failure_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each task's consecutive failures into incidents, with the time of recovery."""
    return history.find_failure_streaks(read_table(spark, sf_dir, "task_runs"))


def task_concurrency_peaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the peak number of concurrent tasks per day."""
    return history.compute_peak_concurrency(read_table(spark, sf_dir, "task_runs"))


def task_duration_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the task runs that far exceeded their task's typical duration."""
    return durations.find_duration_outliers(read_table(spark, sf_dir, "task_runs"))


def approx_task_duration_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate duration quantiles per task, for use in setting thresholds."""
    return durations.estimate_duration_quantiles(read_table(spark, sf_dir, "task_runs"))


def run_overdue_risk_model(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2024, 3, 18)
) -> DataFrame:
    """Return the predicted overdue risk and the actual outcome for each run on or after ``cutoff``."""
    return durations.predict_overdue_risk(
        read_table(spark, sf_dir, "dag_runs"), cutoff, defaults.OVERDUE_AFTER
    )
