"""Task duration statistics and overdue risk prediction for workflow runs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.functions.times import timestamp_literal, seconds_between
from martkeeper.operators.joins import lookup_join
from martkeeper.operators.linear_models import predict_probability
from martkeeper.operators.ordered import exact_medians
from martkeeper.plans.runs.alerts import RUN, TASK_RUN
from martkeeper.plans.runs.history import deduplicate_task_runs
from martkeeper.sources.workspace import checkpoint

TASK = ["dag_id", "task_id"]
# Maximum number of durations per task to sort in memory (under 1 MB). Longer histories are split into chunks.
MAX_GATHERED_RUNS = 10_000


def compute_task_durations(tasks: DataFrame) -> DataFrame:
    """Compute ``duration_seconds`` for each successful task run with valid start and end times."""
    duration_seconds = seconds_between("start_date", "end_date").cast("double")
    successful_tasks = tasks.where(
        "state = 'success' AND end_date >= start_date"
    ).withColumn("duration_seconds", duration_seconds)
    return deduplicate_task_runs(successful_tasks, "duration_seconds")


def estimate_duration_quantiles(tasks: DataFrame) -> DataFrame:
    """Estimate each task's p50, p95 and p99 duration, with a rank error of at most 0.1%."""
    quantiles = F.expr(
        "percentile_approx(duration_seconds, array(0.5, 0.95, 0.99), 1000) AS q"
    )
    return (
        compute_task_durations(tasks)
        .groupBy(*TASK)
        .agg(F.expr("count(*) AS task_count"), quantiles)
        .selectExpr(
            *TASK,
            "task_count",
            "q[0] AS p50_seconds",
            "q[1] AS p95_seconds",
            "q[2] AS p99_seconds",
        )
    )


def find_duration_outliers(
    tasks: DataFrame, deviations: float = 5, min_runs: int = 10
) -> DataFrame:
    """Return task runs more than ``deviations`` median absolute deviations (MAD) above their task's median duration."""
    durations = checkpoint(compute_task_durations(tasks))
    medians = exact_medians(
        durations, TASK, "duration_seconds", MAX_GATHERED_RUNS
    ).where(f"count >= {min_runs:d}")
    with_medians = checkpoint(
        lookup_join(
            durations,
            medians.selectExpr(*TASK, "median AS median_seconds"),
            TASK,
            "inner",
        )
    )
    abs_deviations = with_medians.withColumn(
        "gap", F.expr("abs(duration_seconds - median_seconds)")
    )
    mad_by_task = exact_medians(abs_deviations, TASK, "gap", MAX_GATHERED_RUNS)
    # Filter before the join: runs at or below the median cannot be outliers when deviations is non-negative.
    candidates = (
        with_medians.where("duration_seconds > median_seconds")
        if deviations >= 0
        else with_medians
    )
    return (
        lookup_join(
            candidates,
            mad_by_task.where("median > 0").selectExpr(*TASK, "median AS mad_seconds"),
            TASK,
            "inner",
        )
        .where(f"duration_seconds > median_seconds + {deviations:f}D * mad_seconds")
        .select(*TASK_RUN, "duration_seconds", "median_seconds", "mad_seconds")
    )


def predict_overdue_risk(
    runs: DataFrame, cutoff: date, threshold: timedelta
) -> DataFrame:
    """Train on runs that ended before ``cutoff`` and predict later runs' ``risk`` of taking at least ``threshold``.

    Features are limited to what is known when a run starts: the workflow and the time of day. Overlapping four-hour
    buckets smooth the estimates across adjacent hours. The actual label is returned with the prediction.
    """
    hour_buckets = "transform(sequence(0, 3), back -> concat('hours from ', pmod(hour(start_date) - back, 24)))"
    labeled_runs = runs.where("end_date >= start_date").withColumns(
        {
            "overdue": seconds_between("start_date", "end_date")
            >= threshold.total_seconds(),
            # Repeat the workflow feature three times to reduce its regularization: workflows vary far more than hours.
            "traits": F.expr(
                f"concat(array_repeat(concat('workflow ', dag_id), 3), {hour_buckets})"
            ),
        }
    )
    training_runs = labeled_runs.where(F.col("end_date") < timestamp_literal(cutoff))
    holdout_runs = labeled_runs.where(F.col("start_date") >= timestamp_literal(cutoff))
    predictions = predict_probability(
        training_runs, holdout_runs, "traits", "overdue", "risk", prior_spread=0.4
    )
    return predictions.select(*RUN, "overdue", "risk")
