"""Workflow monitor: periodic checks that send overdue-run and failed-task alerts to a single outbox."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.functions.times import floor_time, timestamp_literal, interval_literal
from martkeeper.operators.joins import anti_join
from martkeeper.plans import defaults
from martkeeper.plans.runs.alerts import (
    RUN,
    RUN_OVERDUE,
    SHOWN,
    as_alerts,
    unreported_failures,
    with_overdue_message,
)
from martkeeper.plans.runs.history import compute_overdue_history
from martkeeper.sources.outbox import RUN_CHANNEL, Outbox
from martkeeper.sources.workspace import checkpoint

HOURLY = timedelta(hours=1)
_ALERT_COLUMNS = ["kind", "subject", "raised_at", "message", *SHOWN]


def run_monitor_checks(
    runs: DataFrame,
    tasks: DataFrame,
    outbox: Outbox,
    now: datetime,
    threshold: timedelta = defaults.OVERDUE_AFTER,
    cutoff: datetime | None = None,
    check_every: timedelta = HOURLY,
) -> None:
    """Send any alerts not yet in the outbox for all checks up to ``now``, or up to ``cutoff`` if that is earlier.

    An overdue run alerts on every check. A failed task alerts once, on the first check at or after its end time, or
    on the latest check if its end time is null or in the future. The outbox is the only state, so calls are
    idempotent and safe to interrupt, but must not run concurrently against the same outbox.
    """
    cutoff = min(cutoff or now, now)
    end_time = F.col("end_date")
    next_check_at = floor_time(
        end_time + interval_literal(check_every - timedelta.resolution), check_every
    )
    raised_at = F.when(end_time <= timestamp_literal(now), next_check_at).otherwise(
        floor_time(timestamp_literal(now), check_every)
    )
    eligible_tasks = tasks.select(*SHOWN, "state", raised_at.alias("raised_at")).where(
        F.col("raised_at") <= timestamp_literal(cutoff)
    )

    overdue_runs = checkpoint(
        compute_overdue_history(runs, cutoff, threshold, check_every).where(
            "alerts > 0"
        )
    )
    overdue_events = (
        overdue_runs.join(with_overdue_message(overdue_runs, tasks), RUN)
        .withColumn("passes_before", F.expr("explode(sequence(0, alerts - 1))"))
        .withColumn(
            "raised_at",
            F.col("first_alert_at")
            + F.col("passes_before") * interval_literal(check_every),
        )
    )
    unsent_alerts = anti_join(
        as_alerts(overdue_events, RUN_OVERDUE),
        outbox.sent(RUN_OVERDUE),
        ["subject", "raised_at"],
    )
    outbox.send(
        unreported_failures(eligible_tasks, outbox)
        .select(*_ALERT_COLUMNS)
        .union(unsent_alerts.select(*_ALERT_COLUMNS)),
        RUN_CHANNEL,
    )
