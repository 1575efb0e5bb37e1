"""Checks that each source system object has at most one active record at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.operators.ordered import SortedGroups


def filter_active_records(records: DataFrame) -> DataFrame:
    return records.where("deleted_at IS NULL")


def find_duplicate_active_records(records: DataFrame) -> DataFrame:
    """Return ids that currently have multiple active records. ``cnt`` counts the records with a ``subobject_id``."""
    return (
        filter_active_records(records)
        .where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.expr("count(*) AS live_records"), F.expr("count(subobject_id) AS cnt"))
        .where("live_records > 1")
    )


def find_overlap_periods(records: DataFrame) -> DataFrame:
    """Return every period in which an id had multiple active records, even if it fell entirely between two checks.

    Uses a sweep line over creation and deletion events to avoid pairwise record comparisons.
    """
    changes = (
        records.where(
            "id IS NOT NULL AND (deleted_at IS NULL OR deleted_at > created_at)"
        )
        .selectExpr("id", "stack(2, created_at, 1, deleted_at, -1) AS (at, change)")
        .where("at IS NOT NULL")
        .groupBy("id", "at")
        .agg(F.expr("sum(change) AS change"))
        .where("change <> 0")
    )
    overlap_events = (
        SortedGroups.of(changes, ["id"], ["at"])
        .with_running_sum("live", F.col("change"))
        .where("live >= 2 OR live - change >= 2")
        .with_running_sum("period", F.expr("IF(live >= 2 AND live - change < 2, 1, 0)"))
    )
    return (
        overlap_events.rows.groupBy("id", "period")
        .agg(
            F.expr("min(at) AS overlap_start"),
            F.expr("max(at) FILTER (WHERE live < 2) AS overlap_end"),
            F.expr("max(live) AS peak_records"),
        )
        .drop("period")
    )
