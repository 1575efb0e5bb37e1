"""Audits of the raw API pages: poll statistics, late-arriving events and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.functions.times import epoch_seconds, seconds_between
from martkeeper.operators.joins import prefilter_by_keys, anti_join
from martkeeper.operators.picks import first_per_key
from martkeeper.plans.mail.load import get_high_water_mark
from martkeeper.plans.mail.pages import (
    IS_EVENT,
    POSITION_COLUMNS,
    checked_items,
    path_counts,
)
from martkeeper.sources.workspace import checkpoint


def find_late_events(pages: DataFrame, stored_events: DataFrame) -> DataFrame:
    """The ids that aren't stored and landed only with times before the mark. No incremental load will take them."""
    landed_events = (
        checked_items(pages, with_content=False)
        .where(IS_EVENT)
        .groupBy("id")
        .agg(
            F.expr("max(event_time) AS event_time"),
            F.expr("min(fetched_at) AS first_fetched_at"),
        )
    )
    high_water_mark = get_high_water_mark(stored_events).select("mark").scalar()
    late_events = checkpoint(
        landed_events.withColumn("mark", high_water_mark).where("event_time < mark")
    )
    return (
        anti_join(
            late_events, prefilter_by_keys(stored_events, late_events, ["id"]), ["id"]
        )
        .withColumn(
            "seconds_before_mark",
            F.floor(seconds_between("event_time", "mark")).cast("bigint"),
        )
        .drop("mark")
    )


def summarize_polls(pages: DataFrame) -> DataFrame:
    """Return each poll's page and item counts, plus the count and maximum lag of the events first seen in it."""
    lag_seconds = (
        F.floor(epoch_seconds("fetched_at")) - epoch_seconds("event_time")
    ).cast("bigint")
    items = checked_items(pages, with_content=False)
    items = checkpoint(
        items.select(
            *POSITION_COLUMNS, "poll_id", "reason", "id", lag_seconds.alias("lag")
        )
    )
    fetch_counts = items.groupBy("poll_id").agg(
        F.expr("count_if(coalesce(pos, 0) = 0) AS pages"),
        F.expr("count_if(pos IS NULL AND reason IS NOT NULL) AS bad_pages"),
        F.expr(f"count_if({IS_EVENT}) AS valid_items"),
        F.expr("count_if(pos IS NOT NULL AND reason IS NOT NULL) AS invalid_items"),
    )
    new_event_stats = (
        first_per_key(items.where(IS_EVENT).drop("reason"), ["id"], POSITION_COLUMNS)
        .groupBy("poll_id")
        .agg(F.expr("count(*) AS first_seen"), F.expr("max(lag) AS max_lag_seconds"))
    )
    return fetch_counts.join(new_event_stats, "poll_id", "left").fillna(
        0, ["first_seen"]
    )


def profile_schema_drift(pages: DataFrame) -> DataFrame:
    """Return each key path and JSON type in the raw items, with its share of items and first and last seen times."""
    path_stats = checkpoint(
        path_counts(pages)
        .groupBy("path", "json_type")
        .agg(
            F.expr("sum(item_count) AS item_count"),
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
        )
    )
    total_items = path_stats.where("path IS NULL").select("item_count").scalar()
    return path_stats.where("path IS NOT NULL").select(
        "path",
        "json_type",
        "item_count",
        (F.col("item_count") / total_items).alias("item_share"),
        "first_seen",
        "last_seen",
    )
