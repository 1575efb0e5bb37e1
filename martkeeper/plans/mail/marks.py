"""Per-poll watermarks for catch-up loads that process many polls in one batch."""

import math
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkeeper.functions.times import epoch_seconds
from martkeeper.operators.joins import lookup_join
from martkeeper.operators.ordered import SortedGroups
from martkeeper.plans.mail.pages import POSITION_COLUMNS
from martkeeper.sources.inputs import create_control_table
from martkeeper.sources.workspace import checkpoint

TURN = ["first_page", "poll_id"]
_MAX_BROADCAST_MARKS = 250_000


def filter_by_poll_watermark(
    events: DataFrame, polls: DataFrame, initial_watermark: int | None
) -> DataFrame:
    """Return the events at or after their poll's watermark, adding the ``first_page`` by which ``polls`` are ordered.

    Watermarks are epoch seconds. Each depends on the previous one, but only through a few candidate values per poll.
    Spark computes the candidates for all polls at once, and the watermarks are their running maximum.
    """
    events = events.withColumn("second", epoch_seconds("event_time").cast("bigint"))
    steps = _with_watermarks(
        _get_watermark_candidates(events).join(polls.select(*TURN), "poll_id"),
        initial_watermark,
    )
    if advances := _resolve_duplicate_advances(steps):
        advances = create_control_table(
            events.sparkSession, advances, "poll_id bigint, raised bigint"
        )
        resolved_steps = steps.where("sure").join(advances, "poll_id", "left")
        steps = _with_watermarks(
            resolved_steps.withColumn("second", F.greatest("second", "raised")),
            initial_watermark,
        )
    watermarks = steps.where("sure").select(*TURN, "mark")
    if watermarks.count() <= _MAX_BROADCAST_MARKS:
        watermarks = F.broadcast(watermarks)
    return (
        lookup_join(events, watermarks, ["poll_id"], "inner")
        .where("mark IS NULL OR second >= mark")
        .drop("second", "mark")
    )


def _with_watermarks(steps: DataFrame, initial_watermark: int | None) -> DataFrame:
    """Add each poll's watermark as ``mark``, computed from the unconditional steps only.

    A step is a candidate watermark advance. It is unconditional (``sure``) if no duplicate can supersede it.
    """
    steps = checkpoint(
        steps.selectExpr(
            *TURN, "superseded_up_to IS NULL AS sure", "superseded_up_to", "second"
        )
    )
    # A poll's single unconditional step sorts after its other steps, so it only affects later polls.
    sorted_steps = SortedGroups.of(steps, [], [*TURN, "sure", "superseded_up_to"])
    with_running_max = sorted_steps.with_earlier_max(
        "mark", F.expr("IF(sure, second, NULL)")
    ).rows
    return checkpoint(
        with_running_max.withColumn(
            "mark", F.greatest("mark", F.lit(initial_watermark).cast("bigint"))
        )
    )


def _resolve_duplicate_advances(steps: DataFrame) -> list[dict]:
    """Find the polls that advance the watermark through an item whose later duplicates all fall below their watermark.

    Each advance can affect the next, so they are resolved sequentially. Only polls that repeat their latest event
    with an earlier timestamp have a step to resolve.
    """
    conditional_steps = (
        steps.where("NOT sure AND second > mark").orderBy(*TURN).toLocalIterator()
    )
    advances, watermark = [], -math.inf
    for (poll_id, base_watermark), poll_steps in groupby(
        conditional_steps, lambda step: (step.poll_id, step.mark)
    ):
        watermark = max(watermark, base_watermark)
        next_watermark = max(
            (step.second for step in poll_steps if step.superseded_up_to < watermark),
            default=watermark,
        )
        if next_watermark > watermark:
            advances.append({"poll_id": poll_id, "raised": next_watermark})
            watermark = next_watermark
    return advances


def _get_watermark_candidates(events: DataFrame) -> DataFrame:
    """Return the timestamps to which each poll could advance the watermark.

    An item is stored unless a later duplicate of its id also passes the watermark, so it is superseded for all
    watermarks up to those duplicates' maximum timestamp. Items no newer than the poll's latest unsuperseded item
    can't affect the result, which usually leaves that item as the only candidate.
    """
    later_duplicates_window = (
        Window.partitionBy("poll_id", "id")
        .orderBy(F.desc("place"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_unconditional_second = F.expr(
        "max(IF(superseded_up_to IS NULL, second, NULL)) OVER (PARTITION BY poll_id)"
    )
    # Both windows run over distinct seconds, not over items.
    return (
        events.groupBy("poll_id", "id", "second")
        .agg(F.max(F.struct(*POSITION_COLUMNS)).alias("place"))
        .withColumn("superseded_up_to", F.max("second").over(later_duplicates_window))
        .groupBy("poll_id", "superseded_up_to")
        .agg(F.expr("max(second) AS second"))
        .withColumn("surely_reached", max_unconditional_second)
        .where(
            "superseded_up_to IS NULL OR second > greatest(surely_reached, superseded_up_to)"
        )
        .drop("surely_reached")
    )
