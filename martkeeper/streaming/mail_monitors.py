"""Continuous reports over a stream of mail events.

Reports that deduplicate events keep the keys in the state store indefinitely, since an event may arrive arbitrarily
late. All other accumulated state is stored in the tables, and each micro-batch shuffles and writes only the
rows that it changes.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkeeper.functions.text import first_address
from martkeeper.functions.times import epoch_seconds, floor_time, interval_literal
from martkeeper.operators.deltas import MergeRule
from martkeeper.operators.joins import lookup_join
from martkeeper.operators.merge import union_batches
from martkeeper.operators.picks import deduplicate_within_batches
from martkeeper.plans.mail.delivery import MAIL_KEY, with_mail_keys
from martkeeper.sources.published import Table
from martkeeper.sources.workspace import checkpoint
from martkeeper.streaming.change_log import Changes, follow

HALF_HOUR = timedelta(minutes=30)

_COUNT_SCHEMA = "window_start timestamp_ntz, event string, event_count bigint"
_FINDING_SCHEMA = "message_id string, address string, accepted_at timestamp_ntz, delivered_at timestamp_ntz"
_SESSION_SCHEMA = "address string, session_start timestamp_ntz, session_end timestamp_ntz, open_count bigint, click_count bigint"
_VIOLATION_SCHEMA = "id string, copies bigint, conflicting boolean, first_event_time timestamp_ntz, last_event_time timestamp_ntz"

_SUM_COUNTS_RULE = MergeRule(
    ["window_start", "event"], {"event_count": "sum(event_count)"}
)
_EARLIEST_TIMES_RULE = MergeRule(
    MAIL_KEY, {"accepted_at": "min(accepted_at)", "delivered_at": "min(delivered_at)"}
)
_UPSERT_FINDINGS_RULE = MergeRule(MAIL_KEY, live="accepted_at IS NOT NULL")
_UPSERT_SESSIONS_RULE = MergeRule(
    ["address", "session_start"], live="session_end IS NOT NULL"
)
_COUNT_DUPLICATES_RULE = MergeRule(
    ["id"],
    {
        "copies": "sum(copies)",
        "conflicting": (
            "any(conflicting) OR min(digest) <> max(digest) OR min(first_event_time) <> max(last_event_time)"
        ),
        "first_event_time": "min(first_event_time)",
        "last_event_time": "max(last_event_time)",
        "digest": "min(digest)",
    },
)


def count_by_window(
    events: DataFrame,
    root: str,
    width: timedelta = HALF_HOUR,
    every: timedelta | None = None,
) -> Table:
    """Maintain distinct event counts per tumbling window and event type."""
    counts = Table(events.sparkSession, f"{root}/counts", _COUNT_SCHEMA)
    windowed = events.select(
        floor_time("event_time", width).alias("window_start"), "event", "id"
    )
    increments = (
        deduplicate_within_batches(windowed)
        .dropDuplicates()
        .selectExpr("window_start", "event", "1L AS event_count")
    )
    follow(
        increments,
        root,
        lambda changes: changes.merge_into(counts, _SUM_COUNTS_RULE),
        every,
    )
    return counts


def watch_undelivered(
    events: DataFrame,
    root: str,
    patience: timedelta = HALF_HOUR,
    every: timedelta | None = None,
) -> Table:
    """Track accepted mails not delivered within the ``patience`` timeout, as of the latest event time.

    A finding is retracted if a late-arriving event shows an on-time delivery. Each micro-batch evaluates only its own
    mails and the pending ones in the ``waiting`` table, whose deadline had not yet passed.
    """
    mails, pending, findings = (
        Table(events.sparkSession, f"{root}/{name}", _FINDING_SCHEMA)
        for name in ("mails", "waiting", "undelivered")
    )
    # Other events get a null key and only advance the event-time clock.
    is_relevant = "event IN ('accepted', 'delivered') AND message_id IS NOT NULL AND address IS NOT NULL"
    status_updates = with_mail_keys(events).selectExpr(
        *(f"IF({is_relevant}, {key}, NULL) AS {key}" for key in MAIL_KEY),
        *(
            f"IF({is_relevant} AND event = '{name}', event_time, NULL) AS {name}_at"
            for name in ("accepted", "delivered")
        ),
        "event_time",
    )

    def check_deadlines(batch: DataFrame, notes: Mapping) -> None:
        previous_max = F.lit(pending.notes.get("clock")).cast("timestamp_ntz")
        (max_event_time,) = batch.select(
            F.greatest(F.max("event_time"), previous_max).cast("string")
        ).first()
        deadline = F.col("accepted_at") + interval_literal(patience)
        is_past_due = deadline < F.lit(max_event_time).cast("timestamp_ntz")
        is_missing_or_late = F.isnull("delivered_at") | (
            F.col("delivered_at") > deadline
        )
        candidates = checkpoint(
            mails.read_keys(
                union_batches(batch.drop("event_time"), pending.read()), MAIL_KEY
            )
        )
        updates = candidates.where(is_past_due).withColumn(
            "accepted_at", F.when(is_missing_or_late, F.col("accepted_at"))
        )
        findings.merge(updates, _UPSERT_FINDINGS_RULE)
        pending.replace(
            candidates.where(~is_past_due & is_missing_or_late),
            {**notes, "clock": max_event_time},
        )

    def publish(changes: Changes) -> None:
        changes.where("message_id IS NOT NULL").merge_into(mails, _EARLIEST_TIMES_RULE)
        changes.apply(pending, check_deadlines)

    follow(status_updates, root, publish, every)
    return findings


def track_sessions(
    events: DataFrame,
    root: str,
    gap: timedelta = HALF_HOUR,
    every: timedelta | None = None,
) -> Table:
    """Sessionize opens and clicks per address. A session ends after more than ``gap`` of inactivity."""
    sessions = Table(events.sparkSession, f"{root}/sessions", _SESSION_SCHEMA)
    engagement_events = (
        events.where("event IN ('opened', 'clicked')")
        .select(
            "id", first_address("recipient").alias("address"), "event", "event_time"
        )
        .where("address IS NOT NULL")
    )
    single_event_sessions = (
        deduplicate_within_batches(engagement_events)
        .dropDuplicates()
        .selectExpr(
            "address",
            "event_time AS session_start",
            "event_time AS session_end",
            "IF(event = 'opened', 1L, 0L) AS open_count",
            "IF(event = 'clicked', 1L, 0L) AS click_count",
        )
    )
    start_bin, end_bin = (
        F.floor(epoch_seconds(bound) / gap.total_seconds())
        for bound in ("session_start", "session_end")
    )

    def update_sessions(batch: DataFrame, notes: Mapping) -> None:
        # Events in the same gap-sized time bin always share a session, and can only merge with sessions that overlap
        # that bin or an adjacent one. So even a high-volume address sorts only a few rows per bin with new events.
        batch = batch.withColumn("part", start_bin)
        binned = sessions.read_keys(batch, ["address"]).withColumn(
            "part", F.explode(F.sequence(start_bin - 1, end_bin + 1))
        )
        candidates = lookup_join(
            binned,
            batch.select("address", "part").distinct(),
            ["address", "part"],
            "left_semi",
        )
        candidates = checkpoint(candidates.drop("part").distinct())
        merged = _merge_sessions(
            union_batches(candidates, _aggregate_sessions(batch)), gap
        )
        # The outer join produces a tombstone for each stored session whose start no longer exists after merging.
        keys = _UPSERT_SESSIONS_RULE.keys
        sessions.merge(
            merged.join(candidates.select(keys), keys, "full"),
            _UPSERT_SESSIONS_RULE,
            notes,
        )

    follow(
        single_event_sessions,
        root,
        lambda changes: changes.apply(sessions, update_sessions),
        every,
    )
    return sessions


def _merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    window = Window.partitionBy("address").orderBy("session_start", "session_end")
    prior_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = sessions.withColumn(
        "after_pause", F.col("session_start") > prior_max_end + interval_literal(gap)
    )
    return _aggregate_sessions(
        sessions.withColumn("part", F.count_if("after_pause").over(window))
    )


def _aggregate_sessions(sessions: DataFrame) -> DataFrame:
    bounds = "min(session_start) AS session_start", "max(session_end) AS session_end"
    counts = "sum(open_count) AS open_count", "sum(click_count) AS click_count"
    return (
        sessions.groupBy("address", "part")
        .agg(*map(F.expr, bounds + counts))
        .drop("part")
    )


def watch_duplicates(
    events: DataFrame, root: str, every: timedelta | None = None
) -> Table:
    """Track duplicate event IDs, and whether their rows are exact duplicates or ``conflicting``."""
    seen_ids = Table(
        events.sparkSession, f"{root}/ids", f"{_VIOLATION_SCHEMA}, digest binary"
    )
    violations = Table(events.sparkSession, f"{root}/violations", _VIOLATION_SCHEMA)
    # Compare the event time separately from the digest, since JSON would truncate it to milliseconds.
    payload_json = F.to_json(F.struct(*events.drop("id", "event_time").columns))
    hashed_events = events.withColumn(
        "digest", F.unhex(F.sha2(payload_json, 256))
    ).selectExpr(
        "id",
        "1L AS copies",
        "false AS conflicting",
        "event_time AS first_event_time",
        "event_time AS last_event_time",
        "digest",
    )

    def upsert_violations(batch: DataFrame, notes: Mapping) -> None:
        violations.merge(
            seen_ids.read_keys(batch, ["id"]).where("copies > 1"),
            MergeRule(["id"]),
            notes,
        )

    def publish(changes: Changes) -> None:
        changes.merge_into(seen_ids, _COUNT_DUPLICATES_RULE)
        changes.apply(violations, upsert_violations)

    follow(hashed_events, root, publish, every)
    return violations
