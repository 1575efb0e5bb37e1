"""The mail event table and the jobs that write to it: incremental load, backfill and compaction."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkeeper.functions.times import (
    epoch_seconds,
    timestamp_literal,
    rfc2822_text,
    time_text,
)
from martkeeper.operators.deltas import MergeRule
from martkeeper.operators.joins import prefilter_by_keys, anti_join
from martkeeper.operators.picks import last_per_key
from martkeeper.plans.mail.marks import TURN, filter_by_poll_watermark
from martkeeper.plans.mail.pages import (
    EVENT_COLUMNS,
    IS_EVENT,
    IS_REJECT,
    POSITION_COLUMNS,
    checked_items,
)
from martkeeper.session import run_concurrently
from martkeeper.sources import schemas
from martkeeper.sources.exports import write_delimited
from martkeeper.sources.inputs import open_managed_table, ensure_parallelism
from martkeeper.sources.published import Table, read_location
from martkeeper.sources.workspace import checkpoint, scratch_table

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = (
    "page_no bigint, pos int, poll_id bigint, reason string, raw_text string"
)
# Every writer populates the lineage columns. They are null for the table's initial rows.
STORED_SCHEMA = f"{schemas.MAIL_EVENTS}, poll_id bigint, page_no bigint, pos int"
STORED_COLUMNS = [*EVENT_COLUMNS, "poll_id", *POSITION_COLUMNS]
PAGE_SIZE = 300
# Repartition batches of up to this many pages per core, since they may be concentrated in a few files of a large folder.
_REPARTITION_PAGES_PER_CORE = 1000


def read_pages(spark: SparkSession, landing: str) -> DataFrame:
    return ensure_parallelism(
        read_location(spark, landing, schemas.MAIL_PAGES), "page_no"
    )


def get_high_water_mark(events: DataFrame) -> DataFrame:
    """Return one row with the latest event time, as a timestamp (``mark``) and as an API ``cursor`` string."""
    return events.agg(F.expr("max(event_time) AS mark")).withColumn(
        "cursor", rfc2822_text("mark")
    )


def filter_since_watermark(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming events at or after the stored table's watermark, or all of them if the table is empty."""
    watermark = get_high_water_mark(stored).select("mark").scalar()
    return incoming.where(F.coalesce(F.col("event_time") >= watermark, F.lit(True)))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the latest row per id, with the id's row count as ``copies``.

    Ties are broken by the string columns in ascending order, nulls last.
    """
    string_columns = [
        name for name in EVENT_COLUMNS if name not in ("id", "event_time")
    ]
    # The sort key contains the whole row, so that no string column is shuffled twice.
    sort_key = ", ".join(
        ["age", *(f"{name} IS NULL, {name}" for name in string_columns), "event_time"]
    )
    # Keep each id's latest source position, so that an earlier page still can't overwrite it.
    source_position = F.struct(
        *(name for name in (*POSITION_COLUMNS, "poll_id") if name in events.columns)
    )
    return (
        events.withColumn("age", -epoch_seconds("event_time"))
        .groupBy("id")
        .agg(
            F.expr(f"min(struct({sort_key})) AS kept"),
            F.max(source_position).alias("place"),
            F.expr("count(*) AS copies"),
        )
        .selectExpr(
            "id", *(f"kept.{name}" for name in EVENT_COLUMNS[1:]), "place.*", "copies"
        )
    )


def get_keyset_page(
    events: DataFrame, cursor: datetime, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first ``size`` events at or after ``cursor``.

    If the page is full, ``next_cursor`` is its last event time, at second precision.
    """
    page = events.where(F.col("event_time") >= timestamp_literal(cursor)).select(
        "event_time", "id"
    )
    page = page.orderBy("event_time", "id").limit(size)
    return (
        page.agg(F.expr("sort_array(collect_list(struct(event_time, id))) AS page"))
        .select(
            F.posexplode("page"),
            rfc2822_text(F.expr(f"get(page, {size - 1}).event_time")).alias(
                "next_cursor"
            ),
        )
        .select("pos", "col.id", "col.event_time", "next_cursor")
    )


def export_text(events: DataFrame, output_dir: str) -> None:
    """Write events to a new directory as comma-separated text, with timestamps at second precision."""
    write_delimited(
        events.withColumn("event_time", time_text("event_time")), output_dir
    )


class EventStore:
    """The event table under ``root``, along with its staging and quarantine tables.

    Incremental loads are numbered, and ``pages_read`` tracks the pages of each. Pages count as processed once their
    load number is committed to the event table's metadata, so every page is parsed by exactly one completed load,
    regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.events = open_managed_table(spark, root, "mail_events", STORED_SCHEMA)
        self.staging = Table(spark, f"{root}/mail_staging", STORED_SCHEMA)
        self.quarantine = Table(spark, f"{root}/mail_quarantine", QUARANTINE_SCHEMA)
        self.pages_read = Table(
            spark, f"{root}/mail_pages_read", "load bigint, page_no bigint"
        )

    def ingest(
        self, landing: str, by_poll: bool = False, hold_back: Column | None = None
    ) -> None:
        """Load the new pages at ``landing``, after publishing any batch staged by an interrupted load.

        All polls share the event table's watermark, unless ``by_poll`` advances it as if each were loaded separately.
        Polls matching ``hold_back``, a predicate on ``first_page`` and ``last_fetched_at``, are deferred to a later
        load. Use it for polls that may still be landing, since loaded pages can't be rolled back if a later page is
        invalid.
        """
        self.publish()
        self.stage_increment(landing, by_poll, hold_back)
        self.publish()

    def backfill(self, landing: str) -> None:
        """Load every valid item at ``landing``, ignoring the watermark and replacing stored rows with the same id."""
        self.publish()
        self.staging.replace(
            checked_items(read_pages(self.spark, landing)).where(IS_EVENT)
        )
        self.publish()

    def stage_increment(
        self, landing: str, by_poll: bool = False, hold_back: Column | None = None
    ) -> None:
        """Quarantine the rejects in any new pages and stage each id's last received event at or after the watermark.

        A reject excludes its entire poll from this load and later ones, so the watermark never passes a failed page.
        """
        landed_pages = read_location(self.spark, landing, schemas.MAIL_PAGES)
        load_id = self.events.notes.get("loads", 0) + 1
        new_pages, polls = self._unread(landed_pages, load_id, hold_back)
        if polls.isEmpty():
            return
        with scratch_table(
            checked_items(_read_new_pages(landed_pages, new_pages, polls))
        ) as items:
            tasks = [
                lambda: self._accepted(items, polls),
                self._mark,
                lambda: self.pages_read.merge(
                    new_pages.withColumn("load", F.lit(load_id)), MergeRule(["load"])
                ),
            ]
            accepted_polls, watermark, _ = run_concurrently(
                self.spark, lambda task: task(), tasks
            )
            events = prefilter_by_keys(
                items.where(IS_EVENT), accepted_polls, ["poll_id"]
            )
            if by_poll:
                batch = last_per_key(
                    filter_by_poll_watermark(events, accepted_polls, watermark),
                    ["id"],
                    [*TURN, *POSITION_COLUMNS],
                )
            else:
                recent_events = (
                    events
                    if watermark is None
                    else events.where(epoch_seconds("event_time") >= watermark)
                )
                batch = last_per_key(
                    recent_events.select(*STORED_COLUMNS), ["id"], POSITION_COLUMNS
                )
            self.staging.replace(batch, {"loads": load_id, "mark": watermark})

    def quarantine_rejects(self, items: DataFrame) -> None:
        """Append the rejected pages and items in ``items`` to the quarantine table, skipping pages already there."""
        rejects = items.where(IS_REJECT).select(
            *POSITION_COLUMNS, "poll_id", "reason", "raw_text"
        )
        self.quarantine.append(anti_join(rejects, self.quarantine.read(), ["page_no"]))

    def rejected_polls(self) -> DataFrame:
        """Return the polls excluded from loads, with their reject counts and reasons."""
        aggregations = F.expr("count(*) AS rejects"), F.expr(
            "sort_array(collect_set(reason)) AS reasons"
        )
        return self.quarantine.read().groupBy("poll_id").agg(*aggregations)

    def publish(self) -> None:
        """Atomically upsert the staged rows into the event table by id, then drop the staging table."""
        if not self.staging.exists():
            return
        batch = self.staging.read()
        metadata = dict(self.staging.notes)
        if "mark" in metadata:
            # No staged event precedes the old watermark. The new one is valid until another job type modifies the table.
            batch_watermark = _get_max_epoch_second(batch)
            metadata |= {
                "mark": (
                    metadata["mark"] if batch_watermark is None else batch_watermark
                ),
                "marked_version": self.events.version + 1,
            }
        self.events.merge(batch, MergeRule(["id"]), metadata)
        self.staging.drop()

    def compact(self) -> DataFrame:
        """Deduplicate the event table by id. Return the new rows, with each id's original row count as ``copies``."""
        compacted_table = Table(
            self.spark, self.events.path, f"{STORED_SCHEMA}, copies bigint"
        )
        compacted_table.replace(deduplicate_events(self.events.read()))
        return compacted_table.read().select(*EVENT_COLUMNS, "copies")

    def _unread(
        self, landed_pages: DataFrame, load_id: int, hold_back: Column | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the page numbers to load and a summary per poll, without reading response bodies."""
        new_pages = landed_pages.select("page_no", "poll_id", "fetched_at")
        if load_id > 1:
            new_pages = checkpoint(
                anti_join(
                    new_pages,
                    self.pages_read.read().where(f"load < {load_id}"),
                    ["page_no"],
                )
            )
        summary_exprs = (
            "min(page_no) AS first_page",
            "max(page_no) AS last_page",
            "max(fetched_at) AS last_fetched_at",
        )
        polls = new_pages.groupBy("poll_id").agg(
            F.expr("count(*) AS pages"), *map(F.expr, summary_exprs)
        )
        polls = checkpoint(polls if hold_back is None else polls.where(~hold_back))
        return prefilter_by_keys(new_pages, polls, ["poll_id"]), polls

    def _accepted(self, items: DataFrame, polls: DataFrame) -> DataFrame:
        """Quarantine invalid ``items``, log the ``polls`` with current or past rejects, and return the other polls."""
        if not items.where(IS_REJECT).isEmpty():
            self.quarantine_rejects(items)
        poll_statuses = checkpoint(polls.join(self.rejected_polls(), "poll_id", "left"))
        for poll in (
            poll_statuses.where("rejects IS NOT NULL")
            .orderBy("poll_id")
            .toLocalIterator()
        ):
            log.warning(
                "poll %d is not loaded: %s; see %s",
                poll.poll_id,
                poll.reasons,
                self.quarantine.path,
            )
        return poll_statuses.where("rejects IS NULL").select(*polls.columns)

    def _mark(self) -> int | None:
        """Return the event table's watermark in epoch seconds, rounded up."""
        metadata = self.events.notes
        is_current = metadata.get("marked_version") == self.events.version
        return (
            metadata["mark"]
            if is_current
            else _get_max_epoch_second(self.events.read())
        )


def _get_max_epoch_second(events: DataFrame) -> int | None:
    return events.select(
        F.ceil(epoch_seconds(F.max("event_time"))).cast("bigint")
    ).first()[0]


def _read_new_pages(
    landed_pages: DataFrame, new_pages: DataFrame, polls: DataFrame
) -> DataFrame:
    """Read the full rows for ``new_pages``. The page number range filter lets the scan skip bodies in older files."""
    first_page, last_page, page_count = polls.selectExpr(
        "min(first_page)", "max(last_page)", "sum(pages)"
    ).first()
    pages = prefilter_by_keys(
        landed_pages.where(F.col("page_no").between(first_page, last_page)),
        new_pages,
        ["page_no"],
    )
    cores = landed_pages.sparkSession.sparkContext.defaultParallelism
    is_small_batch = page_count <= cores * _REPARTITION_PAGES_PER_CORE
    return pages.repartition(cores, F.xxhash64("page_no")) if is_small_batch else pages
