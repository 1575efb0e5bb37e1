"""Streaming job tests. Each `deliver` call starts a new run, so every test also covers restarts. All rows are synthetic."""

import re
import threading
import time
from datetime import datetime, timedelta

import pytest

from martkeeper.plans.defaults import SHOP_ORIGIN
from martkeeper.plans.mail.load import EventStore
from martkeeper.sources import schemas
from martkeeper.sources.inputs import read_landing_stream
from martkeeper.sources.published import Table
from martkeeper.streaming import loads, mail_monitors
from tests.support import assert_rows_equal, stopped_at_publish, table, write_parquet
from tests.test_mail import item, page, second
from tests.test_products import make_product_html


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes each batch to a landing file, then runs a job with one file per micro-batch."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_batches_and_run(job, schema, *batches):
        for rows in batches:
            write_parquet(
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
                schema,
                rows,
            )
        return job(
            read_landing_stream(spark, str(landing_dir), schema, files_per_batch=1),
            str(tmp_path / "root"),
        )

    return write_batches_and_run


def at_minute(minutes: float) -> datetime:
    return datetime(2024, 3, 10, 2) + timedelta(minutes=minutes)


def make_event(
    event_id: str, event_type: str | None, minute: float, message_id="m", **overrides
) -> dict:
    message = f'{{"headers": {{"message-id": "{message_id}"}}}}'
    return (
        dict(
            id=event_id,
            event=event_type,
            event_time=at_minute(minute),
            message=message,
            recipient="A@x.example",
        )
        | overrides
    )


def test_event_upsert_keeps_latest_page_regardless_of_arrival_order(
    spark, deliver, tmp_path
):
    existing_rows = [
        dict(id=event_id, event="stored", event_time=second(500))
        for event_id in ("a", "a", "b", "b")
    ]
    Table(spark, f"{tmp_path}/root/mail_events").replace(
        table(spark, schemas.MAIL_EVENTS, existing_rows)
    )
    job = loads.upsert_events, schemas.MAIL_PAGES

    deliver(
        *job,
        [page(5, 1, item("b", 1, "early"), item("b", 1, "page 5"), None)],
        [page(6, 1, status=502)],
    )
    events_table = deliver(
        *job,
        [page(2, 1, item("b", 900, "page 2"), item("c", 1, "page 2"))],
        [page(7, 1, item("c", 1, "page 7"))],
    )
    expected = [("a", "stored"), ("a", "stored"), ("b", "page 5"), ("c", "page 7")]
    assert_rows_equal(events_table.read().select("id", "event"), expected)

    files = events_table.read().inputFiles()
    assert deliver(*job).read().inputFiles() == files
    quarantine_df = Table(spark, f"{tmp_path}/root/mail_quarantine").read()
    assert_rows_equal(
        quarantine_df.select("page_no", "pos", "reason"),
        [(5, 2, "not_object"), (6, None, "bad_status")],
    )


def test_event_upsert_keeps_latest_page_after_compaction(spark, deliver, tmp_path):
    job = loads.upsert_events, schemas.MAIL_PAGES
    deliver(*job, [page(5, 1, item("a", 1, "page 5"))])
    EventStore(spark, f"{tmp_path}/root").compact()
    assert_rows_equal(
        deliver(*job, [page(2, 1, item("a", 1, "page 2"))]).read().select("event"),
        [("page 5",)],
    )


def test_product_upsert_preserves_fields_missing_from_newer_page(deliver):
    def make_fetch_batch(seq: int, html: str) -> list[dict]:
        return [dict(seq=seq, url=f"{SHOP_ORIGIN}/product/p/", status=200, html=html)]

    job = loads.upsert_products, schemas.SITE_FETCHES
    deliver(
        *job,
        make_fetch_batch(3, make_product_html("", "on request")),
        make_fetch_batch(1, make_product_html("Old", 1, ["a"], Type="Saw")),
    )
    products_df = deliver(
        *job, make_fetch_batch(2, make_product_html("New", 2, Size="L"))
    ).read()
    assert_rows_equal(
        products_df.select("name", "price", "price_raw", "images", "parameters"),
        [("New", None, "on request", ["a"], [])],
    )


def test_window_counts_include_late_events_and_ignore_duplicates(deliver):
    job = mail_monitors.count_by_window, schemas.MAIL_EVENTS
    deliver(
        *job,
        [make_event("a", "opened", 29.99), make_event("z", "opened", 100_020)],
        [make_event("a", "opened", 30)],
    )
    counts_df = deliver(
        *job,
        [
            make_event("a", "opened", 1),
            make_event("b", "opened", 0),
            make_event("c", None, 0),
        ],
    ).read()
    expected = [
        (0, "opened", 2),
        (0, None, 1),
        (30, "opened", 1),
        (100_020, "opened", 1),
    ]
    assert_rows_equal(
        counts_df,
        [
            (at_minute(start), event_type, count)
            for start, event_type, count in expected
        ],
    )


def test_late_arriving_delivery_event_retracts_undelivered_alert(deliver):
    job = mail_monitors.watch_undelivered, schemas.MAIL_EVENTS
    accepted_events = [
        make_event(message_id, "accepted", 0, message_id)
        for message_id in ("lost", "slow", "timely")
    ]
    assert (
        deliver(*job, [*accepted_events, make_event("tick", "opened", 30)])
        .read()
        .isEmpty()
    )
    assert (
        deliver(*job, [make_event("tick", None, 31, recipient=None)]).read().count()
        == 3
    )
    alerts_df = deliver(
        *job,
        [
            make_event("1", "delivered", 30, "timely"),
            make_event("2", "delivered", 30.5, "slow"),
        ],
    ).read()
    assert_rows_equal(
        alerts_df.select("message_id", "delivered_at"),
        [("lost", None), ("slow", at_minute(30.5))],
    )


@pytest.mark.parametrize("step", [2, 3])
def test_pending_messages_are_recovered_after_crash_between_table_commits(
    spark, deliver, tmp_path, step
):
    job = mail_monitors.watch_undelivered, schemas.MAIL_EVENTS
    with stopped_at_publish(step):
        deliver(
            *job,
            [
                make_event("1", "accepted", 0, "lost"),
                make_event("2", "accepted", 20, "recent"),
            ],
        )
    assert_rows_equal(
        deliver(*job, [make_event("tick", "opened", 31)]).read().select("message_id"),
        [("lost",)],
    )
    assert_rows_equal(
        Table(spark, f"{tmp_path}/root/waiting").read().select("message_id"),
        [("recent",)],
    )


def test_engagement_event_rewrites_only_adjacent_sessions(spark, deliver, tmp_path):
    job = mail_monitors.track_sessions, schemas.MAIL_EVENTS
    deliver(*job, [make_event(str(i), "opened", 200 * i) for i in range(50)])
    assert deliver(*job, [make_event("late", "clicked", 410)]).read().count() == 50
    assert (
        spark.read.option("recursiveFileLookup", True)
        .parquet(f"{tmp_path}/root/sessions/data")
        .count()
        == 51
    )


def test_late_engagement_event_merges_two_sessions(deliver):
    job = mail_monitors.track_sessions, schemas.MAIL_EVENTS
    first_batch = [
        make_event("a", "opened", 0),
        make_event("b", "clicked", 60),
        make_event("c", "opened", 90.01),
        make_event("d", "failed", 30),
    ]
    assert deliver(*job, first_batch, first_batch).read().count() == 3
    deliver(*job, [make_event("e", "opened", 30)])
    sessions_df = (
        deliver(*job, [make_event("f", "opened", 1), make_event("g", "clicked", 59)])
        .read()
        .drop("address")
    )
    assert_rows_equal(
        sessions_df,
        [
            (at_minute(0), at_minute(60), 3, 2),
            (at_minute(90.01), at_minute(90.01), 1, 0),
        ],
    )


@pytest.mark.parametrize("step", [1, 2])
def test_duplicates_are_counted_once_after_crash_between_table_commits(deliver, step):
    job = mail_monitors.watch_duplicates, schemas.MAIL_EVENTS
    deliver(
        *job,
        [
            make_event(event_id, "opened", 0)
            for event_id in ("single", "copy", "text", "time")
        ],
    )
    with stopped_at_publish(step):
        deliver(
            *job,
            [
                make_event("copy", "opened", 0),
                make_event("text", "opened", 0, url=""),
                make_event("time", "opened", 1e-7),
            ],
        )
    violations_df = deliver(*job).read().select("id", "copies", "conflicting")
    assert_rows_equal(
        violations_df, [("copy", 2, False), ("text", 2, True), ("time", 2, True)]
    )
