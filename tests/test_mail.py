"""Test mail event ingestion, analytics and forecasts. All addresses, events and malformed pages are synthetic."""

import json
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martkeeper.plans.mail import (
    delivery,
    duckdb_sql,
    forecasts,
    load,
    marks,
    pages,
    queries,
)
from martkeeper.session import ARROW_BATCH_LIMIT
from martkeeper.sources import schemas
from martkeeper.sources.inputs import MAX_CONTROL_ROWS, read_table
from tests.support import (
    area_under_roc,
    assert_matches_sql,
    assert_rows_equal,
    fetch_sql_rows,
    stopped_at_publish,
    table,
    write_parquet,
    write_tables,
)


def second(epoch_seconds: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def item(id, timestamp=100, event="opened", **extra_fields) -> dict:
    return dict(id=id, event=event, timestamp=timestamp, **extra_fields)


def page(page_no: int, poll_id: int, *items, status=200, body=None) -> tuple:
    return (
        page_no,
        poll_id,
        second(1_000),
        status,
        body or json.dumps({"items": items}, ensure_ascii=False),
    )


def normalize_items(spark, *items):
    return pages.normalize_events(
        table(spark, schemas.MAIL_PAGES, [page(1, 1, *items)])
    ).orderBy("pos")


@pytest.fixture
def landed(tmp_path) -> str:
    """Write an events table with a high-water mark at second 100, plus overlapping, late and invalid polls."""
    stored_events = [
        dict(id=id, event="stored", event_time=second(ts))
        for id, ts in [("a", 50), ("a", 50), ("b", 100), ("b", 90)]
    ]
    landing_pages = [
        page(
            1, 1, item("late", 99.9), item("b", 100.5, "again"), item("c", 300, "first")
        ),
        page(2, 1, item("c", 200, "second"), item("c", 150, "last")),
        page(3, 2),
        page(4, 3, item("beside a lost page")),
        page(5, 3, status=None),
        page(
            6, 4, item("beside bad items"), None, item(7), {"id": "x"}, item("y", "100")
        ),
        page(7, 5, body='{"items": [{"id"'),
    ]
    return write_tables(
        tmp_path / "data", mail_events=stored_events, mail_pages=landing_pages
    )


EXPECTED_LOADED_EVENTS = [
    ("a", "stored"),
    ("a", "stored"),
    ("b", "again"),
    ("c", "last"),
]


def test_recipients_concatenate_strings_before_lists(spark):
    cases = {
        "a|b": dict(recipient=["b"], recipients="a"),
        "a|": dict(recipient="a", recipients=[]),
        "a|a|7": dict(recipient="a", message={"recipients": ["a", None, 7]}),
        "": dict(recipient={"address": "a"}, recipients=None),
    }
    events_df = normalize_items(
        spark, *(item("id", **fields) for fields in cases.values())
    )
    assert [row.recipient for row in events_df.collect()] == list(cases)


def test_normalizes_event_columns(spark):
    nested_item = item(
        "outer",
        1.9,
        None,
        url=5,
        client={"ip": "192.0.2.1"},
        envelope=None,
        message={"z": "é", "id": "inner"},
    )
    assert_rows_equal(
        normalize_items(
            spark, nested_item, item("plain", files=[{"url": "hidden"}])
        ).drop("page_no", "pos", "recipient"),
        [
            (
                "inner",
                None,
                None,
                "192.0.2.1",
                second(1),
                "null",
                '{"z": "\\u00e9", "id": "inner"}',
            ),
            ("plain", "opened", None, None, second(100), "{}", "{}"),
        ],
    )


def test_invalid_values_do_not_fail_load(spark):
    body = json.dumps(
        {"items": [item("half \ud83d"), item("far", 1e300), item("flag", True)]}
    )
    checked_df = pages.checked_items(
        table(spark, schemas.MAIL_PAGES, [page(1, 1, body=body)])
    )
    assert_rows_equal(
        checked_df.select("id", "reason"),
        [("half ?", None), ("far", "bad_timestamp"), ("flag", "bad_timestamp")],
    )


@pytest.mark.parametrize(
    "read",
    [pages.checked_items, pages.raw_items, pages.flattened_items, pages.path_counts],
)
def test_reading_pages_limits_arrow_batch_size(spark, read):
    session = spark.newSession()
    session.conf.unset(ARROW_BATCH_LIMIT)
    read(table(session, schemas.MAIL_PAGES, []))

    @F.arrow_udf("bigint")
    def get_batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.repeat(bodies.nbytes, len(bodies))

    bodies_df = session.range(200, numPartitions=1).selectExpr(
        "rpad(string(id), 100000) AS body"
    )
    assert bodies_df.select(F.max(get_batch_bytes("body"))).first()[0] < 9 << 20


def test_reading_pages_preserves_configured_arrow_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_LIMIT, "1m")
    pages.checked_items(table(session, schemas.MAIL_PAGES, []))
    assert session.conf.get(ARROW_BATCH_LIMIT) == "1m"


@pytest.mark.parametrize(
    "name",
    [
        "mail_event_backfill",
        "mail_late_event_audit",
        "mail_poll_summary",
        "mail_payload_schema_drift",
        "mail_load_rejects",
    ],
)
def test_query_matches_sql_on_invalid_polls(spark, landed, name):
    assert_matches_sql(
        getattr(queries, name)(spark, landed), getattr(duckdb_sql, name.upper()), landed
    )


def test_ingest_loads_only_valid_polls_from_existing_high_water_mark(spark, landed):
    store = load.EventStore(spark, landed)
    store.ingest(f"{landed}/mail_pages.parquet")

    assert_rows_equal(store.events.read().select("id", "event"), EXPECTED_LOADED_EVENTS)
    assert not store.staging.exists()
    item_errors = ["bad_id", "bad_timestamp", "no_event", "not_object"]
    assert_rows_equal(
        store.rejected_polls(),
        [(3, 1, ["bad_status"]), (4, 4, item_errors), (5, 1, ["bad_body"])],
    )
    raw_text = dict(store.quarantine.read().select("reason", "raw_text").collect())
    assert (raw_text["not_object"], raw_text["no_event"], raw_text["bad_body"]) == (
        "null",
        '{"id": "x"}',
        '{"items": [{"id"',
    )


@pytest.mark.parametrize("step", [1, 2, 3, 4, 5])
def test_ingest_recovers_from_interruption_at_every_step(spark, landed, tmp_path, step):
    root = str(tmp_path / "store")
    events_table = load.EventStore(spark, root).events.start_from(
        f"{landed}/mail_events.parquet"
    )
    initial_df = events_table.read().select("id", "event")
    with stopped_at_publish(step):
        load.EventStore(spark, root).ingest(f"{landed}/mail_pages.parquet")
    restarted = load.EventStore(spark, root)
    assert_rows_equal(
        restarted.events.read().select("id", "event"),
        EXPECTED_LOADED_EVENTS if step == 5 else initial_df,
    )

    restarted.ingest(f"{landed}/mail_pages.parquet")
    assert_rows_equal(
        restarted.events.read().select("id", "event"), EXPECTED_LOADED_EVENTS
    )


def test_incremental_load_reads_only_new_pages(spark, tmp_path):
    store = load.EventStore(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"
    first_page = page(
        1, 1, item("a", 300, "superseded"), item("a", 100, "final"), item("b", 200)
    )
    write_parquet(
        landing_dir / "1.parquet",
        schemas.MAIL_PAGES,
        [first_page, page(2, 2, status=500)],
    )
    store.ingest(str(landing_dir))
    store.compact()
    write_parquet(
        landing_dir / "2.parquet",
        schemas.MAIL_PAGES,
        [page(3, 3, None), page(4, 4, item("c", 200))],
    )
    for _ in range(2):
        store.ingest(str(landing_dir))
        assert_rows_equal(
            store.events.read().select("id", "event"),
            [("a", "final"), ("b", "opened"), ("c", "opened")],
        )
        assert_rows_equal(
            store.rejected_polls().select("poll_id", "rejects"), [(2, 1), (3, 1)]
        )


@pytest.fixture
def land_and_ingest(spark, tmp_path):
    """Provide a helper that lands pages as a new file, ingests them and returns the stored (id, event) pairs."""

    def run(*landing_pages, **options):
        write_parquet(
            tmp_path / "landing" / f"{landing_pages[0][0]}.parquet",
            schemas.MAIL_PAGES,
            landing_pages,
        )
        store = load.EventStore(spark, str(tmp_path / "store"))
        store.ingest(str(tmp_path / "landing"), **options)
        return sorted(map(tuple, store.events.read().select("id", "event").collect()))

    return run


def test_out_of_order_page_is_loaded(land_and_ingest):
    land_and_ingest(page(1, 1, item("a", 100)), page(5, 3, item("b", 200)))
    stored_events = land_and_ingest(
        page(3, 2, item("late page", 300), item("before the mark", 199))
    )
    assert [id for id, _ in stored_events] == ["a", "b", "late page"]


def test_rejected_poll_stays_excluded_and_incomplete_poll_can_be_deferred(
    land_and_ingest,
):
    assert land_and_ingest(page(5, 3, status=500)) == []
    landing_pages = page(6, 3, item("a", 900)), page(7, 4, item("b", 900))
    assert land_and_ingest(*landing_pages, hold_back=F.expr("first_page = 7")) == []
    assert land_and_ingest(page(8, 4, status=500), page(9, 5, item("c", 100))) == [
        ("c", "opened")
    ]


def test_ingest_handles_extreme_timestamps_and_deeply_nested_json(
    spark, land_and_ingest, tmp_path
):
    nested_json = (
        '{"id": "outer", "timestamp": 1710720000000, "x": '
        + '{"x": ' * 30_000
        + '{"event": "deep"}'
        + "}" * 30_001
    )
    assert land_and_ingest(page(1, 1, body=f'{{"items": [{nested_json}]}}')) == [
        ("outer", "deep")
    ]
    assert (
        len(
            land_and_ingest(
                page(2, 2, item("last", 9_223_372_036_854.5), item("first", -9e12))
            )
        )
        == 2
    )
    high_water_mark_df = load.get_high_water_mark(
        read_table(spark, f"{tmp_path}/store", "mail_events")
    )
    assert_rows_equal(
        high_water_mark_df.selectExpr("year(mark)", "cursor"),
        [(294_247, "Sun, 10 Jan 294247 04:00:54 -0000")],
    )


@pytest.mark.parametrize("polls_per_run", [40, 13])
def test_batched_ingest_by_poll_matches_sequential_loads(
    land_and_ingest, polls_per_run
):
    rng, expected_by_id, polls = random.Random(1), {}, []
    for poll_index in range(39):
        timestamps = [4 * poll_index + rng.randrange(14) for _ in range(6)]
        items = [
            item(f"{rng.choice('abcd')}{poll_index // 2}", ts, f"{poll_index}.{n}")
            for n, ts in enumerate(timestamps)
        ]
        is_rejected = poll_index % 9 == 5
        chunks = items[:3], items[3:] + [None] * is_rejected
        polls.append(
            [
                page(2 * poll_index + n, 99 - poll_index, *chunk)
                for n, chunk in enumerate(chunks)
            ]
        )
        high_water_mark = max(
            (event["timestamp"] for event in expected_by_id.values()), default=0
        )
        expected_by_id |= {
            event["id"]: event
            for event in items
            if event["timestamp"] >= high_water_mark and not is_rejected
        }
    for start in range(0, len(polls), polls_per_run):
        stored_events = land_and_ingest(
            *sum(polls[start : start + polls_per_run], []), by_poll=True
        )
    assert stored_events == sorted(
        (id, event["event"]) for id, event in expected_by_id.items()
    )


def test_duplicate_before_high_water_mark_can_affect_deduplication_in_next_poll(
    land_and_ingest, many_partitions, monkeypatch
):
    monkeypatch.setattr(marks, "_MAX_BROADCAST_MARKS", 0)
    stored_events = land_and_ingest(
        page(1, 9, item("a", 900, "superseded"), item("a", 100, "kept")),
        page(2, 8, item("b", 300, "kept"), item("b", 99, "too old")),
        page(3, 7, item("c", 500, "kept"), item("c", 299, "too old")),
        page(4, 6, item("d", 700, "superseded"), item("d", 500, "kept")),
        page(5, 5, item("too old", 499), item("e", 500, "kept")),
        by_poll=True,
    )
    assert stored_events == [(id, "kept") for id in "abcde"]


@pytest.fixture
def backlog(spark, tmp_path) -> str:
    """Write more polls than the driver's collect limit.

    Poll n contains event n, with timestamp n if n is even and 0 otherwise. Poll 2 has an error status.
    """
    event_expr = "named_struct('id', string(id), 'event', 'opened', 'timestamp', IF(id % 2 = 0, id, 0))"
    spark.range(MAX_CONTROL_ROWS + 10).selectExpr(
        "id AS page_no",
        "id AS poll_id",
        "TIMESTAMP_NTZ '2024-03-01' AS fetched_at",
        "IF(id = 2, 500, 200) AS status",
        f"to_json(named_struct('items', array({event_expr}))) AS body",
    ).write.parquet(str(tmp_path / "backlog"))
    return str(tmp_path / "backlog")


def test_high_water_mark_advances_through_large_backlog(
    spark, backlog, tmp_path, many_partitions
):
    store = load.EventStore(spark, str(tmp_path / "store"))
    store.ingest(backlog, by_poll=True)
    loaded_poll_ids = (
        store.events.read().select("poll_id").toArrow()["poll_id"].to_pylist()
    )
    assert sorted(loaded_poll_ids) == [0, 1, 3, *range(4, MAX_CONTROL_ROWS + 10, 2)]


def test_single_load_ingests_large_backlog(spark, backlog, tmp_path, caplog):
    store = load.EventStore(spark, str(tmp_path / "store"))
    store.ingest(backlog)
    loaded_poll_ids = (
        store.events.read().select("poll_id").toArrow()["poll_id"].to_pylist()
    )
    assert sorted(loaded_poll_ids) == [0, 1, *range(3, MAX_CONTROL_ROWS + 10)]
    assert "poll 2 is not loaded: ['bad_status']" in caplog.text


def test_ingest_by_poll_matches_reference_on_sample_data(spark, sample):
    rejected_poll_ids = {
        poll_id
        for _, _, poll_id, _ in fetch_sql_rows(duckdb_sql.MAIL_LOAD_REJECTS, sample)
    }
    ordered_events_sql = f"""SELECT events.* EXCLUDE (page_no, pos), poll_id FROM ({duckdb_sql.MAIL_EVENT_NORMALIZE}) events
                  JOIN (SELECT *, min(page_no) OVER (PARTITION BY poll_id) AS turn FROM mail_pages) USING (page_no)
                  ORDER BY turn, page_no, pos"""
    expected = fetch_sql_rows("SELECT *, NULL FROM mail_events", sample)
    for poll_id, events in groupby(
        fetch_sql_rows(ordered_events_sql, sample), key=lambda event: event[-1]
    ):
        high_water_mark = max(event[5] for event in expected)
        batch = {
            event[0]: event
            for event in events
            if event[5] >= high_water_mark and poll_id not in rejected_poll_ids
        }
        expected = [
            *(event for event in expected if event[0] not in batch),
            *batch.values(),
        ]
    assert_rows_equal(queries.mail_event_ingest_by_poll(spark, sample), expected)


def test_ingest_into_empty_table_accepts_all_timestamps(spark, landed, tmp_path):
    store = load.EventStore(spark, str(tmp_path / "store"))
    store.ingest(f"{landed}/mail_pages.parquet")
    assert_rows_equal(store.events.read().select("id"), [("late",), ("b",), ("c",)])


def test_backfill_and_compaction_are_idempotent(spark, landed, tmp_path):
    store = load.EventStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        store.backfill(f"{landed}/mail_pages.parquet")
        assert store.events.read().where("id = 'c'").count() == 3
    assert_rows_equal(
        store.compact().where("id = 'c'").select("event", "copies"), [("first", 3)]
    )
    compacted_df = store.events.read()
    assert_rows_equal(
        store.compact().drop("copies"), compacted_df.select(*pages.EVENT_COLUMNS)
    )
    assert_rows_equal(store.events.read(), compacted_df)
    assert (
        read_table(spark, str(tmp_path / "store"), "mail_events").columns
        == pages.EVENT_COLUMNS
    )


def test_compaction_breaks_ties_lexicographically_with_nulls_last(spark):
    versions = [(None, "a"), ("b", None), ("b", "z"), ("c", "a")]
    events_df = table(
        spark,
        schemas.MAIL_EVENTS,
        [dict(id="x", event=e, url=u, event_time=second(1)) for e, u in versions],
    )
    assert_rows_equal(
        load.deduplicate_events(events_df).select("event", "url", "copies"),
        [("b", "z", 4)],
    )


def test_keyset_page_has_next_cursor_only_when_full(spark):
    events_df = table(
        spark,
        "id string, event_time timestamp_ntz",
        [(id, second(ts)) for id, ts in zip("dcba", (0, 1, 1, 2))],
    )
    full_page_df = load.get_keyset_page(events_df, second(1), size=2).drop("event_time")
    assert_rows_equal(
        full_page_df,
        [
            (0, "b", "Thu, 01 Jan 1970 00:00:01 -0000"),
            (1, "c", "Thu, 01 Jan 1970 00:00:01 -0000"),
        ],
    )
    assert_rows_equal(
        load.get_keyset_page(events_df, second(2), size=2), [(0, "a", second(2), None)]
    )


@pytest.fixture
def crowd(spark):
    """Build events with far more distinct addresses than a sketch can count exactly.

    The events cover nine days with a gap and include a few heavy hitters.
    """
    recipient_expr = """CASE WHEN id % 3 = 0 THEN ' Loop@Hub.example|x' WHEN id % 100 = 1 THEN 'no-domain'
                        WHEN id % 200 = 2 THEN 'light@light.example' ELSE concat(id % 90001, '@', id % 90001) END"""
    time_expr = "CAST(DATE '2024-03-01' + int(IF(id % 10 = 4, 5, id % 10)) AS timestamp_ntz) AS event_time"
    return spark.range(300_000, numPartitions=4).selectExpr(
        f"{recipient_expr} AS recipient", "'delivered' AS event", time_expr
    )


def test_finds_heavy_hitter_addresses_and_domains(crowd):
    exact_counts = {
        ("address", "loop@hub.example"): 100_000,
        ("domain", "hub.example"): 100_000,
        ("address", "no-domain"): 2_000,
    }
    estimated_counts = {
        (kind, name): count
        for kind, name, count in delivery.find_heavy_hitters(crowd).collect()
    }
    assert estimated_counts == pytest.approx(exact_counts, abs=100)


def test_recipient_reach_approximates_distinct_counts(crowd):
    recipients_by_day = {
        event_time.date(): set(recipients)
        for event_time, recipients in crowd.groupBy("event_time")
        .agg({"recipient": "collect_set"})
        .collect()
    }
    estimates = delivery.estimate_recipient_reach(crowd).collect()
    assert {day for day, _, _ in estimates} == set(recipients_by_day)
    for day, daily, weekly in estimates:
        weekly_recipients = set().union(
            *(
                recipients
                for other_day, recipients in recipients_by_day.items()
                if 0 <= (day - other_day).days < 7
            )
        )
        assert (daily, weekly) == pytest.approx(
            (len(recipients_by_day[day]), len(weekly_recipients)), rel=0.03
        )


def test_open_model_outperforms_sender_open_rate_baseline(spark, sample):
    messages = fetch_sql_rows(
        f"""SELECT message_id, address, min(sender) FILTER (event = 'accepted'),
                   min(event_time) FILTER (event = 'accepted') < '2024-03-11' AS past,
                   min(event_time) FILTER (event = 'opened')
            FROM ({duckdb_sql.ADDRESSED_EVENTS}) WHERE message_id IS NOT NULL GROUP BY 1, 2 HAVING past IS NOT NULL""",
        sample,
    )
    sent_counts = Counter(sender for _, _, sender, is_train, _ in messages if is_train)
    open_counts = Counter(
        sender
        for _, _, sender, is_train, opened_at in messages
        if is_train and opened_at and opened_at < datetime(2024, 3, 11)
    )
    baseline = {
        (id, address): (
            opened_at is not None,
            open_counts[sender] / sent_counts[sender],
        )
        for id, address, sender, is_train, opened_at in messages
        if not is_train
    }

    predictions = queries.mail_open_model(spark, sample).collect()
    assert {row[:2]: row.opened for row in predictions} == {
        key: label for key, (label, _) in baseline.items()
    }
    assert all(0 < row.score < 1 for row in predictions)
    assert area_under_roc(*zip(*(row[2:] for row in predictions))) > area_under_roc(
        *zip(*baseline.values())
    )


def test_volume_forecast_outperforms_seasonal_naive_baseline(spark, sample):
    sql = "SELECT event, date_trunc('hour', event_time), count(DISTINCT id) FROM mail_events GROUP BY ALL"
    volumes = Counter(
        {(event, hour): count for event, hour, count in fetch_sql_rows(sql, sample)}
    )
    forecast = queries.mail_volume_forecast(spark, sample).collect()
    assert len({row[:2] for row in forecast}) == len(forecast) == 840
    assert all(
        actual == volumes[event, hour] and expected >= 0
        for event, hour, actual, expected in forecast
    )
    baseline_mae = mean(
        abs(actual - volumes[event, hour - timedelta(weeks=1)])
        for event, hour, actual, _ in forecast
    )
    assert (
        mean(abs(actual - expected) for _, _, actual, expected in forecast)
        < 0.9 * baseline_mae
    )


def test_volume_forecast_uses_full_history(spark):
    cutoff = datetime(2024, 3, 11)
    hours_df = spark.range(-20 * 168, -10 * 168).selectExpr(
        "string(id) AS id", "'opened' AS event", "int(id) AS hour"
    )
    events_df = hours_df.withColumn(
        "event_time", F.expr(f"timestampadd(HOUR, hour, TIMESTAMP_NTZ '{cutoff}')")
    )
    assert_rows_equal(
        forecasts.forecast_event_volume(events_df, cutoff, ["opened"]).select(
            "actual", "expected"
        ),
        [(0, 0.5)] * 168,
    )


def test_forecasts_do_not_leak_data_after_cutoff(spark, sample):
    events_df = read_table(spark, sample, "mail_events")
    cutoff = date(2024, 3, 11)
    censored_df = events_df.where("event_time < '2024-03-11' OR event = 'accepted'")
    assert_rows_equal(
        *(
            forecasts.predict_open_probability(df, cutoff).drop("opened")
            for df in (events_df, censored_df)
        )
    )
    assert_rows_equal(
        *(
            forecasts.forecast_event_volume(df, cutoff, ["opened"]).drop("actual")
            for df in (events_df, censored_df)
        )
    )
