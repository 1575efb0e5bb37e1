"""Test reports against manually calculated expected rows. All addresses and events are synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest

from martkeeper.plans.mail import delivery
from martkeeper.plans.quality.profiling import profile_candidate_keys
from martkeeper.plans.runs import durations, history
from martkeeper.sources import schemas
from tests.support import assert_rows_equal, table

SUNDAY, MONDAY, TUESDAY = (datetime(2024, 3, day) for day in (3, 4, 5))


@pytest.fixture(scope="module")
def events(spark):
    def event(
        event_id,
        event_type,
        timestamp,
        message_id="m",
        recipient=" A@x.example|b@y.example",
        sender=None,
        url=None,
    ) -> tuple:
        message = json.dumps({"headers": {"message-id": message_id}})
        return (
            event_id,
            event_type,
            recipient,
            url,
            None,
            timestamp,
            json.dumps({"sender": sender}),
            message,
        )

    rows = [
        event("1", "accepted", MONDAY, sender="news"),
        event("2", "accepted", SUNDAY, sender=5),
        *[event("3", "failed", SUNDAY)] * 2,
        event("4", "delivered", MONDAY),
        event("5", "opened", TUESDAY),
        *[event("6", "clicked", TUESDAY, url="https://x.example/b?from=mail")] * 2,
        event("7", "accepted", SUNDAY, "n", sender=True),
        event("8", "rejected", SUNDAY, "n"),
        event("9", "complained", MONDAY, recipient="c@z.example"),
        event("10", "clicked", TUESDAY, None, url="https://x.example/c#top"),
        event("11", "clicked", TUESDAY, None, url="https://x.example/c"),
        event("12", "clicked", TUESDAY, recipient="", url="https://x.example/a"),
        *(
            event("13", "accepted", MONDAY, non_string_id)
            for non_string_id in (7, True, {"a": 1}, ["m"])
        ),
    ]
    return table(spark, schemas.MAIL_EVENTS, rows)


def test_message_lifecycle(events):
    assert_rows_equal(
        delivery.build_message_lifecycle(events),
        [
            ("m", "a@x.example", SUNDAY, MONDAY, TUESDAY, TUESDAY, 1, "delivered"),
            ("n", "a@x.example", SUNDAY, None, None, None, 1, "failed"),
            ("m", "c@z.example", None, None, None, None, 0, "unknown"),
        ],
    )


def test_daily_funnel(events):
    expected = [
        (SUNDAY.date(), "news", 1, 1, 1, 1, 1.0),
        (SUNDAY.date(), None, 1, 0, 0, 0, 0.0),
    ]
    assert_rows_equal(delivery.compute_daily_funnel(events), expected)


def test_domain_deliverability(events):
    assert_rows_equal(
        delivery.compute_domain_deliverability(events),
        [
            ("x.example", date(2024, 2, 26), 0, 1, 0, 1.0),
            ("x.example", MONDAY.date(), 1, 0, 0, 0.0),
            ("z.example", MONDAY.date(), 0, 0, 1, None),
        ],
    )


def test_top_links(events):
    expected = [
        (TUESDAY.date(), 1, "https://x.example/c", 2),
        (TUESDAY.date(), 2, "https://x.example/a", 1),
    ]
    assert_rows_equal(delivery.get_top_links(events, places=2), expected)


def test_profile_candidate_keys(spark):
    df = table(
        spark,
        "a int, b string",
        [(1, "x"), (1, "x"), (1, "X"), (None, None), (None, "x")],
    )
    assert_rows_equal(
        profile_candidate_keys(df, ["a", "b"]),
        [("a", 2, 2, 3), ("b", 3, 1, 2), ("a|b", 4, 1, 1)],
    )


def test_daily_reliability(spark):
    run_specs = {
        "slow": ("success", 1_200),
        "quick": ("failed", 0.5),
        "backwards": ("failed", -1),
    }
    run_rows = [
        (
            "load",
            run_id,
            state,
            MONDAY,
            MONDAY,
            MONDAY + timedelta(seconds=seconds),
            None,
        )
        for run_id, (state, seconds) in run_specs.items()
    ]
    task_rows = [
        dict(dag_id="load", run_id=run_id, task_id="t", state="failed", try_number=2)
        for run_id in ("quick", "gone")
    ]
    report_df = history.compute_daily_reliability(
        table(
            spark,
            schemas.DAG_RUNS,
            [*run_rows, ("load", "queued", "queued", TUESDAY, None, None, True)],
        ),
        table(spark, schemas.TASK_RUNS, task_rows * 2),
        timedelta(minutes=20),
    )
    assert_rows_equal(
        report_df,
        [
            ("load", MONDAY.date(), 3, 2, 1, 600.25, 1, 1),
            ("load", TUESDAY.date(), 1, 0, 0, None, 0, 0),
        ],
    )


def test_duration_outliers(spark):
    # The median is 11 and the median absolute deviation (MAD) is 1, so the outlier threshold is 16.
    base_durations = [10, 10, 10, 11, 11, 11, 12, 12, 16, 16.5]
    durations_by_task = {
        "varied": base_durations,
        "too few": base_durations[1:],
        "constant": [5] * 9 + [99],
    }
    task_rows = [
        (
            "d",
            str(run_index),
            task_id,
            0,
            "success",
            1,
            MONDAY,
            MONDAY,
            MONDAY + timedelta(seconds=seconds),
            None,
        )
        for task_id, task_durations in durations_by_task.items()
        for run_index, seconds in enumerate(task_durations)
    ]
    outliers_df = durations.find_duration_outliers(
        table(spark, schemas.TASK_RUNS, task_rows * 2)
    )
    assert_rows_equal(outliers_df, [("d", "9", "varied", 16.5, 11.0, 1.0)])


@pytest.mark.parametrize("gathered_runs", [5, 100])
def test_duration_outliers_with_nulls_duplicates_and_negative_durations(
    spark, monkeypatch, gathered_runs
):
    monkeypatch.setattr(durations, "MAX_GATHERED_RUNS", gathered_runs)

    def make_task_run_row(dag_id, run_id, seconds):
        end_time = None if seconds is None else MONDAY + timedelta(seconds=seconds)
        return dag_id, run_id, "load", 0, "success", 1, MONDAY, MONDAY, end_time, None

    # Run "a" has two distinct durations, and both are counted. The median is 11 and the MAD is 1.
    run_durations = [
        *zip("abcdefgha", [10, 10, 10, 11, 11, 11, 12, 12, 17]),
        (None, 18),
        ("open", None),
        ("back", -1),
    ]
    task_rows = [
        make_task_run_row(dag_id, *run_duration)
        for dag_id in ("d", None)
        for run_duration in run_durations
    ]
    tasks_df = table(spark, schemas.TASK_RUNS, task_rows * 2)
    expected = [
        ("d", "a", "load", 17.0, 11.0, 1.0),
        ("d", None, "load", 18.0, 11.0, 1.0),
    ]
    assert_rows_equal(durations.find_duration_outliers(tasks_df), expected)
    assert durations.find_duration_outliers(tasks_df, deviations=-2).count() == 10
    assert durations.find_duration_outliers(tasks_df.limit(0)).isEmpty()
