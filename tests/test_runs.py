import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from martkeeper.plans.defaults import NOW, OVERDUE_AFTER
from martkeeper.plans.runs import duckdb_sql, durations, history, queries
from martkeeper.sources import schemas
from martkeeper.sources.inputs import read_table
from tests.support import area_under_roc, assert_rows_equal, fetch_sql_rows, table

ONE_MICROSECOND = timedelta(microseconds=1)


def run(
    run_id: str, start_date, end_date=None, state="running", is_paused=False
) -> dict:
    return dict(
        dag_id="load",
        run_id=run_id,
        state=state,
        start_date=start_date,
        end_date=end_date,
        is_paused=is_paused,
    )


def make_task_run(
    run_id: str, task_id="copy", execution_date=NOW, **extra_fields
) -> dict:
    return dict(
        dag_id="load",
        run_id=run_id,
        task_id=task_id,
        execution_date=execution_date,
        **extra_fields,
    )


def test_overdue_history_counts_checks_within_each_overdue_period(spark):
    def make_timestamp(hour, minute=0):
        return datetime(2024, 4, 1, hour, minute)

    runs = [
        run("on the hour", make_timestamp(8, 40), make_timestamp(11)),
        run("between", make_timestamp(9), make_timestamp(9, 50)),
        run("open", make_timestamp(10, 41)),
    ]
    runs += [
        run("just in time", make_timestamp(9), make_timestamp(9, 20)),
        run("lost", make_timestamp(1), state="failed"),
        run("ends later", make_timestamp(11), make_timestamp(15)),
    ]
    overdue_df = history.compute_overdue_history(
        table(spark, schemas.DAG_RUNS, runs), NOW, OVERDUE_AFTER, timedelta(hours=1)
    )
    expected = [
        ("on the hour", 2, make_timestamp(9), make_timestamp(10)),
        ("between", 0, None, None),
        ("open", 1, NOW, NOW),
    ]
    assert_rows_equal(
        overdue_df.drop("dag_id"), [*expected, ("ends later", 1, NOW, NOW)]
    )


def test_failure_streaks_ignore_states_other_than_success_and_failed(
    spark, many_partitions
):
    states = ["success", "failed", "skipped", "failed", "success", "success", "failed"]
    days = [datetime(2024, 1, 1 + offset) for offset in range(len(states))]
    tasks = [
        make_task_run(f"r{day.day}", execution_date=day, state=state)
        for day, state in zip(days, states)
    ]
    streaks_df = history.find_failure_streaks(
        table(spark, schemas.TASK_RUNS, tasks * 2)
    ).drop("dag_id", "task_id")
    assert_rows_equal(
        streaks_df,
        [("r2", 2, days[1], days[3], days[4]), ("r7", 1, days[6], days[6], None)],
    )


def test_peak_concurrency_counts_task_on_every_day_it_spans(spark):
    def make_timestamp(day, hour=0):
        return datetime(2024, 3, day, hour)

    intervals = [
        (make_timestamp(8, 23), make_timestamp(11)),
        (make_timestamp(10, 1), make_timestamp(10, 2)),
        (make_timestamp(10, 2), make_timestamp(10, 3)),
        (make_timestamp(20), make_timestamp(19)),
        (make_timestamp(20), None),
    ]
    tasks = [
        make_task_run(str(i), start_date=start, end_date=end)
        for i, (start, end) in enumerate(intervals)
    ]
    peaks_df = history.compute_peak_concurrency(
        table(spark, schemas.TASK_RUNS, tasks * 2)
    )
    assert_rows_equal(
        peaks_df,
        [
            (peak_time.date(), concurrency, peak_time)
            for peak_time, concurrency in [
                (make_timestamp(8, 23), 1),
                (make_timestamp(9), 1),
                (make_timestamp(10, 1), 2),
            ]
        ],
    )


def test_duration_quantile_rank_error_is_within_one_percent(spark, sample):
    durations_by_task = defaultdict(list)
    for dag_id, _, task_id, seconds in fetch_sql_rows(
        duckdb_sql.TASK_DURATIONS, sample
    ):
        durations_by_task[dag_id, task_id].append(seconds)
    for dag_id, task_id, count, *estimates in queries.approx_task_duration_quantiles(
        spark, sample
    ).collect():
        sorted_durations = sorted(durations_by_task.pop((dag_id, task_id)))
        assert count == len(sorted_durations)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )
    assert not durations_by_task


def test_overdue_risk_auc_exceeds_historical_rate_baseline(spark, sample):
    overdue_rate_by_dag = dict(
        fetch_sql_rows(
            """SELECT dag_id, avg((end_date - start_date >= INTERVAL 20 MINUTE)::INT) FROM dag_runs
               WHERE end_date >= start_date AND end_date < '2024-03-18' GROUP BY ROLLUP (dag_id)""",
            sample,
        )
    )
    dag_ids, _, labels, risk_scores = zip(
        *queries.run_overdue_risk_model(spark, sample).collect()
    )
    assert all(0 < score < 1 for score in risk_scores)
    baseline_scores = [
        overdue_rate_by_dag.get(dag_id, overdue_rate_by_dag[None]) for dag_id in dag_ids
    ]
    assert area_under_roc(labels, risk_scores) > area_under_roc(labels, baseline_scores)


def test_overdue_risk_with_no_overdue_runs_in_training_data(spark):
    runs = [
        run("past", datetime(2024, 1, 1), datetime(2024, 1, 1)),
        run("later", NOW, NOW + OVERDUE_AFTER),
    ]
    predictions_df = durations.predict_overdue_risk(
        table(spark, schemas.DAG_RUNS, runs), date(2024, 2, 1), OVERDUE_AFTER
    )
    assert_rows_equal(predictions_df, [("load", "later", True, 1 / 3)])
