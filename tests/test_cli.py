import json

import pytest

from martkeeper import cli
from martkeeper.plans.mail.duckdb_sql import MAIL_EVENT_INGEST, MAIL_LOAD_REJECTS
from martkeeper.sources import schemas
from martkeeper.sources.exports import read_delimited
from martkeeper.sources.published import Table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    fetch_sql_rows,
    write_parquet,
    write_tables,
)


@pytest.fixture
def command(spark, sample, tmp_path):
    """Return a CLI runner that replaces DATA with the sample directory and OUT with a temporary directory."""

    def run(line: str) -> int:
        return cli.main(
            [
                arg.replace("OUT", str(tmp_path)).replace("DATA", sample)
                for arg in line.split()
            ],
            spark,
        )

    return run


@pytest.mark.parametrize(
    ("mart", "status"),
    [("ORDERS", cli.OK), ("LINEITEM", cli.CHECK_FAILED), ("orders", cli.MISCONFIGURED)],
)
def test_check_marts_exit_code_reflects_result(command, mart, status):
    output_args = "--target OUT/details --outbox OUT/outbox"
    assert (
        command(f"check-marts --data DATA {output_args} --mart {mart} --now 2024-04-01")
        == status
    )


def test_check_results_are_stored_by_date_and_show_recovery(spark, command, tmp_path):
    rule = dict(entry_no=1, kind="keys", name="EMPLOYEES", ids="employee_id")
    source = dict(
        entry_no=2,
        kind="source",
        name="employees.sql",
        sql_text="SELECT no_such_column FROM employees",
    )
    owners = [
        (2, "EMPLOYEES", "people"),
        (1, "EMPLOYEES", "former"),
        (3, "employees", "other"),
    ]
    for day, row_count in [(1, 2), (3, 2), (3, 1), (3, 1), (4, 1)]:
        employees = [{"employee_id": 1}] * row_count
        write_tables(
            tmp_path / "data",
            check_config=[rule, source],
            employees=employees,
            mart_owners=owners,
        )
        command(
            f"check-marts --data OUT/data --target OUT/d --outbox OUT/o --verdicts OUT/v --now 2024-01-0{day}"
        )

    history_df = (
        Table(spark, f"{tmp_path}/v")
        .read()
        .selectExpr("day(check_date)", "violations", "status", "team")
    )
    expected = [
        (1, 1, "failing"),
        (3, 0, "recovered"),
        (4, 0, "clean"),
        *((day, None, "unknown") for day in (1, 3, 4)),
    ]
    assert_rows_equal(history_df, [(*row, "people") for row in expected])


def test_run_assertions_fails_if_any_assertion_fails(command, tmp_path):
    write_tables(
        tmp_path,
        check_config=[
            dict(entry_no=1, kind="assertion", name="fine", sql_text="SELECT true")
        ],
    )
    assert command("run-assertions --data OUT") == cli.OK
    assert command("run-assertions --data DATA") == cli.CHECK_FAILED


def test_mail_pipeline_end_to_end(spark, command, sample, tmp_path, capsys):
    events = Table(spark, f"{tmp_path}/mail/mail_events", schemas.MAIL_EVENTS)
    command(
        "adopt-table --source DATA/mail_events.parquet --target OUT/mail/mail_events"
    )
    command("ingest-mail --landing DATA/mail_pages.parquet --target OUT/mail")
    assert_matches_sql(events.read(), MAIL_EVENT_INGEST, sample)
    rejected_poll_ids = {
        poll_id for _, _, poll_id, _ in fetch_sql_rows(MAIL_LOAD_REJECTS, sample)
    }
    assert capsys.readouterr().out.count("rejected poll") == len(rejected_poll_ids)
    command(
        "report mail_event_keyset_page --data OUT/mail --cursor 2024-03-02 --out OUT/page"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/page")
        .where("event_time >= '2024-03-02'")
        .count()
        == 300
    )

    command("backfill-mail --landing DATA/mail_pages.parquet --target OUT/mail")
    distinct_id_count = events.read().select("id").distinct().count()
    command("compact-mail --target OUT/mail")
    command("export-mail --data OUT/mail --target OUT/text")
    assert (
        read_delimited(spark, f"{tmp_path}/text", events.read().columns).count()
        == distinct_id_count
    )

    command("report mail_event_compaction --data OUT/mail --out OUT/report")
    assert (
        spark.read.parquet(f"{tmp_path}/report").where("copies = 1").count()
        == distinct_id_count
    )


def test_catalog_sync_commands(spark, command, tmp_path):
    assert (
        command(
            "sync-dashboards --data DATA --target OUT --date 2024-04-01 --roots Nowhere"
        )
        == cli.CHECK_FAILED
    )
    assert (
        command("sync-dashboards --data DATA --target OUT --date 2024-04-01") == cli.OK
    )
    command("sync-elements --data DATA --target OUT --date 2024-04-01 --model unused")
    elements_df = Table(spark, f"{tmp_path}/elements").read()
    assert (
        elements_df.count()
        == elements_df.where("size(element_uses_marts) = 0").count()
        > 0
    )


def test_refresh_catalog_reads_loaded_exports(spark, command, tmp_path):
    write_tables(tmp_path, bi_alerts=[dict(alert_id=1, dashboard_id="d")])
    exports = {
        "folders": {"id": "f", "name": "Shared", "dashboards": [{"id": "d"}]},
        "dashboards": {"id": "d", "dashboard_elements": [{"id": "a"}, {"id": "b"}]},
    }
    for name, row in exports.items():
        (tmp_path / f"{name}.json").write_text(
            json.dumps({"export_date": "2024-01-01", **row})
        )

    command(
        "load-exports --folders OUT/folders.json --dashboards OUT/dashboards.json --target OUT"
    )
    command("refresh-catalog --data OUT --target OUT")
    assert_rows_equal(
        Table(spark, f"{tmp_path}/refreshes").read().drop("export_date"),
        [("published", 1, 0, 2, 0, 1)],
    )


def test_products_are_loaded_and_compacted(spark, command, tmp_path, capsys):
    command("load-products --source DATA/site_fetches.parquet --target OUT")
    loaded_df = Table(spark, str(tmp_path)).read()
    command("repack-table --target OUT")
    assert not loaded_df.isEmpty()
    assert_rows_equal(Table(spark, str(tmp_path)).read(), loaded_df)
    assert (
        capsys.readouterr().out.split()
        == Table(spark, str(tmp_path)).unused_folders()
        != []
    )


def test_stream_and_report_commands_write_output(spark, command, tmp_path):
    write_parquet(
        tmp_path / "landing/0.parquet",
        schemas.TASK_RUNS,
        [dict(dag_id="d", run_id="r", task_id="t", state="failed")],
    )
    command("stream failed-tasks --landing OUT/landing --target OUT/alerts")
    assert spark.read.parquet(f"{tmp_path}/alerts/outbox").count() == 1

    command(
        "report mart_daily_completeness --data DATA --now 2024-02-21 --out OUT/report"
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 2
