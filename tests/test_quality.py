from datetime import date, datetime

import pytest

from martkeeper.plans.catalog import duckdb_sql as catalog_sql
from martkeeper.plans.catalog.queries import quality_dashboard_impact
from martkeeper.plans.quality import checks, duckdb_sql, queries, records
from martkeeper.plans.quality.assertions import evaluate_assertion
from martkeeper.plans.quality.suite import DUPLICATES, MISSING_DATA
from martkeeper.sources.published import Table
from tests.support import assert_matches_sql, assert_rows_equal, fetch_sql_rows, table

YESTERDAY = date(2024, 3, 31)
TODAY = date(2024, 4, 1)
RECORDS_SQL = "SELECT employee_id, report_date FROM erp_records -- all of them"


def config(*entries: dict) -> list[dict]:
    return [{"entry_no": entry_no, **entry} for entry_no, entry in enumerate(entries)]


def keys(name, ids, exceptions=None) -> dict:
    return dict(kind="keys", name=name, ids=ids, exceptions=exceptions)


def source(name, sql_text) -> dict:
    return dict(kind="source", name=name, sql_text=sql_text)


@pytest.fixture(scope="module")
def sample_verdicts(sample) -> list[tuple]:
    """Return expected results for the sample tables by running each configured check as one DuckDB query."""
    results = []
    for mart, key_columns, predicate, _, source_sql, status in fetch_sql_rows(
        duckdb_sql.QUALITY_RULE_LOOKUP, sample
    ):
        key_sql = ", ".join(key_columns)
        duplicates_sql = f"SELECT 1 FROM {mart} mart WHERE {predicate or 'true'} GROUP BY {key_sql} HAVING count(*) > 1"
        missing_sql = f"SELECT 1 FROM ({source_sql}) s ANTI JOIN {mart} USING ({key_sql}) WHERE s.report_date < '{TODAY}'"
        for error_type, suffix, sql in [
            (DUPLICATES, "_duplicates", duplicates_sql),
            (MISSING_DATA, "_unsuff_err", missing_sql),
        ]:
            count = len(fetch_sql_rows(sql, sample)) if status == "ok" else None
            results.append(
                (
                    mart,
                    error_type,
                    count if count is None else count > 0,
                    count,
                    mart + suffix if count else None,
                )
            )
    return results


def test_duplicate_check_includes_null_keys_and_only_rows_matching_predicate(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "void"),
        (3, None),
        (3, None),
        (None, "a"),
        (None, "a"),
    ]
    mart_df = table(spark, "count int, status string", rows)
    assert_rows_equal(
        checks.find_duplicate_keys(mart_df, ["count"]), [(1,), (2,), (3,), (None,)]
    )
    assert_rows_equal(
        checks.find_duplicate_keys(mart_df, ["count"], "mart.status <> 'void'"),
        [(1,), (None,)],
    )


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_missing_rows_include_duplicates_and_null_keys_for_past_dates_only(spark, kind):
    rows = [
        *((key, YESTERDAY) for key in (1, 2, 2, 65, -1, -63, None)),
        (3, TODAY),
        (4, None),
    ]
    source_df = table(spark, "k int, report_date date", rows).selectExpr(
        f"CAST(k AS {kind})", "report_date"
    )
    mart_df = table(spark, "k int", [(1,), (1,), (-63,), (None,), (9,)]).selectExpr(
        f"CAST(k AS {kind})"
    )
    for find_missing in (checks.missing_source_rows, checks.screen_missing_rows):
        assert_rows_equal(
            find_missing(source_df, mart_df, ["k"], TODAY).selectExpr("int(k)"),
            [(2,), (2,), (65,), (-1,), (None,)],
        )


@pytest.mark.parametrize(
    ("sql", "outcome"),
    [
        ("SELECT true, 1, 'x', '0', DATE '2024-01-01';", "passed"),
        ("SELECT id FROM range(0, 100, 1, 8) ORDER BY id DESC", "passed"),
        ("SELECT id FROM range(99, -1, -1, 8) ORDER BY id", "false_value"),
        ("SELECT true, 0.00", "false_value"),
        ("SELECT ''", "false_value"),
        ("SELECT NULL", "false_value"),
        ("SELECT 1 WHERE false", "no_rows"),
        ("SELECT 1 / id FROM range(1)", "error"),
        ("SELECT FROM WHERE", "error"),
        (None, "error"),
    ],
)
def test_assertion_outcomes(spark, sql, outcome):
    assert evaluate_assertion(spark, sql) == outcome


def test_assertion_suite_matches_duckdb_on_sample_tables(spark, sample):
    def passes_in_duckdb(sql: str) -> bool:
        try:
            return all(fetch_sql_rows(sql, sample)[0])
        except Exception:
            return False

    assertions = fetch_sql_rows(
        "SELECT entry_no, name, sql_text FROM check_config WHERE kind = 'assertion'",
        sample,
    )
    results_df = queries.sql_assertion_suite(spark, sample).drop("outcome")
    assert_rows_equal(
        results_df,
        [(entry_no, name, passes_in_duckdb(sql)) for entry_no, name, sql in assertions],
    )


def test_contiguous_overlaps_merge_and_adjacent_intervals_do_not_overlap(spark):
    def at_hour(hour):
        return hour and datetime(2024, 3, 10, hour)

    intervals = [
        (1, 1, 9),
        (1, 2, 4),
        (1, 4, 6),
        (1, 5, 6),
        (2, 1, 2),
        (2, 2, None),
        (2, 5, 3),
        (3, 1, None),
        (3, 2, None),
    ]
    intervals += [(None, 1, None), (None, 1, None)]
    records_df = table(
        spark,
        "id int, created_at timestamp_ntz, deleted_at timestamp_ntz",
        [(key, at_hour(start), at_hour(end)) for key, start, end in intervals],
    )
    assert_rows_equal(
        records.find_overlap_periods(records_df),
        [(1, at_hour(2), at_hour(6), 3), (3, at_hour(2), None, 2)],
    )


def test_column_profile_is_close_to_exact_counts(spark, sample):
    profile = {
        (row[0], row[1]): row[2:]
        for row in queries.approx_column_profile(spark, sample).collect()
    }
    for column in ("id", "subobject_id", "employee_id", "status", "deleted_at"):
        counts_sql = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        sql = f"SELECT report_date, {counts_sql} FROM erp_records GROUP BY 1"
        for day, row_count, null_count, distinct_count in fetch_sql_rows(sql, sample):
            assert profile.pop((day, column)) == (
                row_count,
                null_count,
                pytest.approx(distinct_count, rel=0.03),
            )
    assert not profile


def test_dashboard_impact_matches_failed_checks_joined_to_synced_tables(
    spark, sample, sample_verdicts
):
    failed_checks_sql = ", ".join(
        repr(result[:2]) for result in sample_verdicts if result[2]
    )
    sql = f"""
        SELECT mart_name, error_type, dashboard_id, dashboard_name, creator, count(*) AS affected_elements
        FROM ({catalog_sql.DASHBOARD_SNAPSHOT_SYNC}) d JOIN ({catalog_sql.ELEMENT_SNAPSHOT_SYNC}) e USING (dashboard_id)
        JOIN (VALUES {failed_checks_sql}) failed(mart_name, error_type) ON list_contains(element_uses_marts, mart_name)
        WHERE d.replaced_at IS NULL AND e.replaced_at IS NULL GROUP BY ALL"""
    assert_matches_sql(quality_dashboard_impact(spark, sample), sql, sample)
