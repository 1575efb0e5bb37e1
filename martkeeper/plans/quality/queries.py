"""Data quality jobs and reports for the data directory ``sf_dir``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from martkeeper.plans import defaults
from martkeeper.plans.quality import assertions, checks, profiling, records, rules
from martkeeper.plans.quality.suite import QualitySuite, check_results_to_df
from martkeeper.session import run_concurrently
from martkeeper.sources.inputs import (
    create_control_table,
    read_table,
    create_warehouse_session,
)
from martkeeper.sources.published import Table
from martkeeper.sources.workspace import create_workspace


def sql_assertion_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all configured SQL assertions and return their outcomes."""
    configured_assertions = assertions.load_assertions(
        read_table(spark, sf_dir, "check_config")
    )
    warehouse = create_warehouse_session(
        spark, sf_dir, [assertion.sql_text for assertion in configured_assertions]
    )
    return create_control_table(
        spark,
        assertions.run_assertions(warehouse, configured_assertions),
        assertions.OUTCOME_SCHEMA,
    )


def quality_rule_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each mart's resolved rule, with a status indicating any missing configuration."""
    return rules.resolve_rules(read_table(spark, sf_dir, "check_config"))


def mart_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save duplicate order line keys to a violations table and return them. Returned items are excluded."""
    line_items = read_table(spark, sf_dir, "lineitem")
    return _save_and_read_violations(
        checks.find_duplicate_keys(
            line_items, ["l_orderkey", "l_linenumber"], "mart.l_returnflag <> 'R'"
        )
    )


def mart_missing_source_rows(
    spark: SparkSession, sf_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Save active records' employee ids that are missing from ``employees`` to a violations table and return them."""
    source = records.filter_active_records(read_table(spark, sf_dir, "erp_records"))
    return _save_and_read_violations(
        checks.missing_source_rows(
            source, read_table(spark, sf_dir, "employees"), ["employee_id"], today
        )
    )


def _save_and_read_violations(violations: DataFrame) -> DataFrame:
    spark = violations.sparkSession
    details_table = Table(spark, create_workspace(spark, "violations"))
    return (
        details_table.read()
        if checks.save_violations(violations, details_table)
        else violations.limit(0)
    )


def multiple_active_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the source system objects that currently have multiple active records."""
    return records.find_duplicate_active_records(
        read_table(spark, sf_dir, "erp_records")
    )


def active_record_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every period in which an object had multiple active records."""
    return records.find_overlap_periods(read_table(spark, sf_dir, "erp_records"))


def mart_daily_completeness(
    spark: SparkSession, sf_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Compute the fraction of ``task_runs`` rows with no match in ``dag_runs`` for each closed day."""
    source = read_table(spark, sf_dir, "task_runs").selectExpr(
        "*", "CAST(execution_date AS date) AS report_date"
    )
    return checks.compute_daily_completeness(
        source, read_table(spark, sf_dir, "dag_runs"), ["dag_id", "run_id"], today
    )


def mart_key_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the uniqueness of small column combinations as candidate keys for the active records."""
    active_records = records.filter_active_records(
        read_table(spark, sf_dir, "erp_records")
    )
    return profiling.profile_candidate_keys(
        active_records, ["id", "subobject_id", "employee_id", "status", "report_date"]
    )


def approx_missing_rows_screen(
    spark: SparkSession, sf_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Find orders with no line items, using a bitmap of the order keys in ``lineitem``."""
    source = read_table(spark, sf_dir, "orders").selectExpr(
        "o_orderkey", "CAST(o_orderdate AS date) AS report_date"
    )
    mart = read_table(spark, sf_dir, "lineitem").selectExpr("l_orderkey AS o_orderkey")
    return checks.screen_missing_rows(source, mart, ["o_orderkey"], today)


def approx_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for the source records by report date and column."""
    columns = ["id", "subobject_id", "employee_id", "status", "deleted_at"]
    return profiling.profile_columns(
        read_table(spark, sf_dir, "erp_records"), "report_date", columns
    )
