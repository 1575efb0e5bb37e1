"""Compare queries with their DuckDB reference SQL, where available, and run every query on messy tables."""

import math
import re
import shutil

import pyarrow.parquet as pq
import pytest

from martkeeper.cli import REPORTS
from martkeeper.plans.catalog import duckdb_sql as catalog_sql
from martkeeper.plans.mail import duckdb_sql as mail_sql
from martkeeper.plans.products import duckdb_sql as products_sql
from martkeeper.plans.quality import duckdb_sql as quality_sql
from martkeeper.plans.runs import duckdb_sql as runs_sql
from tests.messy import write_messy_tables
from tests.support import assert_matches_sql, get_executed_plan, settings, write_tables

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (quality_sql, runs_sql, mail_sql, catalog_sql, products_sql)
    for name in REPORTS
    if hasattr(module, name.upper())
} | {"approx_missing_rows_screen": quality_sql.ORDERS_WITHOUT_LINES}


@pytest.fixture(scope="module")
def empty(tmp_path_factory, sample) -> str:
    """Create a data directory with the sample check configuration and otherwise empty tables."""
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    shutil.copyfile(
        f"{sample}/check_config.parquet", f"{data_dir}/check_config.parquet"
    )
    for name in ("orders", "lineitem"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}.parquet").empty_table(),
            f"{data_dir}/{name}.parquet",
        )
    return data_dir


@pytest.fixture(scope="module")
def messy(tmp_path_factory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_report_matches_reference_sql_on_sample_data(spark, sample, name):
    result_df = REPORTS[name](spark, sample)
    assert_matches_sql(result_df, REFERENCE_SQL[name], sample)
    plan = get_executed_plan(result_df)
    assert (
        "Cartesian" not in plan
        and "NestedLoop" not in plan
        and "BatchEvalPython" not in plan
    )
    assert plan.count("ArrowEvalPython") <= 1, "a text is parsed more than once"


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("multiple_active_records", "id subobject_id deleted_at", "IsNull(deleted_at)"),
        ("mail_event_keyset_page", "id event_time", "GreaterThanOrEqual(event_time"),
        ("mail_top_links", "id event url event_time", "EqualTo(event,clicked)"),
        ("product_page_extract", "seq url status html", "StringStartsWith(url"),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, sample, name, columns, pushed
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (scan,) = [
            line
            for line in get_executed_plan(REPORTS[name](spark, sample)).splitlines()
            if "FileScan" in line
        ]
    assert re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]) == columns.split()
    assert pushed in scan


@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_messy_data(spark, messy, name):
    result_df = REPORTS[name](spark, messy)
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, REFERENCE_SQL[name], messy)
    else:
        float_values = [
            value
            for row in result_df.collect()
            for value in row
            if isinstance(value, float)
        ]
        assert all(map(math.isfinite, float_values))
