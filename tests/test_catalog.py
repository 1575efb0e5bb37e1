"""Tests for the BI catalog. All names and email addresses are synthetic."""

from datetime import date, datetime

import pytest

from martkeeper.plans.catalog import duckdb_sql, grouping, lineage, queries
from martkeeper.plans.catalog.exports import build_export_inventory, load_json_exports
from martkeeper.plans.catalog.sync import Catalog, CatalogSource
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    fetch_sql_rows,
    stopped_at_publish,
    table,
    write_tables,
)

DAYS = [date(2024, 1, day) for day in (1, 2, 3, 4)]
FIRST = datetime(2024, 1, 1)
LAST = datetime(2024, 1, 4)
TRACKED_QUERY = {"model": "warehouse", "view": "sales"}


def folder(
    day_index: int, folder_id: str, name: str, parent_id=None, *dashboards
) -> dict:
    return dict(
        id=folder_id,
        export_date=DAYS[day_index],
        name=name,
        parent_id=parent_id,
        dashboards=list(dashboards),
    )


def make_dashboard_entry(dashboard_id, title=None, owner=None) -> dict:
    return dict(id=dashboard_id, title=title, owner=owner and {"display_name": owner})


def make_dashboard(day_index: int, dashboard_id: str, *elements) -> dict:
    return dict(
        id=dashboard_id, export_date=DAYS[day_index], dashboard_elements=list(elements)
    )


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    """Write four daily exports. The middle two have no unique root; in the last, a dashboard and an element have moved."""
    look = {"query": {"id": "of look", **TRACKED_QUERY}}
    moved_element = dict(id="moves", look=look)
    edge_case_elements = [
        dict(
            id="both",
            title="first",
            query_id="own",
            look=look,
            query={"model": "other"},
        ),
        dict(id="both", title="repeat"),
        dict(id="hollow", look={"query": None}, query=TRACKED_QUERY, query_id="own"),
        dict(
            id="filters",
            query_id="failed",
            result_maker={"filterables": [None, TRACKED_QUERY, TRACKED_QUERY]},
        ),
        dict(id="text", result_maker={"filterables": None}),
        dict(id=None, query_id="own"),
        None,
    ]
    root = folder(
        3,
        "1",
        "Shared",
        None,
        make_dashboard_entry("d1", None, "Ann"),
        None,
        make_dashboard_entry("d3", "in 1", "Cy"),
        make_dashboard_entry("d4"),
    )
    return write_tables(
        tmp_path_factory.mktemp("exports"),
        bi_folders=[
            folder(0, "1", "Shared", None, make_dashboard_entry("d1", "One", "Ann")),
            folder(0, "2", "Team", "1", make_dashboard_entry("d2", "Two", "Bo")),
            folder(1, "1", "shared"),
            folder(2, "1", "Shared"),
            folder(2, "2", "Shared", "1"),
            root,
            root,
            folder(3, "10", "Team", "1", make_dashboard_entry("d3", "in 10")),
            folder(3, "2", "Loop", "2", make_dashboard_entry("d2", "Two", "Bo")),
        ],
        bi_dashboards=[
            make_dashboard(0, "d1", *edge_case_elements),
            make_dashboard(0, "d2", moved_element),
            *[make_dashboard(3, "d1", moved_element, *edge_case_elements)] * 2,
            make_dashboard(3, "d2", dict(id="unlisted", query_id="own")),
        ],
        bi_queries=[
            ("own", "from orders_daily", False),
            ("of look", "from crmxleads", False),
            ("failed", "orders", True),
        ],
        check_config=[
            dict(entry_no=1, kind="mart", name=name)
            for name in ("ORDERS_DAILY", "ORDERS", "orders", "CRM_LEADS")
        ],
        employees=[
            (1, "Ann", "z@corp.example", True),
            (2, "Ann", "ann@corp.example", True),
            (3, "Ann", None, True),
            (4, "Bo", "bo@corp.example", False),
            (5, "Cy", None, True),
        ],
        bi_alerts=[
            (1, "d1", None, None),
            (2, "d2", None, None),
            (3, None, "moves", None),
            (4, None, "both", None),
            (5, None, None, None),
            (6, "never", "unlisted", None),
        ],
    )


def assert_fully_synced(catalog: Catalog) -> None:
    assert_rows_equal(
        catalog.dashboards.read(),
        [
            ("d1", None, ["ann@corp.example"], LAST, None),
            ("d2", "Two", ["unknown@corp.example"], FIRST, LAST),
            ("d3", "in 1", [None], LAST, None),
            ("d4", None, [], LAST, None),
        ],
    )
    assert_rows_equal(
        catalog.elements.read().drop("element_view"),
        [
            (
                "d1",
                "both",
                "first",
                ["warehouse"],
                ["ORDERS", "ORDERS_DAILY"],
                LAST,
                None,
            ),
            ("d1", "hollow", None, [None], [], LAST, None),
            ("d1", "filters", None, [None, "warehouse", "warehouse"], [], LAST, None),
            ("d1", "text", None, [], [], LAST, None),
            ("d1", "moves", None, ["warehouse"], [], LAST, None),
            ("d2", "moves", None, ["warehouse"], [], FIRST, LAST),
        ],
    )
    assert_rows_equal(
        catalog.alerts.read().select("alert_id"), [(1,), (4,), (5,), (6,)]
    )
    assert (
        not catalog.staged_dashboards.exists()
        and catalog.staged_elements.read().isEmpty()
    )


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_creators",
        "dashboard_query_groups",
        "element_change_log",
        "element_mart_lineage",
        "element_scan_resume",
        "element_sources",
        "folder_dashboard_rollup",
        "folder_descendants",
        "folder_tree_audit",
        "mart_co_usage",
        "mart_usage_summary",
        "retired_alert_purge",
        "root_folder_resolve",
    ],
)
def test_query_matches_reference_sql_on_edge_case_exports(spark, exports, name):
    assert_matches_sql(
        getattr(queries, name)(spark, exports),
        getattr(duckdb_sql, name.upper()),
        exports,
    )


def test_refresh_recovers_from_repeated_crashes(spark, exports, tmp_path):
    catalog_dir = str(tmp_path)
    source = CatalogSource.over_folder(spark, exports)
    Catalog(spark, catalog_dir).alerts.start_from(f"{exports}/bi_alerts.parquet")
    # Each stage makes up to three table commits, so these crashes occur both within and between stages.
    for commit_number in (2, 2, 3, 2, 2, 3, 2, 3, 2, 2, 3, 2):
        with stopped_at_publish(commit_number):
            Catalog(spark, catalog_dir).refresh(source)
    for _ in range(2):
        Catalog(spark, catalog_dir).refresh(source)
        assert_fully_synced(Catalog(spark, catalog_dir))
        assert_matches_sql(
            Catalog(spark, catalog_dir).refreshes.read(),
            duckdb_sql.CATALOG_DAILY_REFRESH,
            exports,
        )


def test_sync_is_idempotent_and_rejects_out_of_order_exports(
    spark, exports, tmp_path, caplog
):
    catalog = Catalog(spark, str(tmp_path))
    source = CatalogSource.over_folder(spark, exports)
    catalog.alerts.start_from(f"{exports}/bi_alerts.parquet")
    for export_date in (DAYS[0], DAYS[3], DAYS[3]):
        catalog.sync_dashboards(source, export_date, export_date)
        catalog.sync_elements(source, export_date)

    assert list(catalog.sync_dashboards(source, DAYS[1], DAYS[2]).values()) == [
        "root_missing",
        "root_ambiguous",
    ]
    assert "2024-01-03 is skipped" in caplog.text
    with pytest.raises(ValueError, match="older"):
        catalog.sync_dashboards(source, DAYS[0], DAYS[0])
    with pytest.raises(ValueError, match="published"):
        catalog.sync_elements(source, DAYS[2])
    assert_fully_synced(catalog)


def test_alerts_are_not_rewritten_when_none_is_deleted(spark, exports, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    source = CatalogSource.over_folder(spark, exports)
    catalog.alerts.start_from(f"{exports}/bi_alerts.parquet")
    versions = []
    for export_date in (DAYS[0], DAYS[3], DAYS[3]):
        catalog.sync_dashboards(source, export_date, export_date)
        versions.append(catalog.alerts.version)
    assert versions == [1, 2, 2]


def test_multiple_roots_are_unioned_and_must_all_resolve(spark, exports):
    source = CatalogSource.over_folder(
        spark, exports, roots=["Team", "Loop"], fallback="desk@corp.example"
    )
    assert source.statuses() == dict.fromkeys(DAYS[:3], "root_missing") | {
        DAYS[3]: "published"
    }
    snapshot_df = source.dashboard_snapshots(DAYS[3:]).drop("export_date")
    assert_rows_equal(
        snapshot_df, [("d3", "in 10", []), ("d2", "Two", ["desk@corp.example"])]
    )


def test_json_exports_distinguish_null_from_empty(spark, tmp_path):
    date_field = '"export_date": "2024-01-01"'
    dashboards_json = (
        '[{"id": "1", "owner": null}, {"title": " é ", "owner": {}}, null]'
    )
    line = f'{{"id": "007", {date_field}, "dashboards": {dashboards_json}}}\n'
    (tmp_path / "folders.json").write_text(line * 2)
    (tmp_path / "dashboards.json").write_text(
        f'{{"id": "1", {date_field}}}\n{{"id": "2", {date_field}, "dashboard_elements": []}}\n'
    )
    folders, dashboards = load_json_exports(
        spark,
        f"{tmp_path}/folders.json",
        f"{tmp_path}/dashboards.json",
        f"{tmp_path}/out",
    )

    assert_rows_equal(
        folders.read().select("dashboards.owner"), [([None, (None, None), None],)]
    )
    inventory_df = build_export_inventory(folders.read(), dashboards.read()).select(
        "id", "child_ids", "child_titles"
    )
    assert_rows_equal(
        inventory_df,
        [
            ("007", ["1", None, None], [None, " é ", None]),
            ("1", None, None),
            ("2", [], []),
        ],
    )


def query_marts(spark, sql_texts, mart_names):
    queries_df = table(
        spark,
        "query_id string, sql_text string, failed boolean",
        [(str(i), sql, False) for i, sql in enumerate(sql_texts)],
    )
    return lineage.find_marts_per_query(
        queries_df, table(spark, "name string", [(name,) for name in mart_names])
    )


def test_partial_matches_exclude_whole_word_matches(spark):
    sql_texts = [
        "from orders_daily",
        "orders_daily, orders",
        "xa.b(\\e",
        "a.b(\\e",
        "éordersé",
    ]
    matches_df = lineage.find_partial_matches(
        query_marts(spark, sql_texts, ["ORDERS", "ORDERS_DAILY", "A.B(\\E"])
    )
    assert_rows_equal(matches_df, [("0", "ORDERS"), ("2", "A.B(\\E")])


def test_column_lineage_finds_every_summed_column_in_sample_data(spark, sample):
    sql = rf"""
        SELECT dashboard_id, element_id,
               regexp_extract(text, '(\w+)"? AS ' || regexp_extract(text, 'SUM\((\w+)', 1), 1) AS mart,
               regexp_extract(text, 'SUM\(\w+\.(\w+)', 1)
        FROM ({duckdb_sql.ELEMENT_MART_LINEAGE})
        JOIN (SELECT query_id AS sql_query_id, upper(sql_text) AS text FROM bi_queries) USING (sql_query_id)
        WHERE list_contains(element_uses_marts, mart)"""
    totals_df = queries.sql_column_lineage(spark, sample).where(
        "output_column = 'TOTAL'"
    )
    assert_rows_equal(
        totals_df.select("dashboard_id", "element_id", "mart_name", "mart_column"),
        fetch_sql_rows(sql, sample),
    )


def test_clustering_recovers_known_subject_areas(spark):
    areas = ["FIN", "CRM", "OPS"]
    rows = [
        (
            f"{area}{n}",
            [f"{area}_M{n % 4}", "CALENDAR"],
            [f"{area.lower()}_v{n % 3}", None],
        )
        for area in areas
        for n in range(20)
    ]
    elements_df = table(
        spark,
        "dashboard_id string, element_uses_marts array<string>, element_view array<string>",
        [*rows, ("bare", [], [])],
    )
    assignments = grouping.cluster_by_subject(
        elements_df.select("dashboard_id"), elements_df, subjects=3
    ).collect()

    area_cluster_pairs = {(row.dashboard_id[:3], row.cluster_id) for row in assignments}
    assert len(area_cluster_pairs) == len({row.cluster_id for row in assignments}) == 4
    for row in assignments:
        if row.dashboard_id == "bare":
            assert row.cluster_id is None
        else:
            assert (
                row.cluster_size == 20 and f"{row.dashboard_id[:3]}_M0" in row.top_marts
            )


def test_clustering_handles_fewer_distinct_feature_sets_than_clusters(spark):
    schema = "dashboard_id string, element_uses_marts array<string>, element_view array<string>"
    elements_df = table(
        spark,
        schema,
        [("a", ["FIN_M"], []), ("b", ["FIN_M"], []), ("c", [], ["crm_v"])],
    )
    assignments_df = grouping.cluster_by_subject(
        elements_df.select("dashboard_id"), elements_df
    )
    assert_rows_equal(
        assignments_df.select("dashboard_id", "cluster_size"),
        [("a", 2), ("b", 2), ("c", 1)],
    )
