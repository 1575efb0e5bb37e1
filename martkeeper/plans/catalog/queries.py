"""Catalog jobs and reports over the data directory ``sf_dir``. Jobs write to a new workspace."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martkeeper.plans import defaults
from martkeeper.plans.catalog import (
    column_lineage,
    dashboards,
    elements,
    folders,
    grouping,
    lineage,
)
from martkeeper.plans.catalog.elements import ELEMENT_KEYS
from martkeeper.plans.catalog.exports import list_export_dates, get_latest_export
from martkeeper.plans.catalog.sync import (
    Catalog,
    CatalogSource,
    get_published_dates,
    filter_valid_alerts,
)
from martkeeper.plans.quality.history import get_mart_teams
from martkeeper.plans.quality.suite import QualitySuite, check_results_to_df
from martkeeper.sources.inputs import read_table, ensure_parallelism, table_path
from martkeeper.sources.workspace import create_workspace

WATCHED_FOLDERS = ("Shared", "Users", "Archive", "Board room")


def _latest(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return get_latest_export(read_table(spark, sf_dir, table))


def _read_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lineage.get_mart_names(read_table(spark, sf_dir, "check_config"))


def _read_query_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    queries = ensure_parallelism(read_table(spark, sf_dir, "bi_queries"), "query_id")
    return lineage.find_marts_per_query(queries, _read_marts(spark, sf_dir))


def _read_latest_elements(spark: SparkSession, sf_dir: str) -> DataFrame:
    return elements.scan_elements(_latest(spark, sf_dir, "bi_dashboards"))


def _build_latest_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    latest_elements = _read_latest_elements(spark, sf_dir)
    return lineage.with_lineage(
        latest_elements, _read_query_marts(spark, sf_dir), defaults.TRACKED_MODEL
    )


def _create_catalog(spark: SparkSession, sf_dir: str) -> Catalog:
    catalog = Catalog(spark, create_workspace(spark, "catalog"))
    catalog.alerts.start_from(table_path(spark, sf_dir, "bi_alerts"))
    return catalog


def catalog_daily_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full daily job for every export and return the log of table row counts after each one."""
    catalog = _create_catalog(spark, sf_dir)
    catalog.refresh(CatalogSource.over_folder(spark, sf_dir))
    return catalog.refreshes.read()


def dashboard_snapshot_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync each export in order and return the dashboards table, including soft-deleted rows."""
    catalog = _create_catalog(spark, sf_dir)
    catalog.sync_dashboards(CatalogSource.over_folder(spark, sf_dir))
    return catalog.dashboards.read()


def element_snapshot_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync each export in order and return the elements table, including lineage and soft-deleted rows."""
    catalog = _create_catalog(spark, sf_dir)
    catalog.sync(CatalogSource.over_folder(spark, sf_dir))
    return catalog.elements.read()


def element_scan_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the elements of the last two exports without publishing in between, and return the staging table."""
    root = create_workspace(spark, "catalog")
    source = CatalogSource.over_folder(spark, sf_dir)
    for export_date in list_export_dates(source.dashboards)[-2:]:
        Catalog(spark, root).stage_elements(source, export_date)
    staged = Catalog(spark, root).staged_elements.read()
    return staged.select(
        *ELEMENT_KEYS, "element_title", "element_uses_marts", "export_date"
    )


def retired_alert_purge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge alerts whose dashboard or element was soft-deleted by any export, and return the alerts table."""
    alerts = _create_catalog(spark, sf_dir).alerts
    alerts.replace(
        filter_valid_alerts(alerts.read(), CatalogSource.over_folder(spark, sf_dir))
    )
    return alerts.read()


def quality_dashboard_impact(
    spark: SparkSession, sf_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return the active dashboards that read a mart with a failing quality check, along with their creators."""
    check_results = check_results_to_df(
        spark, QualitySuite.over_folder(spark, sf_dir).evaluate(today)
    )
    source = CatalogSource.over_folder(spark, sf_dir)
    # The latest publishable export determines the active rows, regardless of earlier exports.
    latest_date = max(get_published_dates(source.statuses()), default=date.max)
    active_dashboards = source.dashboard_snapshots([latest_date])
    return lineage.compute_failure_impact(
        check_results,
        active_dashboards,
        source.elements([latest_date], active_dashboards),
    )


def root_folder_resolve(
    spark: SparkSession, sf_dir: str, names: Sequence[str] = WATCHED_FOLDERS
) -> DataFrame:
    """Report whether each folder name is found, missing or ambiguous in each export."""
    return folders.resolve_roots(read_table(spark, sf_dir, "bi_folders"), names)


def folder_descendants(
    spark: SparkSession, sf_dir: str, roots: Sequence[str] = defaults.ROOT_FOLDERS
) -> DataFrame:
    """Return the root folders and their descendants for each export in which the roots resolve."""
    return folders.get_folders_under_roots(
        folders.filter_usable_exports(read_table(spark, sf_dir, "bi_folders"), roots),
        roots,
    )


def folder_tree_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each folder's ancestry in the latest export ends in a root, a missing parent or a cycle."""
    return folders.audit_folder_tree(_latest(spark, sf_dir, "bi_folders"))


def folder_dashboard_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the folders and dashboards under each folder in the latest export."""
    return folders.roll_up_dashboards(_latest(spark, sf_dir, "bi_folders"))


def dashboard_creators(
    spark: SparkSession, sf_dir: str, fallback: str = defaults.FALLBACK_CREATOR
) -> DataFrame:
    """Return each dashboard listed in the latest export with its creator's email, or the reason it has none."""
    listings = (
        dashboards.explode_dashboard_listings(_latest(spark, sf_dir, "bi_folders"))
        .drop("export_date")
        .distinct()
    )
    return dashboards.with_creators(
        listings, read_table(spark, sf_dir, "employees"), fallback
    )


def employee_directory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each employee name to an email address. Duplicate names may attribute a dashboard to the wrong creator."""
    return dashboards.build_employee_directory(read_table(spark, sf_dir, "employees"))


def element_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the models and views used by each element in the latest export."""
    return _read_latest_elements(spark, sf_dir).select(
        *ELEMENT_KEYS, "source", "element_model", "element_view"
    )


def element_sql_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SQL of each element in the latest export, for debugging its lineage."""
    queries = read_table(spark, sf_dir, "bi_queries")
    elements_with_sql = lineage.with_sql(
        _read_latest_elements(spark, sf_dir), queries, defaults.TRACKED_MODEL
    )
    return elements_with_sql.select(
        *ELEMENT_KEYS, "sql_query_id", "sql_text", "sql_error"
    )


def element_mart_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the marts read by each element in the latest export."""
    return _build_latest_lineage(spark, sf_dir).select(
        *ELEMENT_KEYS, "sql_query_id", "sql_error", "element_uses_marts"
    )


def element_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the elements added, removed or changed in each export."""
    return elements.build_change_log(read_table(spark, sf_dir, "bi_dashboards"))


def mart_usage_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the elements, dashboards and queries that depend on each mart."""
    return lineage.summarize_mart_usage(
        _build_latest_lineage(spark, sf_dir), _read_marts(spark, sf_dir)
    )


def mart_co_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find marts that feed the same dashboards and should therefore be refreshed together."""
    return lineage.compute_co_usage(_build_latest_lineage(spark, sf_dir))


def lineage_partial_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find false-positive lineage matches, where a mart name is only a substring of a longer name in the query."""
    return lineage.find_partial_matches(_read_query_marts(spark, sf_dir))


def sql_column_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mart columns used by each element in the latest export. Filter on a column for impact analysis."""
    tracked_elements = lineage.with_tracked_query(
        _read_latest_elements(spark, sf_dir), defaults.TRACKED_MODEL
    )
    queries = ensure_parallelism(
        read_table(spark, sf_dir, "bi_queries").where("NOT failed"), "query_id"
    )
    return column_lineage.join_element_columns(
        tracked_elements,
        column_lineage.trace_query_columns(queries, _read_marts(spark, sf_dir)),
    )


def dashboard_column_breaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find dashboards in the latest export whose generated or custom SQL references a column that no longer exists."""
    tracked_elements = lineage.with_tracked_query(
        _read_latest_elements(spark, sf_dir), defaults.TRACKED_MODEL
    )
    generated_queries, custom_sql, mart_columns, mart_owners = (
        read_table(spark, sf_dir, name)
        for name in ("bi_queries", "bi_custom_sql", "mart_columns", "mart_owners")
    )
    queries = column_lineage.with_custom_sql(
        ensure_parallelism(generated_queries, "query_id"), custom_sql
    )
    return column_lineage.find_broken_columns(
        tracked_elements, queries, mart_columns, get_mart_teams(mart_owners)
    )


def dashboard_query_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group dashboards connected by shared queries. Each group must be changed or migrated together."""
    return grouping.group_by_shared_queries(_latest(spark, sf_dir, "bi_dashboards"))


def dashboard_subject_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the dashboards in the latest export by subject area, with each cluster's top marts and views."""
    dashboard_ids = (
        _latest(spark, sf_dir, "bi_dashboards")
        .selectExpr("id AS dashboard_id")
        .distinct()
    )
    return grouping.cluster_by_subject(
        dashboard_ids, _build_latest_lineage(spark, sf_dir)
    )
