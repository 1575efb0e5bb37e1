"""Daily job that syncs the catalog tables with the BI tool's exports.

The job has four steps: stage dashboards, publish them, stage elements, publish them. Steps pass data through
persisted tables, each of which records its export date in its metadata. That metadata is the only progress state,
and every step is idempotent, so the job can be interrupted at any point and restarted.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkeeper.operators.joins import lookup_join, anti_join
from martkeeper.operators.merge import (
    merge_snapshot,
    purge_references,
    purge_soft_deleted_references,
    union_batches,
)
from martkeeper.plans import defaults
from martkeeper.plans.catalog.dashboards import (
    dashboard_snapshots,
    get_listings_under_roots,
)
from martkeeper.plans.catalog.elements import ELEMENT_KEYS, scan_elements
from martkeeper.plans.catalog.exports import filter_by_export_dates
from martkeeper.plans.catalog.folders import get_export_statuses
from martkeeper.plans.catalog.lineage import (
    get_mart_names,
    find_marts_per_query,
    with_lineage,
)
from martkeeper.session import run_concurrently
from martkeeper.sources.inputs import (
    collect_control_rows,
    open_managed_table,
    read_table,
    ensure_parallelism,
)
from martkeeper.sources.published import Table
from martkeeper.sources.workspace import checkpoint

log = logging.getLogger(__name__)

PUBLISHED = "published"

_DASHBOARD_SCHEMA = "dashboard_id string, dashboard_name string, creator array<string>"
_ELEMENT_SCHEMA = (
    "dashboard_id string, element_id string, element_title string, "
    "element_model array<string>, element_view array<string>, element_uses_marts array<string>"
)
_TIMESTAMPS_SCHEMA = "updated_at timestamp_ntz, replaced_at timestamp_ntz"
_REFRESH_SCHEMA = (
    "export_date date, status string, live_dashboards bigint, retired_dashboards bigint, "
    "live_elements bigint, retired_elements bigint, alerts_left bigint"
)


@dataclass
class CatalogSource:
    """BI exports and the settings used to build snapshots from them."""

    folders: DataFrame
    dashboards: DataFrame
    queries: DataFrame
    employees: DataFrame
    marts: DataFrame
    roots: Sequence[str] = defaults.ROOT_FOLDERS
    fallback: str = defaults.FALLBACK_CREATOR
    model: str = defaults.TRACKED_MODEL

    @classmethod
    def over_folder(
        cls, spark: SparkSession, data_dir: str, **settings
    ) -> "CatalogSource":
        return cls(
            folders=read_table(spark, data_dir, "bi_folders"),
            dashboards=read_table(spark, data_dir, "bi_dashboards"),
            queries=ensure_parallelism(
                read_table(spark, data_dir, "bi_queries"), "query_id"
            ),
            employees=read_table(spark, data_dir, "employees"),
            marts=get_mart_names(read_table(spark, data_dir, "check_config")),
            **settings,
        )

    @cached_property
    def query_marts(self) -> DataFrame:
        """The marts referenced by each query, computed once and reused for all export dates."""
        return checkpoint(
            find_marts_per_query(self.queries, self.marts).select("query_id", "marts")
        )

    def statuses(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> dict[date, str]:
        """Return the status of each export in the range, sorted by date. Log a warning for unpublishable exports."""
        exports = self.folders.where(
            f"export_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        )
        statuses = dict(
            sorted(
                collect_control_rows(
                    get_export_statuses(exports, self.roots), "export dates"
                )
            )
        )
        for export_date, status in statuses.items():
            if status != PUBLISHED:
                log.warning(
                    "the export of %s is skipped: %s among %s",
                    export_date,
                    status,
                    list(self.roots),
                )
        return statuses

    def dashboard_snapshots(self, export_dates: Sequence[date]) -> DataFrame:
        """Return the dashboards under the root folders for all ``export_dates``, using a single tree traversal."""
        folders = filter_by_export_dates(self.folders, *export_dates)
        return checkpoint(
            dashboard_snapshots(folders, self.employees, self.roots, self.fallback)
        )

    def elements(
        self,
        export_dates: Sequence[date],
        dashboards: DataFrame | None = None,
        skip: DataFrame | None = None,
    ) -> DataFrame:
        """Return elements with lineage for ``export_dates``, optionally only on ``dashboards`` and not in ``skip``."""
        exports = filter_by_export_dates(self.dashboards, *export_dates)
        if dashboards is not None:
            exports = lookup_join(
                exports,
                dashboards.selectExpr("dashboard_id AS id"),
                ["id"],
                "left_semi",
            )
        elements = scan_elements(exports)
        if skip is not None:
            elements = anti_join(elements, skip, ["element_id"])
        return with_lineage(elements, self.query_marts, self.model)


def get_published_dates(statuses: dict[date, str]) -> list[date]:
    return [
        export_date for export_date, status in statuses.items() if status == PUBLISHED
    ]


class Catalog:
    """The catalog tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.dashboards = Table(
            spark, f"{root}/dashboards", f"{_DASHBOARD_SCHEMA}, {_TIMESTAMPS_SCHEMA}"
        )
        self.elements = Table(
            spark, f"{root}/elements", f"{_ELEMENT_SCHEMA}, {_TIMESTAMPS_SCHEMA}"
        )
        self.alerts = open_managed_table(spark, root, "bi_alerts")
        self.staged_dashboards = Table(
            spark, f"{root}/staged_dashboards", _DASHBOARD_SCHEMA
        )
        self.staged_elements = Table(
            spark, f"{root}/staged_elements", f"{_ELEMENT_SCHEMA}, export_date date"
        )
        self.refreshes = Table(spark, f"{root}/refreshes", _REFRESH_SCHEMA)

    def refresh(self, source: CatalogSource) -> None:
        """Run all steps for every export after the last completed one, logging table row counts after each."""
        last_completed_date = _get_export_date(self.refreshes)
        self.sync(
            source,
            last_completed_date + date.resolution if last_completed_date else date.min,
            after_each=self._log_refresh,
        )

    def sync(
        self,
        source: CatalogSource,
        start_date: date = date.min,
        after_each: Callable[[date, str], None] | None = None,
    ) -> None:
        """Run the pending steps for each export from ``start_date`` on, skipping exports whose roots don't resolve."""
        statuses = source.statuses(
            max(start_date, _get_export_date(self.dashboards) or start_date)
        )
        export_dates = get_published_dates(statuses)
        # Traverse the folder tree and scan the elements once for all exports.
        tasks = [
            lambda: source.dashboard_snapshots(export_dates),
            lambda: checkpoint(source.elements(export_dates)),
        ]
        snapshots, elements = run_concurrently(self.spark, lambda task: task(), tasks)
        for export_date, status in statuses.items():
            if status == PUBLISHED:
                if export_date not in (
                    _get_export_date(self.staged_dashboards),
                    _get_export_date(self.dashboards),
                ):
                    self.stage_dashboards(snapshots, export_date)
                self.publish_dashboards()
                if export_date not in (
                    _get_export_date(self.staged_elements),
                    _get_export_date(self.elements),
                ):
                    self._stage_scanned(
                        filter_by_export_dates(elements, export_date), export_date
                    )
                self.publish_elements()
            if after_each:
                after_each(export_date, status)

    def sync_dashboards(
        self,
        source: CatalogSource,
        start_date: date = date.min,
        end_date: date = date.max,
    ) -> dict[date, str]:
        """Stage and publish the dashboards of each export in the inclusive date range. Return the export statuses."""
        statuses = source.statuses(start_date, end_date)
        snapshots = source.dashboard_snapshots(get_published_dates(statuses))
        for export_date in get_published_dates(statuses):
            self.stage_dashboards(snapshots, export_date)
            self.publish_dashboards()
        return statuses

    def sync_elements(self, source: CatalogSource, export_date: date) -> None:
        """Stage and publish the elements of the active dashboards, which must come from the same export."""
        if _get_export_date(self.dashboards) != export_date:
            raise ValueError(
                f"the dashboards of {export_date} aren't the published ones"
            )
        self.stage_elements(source, export_date, self.live_dashboards())
        self.publish_elements()

    def live_dashboards(self) -> DataFrame:
        return self.dashboards.read().where("replaced_at IS NULL")

    def stage_dashboards(self, snapshots: DataFrame, export_date: date) -> None:
        """Overwrite staging with the snapshot for ``export_date``. Raise if it predates the published export."""
        if export_date < (_get_export_date(self.dashboards) or export_date):
            raise ValueError(
                f"the export of {export_date} is older than the published one"
            )
        self.staged_dashboards.replace(
            filter_by_export_dates(snapshots, export_date),
            _export_date_metadata(export_date),
        )

    def publish_dashboards(self) -> None:
        """Upsert the staged snapshot, if any, soft-delete missing dashboards, purge their alerts and drop staging."""
        if self._publish(
            self.staged_dashboards,
            self.dashboards,
            ["dashboard_id"],
            alert_column="dashboard_id",
        ):
            self.staged_dashboards.drop()

    def stage_elements(
        self,
        source: CatalogSource,
        export_date: date,
        dashboards: DataFrame | None = None,
    ) -> None:
        """Append the elements for ``export_date`` to staging, skipping IDs already staged by an incomplete run."""
        self.staged_elements.append(
            source.elements([export_date], dashboards, skip=self._already_staged()),
            _export_date_metadata(export_date),
        )

    def publish_elements(self) -> None:
        """Upsert all staged elements, if any, soft-delete missing ones, purge their alerts and truncate staging."""
        if self._publish(
            self.staged_elements,
            self.elements,
            ELEMENT_KEYS,
            alert_column="alert_element_id",
        ):
            self.staged_elements.truncate()

    def _already_staged(self) -> DataFrame | None:
        return (
            self.staged_elements.read()
            if _get_export_date(self.staged_elements)
            else None
        )

    def _stage_scanned(self, elements: DataFrame, export_date: date) -> None:
        elements = lookup_join(
            elements,
            self.live_dashboards().select("dashboard_id"),
            ["dashboard_id"],
            "left_semi",
        )
        if (staged := self._already_staged()) is not None:
            elements = anti_join(elements, staged, ["element_id"])
        self.staged_elements.append(elements, _export_date_metadata(export_date))

    def _publish(
        self, staging: Table, target: Table, keys: list[str], alert_column: str
    ) -> bool:
        export_date = _get_export_date(staging)
        if export_date is None:
            return False
        merged = merge_snapshot(
            target.read(),
            staging.read().drop("export_date"),
            keys,
            export_date,
            known_unique=True,
        )
        alerts = self.alerts.read()
        soft_deleted_ids = (
            merged.where("replaced_at IS NOT NULL").select(keys[-1]).toDF(alert_column)
        )
        orphaned_alerts = lookup_join(
            alerts.select(alert_column).dropna(),
            soft_deleted_ids,
            [alert_column],
            "left_semi",
        )
        tasks = [
            lambda: target.replace(merged, _export_date_metadata(export_date)),
            orphaned_alerts.isEmpty,
        ]
        _, all_alerts_valid = run_concurrently(self.spark, lambda task: task(), tasks)
        if not all_alerts_valid:
            self.alerts.replace(
                purge_soft_deleted_references(
                    alerts, alert_column, target.read(), keys[-1]
                )
            )
        return True

    def _log_refresh(self, export_date: date, status: str) -> None:
        state_expr = "IF(replaced_at IS NULL, 'live', 'retired')"
        row_kinds = union_batches(
            self.dashboards.read().selectExpr(f"{state_expr} || '_dashboards' AS kind"),
            self.elements.read().selectExpr(f"{state_expr} || '_elements' AS kind"),
            self.alerts.read().selectExpr("'alerts_left' AS kind"),
        )
        count_columns = (
            "live_dashboards",
            "retired_dashboards",
            "live_elements",
            "retired_elements",
            "alerts_left",
        )
        row_counts = row_kinds.selectExpr(
            *(f"count_if(kind = '{name}') AS {name}" for name in count_columns)
        )
        self.refreshes.append(
            row_counts.withColumns(
                {"export_date": F.lit(export_date), "status": F.lit(status)}
            ),
            _export_date_metadata(export_date),
        )


def filter_valid_alerts(alerts: DataFrame, source: CatalogSource) -> DataFrame:
    """Return the alerts that would remain after syncing all exports from scratch, without building the tables.

    A row is soft-deleted at some point if and only if it is missing from a snapshot after its first appearance.
    """
    export_dates = get_published_dates(source.statuses())
    listings = get_listings_under_roots(
        filter_by_export_dates(source.folders, *export_dates), source.roots
    )
    dashboards = checkpoint(listings.select("export_date", "dashboard_id").distinct())
    elements = filter_by_export_dates(source.dashboards, *export_dates).selectExpr(
        "export_date",
        "id AS dashboard_id",
        "explode(dashboard_elements.id) AS element_id",
    )
    elements = lookup_join(elements, dashboards, dashboards.columns, "left_semi")
    expected_snapshot_count = F.array_position(
        F.lit(export_dates[::-1]).cast("array<date>"), F.min("export_date")
    )

    def find_soft_deleted_keys(df: DataFrame, keys: list[str]) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(
                (F.count_distinct("export_date") < expected_snapshot_count).alias(
                    "gone"
                )
            )
            .where("gone")
        )

    alerts = purge_references(
        alerts,
        "dashboard_id",
        find_soft_deleted_keys(dashboards, ["dashboard_id"]),
        "dashboard_id",
    )
    return purge_references(
        checkpoint(alerts),
        "alert_element_id",
        find_soft_deleted_keys(elements, ELEMENT_KEYS),
        "element_id",
    )


def _export_date_metadata(export_date: date) -> dict:
    return {"export_date": export_date.isoformat()}


def _get_export_date(table: Table) -> date | None:
    iso_date = table.notes.get("export_date")
    return date.fromisoformat(iso_date) if iso_date else None
