"""Extract dashboard elements (tiles) and their data sources, and track changes between exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.operators.picks import first_per_key
from martkeeper.plans.catalog.exports import list_export_dates
from martkeeper.sources.inputs import create_control_table

ELEMENT_KEYS = ["dashboard_id", "element_id"]


def explode_elements(dashboards: DataFrame) -> DataFrame:
    """Explode ``dashboard_elements`` into one row per ``element`` struct, with its array index as ``pos``."""
    return dashboards.selectExpr(
        "export_date",
        "id AS dashboard_id",
        "posexplode(dashboard_elements) AS (pos, element)",
    )


def _source_case_expr(
    look_expr: str, query_expr: str, filterables_expr: str, default_expr: str
) -> str:
    """Build a CASE expression on an element's first non-null source: look (saved report), query, then filterables."""
    return f"""CASE WHEN element.look IS NOT NULL THEN {look_expr} WHEN element.query IS NOT NULL THEN {query_expr}
                    WHEN element.result_maker.filterables IS NOT NULL THEN {filterables_expr} ELSE {default_expr} END"""


def _source_values_expr(field: str) -> str:
    return _source_case_expr(
        f"array(element.look.query.{field})",
        f"array(element.query.{field})",
        f"element.result_maker.filterables.{field}",
        "array()",
    )


def scan_elements(dashboards: DataFrame) -> DataFrame:
    """Return each export's elements with their source, models, views and query, keeping the first of any duplicates."""
    elements = (
        explode_elements(dashboards)
        .where("element.id IS NOT NULL")
        .selectExpr(
            "export_date",
            "dashboard_id",
            "pos",
            "element.id AS element_id",
            "element.title AS element_title",
            _source_case_expr("'look'", "'query'", "'filterables'", "'none'")
            + " AS source",
            f"{_source_values_expr('model')} AS element_model",
            f"{_source_values_expr('view')} AS element_view",
            "coalesce(element.query_id, element.look.query.id) AS query_id",
        )
    )
    return first_per_key(elements, ["export_date", *ELEMENT_KEYS], ["pos"]).drop("pos")


def build_change_log(dashboards: DataFrame) -> DataFrame:
    """Return the elements added, removed or changed between consecutive exports.

    Each element takes part in two comparisons, as the new version for its own export and the old version for the
    next, so all exports are compared in a single shuffle.
    """
    export_dates = list_export_dates(dashboards)
    comparison_rows = [
        {
            "export_date": export_date,
            "later_date": later_date,
            "is_new": export_date == later_date,
        }
        for earlier_date, later_date in zip(export_dates, export_dates[1:])
        for export_date in (earlier_date, later_date)
    ]
    # Safe to broadcast: at most two rows per export date, and list_export_dates has checked the number of dates.
    comparisons = create_control_table(
        dashboards.sparkSession,
        comparison_rows,
        "export_date date, later_date date, is_new boolean",
    )
    return (
        explode_elements(dashboards)
        .where("element.id IS NOT NULL")
        .join(F.broadcast(comparisons), "export_date")
        .groupBy("later_date", "dashboard_id", F.expr("element.id AS element_id"))
        .agg(
            F.expr("min_by(element, IF(is_new, NULL, pos)) AS old"),
            F.expr("min_by(element, IF(is_new, pos, NULL)) AS new"),
        )
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "later_date AS export_date",
            *ELEMENT_KEYS,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            "old.title AS old_title",
            "new.title AS new_title",
        )
    )
