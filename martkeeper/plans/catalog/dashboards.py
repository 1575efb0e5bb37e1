"""Extract dashboards from folder listings and match their owners to employees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.operators.joins import lookup_join
from martkeeper.operators.picks import first_per_key
from martkeeper.plans.catalog.folders import get_folders_under_roots


def explode_dashboard_listings(folders: DataFrame) -> DataFrame:
    """Explode each folder's ``dashboards`` array into one row per entry with a non-null id."""
    return (
        folders.selectExpr(
            "export_date", "id AS folder_id", "posexplode(dashboards) AS (pos, listed)"
        )
        .where("listed.id IS NOT NULL")
        .selectExpr(
            "export_date",
            "folder_id",
            "pos",
            "listed.id AS dashboard_id",
            "listed.title AS dashboard_name",
            "listed.owner",
        )
    )


def build_employee_directory(employees: DataFrame) -> DataFrame:
    """Return one email per active employee name: the minimum if the name is shared, or null if there is no email."""
    active_employees = employees.where("active AND name IS NOT NULL")
    return active_employees.groupBy("name").agg(
        F.expr("min(email) AS email"), F.expr("count(*) AS namesakes")
    )


def with_creators(
    dashboards: DataFrame, employees: DataFrame, fallback_email: str
) -> DataFrame:
    """Replace ``owner`` with ``creator`` and ``owner_status``.

    ``creator`` is empty if the user is unknown to the BI tool, and contains ``fallback_email`` if the user's name
    has no exact match among active employees.
    """
    joined = lookup_join(
        dashboards.withColumn("name", F.col("owner.display_name")),
        build_employee_directory(employees),
        ["name"],
    )
    email = F.when(F.expr("namesakes IS NULL"), fallback_email).otherwise(
        F.col("email")
    )
    status_expr = "CASE WHEN owner IS NULL THEN 'unknown_user' WHEN namesakes IS NULL THEN 'no_employee' ELSE 'matched' END"
    return joined.select(
        *dashboards.drop("owner").columns,
        F.when(F.expr("owner IS NULL"), F.array())
        .otherwise(F.array(email))
        .alias("creator"),
        F.expr(f"{status_expr} AS owner_status"),
    )


def get_listings_under_roots(folders: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Return each export's dashboard listings for the root folders and their descendants."""
    join_keys = ["export_date", "folder_id"]
    return lookup_join(
        explode_dashboard_listings(folders),
        get_folders_under_roots(folders, roots).select(*join_keys),
        join_keys,
        "left_semi",
    )


def dashboard_snapshots(
    folders: DataFrame, employees: DataFrame, roots: Sequence[str], fallback_email: str
) -> DataFrame:
    """Return one row per export and dashboard under the roots, keeping the first listing by folder id and position."""
    deduplicated = first_per_key(
        get_listings_under_roots(folders, roots),
        ["export_date", "dashboard_id"],
        ["folder_id", "pos"],
    )
    return with_creators(deduplicated, employees, fallback_email).select(
        "export_date", "dashboard_id", "dashboard_name", "creator"
    )
