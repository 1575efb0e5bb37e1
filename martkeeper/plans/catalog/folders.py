"""Folder hierarchy: resolve root folders, find their descendants, and detect unreachable folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.operators.hierarchy import Forest, find_descendants
from martkeeper.operators.joins import lookup_join
from martkeeper.sources.workspace import checkpoint


def resolve_roots(folders: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Resolve each root name in each export as 'found' (exactly one matching folder), 'missing' or 'ambiguous'."""
    if not roots:
        raise ValueError("name at least one root folder")
    is_root = F.col("name").isin(*roots)
    candidates = folders.select(
        "export_date", F.when(is_root, F.struct("name", "id")).alias("folder")
    ).distinct()
    return (
        candidates.withColumn("name", F.explode(F.lit(sorted(set(roots)))))
        .withColumn("id", F.expr("IF(folder.name = name, folder.id, NULL)"))
        .groupBy("export_date", "name")
        .agg(
            F.expr("count(id) AS matches"),
            F.expr(
                "CASE count(id) WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status"
            ),
            F.expr("IF(count(id) = 1, min(id), NULL) AS folder_id"),
        )
    )


def get_export_statuses(folders: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Return each export's status: 'published' if every root resolves, otherwise 'root_missing' or 'root_ambiguous'.

    An export is used only if all its roots resolve, since every dashboard under a missing root would be soft-deleted.
    """
    status_expr = """CASE WHEN min(matches) = 0 THEN 'root_missing' WHEN max(matches) > 1 THEN 'root_ambiguous'
                     ELSE 'published' END AS status"""
    return resolve_roots(folders, roots).groupBy("export_date").agg(F.expr(status_expr))


def filter_usable_exports(folders: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Keep only folders from exports in which every root resolves."""
    usable_dates = (
        get_export_statuses(folders, roots)
        .where("status = 'published'")
        .select("export_date")
    )
    return lookup_join(folders, usable_dates, ["export_date"], "left_semi")


def get_folders_under_roots(folders: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Return each export's folders named in ``roots`` and their descendants, with ``depth`` from the nearest root."""
    nodes = folders.select(
        "export_date", "id", "parent_id", F.col("name").isin(*roots).alias("is_root")
    ).distinct()
    return find_descendants(nodes, ["export_date"]).withColumnRenamed("id", "folder_id")


def audit_folder_tree(export: DataFrame) -> DataFrame:
    """Classify one export's folders as rooted, orphaned, in a cycle or under one. Only rooted folders can be synced."""
    placements = Forest.of(export.select("id", "parent_id").distinct()).placements()
    return placements.withColumnsRenamed({"id": "folder_id", "top": "top_id"})


def roll_up_dashboards(export: DataFrame) -> DataFrame:
    """For each folder in one export, count the folders and distinct dashboards that would sync with it as a root."""
    dashboard_ids = F.expr(
        "coalesce(array_distinct(array_compact(dashboards.id)), array()) AS listed"
    )
    folders = checkpoint(export.select("id", "parent_id", dashboard_ids).distinct())
    counts = Forest.of(folders.drop("listed")).subtree_counts(
        folders.selectExpr("id", "explode(listed) AS item")
    )
    return counts.join(folders, "id").selectExpr(
        "id AS folder_id",
        "nodes AS subtree_folders",
        "CAST(size(listed) AS bigint) AS own_dashboards",
        "items AS subtree_dashboards",
    )
