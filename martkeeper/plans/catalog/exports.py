"""The BI tool's daily exports. Each is a full snapshot, and rows with the same date and id are duplicates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkeeper.sources import schemas
from martkeeper.sources.exports import read_json_lines
from martkeeper.sources.inputs import collect_control_rows
from martkeeper.sources.published import Table


def get_latest_export(exports: DataFrame) -> DataFrame:
    return exports.where(
        F.col("export_date") == exports.selectExpr("max(export_date)").scalar()
    )


def filter_by_export_dates(exports: DataFrame, *export_dates: date) -> DataFrame:
    return exports.where(
        F.col("export_date").isin(*export_dates) if export_dates else F.lit(False)
    )


def list_export_dates(exports: DataFrame) -> list[date]:
    return sorted(
        export_date
        for (export_date,) in collect_control_rows(
            exports.select("export_date").distinct(), "export dates"
        )
    )


def load_json_exports(
    spark: SparkSession, folders_path: str, dashboards_path: str, root: str
) -> tuple[Table, Table]:
    """Load and deduplicate the JSON Lines exports, overwriting ``bi_folders`` and ``bi_dashboards`` under ``root``."""

    def load_table(path: str, name: str) -> Table:
        table = Table(spark, f"{root}/{name}", schemas.BY_TABLE[name])
        table.replace(
            read_json_lines(spark, path, schemas.BY_TABLE[name]).dropDuplicates(
                ["export_date", "id"]
            )
        )
        return table

    return load_table(folders_path, "bi_folders"), load_table(
        dashboards_path, "bi_dashboards"
    )


def build_export_inventory(folders: DataFrame, dashboards: DataFrame) -> DataFrame:
    """Return every folder and dashboard with the ids and titles of its direct children, in their original order."""

    def build_entity_rows(
        df: DataFrame, entity: str, children_col: str, *extra_cols: str
    ) -> DataFrame:
        child_exprs = (
            f"{children_col}.id AS child_ids",
            f"{children_col}.title AS child_titles",
        )
        return df.selectExpr(
            f"'{entity}' AS entity", "id", "export_date", *extra_cols, *child_exprs
        )

    return build_entity_rows(
        folders, "folder", "dashboards", "name", "parent_id"
    ).unionByName(
        build_entity_rows(dashboards, "dashboard", "dashboard_elements"),
        allowMissingColumns=True,
    )
