"""Daily history of all check results, including passes, showing when a mart recovered and which team owns it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkeeper.operators.deltas import MergeRule
from martkeeper.sources.published import Table

_SCHEMA = (
    "check_date date, mart_name string, error_type string, is_error boolean, violations bigint, "
    "status string, team string"
)
_CHECK_KEY = ["mart_name", "error_type"]
_STATUS_SQL = """CASE WHEN is_error IS NULL THEN 'unknown' WHEN is_error THEN 'failing'
                  WHEN was_error THEN 'recovered' ELSE 'clean' END"""


def get_mart_teams(owners: DataFrame) -> DataFrame:
    """Return each mart's most recently assigned ``team``, which is null if the mart no longer has an owner."""
    return owners.groupBy("mart_name").agg(
        F.expr("max_by(team, assignment_no) AS team")
    )


def check_history_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, _SCHEMA)


def record_check_results(
    history: Table,
    results: DataFrame,
    check_date: date,
    owners: DataFrame,
    all_marts: bool = True,
) -> None:
    """Overwrite the history for ``check_date``. If ``all_marts`` is false, overwrite only the marts in ``results``.

    A check is marked as recovered if it passes and was failing on the latest stored date before ``check_date``.
    """
    prior_history = history.read().where(F.col("check_date") < check_date)
    previous_results = prior_history.where(
        F.col("check_date") == prior_history.select(F.max("check_date")).scalar()
    )
    updates = (
        results.join(
            previous_results.selectExpr(*_CHECK_KEY, "is_error AS was_error"),
            _CHECK_KEY,
            "left",
        )
        .join(get_mart_teams(owners), "mart_name", "left")
        .withColumns({"check_date": F.lit(check_date), "status": F.expr(_STATUS_SQL)})
    )
    history.merge(
        updates, MergeRule(["check_date"] if all_marts else ["check_date", "mart_name"])
    )
