"""SQL assertions: configured queries that pass when every value in their first row is truthy."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from martkeeper.session import run_concurrently
from martkeeper.sources.inputs import collect_control_rows, read_query

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = "entry_no bigint, check_name string, outcome string, passed boolean"
_FALSE_VALUES = (None, False, 0, "")


def load_assertions(config: DataFrame) -> list[Row]:
    assertions = config.where("kind = 'assertion'").select(
        "entry_no", "name", "sql_text"
    )
    return sorted(
        collect_control_rows(assertions, "assertions"),
        key=lambda assertion: assertion.entry_no,
    )


def evaluate_assertion(warehouse: SparkSession, sql_text: str | None) -> str:
    """Run the query and return 'passed', 'error', 'no_rows' or 'false_value'. Only the first row is fetched."""
    if sql_text is None:
        return "error"
    try:
        first_row = read_query(warehouse, sql_text).first()
    except (PySparkException, Py4JJavaError) as error:
        log.error("assertion not evaluated: %s", error)
        return "error"
    if first_row is None:
        return "no_rows"
    return (
        "false_value"
        if any(value in _FALSE_VALUES for value in first_row)
        else "passed"
    )


def run_assertions(warehouse: SparkSession, assertions: Sequence[Row]) -> list[dict]:
    """Return one ``OUTCOME_SCHEMA`` record per assertion. A failing assertion does not stop the others."""

    def run_assertion(assertion: Row) -> dict:
        outcome = evaluate_assertion(warehouse, assertion.sql_text)
        return dict(
            entry_no=assertion.entry_no,
            check_name=assertion.name,
            outcome=outcome,
            passed=outcome == "passed",
        )

    return run_concurrently(warehouse, run_assertion, assertions)
