"""Runs the configured checks on the marts, saves their violations and alerts the team."""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkeeper.plans import defaults
from martkeeper.plans.quality.checks import (
    find_duplicate_keys,
    missing_source_rows,
    save_violations,
)
from martkeeper.plans.quality.rules import ConfigurationError, Rule, load_rules
from martkeeper.session import run_concurrently
from martkeeper.sources.inputs import (
    create_control_table,
    read_query,
    read_table,
    create_warehouse_session,
)
from martkeeper.sources.outbox import QUALITY_CHANNEL, Outbox
from martkeeper.sources.published import Table

log = logging.getLogger(__name__)

# Error types and their details table suffixes. Downstream consumers depend on the exact spelling of the error types.
DUPLICATES = "Duplicates"
MISSING_DATA = "Unsufficient data"
DETAILS_SUFFIXES = {DUPLICATES: "_duplicates", MISSING_DATA: "_unsuff_err"}

CHECK_RESULT_SCHEMA = "mart_name string, error_type string, is_error boolean, violations bigint, details_table string"


@dataclass(frozen=True)
class CheckResult:
    """The result of one check. If evaluation failed, ``problem`` holds the error and the result fields are None."""

    mart_name: str
    error_type: str
    is_error: bool | None = None
    violations: int | None = None
    details_table: str | None = None
    problem: str | None = None


@dataclass(frozen=True)
class QualitySuite:
    """A set of quality rules and the ``warehouse`` session used to resolve their marts and source queries."""

    warehouse: SparkSession
    rules: Sequence[Rule]

    @classmethod
    def over_folder(cls, spark: SparkSession, data_dir: str) -> "QualitySuite":
        """Build a suite for the tables in ``data_dir`` from its ``check_config`` table."""
        rules = load_rules(read_table(spark, data_dir, "check_config"))
        sql_texts = [
            text
            for rule in rules
            for text in (rule.mart_name, rule.keep_predicate, rule.source_sql)
        ]
        return cls(create_warehouse_session(spark, data_dir, sql_texts), rules)

    def evaluate(self, today: date) -> list[CheckResult]:
        """Count every check's violations, without writing or alerting."""
        return self._verdicts(today, lambda violations, _: violations.count())

    def run(
        self,
        today: date,
        details_root: str,
        outbox: Outbox,
        mention: str = defaults.TEAM_MENTION,
    ) -> list[CheckResult]:
        """Run all checks. For each failure, write a details table under ``details_root`` and send an alert."""

        def save_details(violations: DataFrame, table_name: str) -> int:
            return save_violations(
                violations, Table(self.warehouse, f"{details_root}/{table_name}")
            )

        results = self._verdicts(today, save_details)
        outbox.send(
            build_quality_alerts(check_results_to_df(outbox.spark, results), mention),
            QUALITY_CHANNEL,
        )
        return results

    def check_mart(
        self,
        mart_name: str,
        today: date,
        details_root: str,
        outbox: Outbox,
        mention: str = defaults.TEAM_MENTION,
    ) -> list[CheckResult]:
        """Run one mart's checks as the last step of its build. Raise ``ConfigurationError`` if it has no valid rule."""
        rules = [
            rule
            for rule in self.rules
            if rule.mart_name == mart_name and rule.status == "ok"
        ]
        if not rules:
            raise ConfigurationError(
                f"{mart_name} needs key columns and a source query in the configuration"
            )
        return QualitySuite(self.warehouse, rules).run(
            today, details_root, outbox, mention
        )

    def _verdicts(
        self, today: date, handle_violations: Callable[[DataFrame, str], int]
    ) -> list[CheckResult]:
        def run_check(check: tuple[Rule, str]) -> CheckResult:
            rule, error_type = check
            table_name = rule.mart_name + DETAILS_SUFFIXES[error_type]
            try:
                violation_count = handle_violations(
                    self._violations(rule, error_type, today), table_name
                )
            except (ConfigurationError, PySparkException, Py4JJavaError) as error:
                log.error(
                    "%s check of %s not evaluated: %s",
                    error_type,
                    rule.mart_name,
                    error,
                )
                return CheckResult(rule.mart_name, error_type, problem=str(error))
            return CheckResult(
                rule.mart_name,
                error_type,
                violation_count > 0,
                violation_count,
                table_name if violation_count else None,
            )

        checks = [
            (rule, error_type) for rule in self.rules for error_type in DETAILS_SUFFIXES
        ]
        return run_concurrently(self.warehouse, run_check, checks)

    def _violations(self, rule: Rule, error_type: str, today: date) -> DataFrame:
        keys = rule.keys
        if not re.fullmatch(r"\w+(\.\w+)*", rule.mart_name):
            raise ConfigurationError(
                f"configuration error: {rule.mart_name!r} is no table name"
            )
        mart = self.warehouse.table(rule.mart_name.lower())
        if error_type == DUPLICATES:
            return find_duplicate_keys(mart, keys, rule.keep_predicate)
        if rule.source_sql is None:
            raise ConfigurationError(
                f"configuration error: {rule.source_file} holds no query"
            )
        return missing_source_rows(
            read_query(self.warehouse, rule.source_sql), mart, keys, today
        )


def check_results_to_df(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    return create_control_table(
        spark, [asdict(result) for result in results], CHECK_RESULT_SCHEMA
    )


def build_quality_alerts(results: DataFrame, mention: str) -> DataFrame:
    """Build one alert (kind, subject, message) per failed check."""
    is_duplicate_check = F.col("error_type") == DUPLICATES
    description = F.when(is_duplicate_check, "holds repeated keys").otherwise(
        "lacks rows of its source"
    )
    message = F.format_string(
        "%s: mart %s %s; see %s.",
        F.lit(mention),
        "mart_name",
        description,
        "details_table",
    )
    return results.where("is_error").select(
        F.when(is_duplicate_check, "duplicates")
        .otherwise("missing_data")
        .alias("kind"),
        F.col("mart_name").alias("subject"),
        message.alias("message"),
    )
