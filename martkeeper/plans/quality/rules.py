"""Quality rules: a mart's key columns and filter predicate, plus the source query from the file named after it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.operators.picks import first_per_key
from martkeeper.sources.inputs import collect_control_rows


class ConfigurationError(ValueError):
    """Raised when a mart has no valid quality rule."""


@dataclass(frozen=True)
class Rule:
    """Check configuration for one mart. ``status`` is 'ok' if complete, otherwise 'no_source' or 'no_keys'."""

    mart_name: str
    key_columns: list[str] | None
    keep_predicate: str | None
    source_file: str | None
    source_sql: str | None
    status: str

    @property
    def keys(self) -> list[str]:
        """The rule's key columns. Raises ``ConfigurationError`` if the rule is incomplete."""
        if self.status != "ok":
            raise ConfigurationError(
                f"configuration error: the rule of {self.mart_name} has status {self.status}"
            )
        return [name.strip() for name in self.key_columns]


def resolve_rules(config: DataFrame) -> DataFrame:
    """Return one row of ``Rule`` fields per mart with a 'keys' entry. For duplicate entries, use the earliest."""
    keys = config.where("kind = 'keys'").selectExpr(
        "name AS mart_name",
        "entry_no",
        "split(ids, '[|]') AS key_columns",
        "exceptions AS keep_predicate",
    )
    sources = config.where("kind = 'source'").selectExpr(
        "replace(upper(name), '.SQL', '') AS mart_name",
        "entry_no",
        "name AS source_file",
        "sql_text AS source_sql",
    )
    keys, sources = (
        first_per_key(df, ["mart_name"], ["entry_no"]).drop("entry_no")
        for df in (keys, sources)
    )
    status_sql = "CASE WHEN source_file IS NULL THEN 'no_source' WHEN key_columns IS NULL THEN 'no_keys' ELSE 'ok' END"
    return keys.join(sources, "mart_name", "left").withColumn(
        "status", F.expr(status_sql)
    )


def load_rules(config: DataFrame) -> list[Rule]:
    rules = [
        Rule(**row.asDict())
        for row in collect_control_rows(resolve_rules(config), "quality rules")
    ]
    return sorted(rules, key=lambda rule: rule.mart_name)
