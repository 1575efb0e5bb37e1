"""The two checks run on every mart: key uniqueness and completeness against the source."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from martkeeper.operators.joins import lookup_join, repeat_rows
from martkeeper.sources.published import Table


def filter_in_scope(mart: DataFrame, predicate: str | None) -> DataFrame:
    """Filter by a rule's SQL predicate, if any. The predicate can reference the table by the alias ``mart``."""
    return (
        mart.alias("mart").where(predicate) if predicate and predicate.strip() else mart
    )


def filter_closed_days(source: DataFrame, today: date) -> DataFrame:
    """Return rows from closed days (``report_date`` before ``today``), which should already be in the mart."""
    return source.where(f"report_date < DATE '{today:%Y-%m-%d}'")


def find_duplicate_keys(
    mart: DataFrame, keys: Sequence[str], predicate: str | None = None
) -> DataFrame:
    """Return one row per duplicated key within the rule's scope. Null key values are treated as equal."""
    key_counts = (
        filter_in_scope(mart, predicate).groupBy(*keys).agg(F.expr("count(*) AS _rows"))
    )
    return key_counts.where("_rows > 1").drop("_rows")


def missing_source_rows(
    source: DataFrame, mart: DataFrame, keys: Sequence[str], today: date
) -> DataFrame:
    """Return the key of each closed-day source row missing from the mart, preserving duplicates.

    Null keys always count as missing. Both sides are reduced to one row per key before their only shuffle,
    so hot keys do not skew the join.
    """
    source_counts = (
        filter_closed_days(source, today)
        .groupBy(*keys)
        .agg(F.expr("count(*) AS _rows"))
    )
    # Avoid an anti join, which the optimizer may push below the aggregation.
    missing = source_counts.join(
        _get_distinct_keys(mart, keys), list(keys), "left"
    ).where("_present IS NULL")
    return repeat_rows(missing.drop("_present"), "_rows")


def _get_distinct_keys(mart: DataFrame, keys: Sequence[str]) -> DataFrame:
    return mart.select(*keys).distinct().withColumn("_present", F.lit(True))


def save_violations(violations: DataFrame, details_table: Table) -> int:
    """Overwrite ``details_table`` with the violations and return their count. Drop the table if there are none."""
    details_table.replace(violations)
    violation_count = details_table.read().count()
    if not violation_count:
        details_table.drop()
    return violation_count


def compute_daily_completeness(
    source: DataFrame, mart: DataFrame, keys: Sequence[str], today: date
) -> DataFrame:
    """Count source rows and keys missing from the mart per closed ``report_date``, to identify days to backfill."""
    source_counts = (
        filter_closed_days(source, today)
        .groupBy("report_date", *keys)
        .agg(F.expr("count(*) AS _rows"))
    )
    return (
        lookup_join(source_counts, _get_distinct_keys(mart, keys), keys)
        .groupBy("report_date")
        .agg(
            F.expr("sum(_rows) AS source_rows"),
            F.expr("sum(IF(_present, 0, _rows)) AS missing_rows"),
            F.expr("count_if(_present IS NULL) AS missing_keys"),
        )
        .withColumn("missing_share", F.expr("missing_rows / source_rows"))
    )


def screen_missing_rows(
    source: DataFrame, mart: DataFrame, keys: Sequence[str], today: date
) -> DataFrame:
    """Return closed-day source rows that are definitely missing from the mart, using a bitmap to reduce shuffle size.

    Mart keys are packed into 64-bit words, one bit per key. A single integer key is used directly as the bit index,
    which is exact and stores 64 dense ids per row. Any other key is first hashed to 64 bits, so a missing row goes
    unreported only if its hash collides with that of a key in the mart.
    """
    if len(keys) == 1 and all(
        isinstance(df.schema[keys[0]].dataType, IntegralType) for df in (source, mart)
    ):
        bit_index = f"CAST(`{keys[0]}` AS bigint)"
    else:
        keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        cast_keys = ", ".join(
            f"CAST(`{key}` AS {mart.schema[key].dataType.simpleString()})"
            for key in keys
        )
        bit_index = f"IF({keys_not_null}, xxhash64({cast_keys}), NULL)"
    word_index = f"shiftright({bit_index}, 6) AS _word"
    bit_mask = f"shiftleft(1L, CAST({bit_index} & 63 AS int)) AS _bit"

    bitmap = (
        mart.selectExpr(word_index, bit_mask)
        .groupBy("_word")
        .agg(F.expr("bit_or(_bit) AS _present"))
    )
    joined = lookup_join(
        filter_closed_days(source, today).selectExpr("*", word_index, bit_mask),
        bitmap,
        ["_word"],
    )
    return joined.where("coalesce(_present & _bit, 0) = 0").select(*source.columns)
