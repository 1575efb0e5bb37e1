"""Helpers that prevent repeated evaluation of expensive column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body references it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that downstream filters read instead of recomputing.

    Predicate pushdown inlines a projected expression into each filter, which would repeat a JSON parse or a
    search per row. A generator acts as an optimization barrier, even if it yields a single row.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
