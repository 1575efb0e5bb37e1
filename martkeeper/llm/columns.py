"""Shared operator helpers for reading text columns and adding result columns."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing existing columns with the same names.

    The ``inline`` generator stops predicate pushdown from duplicating the expression in downstream filters.
    """
    temp_col = f"_{uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", F.inline(F.array(temp_col)))
        .drop(temp_col)
    )
