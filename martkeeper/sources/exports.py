"""Text formats exchanged with other systems: CSV exports and JSON Lines imports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martkeeper.functions.text import null_to_empty

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write CSV files with a header to a new directory, with all values as strings and nulls as ''.

    Values may contain line breaks, so the files aren't splittable; ``rows_per_file`` keeps each one task-sized.
    """
    string_df = df.select(*(null_to_empty(name).alias(name) for name in df.columns))
    string_df.write.options(
        **_CSV_OPTIONS, quoteAll="true", maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV files written by ``write_delimited``, failing on malformed records."""
    schema = ", ".join(f"`{name}` string" for name in columns)
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .csv(path)
        .fillna("")
    )


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines, failing on lines that don't match the schema, since a dropped row would look like a delete."""
    return (
        spark.read.schema(schema).options(mode="FAILFAST", encoding="UTF-8").json(path)
    )
