"""Helpers for comparing results and for building small input tables."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkeeper.sources import schemas
from martkeeper.sources.files import Folder


def plain(value):
    """Recursively convert lists, structs and rows to tuples so Spark, DuckDB and expected values are comparable."""
    if isinstance(value, Mapping):
        return tuple(plain(item) for item in value.values())
    if isinstance(value, list | tuple):
        return tuple(plain(item) for item in value)
    return value


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in row]
    )


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically by value."""
    return sorted(
        map(plain, result.collect() if isinstance(result, DataFrame) else result),
        key=_sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring row order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _to_arrow_table(rows: Iterable[Sequence | Mapping], schema: str) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_parquet(path: Path, schema: str, rows: Iterable[Sequence | Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write every declared table to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name, schema in schemas.BY_TABLE.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.pop(name, []))
    assert not tables
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def area_under_roc(labels: Sequence[bool], scores: Sequence[float]) -> float:
    """Compute ROC AUC: the probability that a positive example scores above a negative one, counting ties as half."""
    positives = [score for label, score in zip(labels, scores) if label]
    negatives = [score for label, score in zip(labels, scores) if not label]
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at_publish(number: int) -> Iterator[None]:
    """Simulate a crash on the job's ``number``-th table commit, after the data is written but before it is published."""
    original_add_text = Folder.add_text
    call_counter = count(1)

    def add_text_or_crash(folder: Folder, name: str, text: str) -> None:
        if next(call_counter) >= number:
            raise SimulatedCrash
        original_add_text(folder, name, text)

    with patch.object(Folder, "add_text", add_text_or_crash), pytest.raises(
        SimulatedCrash
    ):
        yield
