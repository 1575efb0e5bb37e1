"""Input tables, stored in a data directory as ``NAME.parquet`` (file or directory) or as a published table ``NAME``."""

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkeeper.sources import schemas
from martkeeper.sources.files import Folder
from martkeeper.sources.published import Table, is_published, read_location

_SUFFIX = ".parquet"
MAX_CONTROL_ROWS = 100_000


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path. A published table takes precedence over plain Parquet of the same name."""
    path = f"{str(data_dir).rstrip('/')}/{name}"
    return path if is_published(spark, path) else path + _SUFFIX


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, using its declared schema if it has one."""
    return read_location(
        spark, table_path(spark, data_dir, name), schemas.BY_TABLE.get(name)
    )


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its declared schema if it is missing."""
    if {name, name + _SUFFIX}.isdisjoint(Folder(spark, data_dir).names()):
        return create_control_table(spark, [], schemas.BY_TABLE[name])
    return read_table(spark, data_dir, name)


def open_managed_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> Table:
    """Open a published table that a job maintains. A new table is initialized from ``NAME.parquet``, if present."""
    table = Table(spark, f"{data_dir}/{name}", schema or schemas.BY_TABLE[name])
    if not is_published(spark, table.path) and Folder(spark, data_dir).holds(
        name + _SUFFIX
    ):
        table.start_from(table.path + _SUFFIX)
    return table


def read_landing_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in a landing directory."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key so that costly parsing uses all cores, unless there are already enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, F.xxhash64(key))
    )


def create_warehouse_session(
    spark: SparkSession, data_dir: str, sql_texts: Iterable[str | None]
) -> SparkSession:
    """Create an ANSI SQL session with a temp view for each table in ``data_dir`` that ``sql_texts`` mention.

    The session shares the cluster and inherits the settings of ``spark``, whose views are unaffected.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value and spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.ansi.enabled", "true")
    session.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")

    tokens = {
        token
        for text in sql_texts
        if text
        for token in re.findall(r"\w+", text.lower())
    }
    entries = set(Folder(spark, data_dir).names())
    for name in sorted(tokens):
        if name + _SUFFIX in entries or (
            name in entries and is_published(spark, f"{data_dir}/{name}")
        ):
            read_table(session, data_dir, name).createTempView(name)
    return session


def read_query(spark: SparkSession, sql_text: str) -> DataFrame:
    """Return the result of a user's query, wrapping it in parentheses so that a command can't run by mistake."""
    query = re.sub(r";(?:\s|--[^\n']*+)*+\Z", "", sql_text)
    return spark.sql(f"(\n{query}\n)")


def collect_control_rows(df: DataFrame, description: str) -> list[Row]:
    """Collect a job's control rows, such as its rules or dates. Raise if there are more than ``MAX_CONTROL_ROWS``."""
    rows = df.take(MAX_CONTROL_ROWS + 1)
    if len(rows) > MAX_CONTROL_ROWS:
        raise ValueError(f"more than {MAX_CONTROL_ROWS} {description}")
    return rows


def create_control_table(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side records, with a size known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
