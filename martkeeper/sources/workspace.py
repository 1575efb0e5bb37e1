"""Store intermediate results in the cluster's shared directory, so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martkeeper.sources.files import TempFolderManager

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PASSES_PER_TABLE = 8


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martkeeper-"))
    return sc.getCheckpointDir()


def create_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet that is deleted on exit. Suits wide rows that benefit from column pruning."""
    temp_folders = TempFolderManager(
        rows.sparkSession, get_shared_folder(rows.sparkSession)
    )
    try:
        yield _write_and_read_back(rows, temp_folders.new())
    finally:
        temp_folders.remove_own()


def materialize_to_workspace(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new workspace. Unlike ``scratch_table``, this keeps the files."""
    return _write_and_read_back(rows, create_workspace(rows.sparkSession, prefix))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def end_pass(rows: DataFrame, iteration: int) -> DataFrame:
    """Truncate the lineage after a loop iteration. ``iteration`` is 1-based.

    A checkpoint inherits its plan's size estimate, and estimates multiply with every self-join until computing
    them stalls planning. A periodic round trip through Parquet resets the estimate to the actual size.
    """
    if iteration % _PASSES_PER_TABLE:
        return checkpoint(rows)
    with scratch_table(rows) as materialized:
        return checkpoint(materialized)
