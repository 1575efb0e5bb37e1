"""Spark session setup, and a helper for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    ARROW_BATCH_LIMIT: "8m",
    # Jobs reuse more plans per date, batch or iteration than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming deduplication keeps more keys in state than fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("martkeeper").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Apply the recommended Arrow batch size limit, unless the session already sets one.

    Long texts reach Spark's default of 64 MB, and each Python worker uses several times the batch size in memory.
    """
    if spark.conf.get(ARROW_BATCH_LIMIT, None) is None:
        spark.conf.set(ARROW_BATCH_LIMIT, SETTINGS[ARROW_BATCH_LIMIT])


def run_concurrently(
    spark: SparkSession, action: Callable, inputs: Iterable, max_workers: int = 8
) -> list:
    """Call ``action`` on each input in a thread pool, inheriting the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in inputs
        ]
        return [future.result() for future in futures]
