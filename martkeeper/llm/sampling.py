"""Stratified sampling for size-limited training sets that balance rare and common groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_sample_position(
    df: DataFrame, keys: Sequence[str], row_hash: Column, max_groups: int
) -> DataFrame:
    """Add a ``place`` column: ``row_hash`` modulo the size of the row's group. Rows with a null key are dropped.

    Filtering on ``place < n`` samples about ``n`` rows per group without shuffling a group to one task or ranking it.
    Only the ``max_groups`` largest groups are kept, which bounds the broadcast of group sizes; a sample of that many
    rows can't represent more groups anyway.
    """
    group_sizes = (
        df.groupBy(*keys).count().orderBy(F.desc("count"), *keys).limit(max_groups)
    )
    return (
        df.join(F.broadcast(group_sizes), list(keys))
        .withColumn("place", F.pmod(row_hash, "count"))
        .drop("count")
    )
