"""Pairwise co-occurrence counts for items in sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_cooccurrences(df: DataFrame, items_col: str) -> DataFrame:
    """For each co-occurring pair ``a`` <= ``b``, count the ``sets`` in ``items_col`` that contain both items.

    Pairs are aggregated map-side as they are generated, so only partial counts are shuffled.
    """
    return (
        df.select(F.sort_array(items_col).alias("names"))
        .selectExpr("names", "posexplode(names) AS (place, a)")
        .selectExpr("a", "explode(slice(names, place + 1, size(names))) AS b")
        .groupBy("a", "b")
        .agg(F.expr("count(*) AS sets"))
    )
