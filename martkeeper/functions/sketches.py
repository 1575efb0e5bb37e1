"""Fixed-size, mergeable sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8% and use at most 16 KB.
_REGISTER_BITS = 14


def distinct_sketch(column_name: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch supports only a few types and ignores empty strings.
    """
    return F.expr(
        f"hll_sketch_agg(IF(`{column_name}` IS NULL, NULL, xxhash64(`{column_name}`)), {_REGISTER_BITS})"
    )
