"""Data profiling for writing quality rules and detecting bad loads."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.functions.sketches import distinct_sketch
from martkeeper.sources.inputs import create_control_table


def profile_candidate_keys(
    df: DataFrame, columns: Sequence[str], max_size: int = 3
) -> DataFrame:
    """Count distinct and duplicate keys for every combination of up to ``max_size`` columns in a single scan.

    A combination with no ``duplicated_keys`` can serve as the table's key.
    """
    candidates = [
        candidate
        for size in range(1, max_size + 1)
        for candidate in combinations(columns, size)
    ]
    # grouping_id() sets one bit for each column excluded from the grouping set. The first column is the highest bit.
    labels = [
        {
            "set_id": int(
                "".join("0" if name in candidate else "1" for name in columns), 2
            ),
            "ids": "|".join(candidate),
        }
        for candidate in candidates
    ]
    counts = (
        df.groupingSets([list(candidate) for candidate in candidates], *columns)
        .agg(F.expr("grouping_id() AS set_id"), F.expr("count(*) AS _rows"))
        .groupBy("set_id")
        .agg(
            F.expr("count(*) AS distinct_keys"),
            F.expr("count_if(_rows > 1) AS duplicated_keys"),
            F.expr("sum(_rows - 1) AS surplus_rows"),
        )
    )
    labels_df = create_control_table(
        df.sparkSession, labels, "set_id bigint, ids string"
    )
    return labels_df.join(counts, "set_id", "left").drop("set_id").fillna(0)


def profile_columns(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column, by ``group_column``."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if(`{name}` IS NULL) AS null_count"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("approx_distinct"),
        )
        for name in columns
    ]
    return (
        df.groupBy(group_column)
        .agg(F.array(*profiles).alias("profiles"))
        .select(group_column, F.inline("profiles"))
    )
