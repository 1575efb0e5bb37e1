"""Deduplication and top-N selection per key. Rows are pruned map-side, before the shuffle."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key. Nulls sort lowest."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Nulls sort lowest."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_picked")
    )
    return selected.selectExpr(
        *(f"`{name}`" if name in keys else f"_picked.`{name}`" for name in df.columns)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the first ``places`` rows per key, sorted by ``order_by``, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so a key's window gets at most ``places`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {places:d}")


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication and would send all copies of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())
