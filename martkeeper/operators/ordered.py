"""Running sums and maxima, lagged values and exact medians over groups of any size.

A window partitioned by key sorts each key's entire group in one task. These operators range-partition by key and
sort order instead, which splits a large group into evenly sized slices. Windows run within each slice, and results
for groups that span multiple slices are adjusted using one summary row per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martkeeper.operators.joins import KeySet
from martkeeper.sources.workspace import checkpoint


@dataclass(frozen=True)
class SortedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    sliced: DataFrame
    slices: int
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "SortedGroups":
        """Range-partition ``df`` into slices. It is read twice, so checkpoint it first if it is expensive to compute."""
        # Range boundaries are sampled, so checkpoint to ensure that every consumer sees the same slices.
        sliced = checkpoint(
            df.repartitionByRange(*keys, *order_by).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
        return cls(sliced, max(sliced.rdd.getNumPartitions(), 1), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: str) -> "SortedGroups":
        """Filter and checkpoint the rows so that later steps don't recompute earlier ones."""
        return replace(self, sliced=checkpoint(self.sliced.where(condition)))

    def with_running_sum(
        self, output_col: str, value: Column, total: str | None = None
    ) -> "SortedGroups":
        """Add the inclusive running sum of ``value``, which must be non-null, and optionally the group total."""
        group_window = Window.partitionBy(*self.keys)
        carries = (
            self.sliced.groupBy("_slice", *self.keys)
            .agg(F.sum(value).alias("_own"))
            .withColumns(
                {
                    "_through": F.sum("_own").over(group_window.orderBy("_slice")),
                    "_whole": F.sum("_own").over(group_window),
                    "_slices": F.count("*").over(group_window),
                }
            )
            .where("_slices > 1")
            .withColumn(
                "_carry",
                F.expr(
                    "struct(_through - _own AS earlier, _whole - _own AS elsewhere)"
                ),
            )
        )
        slice_window = self._within_slice()
        local_exprs = {
            output_col: F.sum(value).over(
                slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
        }
        final_exprs = {
            output_col: F.expr(f"`{output_col}` + coalesce(_carry.earlier, 0)")
        }
        if total:
            local_exprs[total] = F.sum(value).over(
                slice_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            final_exprs[total] = F.expr(f"`{total}` + coalesce(_carry.elsewhere, 0)")
        return self._completed(local_exprs, carries, final_exprs)

    def with_previous(self, output_col: str, value: Column) -> "SortedGroups":
        """Add the previous row's ``value``, which must be non-null. The first row of each group gets null."""
        carries = (
            self.sliced.groupBy("_slice", *self.keys)
            .agg(F.max_by(value, F.struct(*self.order)).alias("_own"))
            .withColumn(
                "_carry",
                F.lag("_own").over(Window.partitionBy(*self.keys).orderBy("_slice")),
            )
            .where("_carry IS NOT NULL")
        )
        local_exprs = {output_col: F.lag(value).over(self._within_slice())}
        return self._completed(
            local_exprs, carries, {output_col: F.coalesce(output_col, "_carry")}
        )

    def with_earlier_max(self, output_col: str, value: Column) -> "SortedGroups":
        """Add the maximum ``value`` over the group's preceding rows, or null if none of them has a value."""
        preceding_frame = Window.unboundedPreceding, -1
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(*preceding_frame)
        )
        carries = (
            self.sliced.groupBy("_slice", *self.keys)
            .agg(F.max(value).alias("_own"))
            .withColumn("_carry", F.max("_own").over(preceding_slices))
            .where("_carry IS NOT NULL")
        )
        local_exprs = {
            output_col: F.max(value).over(
                self._within_slice().rowsBetween(*preceding_frame)
            )
        }
        return self._completed(
            local_exprs, carries, {output_col: F.greatest(output_col, "_carry")}
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.keys).orderBy(*self.order)

    def _completed(
        self,
        local_exprs: dict[str, Column],
        carries: DataFrame,
        final_exprs: dict[str, Column],
    ) -> "SortedGroups":
        # Only a slice's first and last groups can span other slices, so at most two rows per slice are broadcast.
        key_aliases = {
            name: f"_place_{index}" for index, name in enumerate(["_slice", *self.keys])
        }
        carry_lookup = F.broadcast(
            carries.select(*key_aliases, "_carry").withColumnsRenamed(key_aliases)
        )
        join_condition = F.expr(
            " AND ".join(f"`{name}` <=> {alias}" for name, alias in key_aliases.items())
        )
        joined = (
            self.sliced.repartitionById(self.slices, "_slice")
            .withColumns(local_exprs)
            .join(carry_lookup, join_condition, "left")
        )
        return replace(
            self,
            sliced=joined.withColumns(final_exprs).drop(
                "_carry", *key_aliases.values()
            ),
        )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, gather_up_to: int = 0
) -> DataFrame:
    """Compute the ``count``, ``min``, ``median`` and ``max`` of the non-null values per key.

    For an even count, the median is the mean of the two middle values. Unlike Spark's ``median``, groups with more
    than ``gather_up_to`` values are never collected in memory. Collecting takes one shuffle of just the values,
    versus three shuffles of whole rows for slicing, but the groups must be counted first. ``df`` is then read
    repeatedly, so checkpoint it if it is expensive to compute.
    """
    df = df.where(f"`{value_col}` IS NOT NULL")
    if not gather_up_to:
        return _distributed_medians(df, keys, value_col)
    # Hashing also identifies groups with null keys. At worst, a collision sends a small group down the distributed path.
    df = df.withColumn("_group", F.xxhash64(*keys))
    group_sizes = df.groupBy("_group").count()
    large_groups = KeySet.of(
        checkpoint(group_sizes.where(f"count > {gather_up_to:d}")),
        ["_group"],
        df.schema,
    )
    return _in_memory_medians(large_groups.outside(df), keys, value_col).union(
        _distributed_medians(large_groups.inside(df), keys, value_col)
    )


def _in_memory_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    collected = df.groupBy(*keys).agg(
        F.expr(f"sort_array(collect_list(`{value_col}`)) AS _values")
    )
    return collected.withColumn("_size", F.expr("bigint(size(_values))")).select(
        *keys,
        F.expr("_size AS count"),
        F.expr("_values[0] AS min"),
        F.expr("(_values[(_size - 1) div 2] + _values[_size div 2]) / 2 AS median"),
        F.expr("_values[_size - 1] AS max"),
    )


def _distributed_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    value_counts = df.groupBy(*keys, value_col).agg(F.expr("count(*) AS _copies"))
    ranked = (
        SortedGroups.of(value_counts, keys, [value_col])
        .with_running_sum("_rank", F.col("_copies"), total="_size")
        .rows
    )
    lower_median = f"min(`{value_col}`) FILTER (WHERE 2 * _rank >= _size)"
    upper_median = f"min(`{value_col}`) FILTER (WHERE 2 * _rank > _size)"
    return ranked.groupBy(*keys).agg(
        F.expr("sum(_copies) AS count"),
        F.expr(f"min(`{value_col}`) AS min"),
        F.expr(f"({lower_median} + {upper_median}) / 2 AS median"),
        F.expr(f"max(`{value_col}`) AS max"),
    )
