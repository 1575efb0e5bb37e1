"""Run all-pairs comparisons within hash buckets of any size, without emitting a row per pair.

Each bucket is split into blocks of bounded weight. A pair of blocks forms a *tile*, which one task compares as two
small matrices. A tile emits at most one row per member, so even a skewed bucket holding a third of all rows is
distributed across the cluster without skipping any pair.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkeeper.operators.joins import lookup_join

# Row slices of a tile's two blocks within a batch. They are equal when a block is compared with itself.
Tile = tuple[slice, slice]


def assign_tiles(
    members: DataFrame, keys: Sequence[str], block_weight: int
) -> DataFrame:
    """Replicate each row of ``members`` (keys, id, weight, settled) once per ``tile`` it is in, adding its ``side``.

    Two ``settled`` members needn't be compared; every other pair in a bucket is compared in exactly one tile.
    """

    def block_count_sql(condition: str) -> str:
        return f"least(count_if({condition}), ceil(sum(IF({condition}, weight, 0)) / {block_weight:d}))"

    bucket_sizes = (
        members.groupBy(*keys)
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS _size",
                    f"{block_count_sql('NOT settled')} AS _open",
                    f"{block_count_sql('settled')} AS _shut",
                ),
            )
        )
        .where("_size > 1 AND _open > 0")
    )
    block_expr = "IF(settled, _open + pmod(xxhash64(id), greatest(_shut, 1)), pmod(xxhash64(id), _open)) AS _block"
    paired_block_expr = (
        "explode(sequence(0, _open + IF(settled, 0, _shut) - 1)) AS _partner"
    )
    return (
        lookup_join(members, bucket_sizes, keys, "inner")
        .selectExpr(*members.columns, block_expr, paired_block_expr)
        .withColumn(
            "tile",
            F.expr(
                "shiftleft(least(_block, _partner), 32) + greatest(_block, _partner)"
            ),
        )
        .withColumn("side", F.expr("CAST(sign(_block - _partner) AS tinyint)"))
        .drop("_block", "_partner", "weight", "settled")
    )


def find_largest_clusters(
    members: DataFrame, keys: Sequence[str], cluster_col: str
) -> DataFrame:
    """Return each bucket's cluster count (``classes``) and ``largest`` cluster, the best one to mark ``settled``."""
    sizes = members.groupBy(*keys, cluster_col).count().groupBy(*keys)
    return sizes.agg(
        F.expr(f"max(struct(count, {cluster_col})).{cluster_col} AS largest"),
        F.expr("count(*) AS classes"),
    )


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.RecordBatch, Iterable[Tile]], Iterable[Sequence[np.ndarray]]],
    schema: str,
) -> DataFrame:
    """Repartition by tile and apply ``compare``, which takes a batch of complete tiles and yields ``schema`` columns."""
    keys = [*keys, "tile"]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches, keys):
            if results := list(compare(batch, _iter_tiles(batch, keys))):
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*results)], arrow_schema
                )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, "side")
        .mapInArrow(compare_batches, schema)
    )


def tile_row_slice(tile: Tile) -> slice:
    return slice(tile[0].start, tile[1].stop)


def find_component_leaders(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Map a tile's ``ids`` to the minimum id in their connected component, given the adjacency between its blocks."""
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    left, right = np.nonzero(adjacency)
    left = nodes[left]
    right = nodes[right + len(ids) - adjacency.shape[1]]
    parents = np.arange(len(unique_ids))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        left, right = parents[left], parents[right]
    return unique_ids[parents[nodes]]


def _find_tile_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist()]


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending_tile = None
    for batch in filter(len, batches):
        if pending_tile is not None:
            batch = pa.concat_batches([pending_tile, batch])
        last_tile_start = _find_tile_starts(batch, keys)[-1]
        pending_tile = batch[last_tile_start:]
        if last_tile_start:
            yield batch[:last_tile_start]
    if pending_tile is not None:
        yield pending_tile


def _iter_tiles(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[Tile]:
    sides = batch["side"].to_numpy()
    for start, end in pairwise([*_find_tile_starts(batch, keys), len(batch)]):
        if sides[start] == 0:
            yield slice(start, end), slice(start, end)
        elif sides[start] < 0 < sides[end - 1]:
            right_start = start + int(np.searchsorted(sides[start:end], 0))
            yield slice(start, right_start), slice(right_start, end)
