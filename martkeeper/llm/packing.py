"""Packs tokenized documents into fixed-capacity training sequences using hierarchical residual best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly
full bins are final. Underfilled bins become the items of the next level, where several groups are merged and
repacked, until a single group remains. Only bin IDs and sizes are passed between levels.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkeeper.llm import bpe
from martkeeper.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from martkeeper.llm.batches import with_text_results
from martkeeper.sources.workspace import checkpoint

SEQUENCE_CAPACITY = 2048
_PIECES_SCHEMA = (
    "pieces array<struct<piece int, start bigint, length bigint, ids binary>>"
)
_PLACEMENT_SCHEMA = "bin bigint, offset bigint, residual bigint"
# Bin ID layout, from high bits to low: level, group, index within the group.
_LEVEL_SHIFT, _GROUP_SHIFT = 56, 24


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: bpe.Tokenizer,
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into ``capacity``-token chunks; only the first may be shorter.

    Returns ``key``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32 token IDs). A null or empty text produces one chunk containing only ``eos_token_id``.
    """

    def chunk_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = tokenizer.encode(texts)
        token_ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_token_id
        ).astype("<u4")
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        offsets = lengths_to_offsets(-(-token_counts // capacity))
        text_indices = offsets_to_segment_ids(offsets)
        chunk_indices = np.arange(len(text_indices)) - offsets[text_indices]
        ends = (
            (token_counts[text_indices] - 1) % capacity + 1 + chunk_indices * capacity
        )
        lengths = np.minimum(ends, capacity)
        columns = [
            chunk_indices,
            ends - lengths,
            lengths,
            to_binary_array(token_ids.view(np.uint8), 4 * lengths_to_offsets(lengths)),
        ]
        chunks = pa.StructArray.from_arrays(
            columns, ["piece", "start", "length", "ids"]
        )
        return [pa.ListArray.from_arrays(offsets.astype(np.int32), chunks)]

    tokenized_df = with_text_results(
        docs.select(key, text), text, chunk_batch, _PIECES_SCHEMA, bpe.SLICE_BYTES
    )
    return tokenized_df.select(key, F.inline("pieces"))


def pack(
    chunks_df: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    keys: Sequence[str] = ("doc_id", "piece"),
    slack: int = 8,
    group_size: int = 16_384,
    fan_in: int = 16,
) -> DataFrame:
    """Pack chunks by ``length``, adding ``sequence_id`` and ``offset``. Each sequence is filled contiguously from 0.

    A bin with room for at most ``slack`` more tokens counts as nearly full. Each task holds about ``group_size`` rows,
    so drop unneeded wide columns first. ``keys`` are used for hash partitioning and tie-breaking, which makes the
    result independent of input order and partitioning. Duplicate rows are packed separately. A length that is null,
    below 1 or above ``capacity`` raises an error.
    """
    if not 2 <= fan_in <= group_size:
        raise ValueError("fan_in must be at least 2 and at most group_size")
    length = F.col("length").cast("bigint")
    validated_length = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"a length is not in 1..{capacity}")
    )
    chunks_df = chunks_df.drop("sequence_id", "offset")
    items_df = checkpoint(
        chunks_df.select(F.xxhash64(*keys), validated_length, F.struct("*")).toDF(
            "item", "size", "row"
        )
    )
    num_groups = items_df.count() // group_size + 1
    packer = _LevelPacker(capacity, slack, group_size // fan_in)

    level_dfs = [
        packer.pack(items_df.withColumn("group", F.pmod("item", F.lit(num_groups))), 0)
    ]
    while num_groups > 1:
        num_groups = -(-num_groups // fan_in)
        level_dfs[-1] = checkpoint(level_dfs[-1])
        underfilled_df = level_dfs[-1].where("residual > 0")
        items_df = underfilled_df.selectExpr(
            "bin AS item", "residual AS size", f"group DIV {fan_in:d} AS group"
        )
        level_dfs.append(packer.pack(items_df, len(level_dfs)))

    packed_df = level_dfs.pop()
    for child_df in reversed(level_dfs):
        parent_df = packed_df.selectExpr(
            "item AS bin", "bin AS outer_bin", "offset AS outer_offset"
        )
        packed_df = child_df.join(parent_df, "bin", "left").withColumns(
            {
                "bin": F.coalesce("outer_bin", "bin"),
                "offset": F.expr("offset + coalesce(outer_offset, 0)"),
            }
        )
    return packed_df.selectExpr("row.*", "bin AS sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Aggregate ``pack(tokenize_and_chunk(...))`` to one row per sequence: ``length``, ``ids`` and ordered ``pieces``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", key, "piece", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )


@dataclass(frozen=True)
class _LevelPacker:
    """Packs each group in a level, promoting at most its ``passed_up`` emptiest bins to bound the next level's groups."""

    capacity: int
    slack: int
    passed_up: int

    def pack(self, items_df: DataFrame, level: int) -> DataFrame:
        """Add ``bin``, ``offset`` and ``residual`` (the bin's size for the first item of a promoted bin, otherwise 0)."""

        def pack_group(group: pa.Table) -> pa.Table:
            group = group.sort_by([("size", "descending"), ("item", "ascending")])
            bin_indices, offsets, bin_sizes = pack_best_fit(
                group["size"].to_pylist(), self.capacity
            )
            residuals = np.where(bin_sizes < self.capacity - self.slack, bin_sizes, 0)
            residuals[np.argsort(bin_sizes, kind="stable")[self.passed_up :]] = 0
            bin_ids = (
                (level << _LEVEL_SHIFT)
                + (group["group"][0].as_py() << _GROUP_SHIFT)
                + bin_indices
            )
            placement_columns = [
                bin_ids,
                offsets,
                np.where(offsets == 0, residuals[bin_indices], 0),
            ]
            return pa.table([*group.columns, *placement_columns], schema.names)

        schema = StructType([*items_df.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
        return items_df.groupBy("group").applyInArrow(pack_group, schema)


def pack_best_fit(
    sizes: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in. Return item bin indices, item offsets and bin sizes."""
    bin_indices, offsets, bin_sizes = [], [], []
    bins_by_free_space = defaultdict(list)
    # Bit n is set when at least one bin has a remaining capacity of exactly n.
    free_space_mask = 0
    for size in sizes:
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_index = capacity, len(bin_sizes)
            bin_sizes.append(0)
        bin_indices.append(bin_index)
        offsets.append(bin_sizes[bin_index])
        bin_sizes[bin_index] += size
        bins_by_free_space[free_space - size].append(bin_index)
        free_space_mask |= 1 << (free_space - size)
    return (
        np.array(bin_indices, np.int64),
        np.array(offsets, np.int64),
        np.array(bin_sizes, np.int64),
    )
