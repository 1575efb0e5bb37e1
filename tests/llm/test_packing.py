import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martkeeper.llm import bpe, packing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import reference_token_ids
from tests.support import assert_rows_equal, table

CHUNKS_SCHEMA = "doc_id bigint, piece int, length bigint"


def validate_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Assert that each sequence's chunks are contiguous and fit within ``capacity``, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def reference_chunks(doc_ids, texts, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, ids in zip(doc_ids, reference_token_ids(texts)):
        for chunk_index, end in enumerate(reversed(range(len(ids) + 1, 0, -capacity))):
            start = max(end - capacity, 0)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    np.array([*ids, 0][start:end], "<u4").tobytes(),
                )
            )
    return chunks


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_best_fit_picks_fullest_bin_with_enough_capacity(sizes):
    bin_loads = defaultdict(int)
    for size, bin_id, offset in zip(
        sizes, *packing.pack_best_fit(sizes, 20)[:2], strict=True
    ):
        assert (
            offset
            == bin_loads[bin_id]
            == max(load for load in bin_loads.values() if load + size <= 20)
        )
        bin_loads[bin_id] += size


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n_tokens for n_tokens in (254, 255, 256, 511, 512)),
    ]
    texts += [generate_text(n, 9 * n) for n in range(20)]
    chunks_df = packing.tokenize_and_chunk(
        with_conflicting_columns(make_documents(spark, texts)), bpe.Tokenizer(), 256
    )
    expected = reference_chunks(range(len(texts)), texts, 256)
    assert_rows_equal(chunks_df, expected)

    ids_by_chunk = {
        (doc_id, chunk_index): ids for doc_id, chunk_index, _, _, ids in expected
    }
    for sequence in packing.assemble_sequences(packing.pack(chunks_df, 256)).collect():
        assert sequence.ids == b"".join(
            ids_by_chunk.pop((chunk.doc_id, chunk.piece)) for chunk in sequence.pieces
        )
        assert len(sequence.ids) == 4 * sequence.length <= 1024
    assert not ids_by_chunk


def test_hierarchical_packing_reduces_waste_and_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(doc_id, 0, rng.randint(1, 40)) for doc_id in range(1_000)]
    chunks_df = table(spark, CHUNKS_SCHEMA, rows)
    packed_rows = packing.pack(
        chunks_df, 200, slack=0, group_size=16, fan_in=8
    ).collect()

    assert_rows_equal([row[:3] for row in packed_rows], rows)
    # Packing the 63 groups independently would waste half a sequence per group, about 30% overhead.
    assert (
        len(validate_sequence_lengths(packed_rows, 200))
        <= 1.04 * sum(length for *_, length in rows) / 200
    )
    assert_rows_equal(
        packing.pack(chunks_df.repartition(3), 200, slack=0, group_size=16, fan_in=8),
        packed_rows,
    )


def test_unmergeable_bins_do_not_accumulate_at_root_level(spark):
    items_df = spark.range(640).selectExpr(
        "id AS item", "60L AS size", "id % 10 AS group"
    )
    assert (
        packing._LevelPacker(100, slack=0, passed_up=8)
        .pack(items_df, 0)
        .where("residual > 0")
        .count()
        == 80
    )


def test_handles_duplicates_null_keys_and_conflicting_columns(spark):
    chunks_df = table(spark, CHUNKS_SCHEMA, [(1, 0, 5)] * 3 + [(None, None, 5)])
    packed_rows = packing.pack(
        chunks_df.selectExpr("*", "'old' AS offset", "'kept' AS bin", "'kept' AS row"),
        10,
    ).collect()
    assert validate_sequence_lengths(packed_rows, 10) == [10, 10]
    assert {(row.bin, row.row) for row in packed_rows} == {("kept", "kept")}
    assert packing.pack(chunks_df.limit(0)).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(Exception, match="not in 1..10"):
        packing.pack(table(spark, CHUNKS_SCHEMA, [(1, 0, length)]), 10)


def test_query_matches_reference_on_sample_data(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in reference_chunks(docs["doc_id"], docs["text"], 2048)
    ]
    packed_rows = queries.packed_pieces(spark, sample).collect()
    assert_rows_equal([row[:5] for row in packed_rows], expected)
    sequence_lengths = validate_sequence_lengths(packed_rows, 2048)
    assert len(sequence_lengths) <= sum(sequence_lengths) / 2048 + 2
