import hashlib
import os
import random
import string
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from martkeeper.llm import arrays, bpe, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, table

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(
    str(TOKENIZER_DIR / bpe.DEFAULT_FILE)
)
TEXT_FRAGMENTS = [
    *"'sstrevmld  \n\t0a.é٣\u00a0\u3000\x85\x1c😀",
    "<|endoftext|>",
    "<|endof",
    "'ll",
    "'re",
    "aaa",
    " the",
]


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer()


def reference_token_ids(texts) -> list[list[int]]:
    return [
        REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encode_matches_reference_and_round_trips(tokenizer, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == reference_token_ids(texts)
    assert tokenizer.decode(ids).to_pylist() == texts


def test_encode_matches_reference_across_unicode_planes(tokenizer):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 23)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(f"{chr(code_point)}'s" for code_point in code_points)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(texts)


def test_long_words_need_few_merge_rounds(tokenizer, monkeypatch):
    merge_rounds = []
    original_without_overlaps = bpe._without_overlaps
    monkeypatch.setattr(
        bpe,
        "_without_overlaps",
        lambda left_indices: merge_rounds.append(len(left_indices))
        or original_without_overlaps(left_indices),
    )
    alphabets = string.ascii_lowercase, string.ascii_letters, "ACGT", "今天气很好的一是"
    texts = [
        "".join(random.Random(1).choices(alphabet, k=100_000)) for alphabet in alphabets
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(texts)
    assert len(merge_rounds) < 200


def test_encode_is_correct_after_word_cache_eviction(tokenizer, monkeypatch):
    monkeypatch.setattr(arrays, "_MEMO_BYTES", 5_000)
    for texts in ([generate_text(seed, 200, "de")] for seed in range(8)):
        assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            texts
        )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 400_000, "fr")]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    encoded_df = bpe.encode(docs_df.union(docs_df.where("doc_id = 0")), tokenizer)
    expected = [
        (ids, text or "", "clash")
        for text, ids in zip([None, *texts], reference_token_ids([None, *texts]))
    ]
    assert (
        collect_by_id(bpe.decode(encoded_df, tokenizer), "ids", "decoded", "score")
        == expected
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert bpe.round_trip(docs_df.limit(0), tokenizer).isEmpty()


def test_invalid_utf8_becomes_replacement_characters(spark, tokenizer):
    # The bytes are corrupted on purpose.
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert bpe.round_trip(invalid_utf8_df, tokenizer).first().decoded == "a\ufffdb"


def test_decode_skips_unknown_ids_and_replaces_incomplete_utf8(spark, tokenizer):
    partial_char_ids = reference_token_ids(["😀"])[0][:1]
    ids_df = table(
        spark,
        "n int, ids array<bigint>",
        enumerate([None, [], [64, None, -1, 2**40, 65], partial_char_ids, [50256]]),
    )
    assert collect_by_id(bpe.decode(ids_df, tokenizer), "decoded") == [
        "",
        "",
        "ab",
        REFERENCE_TOKENIZER.decode(partial_char_ids),
        "<|endoftext|>",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer(TOKENIZER_DIR / "word_bpe_49k.json")


def test_query_matches_reference_on_sample_data(spark, sample):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    rows = zip(docs["doc_id"], docs["text"], reference_token_ids(docs["text"]))
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in rows
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, sample), expected)
