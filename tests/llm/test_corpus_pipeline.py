"""All documents in these tests, including the low-quality texts and the password, are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from martkeeper.sources.workspace import materialize_to_workspace
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import REFERENCE_TOKENIZER
from tests.llm.test_packing import validate_sequence_lengths, reference_chunks
from tests.support import assert_rows_equal, table, write_parquet

CLEAN_DOCUMENTS = {
    doc_id: (generate_text(doc_id, 120, language), language)
    for doc_id, language in enumerate(["en", "de", "fr"] * 8)
}


def test_each_stage_drops_or_modifies_only_expected_documents(spark):
    text_with_secret = (
        f"{generate_text(40, 80)} password=madeup123 {generate_text(41, 20)}"
    )
    edge_case_docs = {
        29: ("Сегодня хорошая погода. " * 30, None),
        30: (None, "en"),
        31: ("", None),
        32: ("12 34 " * 50, "de"),
        33: (generate_text(33, 20), "en"),
        34: (" | ".join(generate_text(34, 90).split()), "en"),
        35: (generate_text(35, 5) + " " + "der die das " * 40, "de"),
        36: CLEAN_DOCUMENTS[0],
        37: (replace_words(CLEAN_DOCUMENTS[1][0], 1), None),
        38: (text_with_secret, "en"),
        39: (generate_text(39, 30_000, "fr"), None),
    }
    rows = [
        (doc_id, text, language, None, 7)
        for doc_id, (text, language) in (CLEAN_DOCUMENTS | edge_case_docs).items()
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, [*rows, rows[2]]))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES

    dropped_ids_by_stage = {}
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, materialize_to_workspace(
            stage(spark, docs_df, ""), name
        )
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids_by_stage[name] = sorted(
            doc_id
            for (doc_id,) in input_df.select("doc_id")
            .exceptAll(docs_df.select("doc_id"))
            .collect()
        )
    assert dropped_ids_by_stage == dict(
        language_id=[29, 30, 31, 32],
        quality_rules=[33, 34, 35],
        near_dedup=[2, 36, 37],
        secret_scan=[],
    )

    redacted_text = text_with_secret.replace("password=madeup123", "[REDACTED]")
    texts = {doc_id: text for doc_id, (text, _) in CLEAN_DOCUMENTS.items()} | {
        38: redacted_text,
        39: edge_case_docs[39][0],
    }
    expected = [
        (doc_id, text, len(redacted_text) if doc_id == 38 else 7, "clash", "clash")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        docs_df.select("doc_id", "text", "n_chars", "score", "kept"), expected
    )

    packed_rows = pack_stage(spark, docs_df, "").collect()
    assert_rows_equal(
        [row[:4] for row in packed_rows],
        [chunk[:4] for chunk in reference_chunks(texts, texts.values(), 2048)],
    )
    assert validate_sequence_lengths(packed_rows, 2048)


def test_training_sequences_decode_to_deduplicated_documents(spark, tmp_path):
    rows = [
        (doc_id, text, language, None, None)
        for doc_id, (text, language) in enumerate([*CLEAN_DOCUMENTS.values()] * 2)
    ]
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    sequences = corpus_pipeline.build_training_sequences(spark, str(tmp_path)).collect()
    decoded = "".join(
        REFERENCE_TOKENIZER.decode(np.frombuffer(sequence.ids, "<u4").tolist())
        for sequence in sequences
    )
    assert sorted(decoded.split(REFERENCE_TOKENIZER.decode([0]))[:-1]) == sorted(
        text for text, _ in CLEAN_DOCUMENTS.values()
    )


@pytest.mark.parametrize(
    "texts", [[], [None, "12", generate_text(1, 60)]], ids=["empty", "unlabelled"]
)
def test_pipeline_runs_without_labelled_documents(spark, tmp_path, texts):
    rows = [dict(doc_id=n, text=text) for n, text in enumerate(texts)]
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "offset"),
        [(2, 0)] * bool(texts),
    )
