"""Test every corpus query on empty tables and on tables with all-null rows, duplicates and conflicting columns.

The Arrow batch size is set to one row so that Python UDFs also receive batches containing no words.
"""

import pytest

from martkeeper.llm import queries
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import settings, table

TEXTS = [*EDGE_CASE_TEXTS, generate_text(1, 80), generate_text(2, 80, "de")]
TABLES = {
    "documents": (
        DOCUMENTS_SCHEMA,
        [
            (n, text, [None, "en", "de"][n % 3], None, None)
            for n, text in enumerate(TEXTS)
        ],
    ),
    "labels": (
        "doc_id bigint, quality int, toxic int",
        [(n, None, [None, 0, 1][n % 3]) for n in range(20)],
    ),
    "embeddings": (
        "vec_id bigint, embedding array<float>, label int",
        [(n, [n, 1], n or None) for n in range(11)],
    ),
    "pages": (
        "page_id bigint, url string, html string",
        [(n, text, text) for n, text in enumerate(TEXTS)],
    ),
}
SPANS_SCHEMA = "base_sha256 string, spans string"
RESULT_SCHEMAS = {
    queries.bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.secret_spans: f"doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, {SPANS_SCHEMA}",
    queries.embedding_components: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, quality double"
    ),
    queries.packed_pieces: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    ),
    queries.personal_data_spans: f"doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, {SPANS_SCHEMA}",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.near_duplicate_documents: "doc_id bigint, class_id bigint, kept boolean",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string, alias_rule string",
}


@pytest.fixture(scope="module", params=[2, 0], ids=["odd", "empty"])
def folder(request, spark, tmp_path_factory) -> tuple[str, int]:
    """Write each table with ``request.param`` copies of every row, including an all-null row.

    Return the data directory and the expected result row count.
    """
    path = tmp_path_factory.mktemp("corpus")
    for name, (schema, rows) in TABLES.items():
        with_conflicting_columns(
            table(spark, schema, [*rows, {}] * request.param)
        ).write.parquet(f"{path}/{name}.parquet")
    return str(path), (len(TEXTS) + 1) * request.param


@pytest.mark.parametrize("query", RESULT_SCHEMAS)
def test_query_returns_expected_schema_and_row_count(spark, folder, query):
    data_dir, expected_row_count = folder
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        result_df = query(spark, data_dir)
        result_rows = result_df.collect()
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes)
        == RESULT_SCHEMAS[query]
    )
    assert (
        len([row for row in result_rows if not row.asDict().get("piece")])
        == expected_row_count
    )
