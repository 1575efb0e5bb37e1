"""Predefined queries that run the corpus operators on a data directory with production parameters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkeeper.llm import (
    bpe,
    language_id,
    packing,
    pii,
    quality,
    secret_scan,
    spans,
    toxicity,
    url_filter,
)
from martkeeper.llm.embedding_dedup import find_embedding_duplicates
from martkeeper.llm.near_dedup import cluster_near_duplicates
from martkeeper.llm.pii_candidates import HIGH_CONFIDENCE_KINDS
from martkeeper.sources.inputs import read_table, ensure_parallelism
from martkeeper.sources.workspace import checkpoint

TOXICITY_THRESHOLD = 0.3
URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow') AS rules (host, path, action)
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    return bpe.round_trip(_read_documents(spark, data_dir), bpe.Tokenizer()).selectExpr(
        "doc_id",
        "CAST(size(ids) AS bigint) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a hash of those that match a known pattern."""
    return _build_span_report(
        secret_scan.find_secrets(read_table(spark, data_dir, "documents")),
        secret_scan.PATTERN_KINDS,
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its cluster, and whether to keep it."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it is kept, and its probability of being good."""
    metrics_df = checkpoint(
        quality.measure_texts(_read_documents(spark, data_dir)).select(
            "doc_id", *quality.MEASURES
        )
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.score_quality(metrics_df).select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return build_sequence_layout(_read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a hash of the high-confidence kinds."""
    docs = _read_documents(spark, data_dir)
    return _build_span_report(
        pii.find_pii(docs, pii.train_pii_model(docs)), HIGH_CONFIDENCE_KINDS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Labels for a quarter of the documents are held out of training."""
    held_out = _in_fold(4, 2)
    train_labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.train_toxicity_model(
        read_table(spark, data_dir, "documents"), train_labels
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(_read_documents(spark, data_dir), model).select(
        "doc_id", held_out, "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone. A fifth of the documents are held out of training."""
    held_out = _in_fold(5, 0)
    model = language_id.train_language_model(
        read_table(spark, data_dir, "documents").where(~held_out)
    )
    predictions = language_id.identify_language(_read_documents(spark, data_dir), model)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, applying ``URL_RULES`` to its own URL and falling back to its aliases."""
    return url_filter.filter_urls(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES)
    )


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into training sequences, replacing each chunk's token ids with a checksum."""
    chunks = packing.tokenize_and_chunk(docs, bpe.Tokenizer())
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def _build_span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    all_spans = F.col("spans")
    return spans_df.select(
        "doc_id",
        *(
            F.size(spans.filter_by_kind(all_spans, kind))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(spans.filter_by_kind(all_spans, *kinds)), 256).alias(
            "base_sha256"
        ),
        spans.format_spans(all_spans).alias("spans"),
    )
