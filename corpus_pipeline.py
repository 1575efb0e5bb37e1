"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns,
regardless of their names, and every stage returns an empty DataFrame for empty input. Each stage's output is
materialized to shared storage, so losing an executor only requires rerunning that executor's tasks.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkeeper.llm import packing
from martkeeper.llm.bpe import Tokenizer
from martkeeper.llm.language_id import identify_language, train_language_model
from martkeeper.llm.near_dedup import drop_near_duplicates
from martkeeper.llm.quality import score_quality, measure_texts
from martkeeper.llm.queries import build_sequence_layout
from martkeeper.llm.secret_scan import redact_secrets
from martkeeper.session import build_session
from martkeeper.sources.inputs import read_table, ensure_parallelism
from martkeeper.sources.workspace import materialize_to_workspace

# Low enough to accept a text that is split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match no corpus language, including null or empty texts and those without letters.

    The language model is trained on documents with a ``lang`` label. If there are no labels, only documents without
    letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (
        identify_language(_nest_documents(docs), model)
        .where(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select("document.*")
    )


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, too short, highly repetitive, or voted likely low quality by the rules."""
    return (
        score_quality(measure_texts(_nest_documents(docs)))
        .where("kept")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` per near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(ensure_parallelism(docs, "doc_id"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. All rows are kept and null texts stay null."""
    redacted_df = redact_secrets(docs.select("text", F.struct("*").alias("document")))
    original = F.col("document")
    document = original.withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("text") != original["text"], length).otherwise(
            original["n_chars"]
        )
        document = document.withField("n_chars", n_chars)
    return redacted_df.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null texts are treated as empty."""
    return build_sequence_layout(ensure_parallelism(docs, "doc_id"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_texts),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the output of the final stage."""
    return _apply_stages(STAGES, spark, sf_dir)


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline like ``run``, but return the assembled sequences with token IDs instead of their layout."""
    docs = _apply_stages(STAGES[:-1], spark, sf_dir)
    return packing.assemble_sequences(
        packing.pack(
            packing.tokenize_and_chunk(ensure_parallelism(docs, "doc_id"), Tokenizer())
        )
    )


def _apply_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize_to_workspace(stage(spark, docs, sf_dir), name)
    return docs


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus the full row as a ``document`` struct, so operators cannot overwrite the input columns."""
    return ensure_parallelism(docs, "doc_id").select(
        "text", F.struct("*").alias("document")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="new folder to write the sequences to"
    )
    arguments = parser.parse_args()
    build_training_sequences(build_session(), arguments.data).write.parquet(
        arguments.out
    )
