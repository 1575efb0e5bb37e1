"""All passwords, tokens and keys in these tests are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martkeeper.llm import queries, secret_scan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def known_forms(text: str | None) -> list[tuple]:
    spans = [
        (*match.span(), "assign")
        for match in re.finditer(ASSIGNMENT_PATTERN, text or "")
        if len(match[2]) >= 6
    ]
    spans += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 20
    ]
    spans += [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[0])


def collect_secret_spans(docs_df, **options) -> list[list[tuple]]:
    return [
        list(map(tuple, spans))
        for spans in collect_by_id(
            secret_scan.find_secrets(docs_df, **options), "spans"
        )
    ]


def test_pattern_spans_match_reference_on_edge_case_and_dense_texts(spark):
    rng = random.Random(1)
    fragments = [
        *" =:\"'\n😀é",
        "Token",
        "API_KEY",
        "paſſword",
        "secret=",
        "abcde",
        "0123456789ab",
        "AKIA",
        ACCESS_KEY,
    ]
    texts = [*EDGE_CASE_TEXTS, "secret=token: abcdefgh", "é token=abcdef " * 5_000]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    spans_per_doc = collect_secret_spans(docs_df.union(docs_df.where("doc_id = 0")))
    assert [
        [span for span in spans if span[2] != "entropy"] for spans in spans_per_doc
    ] == [[], *map(known_forms, texts)]
    assert collect_secret_spans(docs_df.limit(0)) == []


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(
            count / 20 * math.log2(count / 20) for count in Counter(window).values()
        )

    rng = random.Random(2)
    values = [
        "".join(rng.choices(string.printable[: rng.randint(1, 94)], k=20 + n))
        for n in range(60)
    ]
    max_entropy_df = make_documents(spark, [*values, "short"]).select(
        "doc_id", secret_scan.max_window_entropy(F.col("text")).alias("bits")
    )
    expected = [
        max(entropy(value[i : i + 20]) for i in range(len(value) - 19))
        for value in values
    ]
    assert collect_by_id(max_entropy_df, "bits") == pytest.approx(
        [*expected, None], abs=1e-9
    )


def test_detects_random_keys_in_each_alphabet_and_ignores_benign_strings(spark):
    rng = random.Random(3)
    alphabets = (
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
        string.ascii_letters + string.digits + "+/",
    )
    keys = [
        f"é {''.join(rng.choices(alphabet, k=32))}."
        for alphabet in alphabets
        for _ in range(100)
    ]
    benign_texts = [
        generate_text(1, 2_000),
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean getWorkflowByUniqueJobId",
        "/usr/lib/jvm/java-17-openjdk-amd64/bin",
        "QUICK_BROWN_FOX_JUMPS_V2",
        "3f2b8c1e-9d47-4a60-b5e3-7c0a1d9f6e24",
        "sha256-q7Zr1LxV0pNwT5bKyH3dGm9JcEaU8sFo",
        "wJ9lrXUtn7FEMIK7MDEXAMPLEKEY",
        "A1" * 20,
    ]
    spans_per_doc = collect_secret_spans(make_documents(spark, keys + benign_texts))
    assert spans_per_doc[: len(keys)].count([(2, 34, "entropy")]) >= 0.97 * len(keys)
    assert dict(zip(benign_texts, spans_per_doc[len(keys) :])) == dict.fromkeys(
        benign_texts, []
    )
    assert collect_secret_spans(
        make_documents(spark, benign_texts[6:7]), allow_list=()
    ) == [[(0, 39, "entropy")]]


def test_detects_high_entropy_window_at_end_of_long_candidate(spark):
    texts = [
        "aB" * 100_000 + "q7Zr1LxV0pNwT5bKyH3d",
        "word-" * 100_000 + "1",
        "token" + " " * 500_000,
    ]
    assert collect_secret_spans(make_documents(spark, texts)) == [
        [(0, 200_020, "entropy")],
        [],
        [],
    ]


def test_redaction_masks_overlapping_spans_once(spark):
    cases = {
        None: None,
        "nothing here": "nothing here",
        ACCESS_KEY: "[REDACTED]",
        f"\ufeff😀 token = '{'9f3a' * 8}', {ACCESS_KEY}\ufeffé": "\ufeff😀 [REDACTED]', [REDACTED]\ufeffé",
        "é passwd:abcdef " * 3_000: "é [REDACTED] " * 3_000,
    }
    assert collect_by_id(
        secret_scan.redact_secrets(make_documents(spark, list(cases))), "text"
    ) == list(cases.values())


def test_query_matches_reference_without_python_udfs_or_shuffle(spark, sample):
    expected = []
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        spans = known_forms(doc["text"])
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans).encode()
        ).hexdigest()
        counts = [
            sum(span[2] == kind for span in spans) for kind in secret_scan.PATTERN_KINDS
        ]
        expected.append((doc["doc_id"], *counts, digest))
    result_df = queries.secret_spans(spark, sample)
    assert_rows_equal(result_df.drop("spans"), expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
