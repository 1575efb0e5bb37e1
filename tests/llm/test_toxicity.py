"""All insults in these tests, including the abusive terms in the generated language, are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martkeeper.llm import queries, toxicity
from martkeeper.llm.fuzzy_trie import FuzzyTrie
from martkeeper.llm.word_context import ADDRESSED, QUOTED, REPORTED, WordsInContext
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import area_under_roc, table

LABELS_SCHEMA = "doc_id bigint, toxic int"
WORD_STRATEGY = st.text("abé😀", min_size=1, max_size=6)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def scores(spark, model, texts) -> list[float]:
    return collect_by_id(
        toxicity.score_toxicity(make_documents(spark, texts), model), "score"
    )


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    """Train a model on one fixed toxic word and one toxic stem with random suffixes.

    Some labels are null, duplicated or have no matching text.
    """
    rng = random.Random(1)
    toxic_words = [
        rng.choice(["grobnax", f"zurk{''.join(rng.choices('bdgklmnaeiou', k=4))}"])
        for _ in range(60)
    ]
    texts = [
        f"{generate_text(n, 20)} {word} {generate_text(-n, 10)}"
        for n, word in enumerate(toxic_words)
    ]
    texts += [
        f"{generate_text(n, 30)} {'boron' * (n % 5 == 0)}" for n in range(60, 400)
    ] + [None]
    labels = [(n, int(n < 60)) for n in range(len(texts))] + [
        (0, 1),
        (70, None),
        (None, 1),
        (9_999, 1),
    ]
    return toxicity.train_toxicity_model(
        with_conflicting_columns(make_documents(spark, texts)),
        table(spark, LABELS_SCHEMA, labels),
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.dictionaries(WORD_STRATEGY, st.integers(0, 2)), st.lists(st.text("abé😀x\0")))
def test_fuzzy_trie_matches_brute_force_edit_distance(max_edits_by_term, words):
    trie = FuzzyTrie(list(max_edits_by_term), list(max_edits_by_term.values()))
    expected = [
        [word_index, term_index, distance]
        for word_index, word in enumerate(words)
        for term_index, (term, max_edits) in enumerate(max_edits_by_term.items())
        if (distance := edit_distance(word, term)) <= max_edits
    ]
    assert sorted(trie.matches(pa.array(words, pa.string())).T.tolist()) == expected


def test_context_scores_do_not_leak_across_documents():
    cases = {
        'a "b c!" d': [1, QUOTED, QUOTED, 1],
        "a « b » c": [1, QUOTED, QUOTED, QUOTED, 1],
        '"never closed': [1, 1],
        'so" they said a': [1, 1, 1, REPORTED],
        "a b c d, YOU": [1, *[ADDRESSED] * 4],
        "it's the dogs' day": [1, 1, 1, 1],
    }
    assert WordsInContext.of(pa.array(list(cases))).scores.tolist() == sum(
        cases.values(), []
    )


def test_flags_misspellings_but_not_quotations_or_similar_benign_words(spark, model):
    toxic_texts = [
        "what a grobnax",
        "what a grobnaxx",
        "what a gobnax!",
        "such a GR0BN4X",
        "a zurkyyy one",
        "you idiiot",
    ]
    benign_texts = [
        'they wrote "what a grobnax" there',
        "the word grobnax is rude",
        "boron is an element",
        generate_text(999, 30),
    ]
    scores_by_text = dict(
        zip(
            toxic_texts + benign_texts, scores(spark, model, toxic_texts + benign_texts)
        )
    )
    assert [
        text
        for text, score in scores_by_text.items()
        if score >= queries.TOXICITY_THRESHOLD
    ] == toxic_texts


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 150_000) + " grobnax" * 5_000]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    *benign_scores, toxic_score, duplicate_score = collect_by_id(
        toxicity.score_toxicity(docs_df.union(docs_df), model), "score"
    )
    assert (
        len(set(benign_scores)) == 1
        and 0 < benign_scores[0] < 0.05
        and toxic_score == duplicate_score > 0.5
    )
    assert toxicity.score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("seed_terms", [toxicity.SEED_TERMS, ()])
def test_falls_back_to_seed_terms_without_labels(spark, seed_terms):
    seed_only_model = toxicity.train_toxicity_model(
        make_documents(spark, []),
        table(spark, LABELS_SCHEMA, []),
        seed_terms=seed_terms,
    )
    insult_score, greeting_score = scores(
        spark, seed_only_model, ["you imbecille", "good morning"]
    )
    assert (insult_score >= queries.TOXICITY_THRESHOLD) == bool(
        seed_terms
    ) and greeting_score < 0.05


def test_query_is_accurate_on_held_out_documents(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    held_out = (
        queries.toxicity_scores(spark, sample)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        area_under_roc([row.toxic for row in held_out], [row.score for row in held_out])
        >= 0.85
    )
    assert np.mean([row.predicted == row.toxic for row in held_out]) >= 0.93
