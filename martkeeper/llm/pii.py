"""Detects PII using weak supervision, with no hand-labelled spans.

Regex, gazetteer and context labeling functions vote on every candidate in the corpus. Expectation-maximisation
estimates each function's accuracy and assigns each candidate a probabilistic label. These labels train the span
classifier, which also uses shape and context-word features, so it can classify candidates on which all functions abstain.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.llm.batches import with_text_results
from martkeeper.llm.label_model import LabelModel
from martkeeper.llm.logistic import fit_logistic, logit, sigmoid
from martkeeper.llm.pii_candidates import HIGH_CONFIDENCE_KINDS, candidates_by_text
from martkeeper.llm.pii_labelers import LABELERS, Mention
from martkeeper.llm.sampling import with_sample_position
from martkeeper.sources.workspace import scratch_table

_MENTIONS_SCHEMA = (
    "mentions array<struct<kind string, votes array<tinyint>, traits array<string>>>"
)
_SPANS_SCHEMA = (
    "spans array<struct<start bigint, end bigint, kind string, score double>>"
)
_TRAIT_HASH_BUCKETS = 512
_PRIOR_BIAS, _RIDGE = -0.5, 1.0
_EXAMPLES_PER_PATTERN = 200
_MENTIONS_PER_BATCH = 1024


@dataclass(frozen=True)
class PiiModel:
    """Holds the label model (accuracies in ``LABELERS`` order) and the span classifier trained on its labels."""

    labelers: LabelModel
    coefficients: np.ndarray

    def scores(self, mentions: Sequence[Mention]) -> np.ndarray:
        votes = [mention.votes() for mention in mentions]
        text_features = [mention.traits() for mention in mentions]
        return sigmoid(
            _build_features(np.array(votes), text_features) @ self.coefficients
        )


def train_pii_model(
    docs: DataFrame, text: str = "text", max_examples: int = 5_000
) -> PiiModel:
    """Fit the label model on all candidates, then train the span classifier on at most ``max_examples`` of them.

    The sample is stratified by kind and vote pattern so that rare combinations are represented. If there are no
    candidates, the classifier weights all labeling functions equally.
    """

    def apply_labelers(texts: pa.Array) -> list:
        mentions_by_text = (
            [Mention.of(text, candidate) for candidate in candidates]
            for text, candidates in candidates_by_text(texts)
        )
        return [
            [
                [
                    (mention.kind, mention.votes(), mention.traits())
                    for mention in mentions
                ]
                for mentions in mentions_by_text
            ]
        ]

    with scratch_table(
        with_text_results(
            docs.select(text), text, apply_labelers, _MENTIONS_SCHEMA
        ).select(F.inline("mentions"))
    ) as votes_df:
        label_model = LabelModel.fit(
            votes_df, F.col("votes"), len(LABELERS) + 1, balance=0.5
        )
        stratified_df = with_sample_position(
            votes_df.distinct(), ["kind", "votes"], F.xxhash64("traits"), max_examples
        )
        sample = (
            stratified_df.where(f"place < {_EXAMPLES_PER_PATTERN}")
            .orderBy("place", *votes_df.columns)
            .take(max_examples)
        )

    votes = np.array([row.votes for row in sample]).reshape(-1, len(LABELERS) + 1)
    # Add a copy of each example with its votes masked, so the classifier doesn't just reproduce the label model.
    features = _build_features(
        np.concatenate([votes, 0 * votes]), 2 * [row.traits for row in sample]
    )
    prior = np.concatenate(
        [[_PRIOR_BIAS], logit(label_model.accuracies), np.zeros(_TRAIT_HASH_BUCKETS)]
    )
    return PiiModel(
        label_model,
        fit_logistic(features, np.tile(label_model.posterior(votes), 2), prior, _RIDGE),
    )


def find_pii(
    docs: DataFrame, model: PiiModel, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add the PII ``spans`` (start, end, kind, score) found in each full text. Mask them with ``spans.redact_spans``.

    Email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers are always reported and
    may overlap. Other kinds, such as names, are reported if they score at least ``min_score``. Spans are sorted by
    start offset, then in ``HIGH_CONFIDENCE_KINDS`` order. A null or empty text has no spans.
    """

    def score_candidates(doc_text: str, candidates: list) -> list[tuple]:
        return [
            (*candidate, score)
            for batch in batched(candidates, _MENTIONS_PER_BATCH)
            for candidate, score in zip(
                batch, model.scores([Mention.of(doc_text, span) for span in batch])
            )
            if candidate.kind in HIGH_CONFIDENCE_KINDS or score >= min_score
        ]

    return with_text_results(
        docs,
        text,
        lambda texts: [[score_candidates(*pair) for pair in candidates_by_text(texts)]],
        _SPANS_SCHEMA,
    )


def _build_features(
    votes: np.ndarray, text_features: Sequence[Sequence[str]]
) -> np.ndarray:
    """Build the feature matrix from an intercept, the votes and the hashed text features."""
    hashed_features = np.zeros((len(votes), _TRAIT_HASH_BUCKETS))
    for row, names in zip(hashed_features, text_features):
        row[[zlib.crc32(name.encode()) % _TRAIT_HASH_BUCKETS for name in names]] = 1
    return np.hstack([np.ones((len(votes), 1)), votes, hashed_features])
