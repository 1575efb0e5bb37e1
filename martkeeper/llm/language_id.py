"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows, and the network predicts language probabilities for every byte. These are
averaged over the text, so for multilingual text they approximate the proportion of each language. The network can
only predict languages it was trained on, so characters in a script that none of them uses contribute to no language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.llm import byte_gru
from martkeeper.llm.arrays import (
    matches_regex,
    lengths_to_offsets,
    offsets_to_segment_ids,
    get_text_buffers,
    translate_bytes,
)
from martkeeper.llm.batches import with_text_results
from martkeeper.llm.byte_gru import PAD, ByteGru
from martkeeper.llm.sampling import with_sample_position

UNDETERMINED = "und"
WINDOW_BYTES = 64
_EXCERPT_CHARS = 256
# Sized so that the hidden states for one time step fit in the CPU cache.
_WINDOWS_PER_BATCH = 256
_LOWER_CASE = bytes(range(256)).lower()
# In UTF-8, the lead byte of a multibyte character roughly identifies its script; continuation bytes do not.
_IS_MULTIBYTE_LEAD = np.isin(np.arange(256), range(0xC2, 0xF5))
_IS_CHAR_START = _IS_MULTIBYTE_LEAD | (np.arange(256) < 0x80)
# A script below this fraction of a language's bytes is treated as incidental, e.g. quoted text.
_MIN_SCRIPT_SHARE = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``foreign`` is a mask of UTF-8 lead bytes for scripts that none of the ``languages`` uses."""

    languages: tuple[str, ...]
    network: ByteGru | None = None
    foreign: np.ndarray | None = None

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all of its bytes."""
        windows, text_indices = _build_byte_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        byte_counts = np.zeros(len(texts))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            prob_sums = self.network.probabilities(windows[batch]).sum(
                axis=0, dtype=float
            )
            np.add.at(
                totals,
                text_indices[batch],
                (prob_sums * self._familiar(windows[batch])).T,
            )
            np.add.at(byte_counts, text_indices[batch], prob_sums.sum(axis=0))
        return totals / np.maximum(byte_counts, 1e-9)[:, None]

    def _familiar(self, windows: np.ndarray) -> np.ndarray:
        """Return the fraction of each window's characters that are ASCII or in a known script."""
        char_counts = _IS_CHAR_START[windows].sum(axis=1)
        return (char_counts - self.foreign[windows].sum(axis=1)) / np.maximum(
            char_counts, 1
        )

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        if not self.languages:
            return [np.full(len(texts), UNDETERMINED), np.zeros(len(texts))]
        probs = self.shares(texts)
        has_letter = matches_regex(texts, r"\pL")
        predictions = np.array(self.languages)[probs.argmax(axis=1)]
        return [
            np.where(has_letter, predictions, UNDETERMINED),
            np.where(has_letter, probs.max(axis=1), 0),
        ]


def train_language_model(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    per_language: int = 1000,
    max_examples: int = 50_000,
    hidden_size: int = 16,
    steps: int = 300,
) -> LanguageModel:
    """Train on rows with a language label and at least one letter. Return an empty model if there are none.

    Samples about ``per_language`` rows per language, up to ``max_examples`` in total, and takes one excerpt from each at
    a pseudo-random offset. Sampling is hash-based, so the model is independent of row order and partitioning. Increase
    ``hidden_size`` and ``steps`` when training on more languages.
    """
    labeled_df = docs.select(
        F.xxhash64(key), F.col(language).cast("string"), F.col(text).cast("string")
    )
    excerpt_sql = f"substr(text, 1 + pmod(draw, greatest(length(text) - {_EXCERPT_CHARS}, 0) + 1), {_EXCERPT_CHARS})"
    sample = (
        with_sample_position(
            labeled_df.toDF("draw", "language", "text"),
            ["language"],
            F.col("draw"),
            max_examples,
        )
        .where(F.when(F.col("place") < per_language, F.col("text").rlike(r"\p{L}")))
        .selectExpr("place", "language", f"make_valid_utf8({excerpt_sql}) AS excerpt")
        .orderBy("place", "language", "excerpt")
        .take(max_examples)
    )
    if not sample:
        return LanguageModel(())
    languages, labels = np.unique([row.language for row in sample], return_inverse=True)
    windows, text_indices = _build_byte_windows(
        pa.array([row.excerpt for row in sample])
    )
    network = byte_gru.train(windows, labels[text_indices], hidden_size, steps)
    return LanguageModel(
        tuple(languages.tolist()),
        network,
        _find_foreign_lead_bytes(windows, labels[text_indices]),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its probability as ``score``. Texts are never truncated.

    Only the text column is used, and ties are broken alphabetically. The result is ``und`` with score 0 if the text is
    null or has no letters, or if the model is empty. A text in an unknown script is still assigned a known language,
    but with a score near 0.
    """
    return with_text_results(
        docs, text, model.predict, "lang_pred string, score double"
    )


def _find_foreign_lead_bytes(windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    counts = np.zeros((labels.max() + 1, 256))
    np.add.at(counts, (labels[:, None], windows), windows != PAD)
    return _IS_MULTIBYTE_LEAD & (
        counts < _MIN_SCRIPT_SHARE * counts.sum(axis=1, keepdims=True)
    ).all(axis=0)


def _build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded, ASCII-lowercased byte windows. Return the windows and their source text indices."""
    data, offsets = get_text_buffers(texts)
    lengths = np.diff(offsets)
    window_offsets = lengths_to_offsets(-(-lengths // WINDOW_BYTES))
    text_indices = offsets_to_segment_ids(window_offsets)
    remaining = lengths[text_indices] - WINDOW_BYTES * (
        np.arange(len(text_indices)) - window_offsets[text_indices]
    )
    windows = np.full((len(text_indices), WINDOW_BYTES), PAD, np.uint8)
    windows[np.arange(WINDOW_BYTES) < remaining[:, None]] = translate_bytes(
        data, _LOWER_CASE
    )
    return windows, text_indices
