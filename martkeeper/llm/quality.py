"""Score text quality with weak supervision.

Each rule is a labeling function that votes or abstains based on a text's metrics. Rule accuracies are estimated from
their agreement across the corpus, and texts are kept based on their posterior probability of being good. Unlike a
filter that requires every rule to pass, one unreliable rule can't reject a text that the other rules support.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkeeper.llm.arrays import (
    Words,
    matches_regex,
    lengths_to_offsets,
    offsets_to_segment_ids,
    factorize_pairs,
    get_text_buffers,
)
from martkeeper.llm.batches import with_text_results
from martkeeper.llm.label_model import LabelModel

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_top_word",
    "n_function_words",
    "n_plain_words",
    "n_capital_words",
    "n_stressed_words",
    "n_letterless_words",
)

# Each rule is a pair of SQL conditions: (when to vote good, when to vote bad).
RULES = {
    "plain_words": ("n_plain_words >= 0.8 * n_words", "n_plain_words < 0.6 * n_words"),
    "function_words": (
        "n_function_words >= 0.12 * n_words",
        "n_function_words < 0.03 * n_words",
    ),
    "symbols": ("false", "n_symbols > 0.1 * n_words"),
    "capitals": ("false", "n_capital_words > 0.4 * n_words"),
    "stress_marks": ("false", "n_stressed_words > 0.2 * n_words"),
    "letterless_words": ("false", "n_letterless_words > 0.2 * n_words"),
    "word_length": ("false", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    "top_word": ("false", "n_top_word > 0.25 * n_words"),
    "repeated_lines": ("false", "n_dup_lines > 0.3 * n_lines"),
    "repeated_phrases": ("false", "n_repeat_words > 0.3 * n_words"),
}

_SYMBOLS = b"#*$%&|<>"
# The most frequent function words of English, German, French and Spanish.
_FUNCTION_WORDS = """
    the of and to a in is that it for on with as was be by at this are from have not or
    der die das und zu den von mit ist des sich nicht ein eine im für auf dem
    le la les de et un une du en est que dans pour qui sur par pas au
    el los las y del se por con una para es no su al lo
""".split()
_PLAIN_WORD = r"""^["'(¿¡\p{Pi}\p{Ps}]?\pL[\p{Ll}\p{Lo}\p{Lm}\pM'’-]*["')\p{Pf}]?[.,;:!?]?["')\p{Pf}]?$"""
_ALL_CAPS_WORD = r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"
_EMPHASIZED_WORD = r"[!?#*$%&|<>~^=_]{2}"


def score_quality(
    metrics_df: DataFrame,
    rules: Mapping[str, tuple[str, str]] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add quality columns to the output of ``measure_texts``, which is read twice: to fit the model and to apply it.

    ``votes`` has one vote per rule and ``quality`` is the posterior probability. ``base_failed`` flags texts with
    fewer than ``MIN_WORDS`` words (including null and empty texts), or with more than ``MAX_REPEAT_PERCENT`` percent
    of their words in repeated phrases. Any other text is ``kept`` if its quality is at least ``min_probability``.
    """
    model = fit_rules(metrics_df, rules)
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return (
        metrics_df.withColumns(
            {"votes": _build_rule_votes(rules), "base_failed": base_failed}
        )
        .withColumn("quality", model.posterior_column(F.col("votes")))
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
        )
    )


def fit_rules(
    metrics_df: DataFrame, rules: Mapping[str, tuple[str, str]] = RULES
) -> LabelModel:
    """Fit a label model on all rows, estimating the fraction of good texts and each rule's accuracy, in rule order."""
    return LabelModel.fit(metrics_df, _build_rule_votes(rules), len(rules))


def _build_rule_votes(rules: Mapping[str, tuple[str, str]]) -> Column:
    vote_template = (
        "CASE WHEN n_words = 0 THEN 0 WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END"
    )
    vote_exprs = (
        vote_template.format(good=good, bad=bad) for good, bad in rules.values()
    )
    return F.array(*map(F.expr, vote_exprs))


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``MEASURES`` columns, computed on the full text without truncation. All are 0 for null or empty text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, and ``n_symbols`` the characters
    ``#*$%&|<>``. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words in any repeated trigram, and ``n_top_word`` the occurrences of the most
    frequent word. The remaining metrics each count one category of word.
    """
    return with_text_results(
        docs,
        text_col,
        _compute_measures,
        ", ".join(f"{name} bigint" for name in MEASURES),
    )


def _compute_measures(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    vocabulary = words.vocabulary
    text_ids = offsets_to_segment_ids(words.offsets)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_values)[words.offsets])

    data, vocab_offsets = get_text_buffers(vocabulary)
    is_function_word = pc.is_in(
        pc.utf8_lower(vocabulary), pa.array(_FUNCTION_WORDS, vocabulary.type)
    )
    vocab_metrics = {
        "word_chars": pc.utf8_length(vocabulary).to_numpy(),
        "n_symbols": np.diff(
            lengths_to_offsets(np.isin(data, list(_SYMBOLS)))[vocab_offsets]
        ),
        "n_function_words": is_function_word.to_numpy(zero_copy_only=False),
        "n_plain_words": matches_regex(vocabulary, _PLAIN_WORD),
        "n_capital_words": matches_regex(vocabulary, _ALL_CAPS_WORD),
        "n_stressed_words": matches_regex(vocabulary, _EMPHASIZED_WORD),
        "n_letterless_words": ~matches_regex(vocabulary, r"\pL"),
    }
    metrics = {
        name: sum_per_text(values.take(words.codes))
        for name, values in vocab_metrics.items()
    }

    text_word_codes = factorize_pairs(text_ids, words.codes)
    metrics["n_words"] = np.diff(words.offsets)
    metrics["n_repeat_words"] = sum_per_text(_repeated_phrase_mask(text_word_codes))
    metrics["n_top_word"] = np.zeros(len(texts), np.int64)
    np.maximum.at(
        metrics["n_top_word"], text_ids, np.bincount(text_word_codes)[text_word_codes]
    )
    metrics["n_lines"], metrics["n_dup_lines"] = _count_lines(texts)
    return [metrics[name] for name in MEASURES]


def _repeated_phrase_mask(text_word_codes: np.ndarray) -> np.ndarray:
    """Flag words in repeated trigrams. Texts never share codes, so a trigram that spans texts can't repeat."""
    bigrams = factorize_pairs(text_word_codes[:-1], text_word_codes[1:])
    trigrams = factorize_pairs(bigrams[:-1], text_word_codes[2:])
    starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    mask = np.zeros(len(text_word_codes), bool)
    mask[starts] = mask[starts + 1] = mask[starts + 2] = True
    return mask


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_non_blank = matches_regex(lines, r"[^ \t-\r]")
    text_ids = offsets_to_segment_ids(lines_per_text.offsets.to_numpy())[is_non_blank]
    distinct_line_keys = np.unique(
        text_ids << 32 | lines.dictionary_encode().indices.to_numpy()[is_non_blank]
    )
    line_counts = np.bincount(text_ids, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        distinct_line_keys >> 32, minlength=len(texts)
    )
