"""Tokenize texts into normalised words and score each by whether it is used directly or only quoted."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martkeeper.llm.arrays import (
    Words,
    to_binary_array,
    matches_regex,
    offsets_to_segment_ids,
    concat_ranges,
    get_text_buffers,
    translate_bytes,
)

# Scores for a word inside quotation marks, after a reporting word, and near a form of address. The default is 1.
QUOTED, REPORTED, ADDRESSED = 0.1, 0.25, 1.25
_QUOTE_WINDOW, _CUE_WINDOW = 30, 3

# Cue words in English, German, French and Spanish.
_REPORTING_WORDS = """
    said says wrote writes called calling quoted quote word words term phrase slur insult
    sagte schrieb nannte wort begriff écrit traité mot terme dijo escribió llamó palabra término
""".split()
_FORMS_OF_ADDRESS = "you you're your yours yourself u ur dich dir dein bist toi t'es vous eres usted ustedes".split()

_QUOTES = "\"'`«»‹›“”„‘’"
_EDGE_PUNCTUATION = _QUOTES + "!*¡¿…"
_SEPARATORS = bytes.maketrans(b"#%&()+,-./:;<=>?[\\]^_{|}~", b" " * 25)
# Digits and symbols used as substitutes for letters.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")


@dataclass(frozen=True)
class WordsInContext:
    """Per-word ``vocabulary`` indices (``codes``), source text indices (``owners``) and context ``scores``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "WordsInContext":
        """Split on whitespace and punctuation, lowercase, decode leetspeak, and score each word's context."""
        words = Words.of(_translate_texts(texts, _SEPARATORS))
        trimmed = pc.utf8_rtrim(
            pc.utf8_ltrim(words.vocabulary, _EDGE_PUNCTUATION), _EDGE_PUNCTUATION + "$"
        )
        normalized = _translate_texts(pc.utf8_lower(trimmed), _LEETSPEAK_TABLE)
        text_ids = offsets_to_segment_ids(words.offsets)

        def find_positions(vocabulary_mask: np.ndarray) -> np.ndarray:
            return np.flatnonzero(vocabulary_mask.take(words.codes))

        def find_cues(cue_words: list[str]) -> np.ndarray:
            return find_positions(
                pc.is_in(normalized, pa.array(cue_words, normalized.type)).to_numpy(
                    zero_copy_only=False
                )
            )

        def expand_windows(
            positions: np.ndarray, before: int, after: int | np.ndarray
        ) -> np.ndarray:
            starts = np.maximum(positions - before, words.offsets[text_ids[positions]])
            return concat_ranges(
                starts,
                np.minimum(
                    positions + after + 1, words.offsets[text_ids[positions] + 1]
                )
                - starts,
            )

        quote_starts = find_positions(
            matches_regex(words.vocabulary, f"^[{_QUOTES}].|^[«“„]")
        )
        candidate_ends = np.append(
            find_positions(matches_regex(words.vocabulary, f"[{_QUOTES}]!*$")),
            len(text_ids),
        )
        # A standalone quotation mark must not close the quote it opens.
        is_standalone = (
            pc.utf8_length(normalized).to_numpy()[words.codes[quote_starts]] == 0
        )
        quote_ends = candidate_ends[
            np.searchsorted(candidate_ends, quote_starts + is_standalone)
        ]
        is_closed = (quote_ends - quote_starts <= _QUOTE_WINDOW) & (
            quote_ends < words.offsets[text_ids[quote_starts] + 1]
        )

        scores = np.ones(len(text_ids))
        scores[expand_windows(find_cues(_REPORTING_WORDS), -1, _CUE_WINDOW)] = REPORTED
        scores[
            expand_windows(find_cues(_FORMS_OF_ADDRESS), _CUE_WINDOW, _CUE_WINDOW)
        ] = ADDRESSED
        scores[
            expand_windows(
                quote_starts[is_closed], 0, (quote_ends - quote_starts)[is_closed]
            )
        ] = QUOTED
        encoded = normalized.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().take(words.codes),
            text_ids,
            scores,
        )


def _translate_texts(texts: pa.Array, table: bytes) -> pa.Array:
    data, offsets = get_text_buffers(texts)
    return to_binary_array(translate_bytes(data, table), offsets).view(
        pa.large_string()
    )
