r"""Pre-tokenize texts into words for byte-level BPE, using a vectorized equivalent of this regex:

's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martkeeper.llm.arrays import to_binary_array, concat_ranges, translate_bytes

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def build_character_kind_table() -> np.ndarray:
    """Build a lookup table from code point to character kind using Arrow's Unicode tables."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    data = np.frombuffer(
        code_points.tobytes().decode("utf-32-le", "replace").encode(), np.uint8
    )
    characters = to_binary_array(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    ).cast(pa.string())
    kinds = np.full(len(code_points), _OTHER, np.uint8)
    for kind, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_SPACE, pc.utf8_is_space),
    ):
        kinds[predicate(characters).to_numpy(zero_copy_only=False)] = kind
    # Arrow treats the four ASCII information separators as whitespace; Unicode doesn't.
    kinds[0x1C:0x20] = _OTHER
    return kinds


def find_word_offsets(
    data: np.ndarray,
    offsets: np.ndarray,
    atomic_spans: np.ndarray,
    kind_table: np.ndarray,
) -> np.ndarray:
    """Return word offsets in the UTF-8 buffer ``data``. Each (start, end) row of ``atomic_spans`` stays one word."""
    kinds = translate_bytes(data, kind_table[:256].tobytes())
    non_ascii = np.flatnonzero(data >= 0x80)
    is_lead_byte = data[non_ascii] >= 0xC0
    char_indices = np.cumsum(is_lead_byte) - 1
    kinds[non_ascii] = kind_table[
        np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
    ][char_indices]

    forced_splits = np.union1d(offsets, atomic_spans)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[forced_splits] = True
    is_start = is_boundary[:-1]
    is_space = kinds == _SPACE
    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    is_start[:-1] |= is_space[:-1] & ~is_space[1:] & ~is_start[1:]
    is_start[1:] |= (kinds[1:] != kinds[:-1]) & (data[:-1] != ord(" "))
    # Move any boundary inside a multi-byte character to its lead byte.
    start_chars = char_indices[is_start[non_ascii]]
    is_start[non_ascii] = False
    is_start[non_ascii[is_lead_byte][start_chars]] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start)
    remaining_bytes = (
        forced_splits[np.searchsorted(forced_splits, apostrophes, "right")]
        - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes > len(suffix)]
        for i, byte in enumerate(suffix, 1):
            matches = matches[data[matches + i] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    is_boundary[
        concat_ranges(
            atomic_spans[:, 0] + 1, atomic_spans[:, 1] - atomic_spans[:, 0] - 1
        )
    ] = False
    return np.flatnonzero(is_boundary)
