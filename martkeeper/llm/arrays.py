"""Helpers for text batches stored as flat arrays, where segment ``i`` spans ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MEMO_BYTES = 8 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the text bytes, along with their offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``get_text_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a copy of ``data`` with each byte mapped through the lookup ``table``."""
    return np.frombuffer(bytearray(data.data).translate(table), np.uint8)


def matches_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the texts that contain a match for the RE2 ``pattern``."""
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs from two arrays of 31-bit codes as zero-based IDs."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch, where ``codes`` index into a ``vocabulary`` of distinct words."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (space, and tab through carriage return)."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        words = tokens.filter(is_non_empty).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            lengths_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()],
        )


class WordCache:
    """Memoize a batch function over distinct words. The cache resets when its words exceed ``_MEMO_BYTES``."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = self._results = None

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words is None or self._words.nbytes > _MEMO_BYTES:
            self._words, self._results = words, self._compute(words)
            return self._results
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        if len(miss_indices):
            cache_indices[miss_indices] = len(self._words) + np.arange(
                len(miss_indices)
            )
            new_words = words.take(miss_indices)
            self._words = pa.concat_arrays([self._words, new_words])
            self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        return self._results.take(cache_indices)
