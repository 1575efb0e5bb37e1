"""Byte-level BPE encoding and decoding with vectorized merge rounds.

Each task pre-tokenizes a few megabytes of text at a time and encodes each distinct word once. The symbols of all
uncached words are stored in one flat array. Each round merges the lowest-ranked pair in every word, then looks up the
new pairs by binary search over the sorted pair keys. A merge cannot span two bytes that are never adjacent in a token,
so words are split there into segments that are merged in parallel. Even very long words therefore need few rounds.
"""

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.llm.arrays import (
    WordCache,
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    get_text_buffers,
)
from martkeeper.llm.batches import with_text_results
from martkeeper.llm.pretokenize import build_character_kind_table, find_word_offsets

DEFAULT_FILE = "byte_bpe_50k.json"
SLICE_BYTES = 2 << 20
_NO_MERGE = np.iinfo(np.int32).max


def encode(df: DataFrame, tokenizer: "Tokenizer", text: str = "text") -> DataFrame:
    """Tokenize each text into an ``ids`` column, without truncation. Null or empty text produces an empty array."""
    return with_text_results(
        df, text, lambda texts: [tokenizer.encode(texts)], "ids array<int>", SLICE_BYTES
    )


def decode(df: DataFrame, tokenizer: "Tokenizer", ids: str = "ids") -> DataFrame:
    """Decode token ids into a ``decoded`` text column.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    id_lists = F.coalesce(F.col(ids).cast("array<bigint>"), F.array())
    return df.withColumn("decoded", F.arrow_udf(decode_batch, "string")(id_lists))


def round_trip(df: DataFrame, tokenizer: "Tokenizer", text: str = "text") -> DataFrame:
    """Encode and then decode each text in a single UDF call, adding the ``ids`` and ``decoded`` columns."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)]

    return with_text_results(
        df, text, encode_and_decode, "ids array<int>, decoded string", SLICE_BYTES
    )


class Tokenizer:
    """A byte-level BPE tokenizer loaded from a JSON file in the ``tokenizers`` library format.

    ``path`` defaults to ``DEFAULT_FILE`` under ``$TOKENIZER_DIR``; the file is only needed on the driver. Text that
    matches an added token is encoded as that token. Output is never truncated or padded, and no tokens are appended.
    """

    def __init__(self, path: str | Path | None = None):
        spec = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )
        _require_byte_level(spec)
        vocabulary = spec["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]

        keys = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        sort_order = np.argsort(keys)
        # Append a maximal sentinel key so that binary search always returns a valid index.
        self._pair_keys = np.append(keys[sort_order], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(sort_order, _NO_MERGE).astype(np.int32)
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._byte_ids = np.array([vocabulary[char] for char in byte_chars], np.int32)

        self._added = {
            token["content"].encode(): token["id"]
            for token in spec.get("added_tokens", [])
        }
        to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            token_id: token.translate(to_byte).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {token_id: content for content, token_id in self._added.items()}
        # Unknown ids map to an extra empty entry at the end.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self._neighbours = _build_byte_adjacency(self._spellings)
        self._kinds = build_character_kind_table()
        self._word_ids = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_text_buffers(texts)
        word_offsets = find_word_offsets(
            data, offsets, self._added_spans(data, offsets), self._kinds
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        data, token_offsets = get_text_buffers(
            self._spellings.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        texts = to_binary_array(
            data, token_offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _added_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._added:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            )
            spans = [
                m.span()
                for bounds in pairwise(offsets.tolist())
                for m in pattern.finditer(data, *bounds)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_text_buffers(words)
        segments = offsets_to_segment_ids(offsets).astype(np.int32)
        segments[1:] += np.cumsum(
            ~self._neighbours[data[:-1], data[1:]], dtype=np.int32
        )
        tokens = self._merge_rounds(self._byte_ids[data], segments)
        for content, token_id in self._added.items():
            if (word_idx := pc.index(words, content).as_py()) >= 0:
                tokens[offsets[word_idx] : offsets[word_idx + 1]] = -1
                tokens[offsets[word_idx]] = token_id
        return pa.ListArray.from_arrays(
            lengths_to_offsets(tokens >= 0)[offsets].astype(np.int32),
            tokens[tokens >= 0],
        )

    def _merge_rounds(self, symbols: np.ndarray, segments: np.ndarray) -> np.ndarray:
        """Apply all merges and return the id of the token starting at each byte, or -1 if none starts there.

        ``segments`` holds the segment id of each byte.
        """
        tokens = symbols.copy()
        starts = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks_at(starts, symbols, segments)
        while len(symbols):
            offsets = np.flatnonzero(np.diff(segments, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets),
                np.diff(offsets, append=len(segments)),
            )
            is_active = min_ranks != _NO_MERGE
            lefts = _without_overlaps(np.flatnonzero(is_active & (ranks == min_ranks)))
            tokens[starts[lefts]] = symbols[lefts] = self._merged_ids[ranks[lefts]]
            tokens[starts[lefts + 1]] = -1

            is_active[lefts + 1] = False
            stale = np.zeros(len(symbols), bool)
            stale[lefts] = True
            active = np.flatnonzero(is_active)
            symbols, segments, starts, ranks, stale = (
                a[active] for a in (symbols, segments, starts, ranks, stale)
            )
            stale[:-1] |= stale[1:]
            changed = np.flatnonzero(stale)
            ranks[changed] = self._ranks_at(changed, symbols, segments)
        return tokens

    def _ranks_at(
        self, lefts: np.ndarray, symbols: np.ndarray, segments: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each symbol at ``lefts`` paired with the next symbol in its segment."""
        rights = np.minimum(lefts + 1, len(symbols) - 1)
        keys = symbols[lefts].astype(np.int64) << 32 | symbols[rights]
        pair_idx = np.searchsorted(self._pair_keys, keys)
        can_merge = (
            (self._pair_keys[pair_idx] == keys)
            & (segments[lefts] == segments[rights])
            & (lefts < rights)
        )
        return np.where(can_merge, self._pair_ranks[pair_idx], _NO_MERGE)


def _without_overlaps(lefts: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs in runs such as 'aaaaa' by keeping every other pair, starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(lefts, prepend=-2) > 1, lefts, 0)
    )
    return lefts[(lefts - run_starts) & 1 == 0]


def _build_byte_adjacency(token_bytes: pa.Array) -> np.ndarray:
    """Return a 256x256 matrix where ``[a, b]`` is true if byte ``b`` directly follows byte ``a`` in any token."""
    data, offsets = get_text_buffers(token_bytes)
    same_token = np.diff(offsets_to_segment_ids(offsets)) == 0
    adjacency = np.zeros((256, 256), bool)
    adjacency[data[:-1][same_token], data[1:][same_token]] = True
    return adjacency


def _bytes_to_unicode() -> list[str]:
    """Return each byte's vocabulary character. Visible Latin-1 maps to itself, and other bytes to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _require_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    options += [
        token.get(key)
        for token in spec.get("added_tokens", [])
        for key in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
