"""Vectorized word splitting for batches of text, so Python code only processes distinct words."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldgrade.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    sliding_uint64,
    ranges,
    mix64,
)

_MAX_CACHED_WORDS = 1_000_000
_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """Texts split on ASCII ``separators``; ``bounds`` holds the word offsets of each text."""

    def __init__(self, texts: pa.Array, separators: str = string.whitespace) -> None:
        self._data, text_offsets = flatten_bytes(texts)
        word_byte_table = bytes(chr(byte) not in separators for byte in range(256))
        self._inside = in_word = np.frombuffer(
            self._data.tobytes().translate(word_byte_table), bool
        )

        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[text_offsets] = False
        self._starts = np.flatnonzero(in_word > is_continuation[:-1])
        self._lengths = np.flatnonzero(in_word > is_continuation[1:]) + 1 - self._starts
        self.bounds: np.ndarray = np.searchsorted(self._starts, text_offsets)

    @classmethod
    def bare(cls, texts: pa.Array) -> Words:
        """Lowercase the texts and split them on ASCII whitespace and punctuation."""
        return cls(pc.utf8_lower(texts), string.whitespace + string.punctuation)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        words = to_binary_array(
            self._data[self._inside], lengths_to_offsets(self._lengths)
        ).dictionary_encode()
        return words.dictionary.view(pa.string()), words.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return _hash_spans(self._data, self._starts, self._lengths)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and offsets of ``width``-word shingles. A shorter text is one shingle."""
        hashes = self.hashes()
        lengths = np.diff(self.bounds)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        starts = ranges(self.bounds[:-1], counts)
        ends = np.repeat(self.bounds[1:], counts)
        shingle_hashes = np.zeros(len(starts), np.uint64)
        for step in range(width):
            extended_hashes = mix64(
                shingle_hashes + hashes.take(starts + step, mode="clip")
            )
            shingle_hashes = np.where(
                starts + step < ends, extended_hashes, shingle_hashes
            )
        return shingle_hashes, lengths_to_offsets(counts)


def hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    return _hash_spans(data, offsets[:-1], np.diff(offsets))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty spans in 8-byte blocks, seeding each hash with the span's length."""
    blocks = sliding_uint64(data)
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO
    active_indices = np.arange(len(starts))
    while len(active_indices):
        block = blocks[starts] & _BYTE_MASKS.take(lengths, mode="clip")
        hashes[active_indices] = mix64(hashes[active_indices] ^ block)
        remaining = np.flatnonzero(lengths > 8)
        active_indices = active_indices[remaining]
        starts = starts[remaining] + 8
        lengths = lengths[remaining] - 8
    return hashes


class WordCache:
    """Memoize a vectorized function of distinct words, evaluating it only for cache misses."""

    def __init__(self, func: Callable[[pa.Array], pa.Array]) -> None:
        self._function = func
        self._words = pa.array([], pa.string())
        self._results = func(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._words, self._results = self._words[:0], self._results[:0]
        # The cache is larger than the batch, so look up cached words in the batch, not the reverse.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )

        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._results = pa.concat_arrays(
            [self._results, self._function(uncached_words)]
        )
        return self._results.take(cache_indices)
