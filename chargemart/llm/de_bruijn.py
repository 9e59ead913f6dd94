"""Represent documents as walks in a word-level De Bruijn graph: the executor-side part of substring deduplication.

Each window of k words is an edge from its first k - 1 words to its last k - 1. Node i of a document is the k - 1
words starting at word i.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from chargemart.llm.arrays import Words, concat_ranges

_MINIMIZER_WORDS = 10
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**32 - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class Walks:
    """The De Bruijn graph walks of an array of texts, with a rolling hash over any span of their words."""

    def __init__(self, texts: pa.Array, window: int):
        words = Words(texts)
        encoded = words.array().dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        # Zero-pad both ends so that every word has two neighbours.
        padded = np.pad(vocab_hashes[encoded.indices.to_numpy()], 1)
        self._sums = np.pad(
            np.cumsum(padded * np.cumprod(np.full(len(padded), _HASH_BASE, np.uint64))),
            (1, 0),
        )
        self._unshift = np.cumprod(
            np.full(len(padded), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._node_words = window - 1
        self._origin = words.first + 1
        self._nodes = np.where(words.counts >= window, words.counts - window + 2, 0)

    def _hash(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self._sums[start + length] - self._sums[start]) * self._unshift[start]

    def _surroundings(
        self, text_idx: np.ndarray, first: np.ndarray, count: np.ndarray | int
    ) -> pa.Array:
        """Hash ``count`` nodes together with their incoming and outgoing edges; null at the start or end of a walk."""
        hashes = self._hash(
            self._origin[text_idx] + first - 1, count + self._node_words + 1
        )
        return pa.array(
            hashes.view(np.int64),
            mask=(first == 0) | (first + count == self._nodes[text_idx]),
        )

    def stretches(self) -> tuple[np.ndarray, dict]:
        """Split the walks into spans wherever the minimizer changes.

        A node's minimizer is its word n-gram with the lowest hash, so all occurrences of the node share it.
        Returns each span's text index and its ``minimizer``, ``surroundings``, ``first`` node and node ``count``.
        """
        ngram_size = min(_MINIMIZER_WORDS, self._node_words)
        positions = np.arange(max(0, len(self._unshift) - ngram_size + 1))
        hashes = self._hash(positions, ngram_size)
        minima = _sliding_min(
            hashes & ~_POSITION_MASK | positions.view(np.uint64),
            self._node_words - ngram_size + 1,
        )
        nodes = concat_ranges(self._origin, self._nodes)
        minimizer_positions = (minima[nodes] & _POSITION_MASK).view(np.int64)
        span_starts = np.flatnonzero(np.diff(minimizer_positions, prepend=-1))
        text_idx = np.searchsorted(self._origin, nodes[span_starts], "right") - 1
        first = nodes[span_starts] - self._origin[text_idx]
        count = np.diff(span_starts, append=len(nodes))
        return text_idx, {
            "minimizer": hashes[minimizer_positions[span_starts]].view(np.int64),
            "surroundings": self._surroundings(text_idx, first, count),
            "first": first.astype(np.int32),
            "count": count.astype(np.int32),
        }

    def visits(
        self, text_idx: np.ndarray, first: np.ndarray, count: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        """Return the text index, ``node`` hash, ``surroundings`` and ``position`` of every node in the given spans."""
        text_idx = np.repeat(text_idx, count)
        position = concat_ranges(first, count)
        return text_idx, {
            "node": self._hash(
                self._origin[text_idx] + position, self._node_words
            ).view(np.int64),
            "surroundings": self._surroundings(text_idx, position, 1),
            "position": position.astype(np.int32),
        }
