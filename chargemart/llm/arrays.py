"""NumPy and Arrow helpers for executor-side code: size-bounded text slices, word splitting and rebatching by group."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use about 40 times as much memory as the input text.
_SLICE_BYTES = 1024**2


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def text_slices(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Split a column at row boundaries into slices of about ``target_bytes``, or of one text if that is longer."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // target_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries) if end > start]


def release_memory_after[T](items: Iterable[T]) -> Iterator[T]:
    """Yield ``items``, then release unused memory to the operating system.

    Python workers are reused across tasks, so memory their allocators retain counts against the executor in later
    stages.
    """
    yield from items
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def slice_batches(batches: Batches, target_bytes: int = _SLICE_BYTES) -> Batches:
    """Split each batch by applying :func:`text_slices` to its ``text`` column."""
    return release_memory_after(
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], target_bytes)
    )


def chunk_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive ``items`` into chunks, yielding each as soon as its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the byte offsets of the texts."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the byte ``offsets`` into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words:
    """The words of an array of texts, split on ASCII whitespace and indexed consecutively across all texts."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = text_bytes(texts)
        is_word_byte = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        word_offsets = np.searchsorted(self.starts, self.text_offsets)
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def array(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        gaps_and_words = split_bytes(
            self.data, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each index range from ``starts`` to ``ends`` (exclusive), joined by single spaces."""
        all_words = pa.LargeListArray.from_arrays([0, len(self.starts)], self.array())
        joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[
            0
        ].as_py()
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        return (
            joined[a:b]
            for a, b in zip(
                memoryview(offsets[starts]), memoryview(offsets[ends] - 1), strict=True
            )
        )


def _group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    columns = [batch[key].to_numpy() for key in keys]
    key_changed = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]])


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by numeric ``keys`` so that no group is split, and yield each batch with its group offsets.

    Unlike a grouped map, this handles thousands of small groups in one call. The caller must bound the group size.
    """
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        offsets = _group_offsets(combined, keys)
        if len(offsets) > 2:
            yield combined[: offsets[-2]], offsets[:-1]
        pending = [combined[offsets[-2] :]]
    if pending and pending[0].num_rows:
        yield pending[0], np.array([0, pending[0].num_rows])
