"""Run a ``tokenizers`` tokenizer on executors, encoding each distinct word about once instead of on every occurrence.

A byte-level BPE tokenizer pre-tokenizes text with a regex and never merges across the resulting boundaries. This module
splits texts at guaranteed boundaries, encodes each distinct substring (a *piece*) with the library, and serves repeated
pieces from a bounded cache. The token ids are identical to the library's. Other tokenizer types receive whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from chargemart.llm.arrays import split_bytes, lengths_to_offsets, text_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Every call scans the whole cache, so pass about this much text per call to amortize the cost.
SLICE_BYTES = 3 * 1024**2

# Cache size limit, enough for over a million pieces. Evicted pieces are recomputed on demand.
_MEMO_BYTES = 64 * 1024**2
_PIECES_PER_CALL = 2_000

ComputeFn = Callable[[list[str]], list[list[int]]]


def load_once_per_worker[T](
    spark: SparkSession, path: str | None, build: Callable[[str], T]
) -> Callable[[], T]:
    """Send a tokenizer file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``, to the executors.

    Tasks call the result to get ``build`` of the file's text. A Python worker keeps a broadcast value for as long as
    its tasks use it, so what is built, memo included, serves all the tasks that the worker runs in a stage.
    """
    tokenizer_path = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    broadcast = spark.sparkContext.broadcast(
        {"definition": tokenizer_path.read_text(encoding="utf-8")}
    )

    def get_or_build() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = build(state["definition"])
        return state["built"]

    return get_or_build


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 ``data`` where the byte-level regex splits regardless of context."""
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1 to E3.
    is_two_byte_lead = data == 0xC2
    is_three_byte_lead = (data >= 0xE1) & (data <= 0xE3)
    maybe_whitespace = (data <= ord(" ")) | is_two_byte_lead | is_three_byte_lead
    maybe_whitespace[1:] |= is_two_byte_lead[:-1] | is_three_byte_lead[:-1]
    maybe_whitespace[2:] |= is_three_byte_lead[:-2]
    is_visible = ~maybe_whitespace
    is_newline = data == ord("\n")

    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    split_mask[1:-1] |= is_visible[:-1] & ((data[1:] == ord(" ")) | is_newline[1:])
    split_mask[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    return split_mask


class PieceCache:
    """A size-bounded cache that maps each piece to a list of integers of dtype ``kind``."""

    def __init__(self, kind: type[np.integer]):
        self._kind = kind
        self._pieces = pa.array([], pa.large_binary())
        self._lists = self._as_arrow([])

    def _as_arrow(self, lists: list[list[int]]) -> pa.Array:
        values = np.fromiter(chain.from_iterable(lists), self._kind)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.fromiter(map(len, lists), np.int64)), values
        )

    def _lists_of(self, distinct_pieces: pa.Array, compute: ComputeFn) -> pa.Array:
        hits = pc.index_in(self._pieces, distinct_pieces)
        indices = np.full(len(distinct_pieces), -1)
        indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = distinct_pieces.filter(indices < 0)
        indices[indices < 0] = len(self._pieces) + np.arange(len(misses))
        batches = batched(misses.cast(pa.large_string()).to_pylist(), _PIECES_PER_CALL)
        lists = pa.concat_arrays(
            [self._lists, *(self._as_arrow(compute(list(batch))) for batch in batches)]
        )
        pieces = pa.concat_arrays([self._pieces, misses])
        # The most frequent pieces tend to be cached first, so evict the newer half when the cache is full.
        num_retained = (
            len(pieces)
            if pieces.nbytes + lists.nbytes <= _MEMO_BYTES
            else len(self._pieces) // 2
        )
        self._pieces, self._lists = pieces[:num_retained], lists[:num_retained]
        return lists.take(indices)

    def look_up(
        self, pieces: pa.Array, text_offsets: np.ndarray, compute: ComputeFn
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of ``pieces`` and each text's offset, calling ``compute`` on cache misses."""
        encoded = pieces.dictionary_encode()
        lists = self._lists_of(encoded.dictionary, compute).take(encoded.indices)
        return lists.values.to_numpy(), lists.offsets.to_numpy()[text_offsets]


class Encoder:
    """A tokenizer that does not truncate, pad or add special tokens. Those already in a text map to their ids."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        added_tokens = self.library.get_added_tokens_decoder().values()
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self.special_pattern = "|".join(map(re.escape, longest_first)) or r"\A(?!)"
        pre_tokenizer = self.library.pre_tokenizer
        self.is_byte_level = (
            isinstance(self.library.model, models.BPE)
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or self.library.normalizer)
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        self._ids = PieceCache(np.uint32)

    def _library_ids(self, pieces: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.library.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split ``texts`` into independently encodable pieces, and return them with each text's offset into them."""
        data, text_offsets = text_bytes(texts)
        split_mask = (
            _safe_split_points(data)
            if self.is_byte_level
            else np.zeros(len(data) + 1, bool)
        )
        for special_match in re.finditer(self.special_pattern.encode(), data.data):
            split_mask[special_match.start() + 1 : special_match.end()] = False
        split_mask[text_offsets] = True
        offsets = np.flatnonzero(split_mask)
        return split_bytes(data, offsets), np.searchsorted(offsets, text_offsets)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts``, with ``end_id`` after each text, and each text's offset."""
        ids, offsets = self._ids.look_up(*self.pieces(texts), self._library_ids)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
