"""Exact token counts for every prefix of every text, so truncation and budget checks need no re-encoding.

Slicing the token ids is not enough: a text truncated mid-word is encoded differently, and may even need more tokens
than a longer one. The counts are computed by dynamic programming. A token sequence is a valid BPE encoding if and only
if each adjacent pair encodes as itself (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The last
token of a prefix is therefore the unique token that ends there and can follow the last token of the preceding text:

    count[end] = count[end - length of that token] + 1.
"""

from __future__ import annotations

import re
from functools import lru_cache, partial
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    get,
    least,
    left,
    lit,
    reverse,
    size,
    transform,
    when,
)
from tokenizers.models import Model

from chargemart.llm.arrays import Batches, slice_batches
from chargemart.llm.documents import select_texts
from chargemart.llm.tokenizer import (
    SLICE_BYTES,
    Encoder,
    PieceCache,
    load_once_per_worker,
)

_PAIR_CACHE_SIZE = 200_000


def _encodes_as_itself(model: Model, before: int | None, token: int) -> bool:
    ids = [token] if before is None else [before, token]
    return [
        encoded.id for encoded in model.tokenize("".join(map(model.id_to_token, ids)))
    ] == ids


class PrefixCounter:
    """Computes prefix token counts for a byte-level BPE tokenizer, caching the result for each distinct piece of text."""

    def __init__(self, definition: str):
        self._encoder = Encoder(definition)
        if not self._encoder.is_byte_level:
            raise ValueError(
                "prefix counts need a byte-level BPE tokenizer that does not normalise text"
            )
        self._split = self._encoder.library.pre_tokenizer.pre_tokenize_str
        self._vocabulary = self._encoder.library.get_vocab(with_added_tokens=False)
        self._specials = re.compile(self._encoder.special_pattern)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_encodes_as_itself, self._encoder.library.model)
        )
        self._steps = PieceCache(np.int16)

    def _word_counts(self, word: str) -> list[int]:
        """Return the token counts of the first 0, 1, 2... bytes of a word given in the tokenizer's byte-level alphabet."""
        last_tokens, counts = [None], [0]
        get_token_id = self._vocabulary.get
        may_follow = self._may_follow
        for end in range(1, len(word) + 1):
            start = end - 1
            while (token := get_token_id(word[start:end])) is None or not may_follow(
                last_tokens[start], token
            ):
                start -= 1
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _plain_counts(self, text: str) -> list[int]:
        """Return the token counts of the first 0, 1, 2... characters of a text that has no special tokens."""
        counts, total = [0], 0
        previous_start = previous_total = 0
        for word, (start, end) in self._split(text):
            word_counts = self._word_counts(word)
            if len(word) > end - start:
                word_counts = [
                    word_counts[i]
                    for i, byte in enumerate(text[start:end].encode() + b" ")
                    if byte & 0xC0 != 0x80
                ]
            counts += (
                [total + count for count in word_counts[1:]]
                if total
                else word_counts[1:]
            )
            # A prefix ending here may pre-tokenize differently: a trailing space merges with the preceding whitespace,
            # and a partial "'re" splits into two words.
            if start or text[0] == "'":
                for stop in range(start + 1, min(start + 2, end) + 1):
                    words = self._split(text[previous_start:stop])
                    counts[stop] = previous_total + sum(
                        self._word_counts(word)[-1] for word, _ in words
                    )
            previous_start, previous_total, total = (
                start,
                total,
                total + word_counts[-1],
            )
        return counts

    def _piece_steps(self, piece: str) -> list[int]:
        """Return the token count delta for each character. An incomplete special token is counted as plain text."""
        deltas, start = [], 0
        for match in self._specials.finditer(piece):
            counts = self._plain_counts(piece[start : match.end() - 1])
            counts.append(counts[match.start() - start] + 1)
            deltas += map(sub, counts[1:], counts)
            start = match.end()
        counts = self._plain_counts(piece[start:])
        return [*deltas, *map(sub, counts[1:], counts)]

    def tables(self, texts: pa.Array) -> pa.Array:
        """Return the token counts of the first 0, 1, 2... characters of each text."""
        pieces, text_offsets = self._encoder.pieces(texts)
        deltas, offsets = self._steps.look_up(
            pieces, text_offsets, lambda misses: list(map(self._piece_steps, misses))
        )
        counts = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
        offsets = offsets + np.arange(len(offsets))
        counts -= np.repeat(counts[offsets[:-1]], np.diff(offsets))
        return pa.ListArray.from_arrays(offsets, counts)


def count_prefix_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, with_text: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_tokens``.

    Element i of ``prefix_tokens`` is the token count of the first i characters. BOS and EOS tokens are not counted.
    A null or empty text has zero bytes, zero tokens and ``prefix_tokens`` of ``[0]``. Texts are processed in full, in
    linear time and without a shuffle. Rows with null or duplicate ids are processed normally, other columns are
    ignored, and empty input produces empty output. Set ``with_text`` to include the ``text`` column in the result.
    """
    get_counter = load_once_per_worker(docs.sparkSession, tokenizer_path, PrefixCounter)
    texts = select_texts(docs)
    keep_cols = ["doc_id", "text"] if with_text else ["doc_id"]

    def count_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, SLICE_BYTES):
            prefix_counts = get_counter().tables(batch["text"])
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield batch.select(keep_cols).append_column(
                "n_bytes", n_bytes
            ).append_column("prefix_tokens", prefix_counts)

    counts = texts.mapInArrow(
        count_batches,
        f"{texts.select(*keep_cols).schema.toDDL()}, n_bytes bigint, prefix_tokens array<int>",
    )
    n_tokens = element_at("prefix_tokens", -1).cast("bigint")
    return counts.select(
        *keep_cols, "n_bytes", n_tokens.alias("n_tokens"), "prefix_tokens"
    )


def tokens_in_prefix(characters: Column | int, table: str = "prefix_tokens") -> Column:
    """Return the token count of the text truncated to the given number of characters."""
    return get(table, least(lit(characters), size(table) - 1).cast("int"))


def longest_prefix_within(budget: Column | int, table: str = "prefix_tokens") -> Column:
    """Return the character length of the longest prefix within ``budget`` tokens, or null if the budget is negative."""
    position_from_end = array_position(
        reverse(transform(table, lambda count: count <= budget)), True
    )
    full_text_fits = element_at(table, -1) <= budget
    return size(table) - when(full_text_fits, 1).when(
        lit(budget) >= 0, position_from_end
    )


def truncate_to_budget(
    docs: DataFrame, budget: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Truncate each ``text`` to its longest prefix within ``budget`` tokens, returning it with ``doc_id`` and ``n_tokens``."""
    counts = count_prefix_tokens(docs, tokenizer_path, with_text=True)
    with_length = counts.withColumn("fits", longest_prefix_within(budget).cast("int"))
    n_chars = col("fits")
    return with_length.select(
        "doc_id",
        left("text", n_chars).alias("text"),
        tokens_in_prefix(n_chars).alias("n_tokens"),
    )
