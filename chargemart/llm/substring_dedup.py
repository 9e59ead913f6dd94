"""Substring deduplication: remove long repeated word spans by compacting the De Bruijn graph of the corpus.

Each window of words is an edge, and each document is a walk. A *junction* is a node that is visited more than once and
where walks branch, merge, begin or end. A path between two junctions cannot branch, so it is either repeated in full
or not at all. As in TwoPaCo (Minkin, Pham and Medvedev, 2017), the graph is compacted by finding the junctions and
splitting the walks at them, which takes a fixed number of joins regardless of path length:

1. Walks are split into segments of nodes that share a minimizer, about a dozen nodes per row. If all segments of a
   minimizer are identical, they contain no junction. This prunes unique text and the interior of every duplicate.
2. The remaining segments are joined back to their documents and expanded into nodes to find the junctions.
3. The junctions are joined back to their source coordinates, and each path between two of them becomes one row.
4. A path is confirmed as a duplicate if the words at two of its source coordinates have the same SHA-256.

Every grouping uses partial aggregation and every join on a hash is salted, which handles the skew from a passage that
appears in every document. A node hash collision only adds a junction and does not affect the result.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, lit, sort_array, struct

from chargemart.llm.arrays import (
    Batches,
    Words,
    split_bytes,
    lengths_to_offsets,
    slice_batches,
)
from chargemart.llm.de_bruijn import Walks
from chargemart.llm.documents import ROW_KEY, row_key_columns, select_texts
from chargemart.operators.joins import salted_join
from chargemart.session import checkpoint
from chargemart.sources.scratch import scratch_tables

_KEY_DDL = "id_key bigint, text_key bigint"
_SEGMENT_DDL = (
    f"{_KEY_DDL}, minimizer bigint, surroundings bigint, first int, count int"
)
_VISIT_DDL = f"{_KEY_DDL}, node bigint, surroundings bigint, position int"
_PATH_DDL = f"{_KEY_DDL}, digest_a bigint, digest_b bigint, start int, end int"
_SPANS_DDL = "array<struct<start: int, end: int>>"
_DIGEST_KEY = ["digest_a", "digest_b"]


def _build_keyed_batch(
    batch: pa.RecordBatch, row_idx: np.ndarray, columns: dict
) -> pa.RecordBatch:
    return pa.record_batch({key: batch[key].take(row_idx) for key in ROW_KEY} | columns)


def _flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Return the parent row index of each struct in ``lists``, followed by one array per struct field."""
    return [
        column.to_numpy()
        for column in (pc.list_parent_indices(lists), *pc.list_flatten(lists).flatten())
    ]


def _emit_segments(batches: Batches, window: int) -> Batches:
    for batch in slice_batches(batches):
        yield _build_keyed_batch(batch, *Walks(batch["text"], window).stretches())


def _emit_visits(batches: Batches, window: int) -> Batches:
    for batch in slice_batches(batches):
        yield _build_keyed_batch(
            batch,
            *Walks(batch["text"], window).visits(
                *_flatten_struct_lists(batch["marks"])
            ),
        )


def _emit_paths(batches: Batches, window: int) -> Batches:
    for batch in slice_batches(batches):
        words, (row_idx, junctions) = Words(batch["text"]), _flatten_struct_lists(
            batch["marks"]
        )
        path_idx = np.flatnonzero(row_idx[1:] == row_idx[:-1])
        row_idx = row_idx[path_idx]
        start = junctions[path_idx]
        end = junctions[path_idx + 1] + (window - 1)
        phrases = words.phrases(
            words.first[row_idx] + start, words.first[row_idx] + end
        )
        digests = np.frombuffer(
            b"".join(sha256(phrase).digest()[:16] for phrase in phrases), np.int64
        ).reshape(-1, 2)
        yield _build_keyed_batch(
            batch,
            row_idx,
            dict(zip(_DIGEST_KEY, digests.T, strict=True))
            | {"start": start, "end": end},
        )


def _strip_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words, (row_idx, start, end) = Words(batch["text"]), _flatten_struct_lists(
            batch["marks"]
        )
        bincount = partial(np.bincount, minlength=len(words.starts) + 1)
        is_removed = (
            np.cumsum(
                bincount(words.first[row_idx] + start)
                - bincount(words.first[row_idx] + end)
            )[:-1]
            > 0
        )

        # Find the runs of removed words, each including its trailing whitespace within the same text.
        text_bounds = np.append(words.first, len(is_removed))
        continues_run = np.pad(is_removed[1:] & is_removed[:-1], 1)[
            : len(is_removed) + 1
        ]
        continues_run[text_bounds] = False
        first, end = (
            np.flatnonzero(is_removed & ~continues_run[:-1]),
            np.flatnonzero(is_removed & ~continues_run[1:]) + 1,
        )
        row_idx, run_offsets = np.searchsorted(
            text_bounds, first, "right"
        ) - 1, np.searchsorted(first, text_bounds)
        cut_start = words.starts[first]
        cut_end = np.minimum(
            np.append(words.starts, len(words.data))[end],
            words.text_offsets[row_idx + 1],
        )

        byte_bounds = np.concatenate(
            [[0], np.column_stack([cut_start, cut_end]).ravel(), [len(words.data)]]
        )
        data = words.data[
            np.repeat(np.arange(len(byte_bounds) - 1) % 2 == 0, np.diff(byte_bounds))
        ]
        spans = [
            (word_idx - words.first[row_idx]).astype(np.int32)
            for word_idx in (first, end)
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "text": split_bytes(
                data,
                words.text_offsets
                - lengths_to_offsets(cut_end - cut_start)[run_offsets],
            ).cast(pa.string()),
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(end - first)[run_offsets]),
            "removed_spans": pa.ListArray.from_arrays(
                run_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
            ),
        }
        yield pa.record_batch(columns)


def _collect_duplicate_marks(
    df: DataFrame, key: list[str], condition: Column, *position_cols: str
) -> DataFrame:
    """Collect, per document, the ``position_cols`` of rows whose ``key`` is duplicated and meets the aggregate ``condition``.

    The resulting ``marks`` array has at most one entry per word of the document.
    """
    with scratch_tables(df.sparkSession) as materialize:
        df = materialize(df)
        keys = (
            df.groupBy(*key)
            .agg(((count("*") > 1) & condition).alias("passes"))
            .filter("passes")
            .select(*key)
        )
        duplicates = salted_join(
            df.select(*key, *ROW_KEY, *position_cols),
            materialize(keys),
            key,
            "left_semi",
        )
        marks = sort_array(collect_set(struct(*position_cols)))
        return checkpoint(duplicates.groupBy(*ROW_KEY).agg(marks.alias("marks")))


def _find_repeated_paths(corpus: DataFrame, window: int) -> DataFrame:
    at_boundary = count("surroundings") < count("*")
    branches = at_boundary | (F.min("surroundings") != F.max("surroundings"))
    with scratch_tables(corpus.sparkSession) as materialize:
        segments = corpus.mapInArrow(
            partial(_emit_segments, window=window), _SEGMENT_DDL
        )
        candidates = materialize(
            corpus.join(
                _collect_duplicate_marks(
                    segments, ["minimizer"], branches, "first", "count"
                ),
                ROW_KEY,
            )
        )
        visits = candidates.mapInArrow(partial(_emit_visits, window=window), _VISIT_DDL)
        with_junctions = candidates.drop("marks").join(
            _collect_duplicate_marks(visits, ["node"], branches, "position"), ROW_KEY
        )
        paths = with_junctions.mapInArrow(
            partial(_emit_paths, window=window), _PATH_DDL
        )
        return _collect_duplicate_marks(paths, _DIGEST_KEY, lit(True), "start", "end")


def remove_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word in a run of ``window`` words that also occurs elsewhere, in the same document or another.

    Returns each row's ``doc_id``, remaining ``text``, input ``n_words``, ``n_removed``, and ``removed_spans`` with the
    ``start`` and exclusive ``end`` of each run of removed words. Words are split on ASCII whitespace and compared
    without normalization. Whitespace after a removed word is removed too; all other whitespace is preserved.

    All occurrences are removed, so no tie-breaking is needed and a duplicate row loses all its words. Null texts are
    treated as empty, and texts shorter than the window are unchanged. There is no limit on text length. Rows with null
    or duplicate ids are processed normally, other columns are ignored, and empty input produces empty output.
    """
    if window < 2:
        raise ValueError("a window needs two words or more")
    corpus = select_texts(docs).select("doc_id", *row_key_columns(), "text")
    with_spans = corpus.join(
        _find_repeated_paths(corpus.drop("doc_id"), window), ROW_KEY, "left"
    ).drop(*ROW_KEY)
    schema = f"doc_id bigint, text string, n_words bigint, n_removed bigint, removed_spans {_SPANS_DDL}"
    return with_spans.mapInArrow(_strip_spans, schema)
