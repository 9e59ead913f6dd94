"""On-disk storage for token ids: grammar-compressed shards in id order, with each document independently decodable.

The output directory holds files of consecutive shards and a Parquet manifest, ``shards``, with the location of each
shard. The shard layout is little-endian throughout:

    header     magic ``RPG1``, bytes per symbol, and the counts of documents, terminals, rules and symbols
    documents  ids (i64), token offsets (i64, one extra for the end), and id null flags (u8)
    grammar    terminals (u32), expansion lengths of all symbols (u32), rules (two symbols each), the sequence
    trailer    CRC-32 of all the above (u32)

Writes are idempotent: a retried task rewrites the same files, and readers use only the manifest, which is committed last.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from chargemart.llm.arrays import (
    Batches,
    split_bytes,
    chunk_by_size,
    lengths_to_offsets,
    slice_batches,
)
from chargemart.llm.documents import salt_skewed_texts
from chargemart.llm.grammar import Grammar
from chargemart.llm.tokenizer import SLICE_BYTES, Encoder, load_once_per_worker
from chargemart.session import checkpoint, repartition_across_cores
from chargemart.sources.files import Folder
from chargemart.sources.lake import Lake

_MAGIC = b"RPG1"
_HEADER, _TRAILER = "<4sI4Q", "<I"
_NUMERIC_COLUMNS = (
    "part",
    "place",
    "offset",
    "n_bytes",
    "first_doc_id",
    "last_doc_id",
    "n_docs",
    "n_tokens",
)
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string()} | dict.fromkeys(_NUMERIC_COLUMNS, pa.int64())
)


@dataclass(frozen=True)
class Shard:
    """A run of consecutive documents, with their token ``offsets`` and the grammar that encodes their tokens."""

    doc_ids: pa.Array
    offsets: np.ndarray
    grammar: Grammar

    @classmethod
    def of(cls, documents: Sequence[tuple[int | None, np.ndarray]]) -> Shard:
        doc_ids, tokens = zip(*documents, strict=True)
        offsets = lengths_to_offsets([len(ids) for ids in tokens])
        return cls(
            pa.array(doc_ids, pa.int64()), offsets, Grammar.of(np.concatenate(tokens))
        )

    def to_bytes(self) -> bytes:
        grammar = self.grammar
        counts = map(
            len, (self.doc_ids, grammar.terminals, grammar.rules, grammar.sequence)
        )
        sections = (
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.offsets.astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            grammar.terminals,
            grammar.lengths,
            grammar.rules,
            grammar.sequence,
        )
        header = struct.pack(_HEADER, _MAGIC, grammar.sequence.itemsize, *counts)
        body = header + b"".join(section.tobytes() for section in sections)
        return body + struct.pack(_TRAILER, zlib.crc32(body))

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        body = memoryview(content)[: -struct.calcsize(_TRAILER)]
        if not content.startswith(_MAGIC) or content[len(body) :] != struct.pack(
            _TRAILER, zlib.crc32(body)
        ):
            raise ValueError("this is not a token shard, or a damaged one")
        _, symbol_width, n_docs, n_terminals, n_rules, n_symbols = struct.unpack_from(
            _HEADER, body
        )
        layout = [
            ("doc_ids", "<i8", (n_docs,)),
            ("offsets", "<i8", (n_docs + 1,)),
            ("is_null", "?", (n_docs,)),
            ("terminals", "<u4", (n_terminals,)),
            ("lengths", "<u4", (n_terminals + n_rules,)),
            ("rules", f"<u{symbol_width}", (n_rules, 2)),
            ("sequence", f"<u{symbol_width}", (n_symbols,)),
        ]
        record = np.frombuffer(body, layout, offset=struct.calcsize(_HEADER))[0]
        doc_ids, offsets, is_null, terminals, lengths, rules, sequence = (
            record[name].copy() for name, *_ in layout
        )
        return cls(
            pa.array(doc_ids, mask=is_null),
            offsets,
            Grammar(terminals, rules, lengths, sequence),
        )


def _compress_shard(documents: Sequence[tuple[int | None, np.ndarray]]) -> dict:
    """Compress the documents into a shard, and return its serialized ``content`` and manifest fields."""
    shard = Shard.of(documents)
    content = shard.to_bytes()
    id_range = pc.min_max(shard.doc_ids).as_py()
    sizes = {
        "n_bytes": len(content),
        "n_docs": len(documents),
        "n_tokens": shard.offsets[-1],
    }
    return {
        "content": content,
        "first_doc_id": id_range["min"],
        "last_doc_id": id_range["max"],
        **sizes,
    }


def _with_token_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's global token offset as ``start``. The unpartitioned window sees only one row per write task."""
    n_tokens = col("n_tokens")
    partitions = shards.groupBy("part").agg(F.sum(n_tokens).alias("n_tokens"))
    partitions = partitions.select(
        "part", (F.sum(n_tokens).over(Window.orderBy("part")) - n_tokens).alias("start")
    )
    local_offset = (
        F.sum(n_tokens).over(Window.partitionBy("part").orderBy("place", "offset"))
        - n_tokens
    )
    return (
        shards.join(partitions, "part")
        .withColumn("start", col("start") + local_offset)
        .drop("part", "place")
    )


def write_token_shards(
    docs: DataFrame,
    out_dir: str,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    shard_tokens: int = 2**21,
    file_bytes: int = 64 * 1024**2,
) -> DataFrame:
    """Tokenize ``docs``, write them as shards in ascending ``doc_id`` order, and return the shard manifest.

    The manifest has each shard's ``file``, ``offset``, ``n_bytes``, ``first_doc_id``, ``last_doc_id``, ``n_docs``,
    ``n_tokens`` and ``start``, the total token count of all earlier shards. A shard is closed after the document that
    brings it to ``shard_tokens``, so documents are never split. Likewise, a file is closed after the shard that brings
    it to ``file_bytes``. A task needs about 40 bytes of memory per token in a shard.

    Every document ends with ``end_id``, so a null or empty text encodes to that token alone. Null ids sort first, and
    rows with duplicate ids are all written, ordered by text hash. Other columns are ignored, and empty input produces
    no shard files.
    """
    spark = docs.sparkSession
    get_encoder = load_once_per_worker(spark, tokenizer_path, Encoder)
    folder = Folder.at(spark, out_dir)

    def tokenize(batches: Batches) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in slice_batches(batches, SLICE_BYTES):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            yield from zip(
                batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]), strict=True
            )

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        shards = map(
            _compress_shard,
            chunk_by_size(
                tokenize(batches), lambda document: len(document[1]), shard_tokens
            ),
        )
        for file_idx, file_shards in enumerate(
            chunk_by_size(shards, itemgetter("n_bytes"), file_bytes)
        ):
            content = b"".join(shard.pop("content") for shard in file_shards)
            file_name = f"tokens-{partition_id:06d}-{file_idx:04d}-{xxhash.xxh64_hexdigest(content)}.rpg"
            folder.put(file_name, content)
            for shard, offset in zip(
                file_shards,
                lengths_to_offsets([shard["n_bytes"] for shard in file_shards]),
                strict=False,
            ):
                shard.update(
                    file=file_name, part=partition_id, place=file_idx, offset=offset
                )
            yield pa.RecordBatch.from_pylist(file_shards, _MANIFEST_SCHEMA)

    salted = salt_skewed_texts(docs).withColumn("tie", xxhash64("text"))
    sort_cols = ["doc_id", "tie", "share"]
    sorted_docs = salted.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    manifest = checkpoint(
        sorted_docs.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    return Lake(spark, out_dir).replace("shards", _with_token_offsets(manifest))


def read_token_shards(
    spark: SparkSession, out_dir: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit).

    ``between`` is an inclusive ``doc_id`` range: only overlapping shards are read, and only documents in the range are
    decompressed. A corrupt file raises an error.
    """
    folder = Folder.at(spark, out_dir)
    manifest = Lake(spark, out_dir).read("shards")
    if between:
        manifest = manifest.where(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )

    def find_row_range(doc_ids: pa.Array) -> tuple[int, int]:
        if not between:
            return 0, len(doc_ids)
        non_null_ids = doc_ids.drop_null().to_numpy()
        first = np.searchsorted(non_null_ids, between[0])
        end = np.searchsorted(non_null_ids, between[1], "right")
        return doc_ids.null_count + first, doc_ids.null_count + max(first, end)

    def read_partition(batches: Batches) -> Batches:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with folder.open(entry["file"]) as file:
                shard = Shard.from_bytes(
                    file.read_at(entry["n_bytes"], entry["offset"])
                )
            first, end = find_row_range(shard.doc_ids)
            offsets = shard.offsets[first : end + 1]
            ids = shard.grammar.expand(offsets[0], offsets[-1])
            content = split_bytes(ids, (offsets - offsets[0]) * ids.itemsize).cast(
                pa.binary()
            )
            columns = [
                shard.doc_ids[first:end],
                entry["start"] + offsets[:-1],
                np.diff(offsets),
                content,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    shard_locations = repartition_across_cores(
        manifest.select("file", "offset", "n_bytes", "start"), "start"
    )
    return shard_locations.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
