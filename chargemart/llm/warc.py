"""Read and write web pages as dictionary-compressed WARC archives with deduplicated payloads.

A folder holds the ``.warc.zst`` files and a Parquet index table, ``records``, with the location of each record. Each
archive trains a dictionary on its own records, so pages are written by the task that reads them and only digests are
grouped. File names include a content hash and readers only open indexed files, so task retries are safe.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, length, nullif, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from chargemart.llm import warc_format
from chargemart.llm.arrays import (
    Batches,
    chunk_by_size,
    lengths_to_offsets,
    text_slices,
)
from chargemart.llm.documents import sanitize_text
from chargemart.operators.joins import join_lookup, salted_join
from chargemart.session import checkpoint, repartition_across_cores, utc_now
from chargemart.sources.files import Folder
from chargemart.sources.lake import Lake

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 * 1024**2
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "refers_to": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)


def _with_refers_to(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``: the smallest id among pages with the same payload, or null if that is the page's own id."""
    payload = sanitize_text("html").cast("binary")
    df = pages.select(
        col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 digest in the WARC headers is vulnerable to collision attacks.
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    by_hash = df.where(length("payload") >= min_revisit_bytes).groupBy("content")
    originals = by_hash.agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    joined = join_lookup(df, originals.drop("copies"), ["content"], "left")
    return joined.select(
        "page_id", "url", "payload", nullif("original", "page_id").alias("refers_to")
    )


def _record_id(page_id: int | None, digest: str, captured_at: str) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{captured_at}/{page_id}/{digest}').urn}>"
    )


def _build_record(page: dict, captured_at: str) -> bytes:
    payload = page["payload"]
    original_id = page["refers_to"]
    digest = warc_format.format_digest(payload)
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest, captured_at),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original_id is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_id, digest, captured_at)
        fields["WARC-Refers-To-Date"] = captured_at
        fields["Refers-To-Page-ID"] = original_id
    http_header = warc_format.build_http_header(len(payload))
    return warc_format.format_record(
        fields, http_header + payload if original_id is None else http_header
    )


def write_warc(
    pages: DataFrame,
    out_dir: str,
    captured_at: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 * 1024**2,
    level: int = 3,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to WARC archives and return the record index.

    The index has each record's ``page_id``, ``file``, ``offset``, ``length`` and, for revisits, ``refers_to``. Among
    pages with identical payloads of at least ``min_revisit_bytes``, the smallest id is written as a response and the
    rest as revisits. An archive rolls over after the record that brings its uncompressed size to ``archive_bytes``, so
    a page is never split. ``captured_at`` is the records' date and defaults to the current time.

    Null HTML becomes an empty payload. A null or empty URL becomes ``about:blank``; spaces, control characters and
    non-ASCII characters in a URL are percent-encoded. A page with a null id can be a revisit but never the target of
    one. Duplicate rows each get a record of the same type. Extra columns are ignored; empty input writes no archives.
    """
    spark = pages.sparkSession
    folder = Folder.at(spark, out_dir)
    warc_date = captured_at or utc_now().replace("+00:00", "Z")

    def write_archives(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            b[row_slice].to_pylist()
            for b in batches
            for row_slice in text_slices(b["payload"])
        )
        formatted = (
            (_build_record(page, warc_date), page["page_id"], page["refers_to"])
            for page in rows
        )
        for seq, archive in enumerate(
            chunk_by_size(formatted, lambda entry: len(entry[0]), archive_bytes)
        ):
            records, page_ids, original_ids = zip(*archive, strict=True)
            frames = warc_format.compress_archive(records, level)
            content = b"".join(frames)
            offsets = lengths_to_offsets([len(frame) for frame in frames])[1:]
            file = f"pages-{TaskContext.get().partitionId():06d}-{seq:04d}-{xxhash.xxh64_hexdigest(content)}.warc.zst"
            folder.put(file, content)
            yield pa.record_batch(
                [
                    page_ids,
                    [file] * len(records),
                    offsets[:-1],
                    np.diff(offsets),
                    original_ids,
                ],
                _INDEX_SCHEMA,
            )

    index = _with_refers_to(pages, min_revisit_bytes).mapInArrow(
        write_archives, from_arrow_schema(_INDEX_SCHEMA)
    )
    return Lake(spark, out_dir).replace("records", index)


def _parse_record(file: str, offset: int, record: bytes) -> dict:
    fields, block = warc_format.parse_record(record)
    http_headers, payload = warc_format.split_message(block)
    digest = fields["warc-payload-digest"]
    is_response = fields["warc-type"] == "response"
    if is_response and warc_format.format_digest(payload) != digest:
        raise ValueError(
            f"the payload at byte {offset} of {file} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": refers_to,
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest.removeprefix("sha1:"),
        "file": file,
        "offset": offset,
    }


def _to_record_batches(file: str, records: Iterable[tuple[int, bytes]]) -> Batches:
    for chunk in chunk_by_size(records, lambda entry: len(entry[1]), _BATCH_BYTES):
        yield pa.RecordBatch.from_pylist(
            [_parse_record(file, *entry) for entry in chunk], _RECORD_SCHEMA
        )


def read_warc(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read and parse every record in the archives written by :func:`write_warc`.

    A revisit has a null ``payload``, and the ``payload_bytes`` and ``payload_digest`` of the response it refers to.
    A corrupt frame or a payload digest mismatch raises an error.
    """
    folder = Folder.at(spark, out_dir)

    def read_archives(batches: Batches) -> Batches:
        for file in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with folder.open(file) as archive:
                yield from _to_record_batches(file, warc_format.read_records(archive))

    files = Lake(spark, out_dir).read("records").select("file").distinct()
    return repartition_across_cores(files, "file").mapInArrow(
        read_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_records_at_offsets(index: DataFrame, folder: Folder) -> DataFrame:
    def read_partition(batches: Batches) -> Batches:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file, file_entries in groupby(entries, itemgetter("file")):
            with folder.open(file) as archive:
                frames = warc_format.read_frames(
                    archive, map(itemgetter("offset", "length"), file_entries)
                )
                yield from _to_record_batches(file, frames)

    sorted_index = repartition_across_cores(
        index.select("file", "offset", "length"), "file"
    ).sortWithinPartitions("file", "offset")
    return sorted_index.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def restore_pages(
    spark: SparkSession, out_dir: str, requested: DataFrame | None = None
) -> DataFrame:
    """Return the archived pages (``page_id``, ``url``, ``html``), resolving each revisit to its response's payload.

    If ``requested``, a DataFrame with a ``page_id`` column, is given, only the frames of those pages and of the
    responses they refer to are read. Null and unknown ids match nothing, and duplicate ids count once.
    Only revisited payloads are shuffled, and the join is salted for payloads with very many revisits.
    """
    folder = Folder.at(spark, out_dir)
    index = Lake(spark, out_dir).read("records")
    is_response = isnull("refers_to")

    def filter_by_ids(entries: DataFrame, page_ids: DataFrame) -> DataFrame:
        return join_lookup(
            entries, page_ids.toDF("page_id").distinct(), ["page_id"], "left_semi"
        )

    selected = (
        index
        if requested is None
        else filter_by_ids(index, requested.select(col("page_id").cast("bigint")))
    )
    responses = _read_records_at_offsets(selected.where(is_response), folder)
    revisits = _read_records_at_offsets(selected.where(~is_response), folder).drop(
        "payload"
    )

    join_keys = ["refers_to", "payload_digest"]
    originals = _read_records_at_offsets(
        filter_by_ids(index.where(is_response), selected.select("refers_to")), folder
    )
    payloads = (
        originals.withColumn("refers_to", col("page_id"))
        .select(*join_keys, "payload")
        .dropDuplicates(join_keys)
    )
    pages = responses.unionByName(
        salted_join(checkpoint(revisits), payloads, join_keys)
    )
    return pages.select("page_id", "url", col("payload").cast("string").alias("html"))
