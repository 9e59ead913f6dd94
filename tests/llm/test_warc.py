"""Tests that WARC archives conform to the container format and round-trip every page."""

from __future__ import annotations

import base64
import hashlib
import io
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from chargemart.llm import queries, warc_format
from chargemart.llm.warc import read_warc, restore_pages, write_warc
from chargemart.session import overriding
from tests.llm.brute_force import assert_rows
from tests.llm.corpora import generate_text, write_lake
from tests.support.settings import LARGE_DATA_SETTINGS

# Synthetic pages, including a URL and a payload that attempt WARC header injection.
EDGE_CASE_PAGES = [
    (5, None, None),
    (3, "", ""),
    (
        7,
        "http://example.com/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (8, "http://example.com/é", "é😀\x00"),
    (8, "http://example.com/é", "é😀\x00"),
    (9, "http://example.com/copy", "é😀\x00"),
    (None, "http://example.com/unnamed", "é😀\x00"),
    (None, "http://example.com/alone", "alone"),
    (-1, "http://example.com/long", generate_text(1, 200_000)),
]


def pages_table(pages: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {"page_id": pa.int64()}
        | dict.fromkeys(["url", "html", "payload", "refers_to"], pa.string())
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, (*page, "x", "y"), strict=True)) for page in pages],
        schema,
    )


@pytest.fixture(scope="module")
def sample_pages(sample_dir) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]


@pytest.mark.parametrize("kind", ["sample", "odd", "single", "empty"])
def test_archived_pages_report_matches_source_pages(
    spark, tmp_path, sample_pages, kind
):
    pages = {
        "sample": sample_pages,
        "odd": EDGE_CASE_PAGES,
        "single": EDGE_CASE_PAGES[:1],
        "empty": [],
    }[kind]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        duplicate_ids = {
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        }
        canonical_id = min(duplicate_ids - {None}, default=None)
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_rows(
        queries.archived_pages(spark, write_lake(tmp_path, pages=pages_table(pages))),
        expected,
    )


def test_small_payloads_skip_deduplication_and_urls_are_percent_encoded(
    spark, tmp_path
):
    pages = [(i, "a\r\nb é", "long" if i % 2 else "no") for i in range(60)]
    with overriding(spark, LARGE_DATA_SETTINGS):
        write_warc(
            spark.createDataFrame(pages_table(pages)),
            str(tmp_path),
            min_revisit_bytes=3,
        )
    expected = [
        (i, "a%0D%0Ab%20%C3%A9", None if i % 2 and i > 1 else html.encode())
        for i, _, html in pages
    ]
    assert_rows(
        read_warc(spark, str(tmp_path)).select("page_id", "url", "payload"), expected
    )


def test_each_record_decompresses_independently_with_archive_dictionary(
    spark, tmp_path, sample_pages
):
    pages_df = spark.createDataFrame(pages_table(sample_pages)).coalesce(1)
    index = write_warc(
        pages_df, str(tmp_path), "2026-01-01T00:00:00Z", archive_bytes=500_000
    ).collect()
    assert len({entry.file for entry in index}) == 2

    html_by_id = {page_id: text for page_id, _, text in sample_pages}
    bytes_without_dictionary = 0
    for entry in index:
        content = (tmp_path / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[entry.offset : entry.offset + entry.length]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )

        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(html_by_id[entry.page_id].encode() + b"\r\n\r\n")
        assert next(warc_format.read_records(io.BytesIO(content), entry.offset)) == (
            entry.offset,
            record,
        )
        bytes_without_dictionary += len(zstandard.compress(record))
    assert sum(entry.length for entry in index) < 0.8 * bytes_without_dictionary
    assert_rows(
        read_warc(spark, str(tmp_path)).select("page_id", "file", "offset"),
        [entry[:3] for entry in index],
    )


def test_revisit_refers_to_response_record_id(spark, tmp_path):
    write_warc(
        spark.createDataFrame(pages_table([(1, "a", "same"), (2, "b", "same")])),
        str(tmp_path),
    )
    archives = [io.BytesIO(file.read_bytes()) for file in tmp_path.glob("*.zst")]
    records = [
        record
        for archive in archives
        for _, record in warc_format.read_records(archive)
    ]
    headers_by_type = {
        headers["warc-type"]: headers
        for headers, _ in map(warc_format.parse_record, records)
    }
    assert (
        headers_by_type["revisit"]["warc-refers-to"]
        == headers_by_type["response"]["warc-record-id"]
    )


@pytest.mark.parametrize("kind", ["odd", "copies", "empty"])
def test_restore_pages_resolves_revisit_payloads(spark, tmp_path, kind):
    duplicate_pages = [(i, "u", "same" if i % 3 else f"page {i}") for i in range(90)]
    pages = {"odd": EDGE_CASE_PAGES, "copies": duplicate_pages, "empty": []}[kind]
    write_warc(spark.createDataFrame(pages_table(pages)), str(tmp_path))
    with overriding(spark, LARGE_DATA_SETTINGS):
        restored_df = restore_pages(spark, str(tmp_path))
        assert_rows(
            restored_df.drop("url"),
            [(page_id, html or "") for page_id, _, html in pages],
        )


def test_selective_restore_reads_only_requested_and_referenced_frames(spark, tmp_path):
    pages = [
        (i, f"http://example.com/{i}", generate_text(i % 20, 50)) for i in range(40)
    ]
    for entry in write_warc(
        spark.createDataFrame(pages_table(pages)), str(tmp_path), archive_bytes=5000
    ).collect():
        # Zero out all other frames so that reading any of them would fail.
        if entry.page_id not in (3, 7, 27):
            with (tmp_path / entry.file).open("r+b") as file:
                file.seek(entry.offset)
                file.write(bytes(entry.length))
    requested_df = spark.createDataFrame(pa.table({"page_id": [3, 3, 27, 99, None]}))
    assert_rows(
        restore_pages(spark, str(tmp_path), requested_df), [pages[3], pages[27]]
    )


def test_truncated_archive_raises():
    content = b"".join(
        warc_format.compress_archive(
            [warc_format.format_record({}, generate_text(1, 100).encode())], 3
        )
    )
    with pytest.raises(ValueError, match="ends inside"):
        list(warc_format.read_records(io.BytesIO(content[:-5])))
