"""Serialize and parse WARC 1.1 records in the IIPC Zstandard format: a dictionary, then one frame per record.

The dictionary is stored in a skippable frame. It gives small records the compression ratio of a solid archive while
still allowing random access to each record by offset.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

_VERSION = b"WARC/1.1"
_LINE_END = b"\r\n"
_BLANK_LINE = b"\r\n\r\n"
_SKIPPABLE_FRAME_FORMAT = "<II"
_DICTIONARY_MAGIC = 0x184D2A5D

_DICTIONARY_BYTES = 112 * 1024
_SAMPLE_BYTES = 16 * 1024
_MOST_SAMPLES = 1_000
_LEAST_SAMPLES = 16
_READ_BYTES = 16 * 1024


def format_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in the conventional WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _format_message(
    start_line: bytes, fields: Mapping[str, object], body: bytes
) -> bytes:
    lines = (
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    )
    return _LINE_END.join([start_line, *lines]) + _BLANK_LINE + body


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP status line and response headers for an HTML payload."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _format_message(b"HTTP/1.1 200 OK", fields, b"")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting any ``fields`` whose value is None."""
    return _format_message(
        _VERSION, {**fields, "Content-Length": len(block)}, block + _BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and content block."""
    fields, body = split_message(record)
    length = int(fields.get("content-length", -1))
    if not record.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("a frame does not hold exactly one WARC record")
    return fields, body[:length]


def _train_dictionary(records: Sequence[bytes]) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on evenly spaced records, repeating the samples if there are too few for the trainer."""
    samples = [
        record[:_SAMPLE_BYTES]
        for record in records[:: len(records) // _MOST_SAMPLES + 1]
    ]
    size = min(_DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 20))
    return zstandard.train_dictionary(
        size, samples * (_LEAST_SAMPLES // len(samples) + 1), k=256, d=8, steps=1
    )


def compress_archive(records: Sequence[bytes], level: int) -> list[bytes]:
    """Compress ``records`` and return the archive's frames: the dictionary, then one frame per record."""
    dictionary = _train_dictionary(records)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    return [
        struct.pack(_SKIPPABLE_FRAME_FORMAT, _DICTIONARY_MAGIC, len(compressed_dict))
        + compressed_dict,
        *map(compressor.compress, records),
    ]


def _load_decompressor(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    magic, size = struct.unpack(
        _SKIPPABLE_FRAME_FORMAT, archive.read(struct.calcsize(_SKIPPABLE_FRAME_FORMAT))
    )
    if magic != _DICTIONARY_MAGIC:
        archive.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = archive.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(
    archive: BinaryIO, offset: int | None = None
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, record)`` for each record, starting at ``offset`` or, by default, at the first record."""
    decompressor = _load_decompressor(archive)
    position = archive.tell() if offset is None else offset
    archive.seek(position)
    unused_data = b""
    while chunk := unused_data or archive.read(_READ_BYTES):
        frame_decoder = decompressor.decompressobj()
        parts = [frame_decoder.decompress(chunk)]
        bytes_read = len(chunk)
        while not frame_decoder.eof:
            if not (chunk := archive.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame_decoder.decompress(chunk))
            bytes_read += len(chunk)
        yield position, b"".join(parts)
        unused_data = frame_decoder.unused_data
        position += bytes_read - len(unused_data)


def read_frames(
    archive: BinaryIO, byte_ranges: Iterable[tuple[int, int]]
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, record)`` for each ``(offset, length)`` range, reading only those ranges and the dictionary."""
    decompressor = _load_decompressor(archive)
    for offset, length in byte_ranges:
        archive.seek(offset)
        yield offset, decompressor.decompress(archive.read(length))
