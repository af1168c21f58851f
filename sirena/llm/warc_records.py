"""Streaming reader and writer for WARC records (ISO 28500). Records are processed in chunks to limit memory use."""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO

_VERSION = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW_BITS = 31
_MAX_HEAD_BYTES = 2**24

DIGEST_PREFIX = "sha256:"


class RecordWriter:
    """Serialises one record's ordered chunks as a gzip member, validating its length and digest against the headers."""

    def __init__(self, first_chunk: dict, compression_level: int):
        self.record_id = first_chunk["record_id"]
        self.headers = dict(first_chunk["headers"])
        self.compressor = zlib.compressobj(compression_level, wbits=_GZIP_WINDOW_BITS)
        self.digest = hashlib.sha256()
        self.chunks = 0
        self.block_bytes = 0

    def add(self, chunk: dict) -> bytes:
        """Compress the next chunk and return the bytes to append to the file."""
        if (chunk["record_id"], chunk["chunk_no"]) != (self.record_id, self.chunks):
            raise ValueError(
                f"Chunk {self.chunks} of {self.record_id} is missing or out of order"
            )
        data = chunk["data"] or b""
        parts = [data]
        if not self.chunks:
            fields = [
                f"{name}: {value}"
                for name, value in self.headers.items()
                if value is not None
            ]
            if any("\r" in field or "\n" in field for field in fields):
                raise ValueError(f"A header of {self.record_id} holds a line break")
            parts = [
                _VERSION,
                "\r\n".join(fields).encode(),
                _RECORD_END,
                chunk["http_head"] or b"",
                data,
            ]
            self.block_bytes = len(parts[-2])
        self.digest.update(data)
        self.chunks += 1
        self.block_bytes += len(data)
        compressed = b"".join(map(self.compressor.compress, parts))
        return compressed + self._end() if chunk["is_last"] else compressed

    def _end(self) -> bytes:
        fields = {name.lower(): value for name, value in self.headers.items()}
        if fields.get("content-length") != str(self.block_bytes):
            raise ValueError(
                f"{self.record_id} has {self.block_bytes} bytes, not its Content-Length"
            )
        expected_digest = fields.get("warc-payload-digest") or ""
        if fields.get("warc-type") != "revisit" and expected_digest.startswith(
            DIGEST_PREFIX
        ):
            if expected_digest != DIGEST_PREFIX + self.digest.hexdigest():
                raise ValueError(
                    f"{self.record_id} doesn't have its WARC-Payload-Digest"
                )
        return self.compressor.compress(_RECORD_END) + self.compressor.flush()


def _read_header_block(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit = 0 if line in (b"\r\n", b"\n") else limit - len(line)
    return b"".join(lines)


def _parse_header_fields(header_block: bytes) -> dict[str, str]:
    fields, name = {}, None
    for line in filter(bytes.strip, header_block.splitlines()):
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            fields[name] = " ".join(
                filter(None, [fields.get(name), value.strip(" \t")])
            )
    return fields


def read_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of every record in a plain or gzipped archive. An empty payload yields one empty chunk."""
    stream = io.BufferedReader(file)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    version_lines = filter(
        bytes.strip, iter(lambda: stream.readline(len(_VERSION) + 1), b"")
    )
    for record_no, version_line in enumerate(version_lines):
        headers = _parse_header_fields(_read_header_block(stream, _MAX_HEAD_BYTES))
        fields = {name.lower(): value for name, value in headers.items()}
        if (
            not version_line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"record {record_no} has no valid header")
        content_length = int(fields["content-length"])
        is_http = fields.get("content-type", "").startswith("application/http")
        http_head = (
            _read_header_block(stream, min(content_length, _MAX_HEAD_BYTES))
            if is_http
            else b""
        )
        content_length -= len(http_head)
        digest, bytes_read = hashlib.sha256(), 0
        for chunk_no in count():
            data = stream.read(
                read_size := min(chunk_bytes, content_length - bytes_read)
            )
            if len(data) < read_size:
                raise ValueError(f"record {record_no} is cut off")
            digest.update(data)
            bytes_read += len(data)
            yield {
                "record_id": fields.get("warc-record-id"),
                "chunk_no": chunk_no,
                "is_last": bytes_read == content_length,
                "headers": headers,
                "http_head": http_head,
                "data": data,
                "record_no": record_no,
                "bytes_so_far": bytes_read,
                "digest_so_far": digest.hexdigest(),
            }
            if bytes_read == content_length:
                break
