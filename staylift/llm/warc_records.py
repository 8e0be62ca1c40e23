"""Serialise and parse WARC records (ISO 28500), and recover them from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_BLANK_LINE = b"\r\n\r\n"
_HEADER_END = re.compile(_BLANK_LINE + rb"|\r\n" + _VERSION_LINE.pattern)
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")
_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_URI = r"[A-Za-z][\w+.-]*:[^\s<>]+"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Read sizes to try, in order, when searching for the end of a header.
_HEADER_LENGTHS = (1 << 11, 1 << 16, 1 << 22)

# After corrupt data, search for the next start marker in windows overlapping by more than its length.
_SEARCH_STEP = 1 << 14
_SEARCH_OVERLAP = 16

# Input bytes per gzip decompression step. The output can be a thousand times larger.
_INFLATE_STEP = 1 << 14


class Record(NamedTuple):
    """A valid WARC record and its byte range in the archive."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def http_head(self) -> bytes | None:
        """The HTTP start line and headers (CRLF or LF line endings), or None if not HTTP."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None
        end_match = _HTTP_HEADER_END.search(self.block)
        return self.block[: end_match.end()] if end_match else self.block

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers and chunked transfer encoding removed."""
        head = self.http_head or b""
        body = self.block[len(head) :]
        return _decode_chunked_body(body) if _CHUNKED.search(head) else body


class CorruptRange(NamedTuple):
    """A quarantined byte range in an archive and its first validation error."""

    offset: int
    length: int
    reason: str


class FileBytes:
    """A bytes-like, sliceable view of an open file that buffers one window at a time."""

    def __init__(self, file: pa.NativeFile, window_bytes: int = 8 << 20) -> None:
        self._file = file
        self._size = file.size()
        self._window_bytes = window_bytes
        self._start, self._window = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, part: slice) -> bytes:
        start, stop, _ = part.indices(self._size)
        if start < self._start or stop > self._start + len(self._window):
            read_size = min(max(stop - start, self._window_bytes), self._size - start)
            self._start, self._window = start, self._file.read_at(read_size, start)
        return self._window[start - self._start : stop - self._start]


Content = bytes | FileBytes


class _CorruptDataError(Exception):
    """Raised when the data at an offset is not a valid record or gzip member."""


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, adding the block digest and length and omitting fields set to None."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLANK_LINE


def recover_records(
    content: Content, compressed: bool, member_limit: int
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges that together cover an archive.

    After a validation error, try each subsequent gzip member (or version line, if uncompressed)
    until one is valid. The declared length of a corrupt record is never trusted. Headers are only
    checksummed by gzip, so any well-formed header in an uncompressed archive is accepted.
    """
    start_pattern = _GZIP_MAGIC if compressed else _VERSION_LINE
    offset, corrupt_range = 0, None
    while offset < len(content):
        try:
            if compressed:
                entries, stop = _read_gzip_member(content, offset, member_limit)
            else:
                entries, stop = _read_record(content, offset, member_limit)
        except _CorruptDataError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = _find_next_match(content, start_pattern, offset + 1)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        yield from entries
        offset, corrupt_range = stop, None
    if corrupt_range:
        yield corrupt_range._replace(length=offset - corrupt_range.offset)


def _find_next_match(content: Content, pattern: re.Pattern[bytes], start: int) -> int:
    for offset in range(start, len(content), _SEARCH_STEP):
        if match := pattern.search(
            content[offset : offset + _SEARCH_STEP + _SEARCH_OVERLAP]
        ):
            return offset + match.start()
    return len(content)


def _read_gzip_member(
    content: Content, start: int, max_bytes: int
) -> tuple[Iterator[Record | CorruptRange], int]:
    """Return a gzip member's entries and end offset. Each entry gets the member's byte range."""
    decompressor, parts, size, stop = zlib.decompressobj(wbits=31), [], 0, start
    while not decompressor.eof:
        if not (chunk := content[stop : stop + _INFLATE_STEP]):
            raise _CorruptDataError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptDataError("corrupt gzip member") from error
        stop, size = stop + len(chunk) - len(decompressor.unused_data), size + len(
            parts[-1]
        )
        if size > max_bytes:
            raise _CorruptDataError("gzip member over the size limit")
    entries = recover_records(b"".join(parts), compressed=False, member_limit=max_bytes)
    return (
        entry._replace(offset=start, length=stop - start) for entry in entries
    ), stop


def _read_record(
    content: Content, start: int, max_bytes: int
) -> tuple[list[Record], int]:
    """Parse and validate the record at `start`, and return it with its end offset."""
    fields, block_start = _read_header(content, start)
    block_end = block_start + int(fields["content-length"])
    if content[block_end : (stop := block_end + len(_BLANK_LINE))] != _BLANK_LINE:
        raise _CorruptDataError("block does not end at its stated length")
    if block_end - block_start > max_bytes:
        raise _CorruptDataError("block over the size limit")
    block = content[block_start:block_end]
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptDataError("block digest differs")
    return [Record(start, stop - start, fields, block)], stop


def _read_header(content: Content, start: int) -> tuple[dict[str, str], int]:
    """Return the header fields and content block offset of the record at `start`."""
    for length in _HEADER_LENGTHS:
        buffer = content[start : start + length]
        if not (version_match := _VERSION_LINE.match(buffer)):
            raise _CorruptDataError("no version line")
        if end_match := _HEADER_END.search(buffer):
            break
    if not end_match or end_match[0] != _BLANK_LINE:
        raise _CorruptDataError("unterminated header")
    header = buffer[version_match.end() : end_match.start()].decode(errors="replace")
    return _parse_fields(header), start + end_match.end()


def _parse_fields(header: str) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n"):
        name, colon, value = line.partition(":")
        name = name.lower()
        # A duplicate required field means that a truncated header ran into the next one.
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise _CorruptDataError("malformed header")
        fields[name] = value.strip(" \t")
    if not all(map(fields.get, _REQUIRED_FIELDS)):
        raise _CorruptDataError("mandatory field missing")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptDataError("malformed length")
    if not re.fullmatch(r"\d{4}(-\d\d){0,2}(T[\d:.]+Z?)?", fields["warc-date"]):
        raise _CorruptDataError("malformed date")
    if not re.fullmatch(f"<{_URI}>|{_URI}", fields["warc-record-id"]):
        raise _CorruptDataError("malformed record id")
    return fields


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Check the block against a hex or Base32 digest. Return True for unknown algorithms."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or (
        expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Return it unchanged if truncated or already decoded."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    return body
