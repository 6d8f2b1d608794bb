"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import io
import re
import zlib
from collections.abc import Iterable, Iterator

_VERSION = b"WARC/1.1"
_LINE_END = b"\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_INFLATE_BYTES = 1 << 12
_LOOKBACK_BYTES = 16 << 20
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:[^\n]*chunked", re.I | re.M
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def compress_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member."""
    header = (
        "".join([f"\r\n{name}: {value}" for name, value in fields.items()])
        + f"\r\nContent-Length: {len(block)}"
    )
    return zlib.compress(
        b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        1,
        _GZIP_WINDOW,
    )


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join([b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks])
        + b"0"
        + _BLANK_LINE
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the de-chunked body of an HTTP message, or None if its chunk framing is malformed. Trailers are dropped."""
    header_end = _HEADER_END_PATTERN.search(message)
    if not header_end:
        return b""
    offset, chunks = header_end.end(), []
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, offset):
        return message[offset:]
    while size_line := _CHUNK_SIZE_PATTERN.match(message, offset):
        chunk_end = min(size_line.end() + int(size_line[1], 16), len(message))
        if chunk_end == size_line.end() and not int(size_line[1], 16):
            return b"".join(chunks)
        if not message.startswith((_LINE_END, b"\n"), chunk_end):
            break
        chunks.append(message[size_line.end() : chunk_end])
        offset = message.index(b"\n", chunk_end) + 1
    return None


def iter_records(
    archive: bytes | Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's header fields, with lowercase names, and its block.

    The archive may be plain or gzipped, and passed whole or in parts. A corrupt record has None as its block. Parsing
    resumes at the next version line, or at the next gzip member if the compressed data is corrupt. Parts are consumed
    lazily, so memory use does not grow with the archive.
    """
    source = _LookbackBuffer([archive] if isinstance(archive, bytes) else archive)
    if source.read(0, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        yield from _iter_uncompressed_records(
            io.BufferedReader(_ConcatenatedStream(source.from_the_top()), 1 << 16)
        )
        return
    start = 0
    while start is not None:
        reader = _GzipMemberReader(source, start)
        yield from _iter_uncompressed_records(io.BufferedReader(reader, 1 << 16))
        start = (
            None
            if reader.damaged_at is None
            else source.next_member(reader.damaged_at + 1)
        )


class _LookbackBuffer:
    """A sliding window over a streamed file.

    Recent bytes are retained because a truncated gzip member only fails after reading into the members that follow it.
    """

    def __init__(self, parts: Iterable[bytes]):
        self._parts = filter(None, parts)
        self._kept = bytearray()
        self._first = 0

    def read(self, offset: int, size: int = _INFLATE_BYTES) -> bytearray:
        """Read `size` bytes from an offset the stream has already reached. Returns fewer only at end of file."""
        while self._first + len(self._kept) < offset + size and (
            part := next(self._parts, None)
        ):
            n_evicted = max(offset - self._first - _LOOKBACK_BYTES, 0)
            del self._kept[:n_evicted]
            self._first += n_evicted
            self._kept += part
        return self._kept[offset - self._first : offset - self._first + size]

    def from_the_top(self) -> Iterator[bytes]:
        yield bytes(self._kept)
        yield from self._parts

    def next_member(self, offset: int) -> int | None:
        offset = max(offset, self._first)
        while len(part := self.read(offset)) >= len(_GZIP_MAGIC):
            if _GZIP_MAGIC in part:
                return offset + part.index(_GZIP_MAGIC)
            offset += len(part) - len(_GZIP_MAGIC) + 1
        return None


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over an iterator of byte strings."""

    def __init__(self, parts: Iterator[bytes]):
        self._parts = filter(None, parts)
        self._ready = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self._ready = self._ready or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(self._ready))
        buffer[:size], self._ready = self._ready[:size], self._ready[size:]
        return size


class _GzipMemberReader(_ConcatenatedStream):
    """Incrementally decompress consecutive gzip members. On failure, `damaged_at` is the corrupt member's offset."""

    def __init__(self, source: _LookbackBuffer, start: int):
        super().__init__(self._inflated(source, start))
        self.damaged_at = None

    def _inflated(self, source: _LookbackBuffer, offset: int) -> Iterator[bytes]:
        """Buffer each member's tail until its checksum is verified, so a corrupt record never appears complete."""
        while part := source.read(offset):
            if not part[0]:
                offset += len(part) - len(part.lstrip(b"\0"))
                continue
            self.damaged_at, decompressor, pending = (
                offset,
                zlib.decompressobj(_GZIP_WINDOW),
                b"",
            )
            while not decompressor.eof:
                if not (part := source.read(offset)):
                    raise zlib.error("The file ends within a member")
                yield pending[:-_INFLATE_BYTES]
                pending = pending[-_INFLATE_BYTES:] + decompressor.decompress(part)
                offset += len(part) - len(decompressor.unused_data)
            self.damaged_at = None
            yield pending


def _iter_uncompressed_records(stream) -> Iterator[tuple[dict[str, str], bytes | None]]:
    fields, is_resyncing = {}, False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                fields = _fields(stream)
                block = _read_block(stream, fields.get("content-length", ""))
                yield fields, block
                fields, is_resyncing = {}, block is None
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield {}, None
    except zlib.error:
        if fields or not is_resyncing:
            yield fields, None


def parse_non_negative_int(text: str | None) -> int | None:
    return (
        int(text)
        if text and text.isascii() and text.isdigit() and len(text) < 19
        else None
    )


def _fields(stream) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip():
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _read_block(stream, content_length: str) -> bytes | None:
    """Read a block incrementally, so a bogus Content-Length cannot allocate more memory than the archive contains."""
    remaining = parse_non_negative_int(content_length)
    parts = []
    while remaining and (part := stream.read(min(remaining, 1 << 24))):
        parts.append(part)
        remaining -= len(part)
    return b"".join(parts) if remaining == 0 else None
