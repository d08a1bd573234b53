"""Encoding and splittable reading of WARC 1.1 archives with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")

_BUFFER_BYTES = 1 << 20
_FIRST_READ_BYTES = 4096
# Deflate may store data uncompressed, but inserts a block header at least this often.
_MAX_STORED_BLOCK_BYTES = 65_535


class DamagedArchiveError(ValueError):
    """Raised when an archive contains bytes that are not a valid compressed WARC record."""


class Record(NamedTuple):
    """A WARC record's byte range, header fields (keyed by lowercase name) and content block."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP headers stripped."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_FORMAT
    )


class ArchiveReader:
    """Reads an archive in byte-range splits that together yield each record exactly once."""

    def __init__(self, file: BinaryIO, size: int, name: str) -> None:
        self._file = file
        self._size = size
        self._name = name
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in ``[start, end)``. The last may extend past ``end``."""
        position = start and next(
            filter(self._is_boundary, self._candidates(start, end)), None
        )
        if position is None:
            return
        while position < end:
            if not (record := self._record_at(position)):
                raise DamagedArchiveError(
                    f"{self._name} has no record at byte {position}"
                )
            yield record
            position = record.end
        # The next split would skip a boundary that it cannot validate and silently drop records.
        if not self._is_boundary(position):
            raise DamagedArchiveError(
                f"{self._name} is damaged soon after byte {position}"
            )

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, _FIRST_READ_BYTES):
            data = self._read(
                chunk_start,
                min(_FIRST_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, data)
            )

    def _is_boundary(self, position: int) -> bool:
        """Check that valid records run from here to EOF or past the maximum stored block size.

        A payload may itself be an archive, whose members would pass a single-record check.
        """
        scan_end = min(position + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while position < scan_end:
            if not (record := self._record_at(position)):
                return False
            position = record.end
        return True

    def _record_at(self, start: int) -> Record | None:
        """Decode a gzip member, or return None if its checksum, WARC header or length is invalid."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        position = start
        data = b""
        while not decompressor.eof:
            chunk = self._read(position, max(_FIRST_READ_BYTES, position - start))
            position += len(chunk)
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION_LINE.match(data):
                return None
        header, _, body = data.partition(_BLANK_LINE)
        lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split(
            "\r\n"
        )[1:]
        pairs = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in pairs}
        length = fields.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
            return None
        return Record(
            start, position - len(decompressor.unused_data), fields, body[: int(length)]
        )

    def _read(self, position: int, length: int) -> bytes:
        offset = position - self._buffer_start
        length = min(length, self._size - position)
        if offset < 0 or offset + length > len(self._buffer):
            self._file.seek(position)
            self._buffer = self._file.read(max(length, _BUFFER_BYTES))
            self._buffer_start, offset = position, 0
        return self._buffer[offset : offset + length]
