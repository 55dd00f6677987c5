"""Serialize WARC 1.1 records, one per gzip member, and locate them from any archive offset."""

import gzip
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
# Record type of the placeholder emitted for a corrupt region.
DAMAGED = "damaged"

_VERSION_PREFIX = b"WARC/1."
_GZIP_LEVEL = 6
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65535
_CHUNK_BYTES = 8 * 1024
_BUFFER_BYTES = 2 * 1024 * 1024


class Record(NamedTuple):
    """A WARC record: gzip member offsets, header fields by lowercase name, and content block."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, omitting fields that are None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(header + BLANK_LINE + block + BLANK_LINE, _GZIP_LEVEL, mtime=0)


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the 'name: value' lines after the first line of a WARC or HTTP header."""
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


class Archive:
    """Reader for an open .warc.gz file."""

    def __init__(self, source: pa.NativeFile, name: str) -> None:
        self._source = source
        self._name = name
        self._size = source.size()
        self._buffer, self._buffer_at = b"", 0

    def records(
        self, start: int, end: int, report_damage: bool = False
    ) -> Iterator[Record]:
        """Yield the complete records that start in [start, end).

        However a file is split, each record belongs to exactly one range. So does each corrupt
        region, because reading continues up to a record that a later range will find. Corruption
        raises an error or, with `report_damage`, yields one `DAMAGED` record that extends to the
        next verified record.
        """
        position = self._first_member(start, end) if start else 0
        while position is not None and (
            position < end or not self._starts_chain(position)
        ):
            if (record := self._record_at(position)) is None:
                if not report_damage:
                    raise ValueError(f"{self._name} is damaged at byte {position}")
                resume_offset = (
                    self._first_member(position + 1, self._size) or self._size
                )
                record = Record(position, resume_offset, {"warc-type": DAMAGED}, b"")
            yield record
            position = record.end

    def _first_member(self, start: int, end: int) -> int | None:
        for base in range(start, end, _CHUNK_BYTES):
            window = self._read(
                base, min(_CHUNK_BYTES, end - base) + len(GZIP_MAGIC) - 1
            )
            match_index = -1
            while (match_index := window.find(GZIP_MAGIC, match_index + 1)) >= 0:
                if self._starts_chain(base + match_index):
                    return base + match_index
        return None

    def _starts_chain(self, offset: int) -> bool:
        """Return whether valid records run from `offset` to EOF or for more than a stored block.

        A single valid record can be a false positive: a payload may itself be an archive that
        deflate stored uncompressed. Such nested records are interrupted where that block ends.
        """
        position = offset
        while position < min(offset + _STORED_BLOCK_BYTES + 1, self._size):
            if (record := self._record_at(position)) is None:
                return False
            position = record.end
        return True

    def _record_at(self, offset: int) -> Record | None:
        """Parse the record at `offset`; return None if its gzip data, header or length is invalid."""
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            compressed = self._read(position, _CHUNK_BYTES)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
        header, _, rest = bytes(content).partition(BLANK_LINE)
        fields = parse_fields(header)
        block = rest[: -len(BLANK_LINE)]
        length = fields.get("content-length", "")
        if not (
            rest.endswith(BLANK_LINE)
            and length.isdecimal()
            and int(length) == len(block)
        ):
            return None
        return Record(offset, position - len(decompressor.unused_data), fields, block)

    def _read(self, offset: int, length: int) -> bytes:
        offset_in_buffer = offset - self._buffer_at
        length = min(length, self._size - offset)
        if not 0 <= offset_in_buffer <= len(self._buffer) - length:
            self._buffer, self._buffer_at = (
                self._source.read_at(_BUFFER_BYTES, offset),
                offset,
            )
            offset_in_buffer = 0
        return self._buffer[offset_in_buffer : offset_in_buffer + length]
