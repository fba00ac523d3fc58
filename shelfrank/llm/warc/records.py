"""Read and write WARC records, either uncompressed or with one gzip member per record."""

import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from shelfrank.errors import ShelfrankError

_READ_BYTES = 1 << 16
_HEAD_BYTES = 1 << 10
_MAX_HEAD_BYTES = 16 << 20
_BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
# Maximum number of uncompressed bytes that DEFLATE can store before it must emit another block header.
_MAX_STORED_BLOCK_BYTES = (1 << 16) - 1

# A gzip header whose 'sl' (skip lengths) extra field holds the member's compressed and uncompressed sizes.
_SIZED_HEADER = struct.Struct("<4s6x6sII")
_GZIP_WITH_EXTRA = _GZIP_MAGIC + b"\x04"
_SKIP_LENGTHS_FIELD = b"\x0c\x00sl\x08\x00"
_GZIP_TRAILER = struct.Struct("<II")


class ArchiveError(ShelfrankError):
    """Raised when a file is truncated, corrupt or not a WARC archive."""


def encode_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a WARC record. Line breaks in headers are percent-encoded to prevent header injection."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers),
        f"Content-Length: {len(block)}",
    ]
    head = "\r\n".join(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return b"".join((head.encode(), _BLANK_LINE, block, _BLANK_LINE))


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member whose header stores its size, so readers can seek past it."""
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    size = _SIZED_HEADER.size + len(deflated) + _GZIP_TRAILER.size
    header = _SIZED_HEADER.pack(
        _GZIP_WITH_EXTRA, _SKIP_LENGTHS_FIELD, size, len(record)
    )
    return b"".join(
        (header, deflated, _GZIP_TRAILER.pack(zlib.crc32(record), len(record)))
    )


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (start line and headers) and its raw body."""
    separators = [
        (index, len(separator))
        for separator in (_BLANK_LINE, b"\n\n")
        if (index := block.find(separator)) >= 0
    ]
    index, separator_length = min(separators, default=(len(block), 0))
    return block[:index].decode(errors="replace"), block[index + separator_length :]


def find_first_record(file: BinaryIO, start: int, stop: int) -> int:
    """Return the first offset in ``[start, stop)`` where reading can begin, or ``stop`` if there is none.

    A payload can look like a record, so an uncompressed file can only be read from offset 0. In a gzip file, the
    members of an archive nested in a payload are interrupted by the enclosing member's next DEFLATE block header. An
    offset is therefore accepted only if valid records follow it for more than one stored block, or until EOF.
    """
    if start == 0:
        return 0
    if _is_gzip(file):
        for offset in range(start, stop, _READ_BYTES):
            file.seek(offset)
            chunk = file.read(min(_READ_BYTES, stop - offset) + len(_GZIP_MAGIC) - 1)
            for match in re.finditer(_GZIP_MAGIC, chunk):
                if _is_record_boundary(file, offset + match.start()):
                    return offset + match.start()
    return stop


class RecordReader:
    """Iterates over the record headers in a byte range of a file, decoding content blocks only on demand.

    Unread blocks are skipped with a seek in uncompressed files and in gzip members that store their size. In other
    gzip files they must be decompressed, which is done in chunks that are discarded immediately.
    """

    def __init__(self, file: BinaryIO, start: int = 0, stop: int | None = None) -> None:
        self._file = file
        self._stop = file.seek(0, 2) if stop is None else stop
        self._is_gzip = _is_gzip(file)
        self._jump(start)
        self._unread = 0
        self.member_start = start

    def __iter__(self) -> Iterator[dict[str, str]]:
        """Yield each record's headers, keyed by lowercase name."""
        while (head := self._next_head()) is not None:
            headers = _parse_head(head)
            self._unread = int(headers["content-length"])
            yield headers
            self._skip_block()

    def block(self) -> bytes:
        """Return the current record's content block. If it ends a gzip member, the checksum is verified first."""
        block = b"".join(self._block_pieces())
        while self._inflater and len(self._decoded) < _HEAD_BYTES:
            self._decoded += self._inflate(_HEAD_BYTES)
        return block

    def _block_pieces(self) -> Iterator[bytes]:
        while self._unread:
            data = self._decoded or self._decode(min(self._unread, _READ_BYTES))
            if not data:
                raise ArchiveError("the file ends inside a record")
            chunk, self._decoded = data[: self._unread], data[self._unread :]
            self._unread -= len(chunk)
            yield chunk

    def _skip_block(self) -> None:
        undecoded_bytes = self._unread - len(self._decoded)
        if undecoded_bytes > 0 and not self._is_gzip:
            self._jump(self._file.tell() + undecoded_bytes)
        elif (
            undecoded_bytes > 0
            and self._member_end
            and self._member_left == undecoded_bytes + len(_BLANK_LINE)
        ):
            self._jump(self._member_end)
        else:
            for _ in self._block_pieces():
                pass

    def _jump(self, position: int) -> None:
        if position > self._stop:
            raise ArchiveError("the file ends inside a record")
        self._file.seek(position)
        self._stored = self._decoded = b""
        self._inflater = self._member_end = None
        self._member_left = 0

    def _next_head(self) -> bytes | None:
        data = self._decoded.lstrip(b"\r\n")
        while _BLANK_LINE not in data:
            chunk = self._decode(max(_HEAD_BYTES, len(data)))
            if not chunk and not data:
                return None
            if not chunk or len(data) > _MAX_HEAD_BYTES:
                raise ArchiveError("a record's headers have no end")
            data = (data + chunk).lstrip(b"\r\n")
        head, _, self._decoded = data.partition(_BLANK_LINE)
        return head

    def _decode(self, limit: int) -> bytes:
        """Return up to ``limit`` more bytes of uncompressed record data, or empty bytes at EOF."""
        if not self._is_gzip:
            return self._read(limit)
        while self._inflater or self._open_member():
            if data := self._inflate(limit):
                return data
        return b""

    def _inflate(self, limit: int) -> bytes:
        """Decompress the next chunk of the current gzip member. This may produce no output yet."""
        compressed = self._stored or self._read(_READ_BYTES)
        try:
            data = self._inflater.decompress(compressed, limit)
        except zlib.error as error:
            raise ArchiveError(f"a gzip member is damaged: {error}") from error
        self._stored = self._inflater.unconsumed_tail
        self._member_left -= len(data)
        if self._inflater.eof:
            self._stored, self._inflater = self._inflater.unused_data, None
        elif not compressed and not data:
            raise ArchiveError("the file ends inside a gzip member")
        return data

    def _read(self, limit: int) -> bytes:
        return self._file.read(min(limit, self._stop - self._file.tell()))

    def _open_member(self) -> bool:
        if len(self._stored) < _SIZED_HEADER.size:
            self._stored += self._read(_HEAD_BYTES)
        if not self._stored:
            return False
        magic, extra_field, size, self._member_left = _SIZED_HEADER.unpack_from(
            self._stored.ljust(_SIZED_HEADER.size)
        )
        has_size = (magic, extra_field) == (
            _GZIP_WITH_EXTRA,
            _SKIP_LENGTHS_FIELD,
        ) and size > _SIZED_HEADER.size
        self.member_start = self._file.tell() - len(self._stored)
        self._member_end = self.member_start + size if has_size else None
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        return True


def _is_gzip(file: BinaryIO) -> bool:
    file.seek(0)
    return file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC


def _is_record_boundary(file: BinaryIO, position: int) -> bool:
    reader = RecordReader(file, position)
    try:
        for _ in reader:
            if reader.member_start > position + _MAX_STORED_BLOCK_BYTES:
                break
    except ArchiveError:
        return False
    return True


def _parse_head(head: bytes) -> dict[str, str]:
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ArchiveError(f"expected a record with a length, found {head[:40]!r}")
    return headers
