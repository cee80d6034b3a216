"""WARC records as bytes, and the archive files that tasks read and write as streams."""

import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from os.path import abspath
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem

BUFFER_BYTES = 1 << 20
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A header as it was read, its fields by lower-case name, and the block in pieces."""

    header: bytes
    fields: dict[str, str]
    block: Iterator[bytes]


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """A whole record. Fields that are ``None`` are left out."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def scan_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an inflated stream. Use up each block before asking for the next record.

    Blocks are delimited by their stated length, so they may hold anything, and none is ever in
    memory as a whole. A stream that is cut off or is not WARC raises ``ValueError``.
    """
    while first := stream.readline(BUFFER_BYTES):
        if not first.strip():
            continue
        if not first.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {first[:40]!r}")
        lines = [first]
        while lines[-1].strip():
            lines.append(stream.readline(BUFFER_BYTES))
        header = b"".join(lines)
        fields = parse_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A WARC record lacks its length")
        yield Record(
            header, fields, _read_exactly(stream, int(fields["content-length"]))
        )


def parse_fields(header: bytes) -> dict[str, str]:
    """The named fields of a WARC or HTTP header, by lower-case name."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip() for name, colon, value in pairs if colon}


def write_member(target: pa.NativeFile, parts: Iterable[bytes], level: int) -> int:
    """Deflate ``parts`` as one gzip member, and return its length in the file."""
    deflater = zlib.compressobj(level, wbits=_GZIP_WBITS)
    written = sum(target.write(deflater.compress(part)) for part in parts)
    return written + target.write(deflater.flush())


def open_file(path: str) -> pa.NativeFile:
    """Open a local path or a URI for reading at any offset."""
    files, inner = _resolve(path)
    return files.open_input_file(inner)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write under a hidden name of this attempt's own; the file appears whole or not at all."""
    files, inner = _resolve(path)
    folder = inner.rpartition("/")[0]
    files.create_dir(folder)
    draft = f"{folder}/_draft-{uuid4().hex}"
    with files.open_output_stream(
        draft, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    files.move(draft, inner)


def _resolve(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, "/:@") if ":/" in path else abspath(path))


def _read_exactly(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size:
        part = stream.read(min(size, BUFFER_BYTES))
        if not part:
            raise ValueError("A WARC record is cut off")
        size -= len(part)
        yield part
