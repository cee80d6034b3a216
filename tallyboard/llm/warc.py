"""Write WARC archives, make single-stream gzip archives seekable, and read records by offset.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
``normalise_archives`` decompresses it once and rewrites each record as a separate gzip member,
with a sidecar offset index. Any number of tasks can then read its records by random access.

Tasks stream files through ``pyarrow.fs``, so folders must be on storage shared by all executors.
Each step ends by committing a manifest, which excludes orphaned files from failed tasks.
"""

import gzip
import hashlib
import io
import json
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from string import punctuation
from typing import Any
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    url_encode,
    when,
)

from tallyboard.functions.columns import ColumnOrName
from tallyboard.llm.tasks import (
    CHUNK_BYTES,
    CHUNK_ROWS,
    Batches,
    iter_rows,
    ship_code,
    text_bytes,
)
from tallyboard.llm.warc_records import (
    BLANK_LINE,
    BUFFER_BYTES,
    create_file,
    format_record,
    open_file,
    parse_fields,
    scan_records,
    write_member,
)
from tallyboard.operators.joins import lookup_join
from tallyboard.session import materialize, shuffle_partitions

INDEX_SUFFIX = ".index.jsonl"

# Maps index columns to the WARC header fields they are copied from.
_INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_INDEX_SCHEMA = ", ".join(
    [
        "archive string, offset long, length long",
        *(f"{name} string" for name in _INDEXED_FIELDS),
    ]
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_INDEXED_FIELDS, pa.string())
    | {"stated_bytes": pa.string(), "payload": pa.binary()}
)
_MANIFEST = "_manifest"
_STREAM_COMPRESSION_LEVEL = 1


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``page_id, url, html`` as gzipped WARC files in a new folder; return each ``path``.

    Each row becomes a record whose payload is the UTF-8 HTML, or empty for null. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: rows with the smallest id become response
    records, and the rest become revisit records that refer to them. Null ids sort last, duplicate
    rows produce duplicate records, and a null URL becomes ``about:blank``. Empty input writes no
    archives, and other columns are not read. Files roll over after ``archive_bytes`` of
    uncompressed records.
    """
    captures = pages.select(
        "page_id", "url", text_bytes("html").alias("payload")
    ).withColumns({"size": octet_length("payload"), "digest": sha2("payload", 256)})
    duplicate_digests = materialize(
        captures.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    records = lookup_join(captures, duplicate_digests, ["digest"], "left").select(
        "url",
        "size",
        "digest",
        _record_id("page_id").alias("record_id"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    ship_code(pages.sparkSession)
    write_partition = partial(_write_streams, str(folder), archive_bytes, date)
    return _commit(records.mapInArrow(write_partition, "path string"), folder)


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.warc.gz"
) -> DataFrame:
    """List the ``path`` of each externally written archive in a folder."""
    return spark.read.load(str(folder), "binaryFile", pathGlobFilter=pattern).select(
        "path"
    )


def normalise_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Copy each archive ``path`` to a new folder with one gzip member per record; return the index.

    Headers and blocks are preserved byte for byte and in order, regardless of the source's gzip
    member boundaries. Records of any size are streamed through a fixed-size buffer. Each copy gets
    a sidecar index with one JSON line per record. Null paths are skipped and duplicate paths are
    processed once. An empty archive produces an empty index, and a corrupt archive fails the job
    with an error that includes its path.
    """
    spark = archives.sparkSession
    ship_code(spark)
    paths = (
        archives.select("path")
        .dropna()
        .repartitionByRange(shuffle_partitions(spark), "path")
    )
    output_paths = paths.distinct().mapInArrow(
        partial(_normalise_batches, str(folder), level), "path string"
    )
    _commit(output_paths, folder)
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the location and main header fields of each record in a normalised folder."""
    reader = spark.read.options(pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")
    entries = reader.json(str(folder), _INDEX_SCHEMA)
    return entries.withColumn("archive", concat(lit(f"{folder}/"), "archive"))


def read_records(index: DataFrame, split_bytes: int = 1 << 20) -> DataFrame:
    """Fetch the record for each index row by its offset.

    Returns the indexed header fields, the ``payload`` without any HTTP header, and the HTTP
    Content-Length as ``stated_bytes``. Archives are split across tasks in ``split_bytes`` ranges.
    """
    spark = index.sparkSession
    ship_code(spark)
    split_id = floor(col("offset") / split_bytes)
    schema = ", ".join(f"{field.name} {field.type}" for field in _RECORD_SCHEMA)
    return (
        index.select("archive", "offset", "length")
        .repartition(shuffle_partitions(spark), "archive", split_id)
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(_fetch_records, schema)
        .withColumn("stated_bytes", col("stated_bytes").try_cast("long"))
    )


def extract_page_id(record_id: ColumnOrName) -> Column:
    """Extract the integer page id from a ``write_archives`` record id; return null otherwise."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _record_id(page_id_col: str) -> Column:
    encoded_id = url_encode(col(page_id_col).cast("string"))
    return format_string("<urn:page:%s:%s>", encoded_id, "digest")


def _commit(paths: DataFrame, folder: str) -> DataFrame:
    paths.write.parquet(f"{folder}/{_MANIFEST}/archives")
    return paths.sparkSession.read.schema(paths.schema).parquet(
        f"{folder}/{_MANIFEST}/archives"
    )


def _write_streams(
    folder: str, archive_bytes: int, date: str, batches: Batches
) -> Batches:
    records = (_format_page_record(row, date) for row in iter_rows(batches))
    for first_record in records:
        path = f"{folder}/{uuid4().hex}.warc.gz"
        with create_file(path) as sink:
            write_member(
                sink,
                _take_until_size_limit(chain([first_record], records), archive_bytes),
                _STREAM_COMPRESSION_LEVEL,
            )
        yield pa.record_batch({"path": [path]})


def _take_until_size_limit(
    records: Iterator[bytes], remaining_bytes: int
) -> Iterator[bytes]:
    for record in records:
        yield record
        remaining_bytes -= len(record)
        if remaining_bytes <= 0:
            return


def _format_page_record(row: dict[str, Any], date: str) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", punctuation),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if row["refers_to"]:
        fields["WARC-Type"] = "revisit"
        fields["WARC-Refers-To"] = row["refers_to"]
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    status = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    http_header = f"{status}\r\nContent-Length: {row['size']}".encode()
    return format_record(fields, http_header + BLANK_LINE + (row["payload"] or b""))


def _normalise_batches(folder: str, level: int, batches: Batches) -> Batches:
    for row in iter_rows(batches):
        source = row["path"]
        # The name depends only on the source path, so a retry overwrites its earlier output.
        stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
        name = f"{hashlib.sha256(source.encode()).hexdigest()[:12]}-{stem}.warc.gz"
        try:
            _rewrite_archive(source, folder, name, level)
        except Exception as error:
            error.add_note(f"While normalising {source}")
            raise
        yield pa.record_batch({"path": [f"{folder}/{name}"]})


def _rewrite_archive(source: str, folder: str, name: str, level: int) -> None:
    # Files close in reverse order, so an index is never visible before its archive.
    with (
        create_file(f"{folder}/{name}{INDEX_SUFFIX}") as index,
        create_file(f"{folder}/{name}") as archive,
        open_file(source) as compressed,
    ):
        offset = 0
        for record in scan_records(
            io.BufferedReader(gzip.open(compressed), BUFFER_BYTES)
        ):
            chunks = chain([record.header], record.block, [BLANK_LINE])
            length = write_member(archive, chunks, level)
            entry = {
                column: record.fields.get(field)
                for column, field in _INDEXED_FIELDS.items()
            }
            entry.update(archive=name, offset=offset, length=length)
            index.write(json.dumps(entry).encode() + b"\n")
            offset += length


def _fetch_records(batches: Batches) -> Batches:
    records, buffered_bytes = [], 0
    for path, entries in groupby(iter_rows(batches), lambda entry: entry["archive"]):
        with open_file(path) as archive:
            for member in _read_members(archive, entries):
                records.append(_parse_member(member))
                buffered_bytes += len(records[-1]["payload"])
                if buffered_bytes >= CHUNK_BYTES or len(records) >= CHUNK_ROWS:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _read_members(
    archive: pa.NativeFile, entries: Iterator[dict[str, Any]]
) -> Iterator[bytes]:
    """Yield each entry's gzip member, coalescing nearby reads. Entries must be sorted by offset."""
    buffer_start, buffer = 0, b""
    for entry in entries:
        offset = entry["offset"]
        end = entry["offset"] + entry["length"]
        if end > buffer_start + len(buffer):
            buffer_start = offset
            buffer = archive.read_at(max(entry["length"], BUFFER_BYTES), offset)
        yield buffer[offset - buffer_start : end - buffer_start]


def _parse_member(member: bytes) -> dict[str, Any]:
    record = next(scan_records(io.BytesIO(gzip.decompress(member))))
    http_header, payload = b"", b"".join(record.block)
    if record.fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
    row = {
        column: record.fields.get(field) for column, field in _INDEXED_FIELDS.items()
    }
    return dict(
        row,
        stated_bytes=parse_fields(http_header).get("content-length"),
        payload=payload,
    )
