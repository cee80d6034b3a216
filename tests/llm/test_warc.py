"""Tests for writing WARC files, normalising to one gzip member per record and reading by offset."""

import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from tallyboard.llm import warc
from tallyboard.llm.queries import archive_round_trip_query
from tests.llm.corpus import pages, prose, with_extra_columns
from tests.support.results import sort_records, rows, sorted_rows


def members(path):
    data, gzip_members = Path(path).read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(31)
        gzip_members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return gzip_members


def make_warc_record(record_type, block):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nX-Note: one\r\n two\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_revisit_records_refer_to_smallest_id_and_edge_cases_round_trip(
    spark, tmp_path, as_if_large
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + prose(1, 400_000)
    original_ids = {(7, at_threshold): 3, (None, at_threshold): 3}
    records = [
        *[(n, "http://a.example/", at_threshold) for n in (7, 3, 3, None)],
        *[(n, "http://a.example/ü\r\nWARC-Type: x", below_threshold) for n in (10, 11)],
        (-12, None, None),
        (13, "", ""),
        (14, "http://a.example/long", warc_like_html),
    ]
    pages_df = with_extra_columns(
        pages(spark, records), "digest", "payload", "original"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        original_id = original_ids.get((page_id, html))
        record_type = "response" if original_id is None else "revisit"
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        )

    expected = sort_records(
        make_expected_row(page_id, html) for page_id, _, html in records
    )
    assert sorted_rows(archive_round_trip_query(spark, str(tmp_path))) == expected


def test_normalises_external_archive_to_one_indexed_gzip_member_per_record(
    spark, tmp_path
):
    records = [
        make_warc_record("warcinfo", b""),
        make_warc_record("resource", bytes(range(256)) * 9000),
    ]
    records += [make_warc_record("metadata", b"WARC/1.0\r\n\r\n")] * 2
    stream = b"".join(records)
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    # The boundary between this file's two gzip members falls in the middle of a record.
    (input_dir / "a.warc.gz").write_bytes(
        gzip.compress(stream[:999]) + gzip.compress(stream[999:])
    )
    (input_dir / "empty.warc.gz").write_bytes(gzip.compress(b""))

    sources_df = warc.list_archives(spark, input_dir)
    index_df = warc.normalise_archives(sources_df.union(sources_df), tmp_path / "out")
    entries = sorted_rows(index_df, "offset", "length", "archive")
    data = Path(entries[0][2]).read_bytes()
    assert members(entries[0][2]) == records
    assert [
        gzip.decompress(data[offset : offset + length]) for offset, length, _ in entries
    ] == records
    resource_df = warc.read_records(index_df.filter("record_type = 'resource'"))
    assert rows(resource_df, "payload") == [(bytes(range(256)) * 9000,)]


def test_written_archives_are_single_streams_of_bounded_size(spark, tmp_path):
    pages_df = pages(spark, [(n, None, prose(n)) for n in range(20)])
    paths = rows(
        warc.write_archives(pages_df, tmp_path / "streams", archive_bytes=4000)
    )
    streams = [members(path) for (path,) in paths]
    assert len(streams) > 4
    assert all(len(stream) == 1 for stream in streams)
    assert sum(stream[0].count(b"WARC/1.1") for stream in streams) == 20


def test_truncated_archive_raises_error_with_path(spark, tmp_path):
    # The record is intentionally truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_warc_record("resource", b"x" * 99)[:-20])
    )
    with pytest.raises(Exception, match="(?s)cut off.*cut.warc.gz"):
        warc.normalise_archives(warc.list_archives(spark, tmp_path), tmp_path / "out")
    assert not list(tmp_path.glob("out/*.gz*"))
