"""Tests for WARC files, revisit records and payload round trips. All pages are synthetic."""

import gzip
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from cartilha.llm.warc import (
    pages_to_captures,
    read_archives,
    resolve_revisits,
    restore_captures,
    write_archives,
)
from cartilha.operators import joins
from tests.llm.texts import collect_sorted_by_id, make_df, with_clashing_columns

LARGE, SMALL = "é" * 500, "x" * 999
FORGED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
FETCHED_AT = datetime(2026, 7, 1, tzinfo=timezone.utc)


def make_captures(spark, rows):
    return pages_to_captures(
        with_clashing_columns(
            make_df(spark, "page_id long, url string, html string", rows)
        ),
        FETCHED_AT,
    )


def make_page_rows(*payloads):
    return [
        (page_id, f"https://example.com/{page_id}", html)
        for page_id, html in enumerate(payloads)
    ]


def read_record_summaries(spark, folder):
    records = collect_sorted_by_id(resolve_revisits(read_archives(spark, str(folder))))
    return [
        (row["page_id"], row["record_type"], row["refers_to"], row["payload_bytes"])
        for row in records
    ]


def iter_gzip_members(folder):
    for path in folder.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


@pytest.mark.parametrize("salted", [False, True])
def test_identical_large_payloads_are_deduplicated(
    spark, tmp_path, monkeypatch, salted
):
    if salted:
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SLICE", 1)
    pages = make_page_rows(LARGE, LARGE, LARGE, SMALL, SMALL, None)
    write_archives(make_captures(spark, pages), str(tmp_path / "a"), archive_bytes=3000)
    assert read_record_summaries(spark, tmp_path / "a") == [
        *[
            (0, "revisit", 2, 1000),
            (1, "revisit", 2, 1000),
            (2, "response", None, 1000),
        ],
        *[
            (3, "response", None, 999),
            (4, "response", None, 999),
            (5, "response", None, 0),
        ],
    ]
    records = list(iter_gzip_members(tmp_path / "a"))
    assert len(records) == 6 and all(
        record.startswith(b"WARC/1.1\r\n") for record in records
    )
    assert sum(LARGE.encode() in record for record in records) == 1
    assert (
        sum(
            b"WARC-Refers-To-Target-URI: https://example.com/2\r\n" in record
            for record in records
        )
        == 2
    )


def test_round_trip_preserves_payloads(spark, tmp_path):
    rows = [
        *make_page_rows(LARGE, LARGE, FORGED_WARC_RECORD, "", "ab" * 9_000_000),
        (5, FORGED_WARC_RECORD, "a"),
        (6, None, "b"),
        (None, "u", LARGE),
    ]
    rows.insert(0, rows[0])
    write_archives(make_captures(spark, rows), str(tmp_path / "a"))
    restored = collect_sorted_by_id(
        restore_captures(read_archives(spark, str(tmp_path / "a")))
    )
    assert [(row["page_id"], row["payload"].decode()) for row in restored] == [
        (page[0], page[2]) for page in rows
    ]
    assert {row["date"] for row in restored} == {"2026-07-01T00:00:00Z"}


def test_merging_archives_deduplicates_payloads_and_assigns_new_record_ids(
    spark, tmp_path
):
    for row in make_page_rows(LARGE, LARGE):
        write_archives(
            make_captures(spark, [row]), str(tmp_path / "crawls" / str(row[0]))
        )
    source_df = read_archives(spark, str(tmp_path / "crawls"))
    write_archives(restore_captures(source_df), str(tmp_path / "merged"))
    assert read_record_summaries(spark, tmp_path / "merged") == [
        (0, "revisit", 1, 1000),
        (1, "response", None, 1000),
    ]
    assert source_df.join(
        read_archives(spark, str(tmp_path / "merged")), "record_id"
    ).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_archives(restore_captures(source_df), str(tmp_path / "merged"))


def test_orphaned_revisit_is_reported_and_fails_restore(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    digest = b"WARC-Payload-Digest: sha1:" + b"A" * 32
    revisit = (
        b"WARC/1.0\r\nwarc-type: revisit\r\n"
        + digest
        + b"\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "foreign.warc").write_bytes(warcinfo + revisit)
    assert read_record_summaries(spark, tmp_path) == [(None, "revisit", None, None)]
    with pytest.raises(Exception, match="no response holds the payload"):
        restore_captures(read_archives(spark, str(tmp_path))).collect()


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    # Deliberately truncated: the record body is shorter than its Content-Length.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    )
    with pytest.raises(Exception, match="cut.warc.gz is no whole WARC file"):
        read_archives(spark, str(tmp_path)).collect()
