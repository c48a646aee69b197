"""Write WARC archives with deduplicated payloads, read them back and resolve their revisit records.

A *capture* is a row of `page_id`, `url`, `date`, `http_headers` and `payload`. To find duplicate payloads, only the
captures' headers are shuffled, keyed by payload digest. One capture per payload is written as a `response` record;
the duplicates become `revisit` records, which reference it and omit the payload.
"""

import gzip
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm.frames import (
    BATCH_BYTES,
    map_batches,
    deduplicate_by_key,
    with_row_results,
)
from cartilha.llm.warc_records import (
    FIELDS,
    IDENTICAL_PAYLOAD,
    parse_archive,
    record_bytes,
)
from cartilha.operators.columns import alias_columns, column, union_by_name
from cartilha.operators.joins import lookup, salted_join
from cartilha.operators.winners import top_per_key
from cartilha.session import materialize, materialize_with_metric
from cartilha.sources.files import Folder

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 * 1024 * 1024

_HTML_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_BYTES = 500
_COMPRESSION_LEVEL = 3


def pages_to_captures(
    pages: DataFrame,
    fetched_at: datetime | None = None,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Convert pages to captures dated `fetched_at` (default: now). The payload is the UTF-8 HTML, or empty if null."""
    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(column(html_col).cast("binary"), F.lit(b""))
    return pages.select(
        column(id_col).cast("bigint").alias("page_id"),
        F.make_valid_utf8(column(url_col)).alias("url"),
        F.lit(date).alias("date"),
        F.format_string(_HTML_HEADERS, F.length(payload))
        .cast("binary")
        .alias("http_headers"),
        payload.alias("payload"),
    )


def _escape_header_url(url: Column) -> Column:
    """Percent-encode whitespace in the URL so that it cannot terminate its header line."""
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(url, F.lit("about:blank"))


def _with_digest_and_record_id(captures: DataFrame, path: str) -> DataFrame:
    """Add `payload_digest` and `record_id`. The id hashes the capture and archive path, so it is stable on retry."""
    with_digest = captures.select(
        "page_id",
        _escape_header_url(F.col("url")).alias("url"),
        "date",
        F.coalesce("http_headers", F.lit(b"")).alias("http_headers"),
        F.coalesce("payload", F.lit(b"")).alias("payload"),
    ).withColumn("payload_digest", F.sha1("payload"))
    record_hash = F.md5(
        F.to_json(F.struct(F.lit(path), "page_id", "url", "date", "payload_digest"))
    )
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return with_digest.withColumn("record_id", uuid)


def _select_original_captures(headers: DataFrame, **aliases: str) -> DataFrame:
    """Select the aliased columns from one capture per payload digest, by highest page id and then latest date."""
    originals = top_per_key(
        headers,
        ["payload_digest"],
        ["page_id DESC", "date DESC", "url DESC", "record_id"],
        1,
    )
    return materialize(originals.select("payload_digest", *alias_columns(**aliases)))


def _to_truncated_gzip_member(row: dict) -> tuple[bytes]:
    """Compress a record into a gzip member and strip its trailing zero byte.

    That byte is the most significant byte of the uncompressed size. If it is non-zero, an empty member is appended
    and its trailing zero is stripped instead.
    """
    member = gzip.compress(record_bytes(row), _COMPRESSION_LEVEL, mtime=0)
    return ((member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1],)


def _write_records(records: DataFrame, folder: Folder, records_per_file: int) -> None:
    # Spark's text writer restores the stripped zero byte as its line separator. Using it supports any filesystem
    # that Spark can write to, and ensures that files from failed task attempts are never committed.
    members = with_row_results(
        records,
        _to_truncated_gzip_member,
        "member binary",
        F.struct(*FIELDS, "http_headers", "payload"),
    )
    writer = members.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(folder.path, compression="none", lineSep="\0")
    for filename in folder.glob("part-*.txt"):
        folder.rename(filename, filename.removesuffix("txt") + "warc.gz")


def write_archives(
    captures: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per capture to a new folder of `.warc.gz` files, each about `archive_bytes` uncompressed.

    Payloads of at least `min_revisit_bytes` are deduplicated: the capture with the highest page id (nulls last, ties
    broken by date and URL) becomes the response. Smaller payloads do not justify the overhead of a revisit record.
    Each record is a separate gzip member. A null payload is written as empty and a null URL as `about:blank`.
    Duplicate rows produce duplicate records.
    """
    folder = Folder(captures.sparkSession, path)
    keyed_captures = _with_digest_and_record_id(captures, folder.path)
    with_size = keyed_captures.withColumn("size", F.length("payload")).drop("payload")
    headers, mean_size = materialize_with_metric(with_size, F.avg("size"))

    dedup_candidates = headers.where(F.col("size") >= min_revisit_bytes).drop("size")
    originals = _select_original_captures(
        dedup_candidates,
        original_record_id="record_id",
        original_url="url",
        original_date="date",
    )
    revisits = materialize(
        salted_join(dedup_candidates, originals, ["payload_digest"]).where(
            "record_id <> original_record_id"
        )
    )
    responses = lookup(
        keyed_captures,
        revisits.select("record_id").distinct(),
        ["record_id"],
        "anti",
        like=headers,
    )
    records = union_by_name(
        responses.withColumn("record_type", F.lit("response")),
        revisits.withColumns(
            {"record_type": F.lit("revisit"), "profile": F.lit(IDENTICAL_PAYLOAD)}
        ),
    )
    _write_records(
        records, folder, max(1, int(archive_bytes / ((mean_size or 0) + _HEADER_BYTES)))
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        dict.fromkeys(FIELDS, pa.string())
        | dict.fromkeys(("http_headers", "payload"), pa.binary())
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                for row in parse_archive(content.as_py()):
                    rows.append(row)
                    buffered_bytes += len(row["payload"] or b"") + _HEADER_BYTES
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            except (
                ValueError,
                KeyError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                raise ValueError(f"{path} is no whole WARC file: {error!r}") from error
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from the `.warc` and `.warc.gz` files under `path`.

    A response's `payload_digest` is computed from its payload; a revisit has no payload, so its header value is used.
    Each file is loaded whole by one task, so its stored size must be under 2 GB. A corrupt file fails the job with an
    error that includes its path.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = (
        ", ".join(f"{name} string" for name in FIELDS)
        + ", http_headers binary, payload binary"
    )
    records = map_batches(files.select("path", "content"), _parse_files, schema)
    digest = F.coalesce(F.sha1("payload"), "payload_digest")
    return records.withColumns(
        {"page_id": F.col("page_id").try_cast("bigint"), "payload_digest": digest}
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve revisits to their original responses, replacing `payload` with `payload_bytes` and `refers_to`.

    A revisit gets the payload size and page id of the response with the same digest, using the highest page id if
    several match. Both are null if none matches. For a response, `refers_to` is null.
    """
    with_size = records.withColumn("payload_bytes", F.length("payload").cast("bigint"))
    headers = materialize(with_size.drop("payload", "refers_to"))
    responses, revisits = (
        headers.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = _select_original_captures(
        responses, payload_bytes="payload_bytes", refers_to="page_id"
    )
    return union_by_name(
        responses,
        salted_join(revisits.drop("payload_bytes"), originals, ["payload_digest"]),
    )


def restore_captures(records: DataFrame) -> DataFrame:
    """Convert records back to captures, restoring each revisit's payload. An unmatched revisit fails the job.

    Rewriting the result deduplicates across archives. Only payloads referenced by a revisit are shuffled.
    """
    revisits = materialize(records.where("record_type = 'revisit'").drop("payload"))
    responses = records.where("record_type = 'response'")
    revisit_digests = revisits.select("payload_digest").distinct()
    referenced_payloads = lookup(
        responses.select("payload_digest", "payload"),
        revisit_digests,
        ["payload_digest"],
        "semi",
    )
    restored_revisits = salted_join(
        revisits,
        materialize(deduplicate_by_key(referenced_payloads, "payload_digest")),
        ["payload_digest"],
    )
    missing_payload_error = F.raise_error(
        F.format_string("no response holds the payload of revisit %s", "record_id")
    )
    captures = union_by_name(
        responses,
        restored_revisits.withColumn(
            "payload", F.coalesce("payload", missing_payload_error)
        ),
    )
    return captures.select("page_id", "url", "date", "http_headers", "payload")
