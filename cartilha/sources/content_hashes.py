"""Compute the SHA-256 of the full (decompressed) content of files too large to fit in memory.

One task per file hashes its lines incrementally, so any storage and codec that Spark supports will work. The line
reader strips the byte order mark (BOM) and the trailing newline; both are detected and included in the hash.
"""

import hashlib
from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Collection, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.columns import union_by_name
from cartilha.session import materialize
from cartilha.sources.delivered_files import read_byte_records
from cartilha.sources.files import file_starts_with

_CANDIDATE_SCHEMA = "file_name string, if_open string, if_closed string, closed_bytes bigint, commonest string"


def _create_task_per_file_session(
    spark: SparkSession, max_file_bytes: int
) -> SparkSession:
    """Clone the session and configure it to read each file in its own task, without splitting."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    for name in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{name}", max_file_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _compute_candidate_hashes(
    lines: DataFrame, files_with_bom: Collection[str]
) -> DataFrame:
    """Hash each file with and without a trailing newline, and find its most frequent non-newline ASCII character."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, file_batches in groupby(
            batches, lambda batch: batch["file_name"][0].as_py()
        ):
            digest = hashlib.sha256(BOM_UTF8 if name in files_with_bom else b"")
            byte_counts = np.zeros(256, np.int64)
            line_end = b""
            for batch in file_batches:
                chunk = line_end + b"\n".join(batch["record"].to_pylist())
                line_end = b"\n"
                digest.update(chunk)
                byte_counts += np.bincount(
                    np.frombuffer(chunk, np.uint8), minlength=256
                )
            hash_without_newline = digest.hexdigest()
            size_with_newline = int(byte_counts.sum()) + 1
            digest.update(line_end)
            byte_counts[ord("\n")] = 0
            hashes = {
                "file_name": name,
                "if_open": hash_without_newline,
                "if_closed": digest.hexdigest(),
            }
            stats = {
                "closed_bytes": size_with_newline,
                "commonest": chr(byte_counts[:128].argmax()),
            }
            yield pa.RecordBatch.from_pylist([hashes | stats])

    return lines.mapInArrow(hash_lines, _CANDIDATE_SCHEMA)


def content_hashes(files: DataFrame) -> DataFrame:
    """Compute `content_hash` per `file_name` without shuffling lines. Requires at least one file, with `size_bytes`."""
    spark = files.sparkSession
    sizes = dict(files.select("file_name", "size_bytes").collect())
    session = _create_task_per_file_session(spark, max(sizes.values()))
    files_with_bom = {name for name in sizes if file_starts_with(spark, name, BOM_UTF8)}
    candidate_hashes = materialize(
        _compute_candidate_hashes(
            read_byte_records(session, list(sizes), "\n"), files_with_bom
        ),
        spark,
    )

    # Detect a trailing newline from the content length. Uncompressed files use their file size. Compressed files
    # are measured by splitting on another character, which overcounts by one byte if the file ends in a newline.
    is_uncompressed = F.lower("file_name").endswith(".csv")
    bom_length = F.when(
        F.col("file_name").isin(files_with_bom), len(BOM_UTF8)
    ).otherwise(0)
    length_dfs = [
        files.where(is_uncompressed).select(
            "file_name", (F.col("size_bytes") - bom_length).alias("room")
        )
    ]
    files_by_separator = defaultdict(list)
    for name, separator in (
        candidate_hashes.where(~is_uncompressed)
        .select("file_name", "commonest")
        .collect()
    ):
        files_by_separator[separator].append(name)
    for separator, names in files_by_separator.items():
        records = read_byte_records(session, names, separator).groupBy("file_name")
        length_dfs.append(
            materialize(
                records.agg(F.expr("sum(length(record) + 1) - 1 AS room")), spark
            )
        )
    hash_expr = "if(closed_bytes <= room, if_closed, if_open) AS content_hash"
    return candidate_hashes.join(
        union_by_name(*length_dfs), "file_name", "left"
    ).selectExpr("file_name", hash_expr)
