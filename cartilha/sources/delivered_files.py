"""Read the files that senders upload to a folder: CSV deliveries and JSON events.

Files are discovered from the folder listing, so empty files and files with unexpected names are included.
Only names that start with `_` or `.` are skipped, since they indicate uploads in progress.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import RATE_SCALES
from cartilha.functions import csv_text
from cartilha.functions.json_text import extract_named_members
from cartilha.operators.columns import alias_columns, union_by_name
from cartilha.operators.joins import lookup
from cartilha.schemas import CSV_DATASET_SCHEMAS, TEXT, TIMESTAMP, build_schema
from cartilha.session import create_local_df, materialize
from cartilha.sources.files import get_modification_time

# Files above this stored size are read line by line (in parallel if uncompressed), never loaded whole into memory.
WHOLE_FILE_BYTES = 8 * 1024 * 1024

# Dataset assigned to non-CSV files and to files whose name matches no known dataset.
UNRECOGNISED_DATASET = ""

_CSV_NAME_PATTERN = r"(?i)\.csv(\.\w+)?$"
_FILE_LISTING_SCHEMA = build_schema(file_name=TEXT, modified_at=TIMESTAMP)
_FILE_NAME_EXPR = "_metadata.file_path AS file_name"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_name`, `modified_at`, `size_bytes` and `file_id` of every file under a path."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    non_empty_files = files.selectExpr(
        _FILE_NAME_EXPR, "modificationTime AS modified_at", "length AS size_bytes"
    )
    # Scans skip empty files, so find them by anti-joining the listing with the scan results.
    listed_files = create_local_df(
        spark,
        ({"file_name": name.replace(":///", ":/")} for name in files.inputFiles()),
        _FILE_LISTING_SCHEMA,
    )
    skipped = listed_files.join(non_empty_files, "file_name", "anti").collect()
    empty_files = (
        {
            "file_name": row.file_name,
            "modified_at": get_modification_time(spark, row.file_name),
        }
        for row in skipped
    )
    all_files = union_by_name(
        non_empty_files,
        create_local_df(spark, empty_files, _FILE_LISTING_SCHEMA).withColumn(
            "size_bytes", F.lit(0)
        ),
    )
    return all_files.withColumn(
        "file_id", F.xxhash64("file_name", "modified_at", "size_bytes")
    )


def collect_file_names(files: DataFrame) -> list[str]:
    """Collect the file names to the driver so they can be passed to a reader."""
    return [name for (name,) in files.select("file_name").collect()]


def _read_text(spark: SparkSession, names: Sequence[str], **options) -> DataFrame:
    escaped_paths = [
        "".join(f"\\{char}" if char in "{}[]*?\\" else char for char in unquote(name))
        for name in names
    ]
    return spark.read.text(escaped_paths, **options)


def whole_texts(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Read each file into a single row with its `file_name` and `content`."""
    return _read_text(spark, names, wholetext=True).selectExpr(
        _FILE_NAME_EXPR, "value AS content"
    )


def read_byte_records(
    spark: SparkSession, names: Sequence[str], separator: str
) -> DataFrame:
    """Split each file on `separator`, returning one row per binary `record` with its `file_name`."""
    return _read_text(spark, names, lineSep=separator).selectExpr(
        _FILE_NAME_EXPR, "binary(value) AS record"
    )


def read_lines(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Read each line as a `payload`, with its `file_name` and the start offset of its file split (`block`)."""
    payload = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS payload"
    )
    return _read_text(spark, names, lineSep="\n").selectExpr(
        _FILE_NAME_EXPR, "_metadata.file_block_start AS block", payload
    )


def read_numbered_lines(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Read each line as a `payload`, with its `file_name` and 1-based `line_no`, without shuffling the lines."""
    lines = materialize(
        read_lines(spark, names).withColumn("serial", F.monotonically_increasing_id())
    )
    block_stats = lines.groupBy("file_name", "block").agg(
        *alias_columns(first="min(serial)", lines="count(1)")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = block_stats.select(
        "file_name",
        "block",
        (cumulative_lines - F.col("lines") - F.col("first") + 1).alias("shift"),
    )
    lines_with_offsets = lookup(lines, materialize(offsets), ["file_name", "block"])
    return lines_with_offsets.selectExpr(
        "file_name", "serial + shift AS line_no", "payload"
    )


def _read_first_lines(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    first_block = (
        read_lines(spark, names)
        .where("block = 0")
        .withColumn("serial", F.monotonically_increasing_id())
    )
    return materialize(
        first_block.groupBy("file_name").agg(
            F.min_by("payload", "serial").alias("content")
        )
    )


def is_bulk(deliveries: DataFrame) -> Column:
    """Return a predicate for deliveries too large for a single value, whose `content` holds only the header."""
    return (
        F.col("size_bytes") > WHOLE_FILE_BYTES
        if "size_bytes" in deliveries.columns
        else F.lit(False)
    )


def collect_bulk_file_names(deliveries: DataFrame) -> list[str]:
    """Collect the file names of bulk deliveries, whose lines must be read from the source files."""
    return (
        collect_file_names(deliveries.where(is_bulk(deliveries)))
        if "size_bytes" in deliveries.columns
        else []
    )


def read_deliveries(
    spark: SparkSession, path: str, dataset: str | None = None
) -> DataFrame:
    """Return one row per file under the path, compressed or not, in the `raw_files` schema plus `size_bytes`.

    A CSV file is assigned to `dataset` if given, otherwise to the first dataset found in its name. The rate unit is
    inferred from a parent folder named `fraction` or `percent`. Re-uploading a file creates a new delivery.
    """
    files = materialize(list_files(spark, path))
    is_csv = F.col("file_name").rlike(_CSV_NAME_PATTERN)
    readable = files.where(is_csv & (F.col("size_bytes") > 0))
    content_dfs = [
        files.where(~is_csv | (F.col("size_bytes") == 0)).withColumn(
            "content", F.lit("")
        )
    ]
    for reader, predicate in (
        (whole_texts, ~is_bulk(files)),
        (_read_first_lines, is_bulk(files)),
    ):
        if names := collect_file_names(readable.where(predicate)):
            content_dfs.append(
                lookup(
                    reader(spark, names),
                    readable.where(predicate),
                    ["file_name"],
                    "inner",
                )
            )

    dataset_pattern = "|".join(sorted(CSV_DATASET_SCHEMAS, key=len, reverse=True))
    base_name = F.lower(F.substring_index("file_name", "/", -1))
    inferred_dataset = F.regexp_extract(
        base_name, f"(?<![a-z])({dataset_pattern})(?![a-z])", 1
    )
    metadata_columns = alias_columns(
        dataset=F.when(is_csv, dataset or inferred_dataset).otherwise(
            UNRECOGNISED_DATASET
        ),
        delivered_at="modified_at",
        rate_unit=f"nullif(regexp_extract(file_name, '/({'|'.join(RATE_SCALES)})/[^/]*$'), '')",
        declared_rows="bigint(NULL)",
    )
    return union_by_name(*content_dfs).select(
        "file_id", "file_name", *metadata_columns, "content", "size_bytes"
    )


def landed_messages(files: DataFrame) -> DataFrame:
    """Read the listed JSON files as messages in the `streaming_landing` schema.

    A small file containing a single JSON object, even a multiline one, yields one message. Other files yield one per
    non-empty line, and a small file with no such lines yields one empty message. Message ids follow line order.
    """
    spark = files.sparkSession
    message_dfs = [
        files.where("size_bytes = 0").selectExpr(
            "file_name", "1L AS line_no", "'' AS payload"
        )
    ]
    if names := collect_file_names(
        files.where(F.col("size_bytes").between(1, WHOLE_FILE_BYTES))
    ):
        is_single_message = extract_named_members(
            "content", ["event_id"]
        ).isNotNull() | F.col("content").rlike(r"\A[\r\n]*\z")
        non_empty_lines = F.transform(
            F.split("content", csv_text.LINE_END), lambda line: F.when(line != "", line)
        )
        payloads = F.when(is_single_message, F.array("content")).otherwise(
            non_empty_lines
        )
        lines = whole_texts(spark, names).select(
            "file_name", F.posexplode(payloads).alias("position", "payload")
        )
        message_dfs.append(
            lines.where("payload IS NOT NULL").selectExpr(
                "file_name", "position + 1L AS line_no", "payload"
            )
        )
    if names := collect_bulk_file_names(files):
        message_dfs.append(read_numbered_lines(spark, names).where("payload != ''"))
    return lookup(
        union_by_name(*message_dfs),
        files.select("file_name", "file_id", "modified_at"),
        ["file_name"],
    ).selectExpr(
        "shiftrightunsigned(file_id, 2) + line_no AS message_id",
        "file_name",
        "modified_at AS arrived_at",
        "payload",
    )
