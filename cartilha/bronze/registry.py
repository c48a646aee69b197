"""Versioned file registry and incremental ingestion, with deduplication by content hash."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.bronze.deliveries import (
    CSV_SOURCE_SYSTEM,
    DELIVERY_ORDER,
    filter_by_file_ids,
    typed_lines,
)
from cartilha.bronze.tables import BRONZE_ASSESSMENTS, to_bronze_assessments
from cartilha.functions.times import utc_date
from cartilha.operators.columns import alias_columns
from cartilha.operators.joins import lookup
from cartilha.operators.ordered import (
    with_range_slices,
    with_preceding_max,
    with_preceding_sum,
)
from cartilha.operators.winners import least_per_key
from cartilha.schemas import ASSESSMENT_SCHEMA, ASSESSMENTS
from cartilha.sources.claims import claim_new_files
from cartilha.sources.content_hashes import content_hashes
from cartilha.sources.delivered_files import collect_bulk_file_names, is_bulk
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec

FILE_REGISTRY = TableSpec(
    "observability.file_registry", "One row per delivered file, with hash and version."
)
INGESTED_FILES = TableSpec(
    "observability.ingested_files", "Assessment deliveries that incremental loads saw."
)


def _hash_new_deliveries(deliveries: DataFrame, known: DataFrame | None) -> DataFrame:
    """Return deliveries not in `known`, with a hash of their full content. Bulk files are streamed for hashing."""
    new_df = (
        deliveries
        if known is None
        else deliveries.join(known.select("file_id"), "file_id", "anti")
    )
    content_hash = F.sha2("content", 256)
    size_expr = (
        "size_bytes"
        if "size_bytes" in new_df.columns
        else "bigint(octet_length(content))"
    )
    if collect_bulk_file_names(new_df):
        new_df = lookup(
            new_df, content_hashes(new_df.where(is_bulk(new_df))), ["file_name"]
        )
        content_hash = F.when(is_bulk(new_df), F.col("content_hash")).otherwise(
            content_hash
        )
    return new_df.select(
        "file_name",
        *DELIVERY_ORDER,
        *alias_columns(content_hash=content_hash, size_bytes=size_expr),
    )


def assign_delivery_versions(hashed_df: DataFrame) -> DataFrame:
    """Add `status` and `version` within each file name, and the `first_file_id` for each content hash."""
    window_args = (["file_name"], DELIVERY_ORDER, "slice")
    sliced_df = with_range_slices(hashed_df, ["file_name", *DELIVERY_ORDER])
    status_df = with_preceding_max(
        sliced_df, *window_args, F.struct(*DELIVERY_ORDER, "content_hash")
    ).selectExpr(
        *sliced_df.columns,
        """CASE
            WHEN preceding IS NULL THEN 'new'
            WHEN preceding.content_hash = content_hash THEN 'unchanged'
            ELSE 'changed'
        END AS status""",
    )
    version_increment = F.expr("int(status != 'unchanged')")
    running_count_df = with_preceding_sum(status_df, *window_args, version_increment)
    first_deliveries_df = least_per_key(
        sliced_df.select("content_hash", *DELIVERY_ORDER),
        ["content_hash"],
        DELIVERY_ORDER,
    )
    first_ids_df = first_deliveries_df.selectExpr(
        "content_hash", "file_id AS first_file_id"
    )
    joined_df = lookup(running_count_df, first_ids_df, ["content_hash"], like=sliced_df)
    version = (F.col("preceding") + version_increment).cast("int").alias("version")
    return joined_df.select(*hashed_df.columns, "status", version, "first_file_id")


def register_deliveries(lake: Lakehouse, deliveries: DataFrame) -> DataFrame:
    """Add deliveries to the registry and return it.

    Only new files are hashed. All versions are recomputed from the hashes, because a late-arriving
    delivery may fall between two registered ones.
    """
    registry_df = lake.rows_of(FILE_REGISTRY.name)
    hashed_df = _hash_new_deliveries(deliveries, registry_df)
    if registry_df is not None:
        hashed_df = registry_df.select(*hashed_df.columns).unionByName(hashed_df)
    return lake.publish(FILE_REGISTRY, assign_delivery_versions(hashed_df))


def ingest_new_files(lake: Lakehouse, deliveries: DataFrame) -> DataFrame:
    """Append assessment files with a new content hash to bronze, and return all bronze rows from CSV deliveries."""
    ingestion_log = lake.log(INGESTED_FILES)
    bronze_table = lake.log(BRONZE_ASSESSMENTS)
    files_df = deliveries.where(F.col("dataset") == ASSESSMENTS)
    for claim in claim_new_files(
        ingestion_log,
        _hash_new_deliveries(files_df, lake.rows_of(INGESTED_FILES.name)),
        bronze_table,
    ):
        claimed_df = ingestion_log.read().select(
            "content_hash", "claim", *DELIVERY_ORDER
        )
        first_deliveries_df = least_per_key(
            claimed_df, ["content_hash"], ["claim", *DELIVERY_ORDER]
        ).where(f"claim = {claim.number}")
        lines_df = typed_lines(
            filter_by_file_ids(files_df, first_deliveries_df), ASSESSMENTS
        )
        bronze_table.append(
            to_bronze_assessments(lines_df, CSV_SOURCE_SYSTEM, lake.run_id),
            claim.batch_id,
        )
    return bronze_table.read().where(F.col("_source_system") == CSV_SOURCE_SYSTEM)


def source_file_registry(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Register the hash and version of every delivered file.

    Each delivery is marked new, changed or unchanged relative to the previous one with the same file name,
    and references the first delivery with the same content, regardless of name.
    """
    registry_df = register_deliveries(
        lake or Lakehouse.scratch(spark), open_inputs(spark, data_dir)["raw_files"]
    )
    return registry_df.select(
        "file_id",
        "file_name",
        "content_hash",
        "size_bytes",
        "status",
        "version",
        "first_file_id",
    )


def incremental_file_ingest(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    instalments: int = 2,
) -> DataFrame:
    """Incrementally append new assessment files to bronze, resuming from the previous run.

    Deliveries are processed oldest first in `instalments` batches of roughly equal size, each committed
    independently. Files with duplicate content are skipped, regardless of name.
    """
    lake = lake or Lakehouse.scratch(spark)
    deliveries = open_inputs(spark, data_dir)["raw_files"].withColumn(
        "second", F.unix_seconds("delivered_at")
    )
    probabilities = [i / instalments for i in range(1, instalments)]
    for cutoff_seconds in deliveries.approxQuantile(
        "second", probabilities, relativeError=0.01
    ):
        ingest_new_files(lake, deliveries.where(F.col("second") <= cutoff_seconds))
    bronze_df = ingest_new_files(lake, deliveries)
    return bronze_df.select(
        "file_id",
        "line_no",
        *ASSESSMENT_SCHEMA.names,
        utc_date("_ingestion_timestamp").alias("load_date"),
    )
