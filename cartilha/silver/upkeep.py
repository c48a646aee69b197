"""Keep the silver table in sync with bronze through a full rebuild or an incremental merge."""

from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.bronze.tables import BRONZE_ASSESSMENTS, BRONZE_EVENTS
from cartilha.domain import PERIOD_START
from cartilha.functions.keys import rate_scale
from cartilha.operators.columns import conform_to_schema, union_by_name
from cartilha.operators.joins import (
    broadcast_if_small,
    materialize_with_size,
    split_by_keys,
)
from cartilha.operators.merge import merge
from cartilha.quarantine.store import set_aside_new
from cartilha.schemas import ASSESSMENTS
from cartilha.session import run_concurrently, materialize, materialize_with_metric
from cartilha.silver.canonical import (
    MEASUREMENT_SCHEMA,
    SILVER,
    later_records,
    build_measurements,
)
from cartilha.sources.inputs import (
    WITHDRAWALS,
    Bronze,
    Inputs,
    LakehouseInputs,
    open_inputs,
)
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import Version

# Silver metadata key for the `compute_ingestion_stats` result covering all bronze rows loaded so far.
INGESTION_STATS_KEY = "arrived"

_SOURCE_TABLES = (BRONZE_ASSESSMENTS, BRONZE_EVENTS, WITHDRAWALS)


class LoadCounts(NamedTuple):
    """Counts of bronze rows read, records written, and rows quarantined for a missing or unknown rate unit."""

    read: int
    written: int
    rejected: int


def read_active_bronze(lake: Lakehouse, inputs: Inputs) -> Bronze:
    """Read the input measurements, excluding those withdrawn in the inputs or the lakehouse."""
    return inputs.bronze().without(
        None if inputs.belong_to(lake) else lake.rows_of(WITHDRAWALS.name)
    )


def _stage_records(lake: Lakehouse, bronze: Bronze) -> Version:
    return lake.snapshot(SILVER).stage(
        build_measurements(bronze, arranged=True), arranged=True
    )


def ensure_silver(lake: Lakehouse, bronze: Bronze) -> Version:
    """Return the current silver version, building the table from `bronze` if it does not exist."""
    table = lake.snapshot(SILVER)
    return table.current() or table.publish(_stage_records(lake, bronze))


def list_withdrawal_batches(lake: Lakehouse) -> list[str]:
    """List the withdrawal batches, which silver tracks to detect withdrawals made since it was built."""
    return (
        lake.log(WITHDRAWALS).batches()
        if lake.table(WITHDRAWALS.name).current()
        else []
    )


def compute_ingestion_stats(bronze: Bronze) -> dict[str, int | None]:
    """Return the row count (`rows`) and the latest ingestion timestamp in epoch microseconds (`newest`)."""
    max_timestamp_expr = "max(unix_micros(_ingestion_timestamp)) AS newest"
    return (
        union_by_name(*bronze)
        .selectExpr("count(1) AS rows", max_timestamp_expr)
        .collect()[0]
        .asDict()
    )


def get_ingestion_stats(
    silver: Version, lake: Lakehouse, inputs: Inputs
) -> dict[str, int | None]:
    """Return a silver version's ingestion stats, scanning bronze only if they are missing from its metadata."""
    return silver.sources.get(INGESTION_STATS_KEY) or compute_ingestion_stats(
        read_active_bronze(lake, inputs)
    )


def _quarantine_unknown_units(lake: Lakehouse, assessments: DataFrame) -> int:
    if "rate_unit" not in assessments.columns:
        return 0
    invalid_df = conform_to_schema(assessments, BRONZE_ASSESSMENTS.schema).where(
        rate_scale().isNull()
    )
    return set_aside_new(
        lake,
        invalid_df.withColumn("rejection_reason", F.lit("rate_unit")),
        "bronze_batch",
    )


def rebuild_silver(lake: Lakehouse, inputs: Inputs) -> LoadCounts:
    """Rebuild silver from all active bronze rows."""
    # List batches before reading them. A batch that arrives in between is merged again, which is idempotent.
    sources = {}
    if inputs.belong_to(lake):
        sources = {
            spec.name: lake.log(spec).batches()
            for spec in _SOURCE_TABLES
            if lake.table(spec.name).current()
        }
    bronze = read_active_bronze(lake, inputs)
    version, stats, rows_rejected = run_concurrently(
        lake.spark,
        lambda: _stage_records(lake, bronze),
        lambda: compute_ingestion_stats(bronze),
        lambda: _quarantine_unknown_units(lake, inputs.stored(ASSESSMENTS)),
    )
    lake.snapshot(SILVER).publish(
        replace(version, sources=sources | {INGESTION_STATS_KEY: stats})
    )
    return LoadCounts(
        stats["rows"] + rows_rejected, version.facts["rows"], rows_rejected
    )


def merge_new_batches(lake: Lakehouse) -> LoadCounts:
    """Merge the lakehouse's unprocessed bronze batches into silver without reading any other batch.

    A merge cannot delete records, so silver is rebuilt if bronze was overwritten or rows were withdrawn.
    """
    table = lake.snapshot(SILVER)
    processed = table.current().sources if table.current() else {}
    logs = {spec.name: lake.log(spec) for spec in (BRONZE_ASSESSMENTS, BRONZE_EVENTS)}
    all_batches, new_batches = zip(
        *(log.batches_after(processed.get(name, ())) for name, log in logs.items())
    )
    can_merge = BRONZE_ASSESSMENTS.name in processed and processed.get(
        WITHDRAWALS.name, []
    ) == list_withdrawal_batches(lake)
    if None in new_batches or not can_merge:
        return rebuild_silver(lake, LakehouseInputs(lake))

    assessments, events = (
        log.read_batches(names) for log, names in zip(logs.values(), new_batches)
    )
    bronze = Bronze.of(assessments, events).without(lake.rows_of(WITHDRAWALS.name))
    (updates, rows_written), stats, rows_rejected = run_concurrently(
        lake.spark,
        lambda: materialize_with_metric(build_measurements(bronze), F.count("*")),
        lambda: compute_ingestion_stats(bronze),
        lambda: _quarantine_unknown_units(lake, assessments),
    )
    sources = dict(zip(logs, all_batches))
    if previous_stats := processed.get(INGESTION_STATS_KEY):
        max_timestamp = max(
            {previous_stats["newest"], stats["newest"]} - {None}, default=None
        )
        sources[INGESTION_STATS_KEY] = {
            "rows": previous_stats["rows"] + stats["rows"],
            "newest": max_timestamp,
        }
    merge(table, updates, ["record_id"], resolve=later_records, sources=sources)
    return LoadCounts(stats["rows"] + rows_rejected, rows_written, rows_rejected)


def classify_merge_actions(matched: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the merge `action` for each record in `updates` by comparing it with the matching stored record."""
    old = matched.select("record_id", F.struct(*MEASUREMENT_SCHEMA.names).alias("old"))
    new = updates.select("record_id", F.struct(*MEASUREMENT_SCHEMA.names).alias("new"))
    action = "CASE WHEN old IS NULL THEN 'inserted' WHEN old = new THEN 'unchanged' ELSE 'updated' END"
    return new.join(old, "record_id", "left").selectExpr(
        "record_id", f"{action} AS action"
    )


def silver_measurements(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild the canonical table from batch assessments and streamed events.

    Keys are normalised, networks labelled and the literacy flag derived. Records are deduplicated, keeping the
    most recently ingested. Percentages are converted to fractions, and rows without a known unit are quarantined.
    Other invalid values pass through unchanged; validation is a later step. The event table need not exist yet.
    The number of rows written is logged and stored as a table property.
    """
    lake = lake or Lakehouse.scratch(spark)
    rebuild_silver(lake, open_inputs(spark, data_dir))
    return (
        lake.snapshot(SILVER).read().select(*MEASUREMENT_SCHEMA.names, "processed_at")
    )


def silver_merge_upsert(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    since: datetime = PERIOD_START,
) -> DataFrame:
    """Upsert the bronze rows ingested at or after `since` into the silver table by record id.

    Only the affected year and state partitions are read and rewritten. Returns the whole table, each record marked
    inserted, updated, unchanged or untouched. If the table does not exist, it is initialised from the earlier rows.
    """
    lake = lake or Lakehouse.scratch(spark)
    bronze = read_active_bronze(lake, open_inputs(spark, data_dir))
    table = lake.snapshot(SILVER)
    base_version, updates = run_concurrently(
        spark,
        lambda: ensure_silver(lake, bronze.before(since)),
        lambda: materialize(build_measurements(bronze.since(since))),
    )
    matched = materialize(
        merge(table, updates, ["record_id"]).select(*MEASUREMENT_SCHEMA.names)
    )
    actions = classify_merge_actions(
        matched, split_by_keys(updates, matched.select("record_id"))[0]
    )
    # Records older than `since` cannot come from the updates, and recent ones not previously stored must be inserts,
    # so most of the table can skip the join.
    merged = table.read()
    is_recent = F.col("_ingestion_timestamp") >= since
    untouched = (
        table.read(base_version).where(is_recent).join(matched, "record_id", "anti")
    )
    known_actions = materialize_with_size(
        union_by_name(
            actions, untouched.selectExpr("record_id", "'untouched' AS action")
        )
    )
    candidates, unmatched = split_by_keys(
        merged.where(is_recent), known_actions.select("record_id")
    )
    recent = union_by_name(
        candidates.join(broadcast_if_small(known_actions), "record_id", "left"),
        unmatched,
    ).fillna({"action": "inserted"})
    result = union_by_name(merged.where(~is_recent), recent)
    return result.selectExpr(
        *MEASUREMENT_SCHEMA.names, "coalesce(action, 'untouched') AS action"
    )
