"""Apply manual corrections to quarantined events and publish those that pass validation."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.bronze.tables import BRONZE_EVENTS, with_technical_metadata
from cartilha.functions import json_text
from cartilha.monitoring.audit import audited, finding_task_name
from cartilha.operators.columns import (
    alias_columns,
    with_columns_evaluated_once,
    union_by_name,
)
from cartilha.operators.joins import deduplicate_new_rows
from cartilha.schemas import EVENTS
from cartilha.session import materialize, materialize_with_metric
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.streaming.events import validate_events

# Default arrival timestamp for replayed events.
REPLAY_TIME = datetime(2026, 7, 8, tzinfo=timezone.utc)

_REQUEST_KEY = ["original_payload", "correction"]


def apply_event_corrections(
    quarantine_df: DataFrame, states_df: DataFrame, arrived_at: datetime
) -> DataFrame:
    """Merge each distinct pair of event payload and correction, then parse and validate it like a new message.

    The corrected `payload` is null if the correction is not a JSON object.
    """
    pending_df = quarantine_df.where(
        "task_name = 'bronze_streaming' AND correction IS NOT NULL"
    )
    requests_df = with_columns_evaluated_once(
        pending_df.selectExpr("payload AS original_payload", "correction").distinct(),
        original=json_text.extract_named_members("original_payload", ["event_id"]),
        usable=json_text.extract_named_members("correction", ["event_id"]).isNotNull(),
    )
    base_payload = F.when(F.isnotnull("original"), F.col("original_payload"))
    message_cols = alias_columns(
        payload=F.when(
            F.col("usable"),
            json_text.merge_json_objects(base_payload, F.col("correction")),
        ),
        original_event_id=json_text.typed_value("original.event_id", "string"),
        file_name="'quarantine'",
        arrived_at=F.lit(arrived_at),
    )
    return validate_events(requests_df.select(*_REQUEST_KEY, *message_cols), states_df)


def with_outcomes(corrected_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Add the `outcome` column. Only the first valid row for each unpublished `event_id` is replayed."""
    valid_df = corrected_df.where("rejection_reason IS NULL").select(
        "event_id", *_REQUEST_KEY
    )
    to_replay_df = deduplicate_new_rows(
        valid_df, published_df, ["event_id"], _REQUEST_KEY
    )
    outcome_sql = """CASE
        WHEN payload IS NULL THEN 'bad_correction'
        WHEN rejection_reason IS NOT NULL THEN 'rejected'
        WHEN chosen THEN 'replayed'
        ELSE 'duplicate'
    END"""
    flagged_df = corrected_df.join(
        to_replay_df.selectExpr(*_REQUEST_KEY, "true AS chosen"), _REQUEST_KEY, "left"
    )
    return flagged_df.withColumn("outcome", F.expr(outcome_sql)).drop("chosen")


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    as_of: datetime = REPLAY_TIME,
) -> DataFrame:
    """Apply pending corrections to quarantined events, revalidate them, and publish the valid ones idempotently.

    Each replayed event is appended to bronze with the id of the event it corrects. The quarantined originals
    are not modified. Returns the outcome of each correction.
    """
    lake = lake or Lakehouse.scratch(spark)
    inputs = open_inputs(spark, data_dir)
    bronze_table = lake.log(BRONZE_EVENTS)
    published_df = (
        bronze_table.read()
        if inputs.belong_to(lake)
        else union_by_name(inputs.or_empty(EVENTS), bronze_table.read())
    )
    with audited(lake, finding_task_name("quarantine_replay")) as attempt:
        corrected_df = materialize(
            apply_event_corrections(inputs["quarantine_records"], inputs["uf"], as_of)
        )
        results_df, (attempt.rows_read, attempt.rows_rejected) = (
            materialize_with_metric(
                with_outcomes(corrected_df, published_df),
                F.expr("struct(count(1), count(rejection_reason))"),
            )
        )
        replayed_df = with_technical_metadata(
            results_df.where("outcome = 'replayed'"), "quarantine_replay", lake.run_id
        )
        # Published ids are already filtered out, so each replay can safely use a new batch id.
        attempt.rows_written = bronze_table.append(
            replayed_df, f"replay/{uuid.uuid4()}"
        )["rows"]
    return results_df.selectExpr(
        "original_payload AS payload",
        "correction",
        "outcome",
        "if(outcome = 'rejected', rejection_reason, NULL) AS rejection_reason",
        "event_id",
        "original_event_id",
    )
