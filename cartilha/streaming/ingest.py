"""Three modes of ingesting landed events into bronze: raw, validated, or validated and deduplicated.

They share a target table and checkpoint, so each message is processed once, by whichever runs next.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.bronze.tables import (
    BRONZE_EVENTS,
    import_history,
    with_technical_metadata,
)
from cartilha.monitoring import audit
from cartilha.operators.key_index import lookup_stored_rows
from cartilha.operators.winners import least_per_key
from cartilha.quarantine.store import quarantine_rejected_rows
from cartilha.schemas import BIGINT, EVENT_SCHEMA, TEXT, build_schema
from cartilha.session import run_concurrently, materialize
from cartilha.sources.inputs import Inputs, open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec
from cartilha.streaming.events import (
    filter_valid_events,
    read_validated_stream,
    parse_events,
)
from cartilha.streaming.runner import run_available_now

DUPLICATES_TOPIC = audit.finding_task_name("duplicates_dropped")

_TASK = "bronze_streaming"

MESSAGE_ROUTES = TableSpec(
    "observability.message_routes",
    "One row per landed message: why it was quarantined, if it was.",
    build_schema(message_id=BIGINT, event_id=TEXT, rejection_reason=TEXT),
)


def _max_event_time_micros() -> Column:
    return F.max(F.unix_micros("event_time"))


def _prepare_for_bronze(lake: Lakehouse, events: DataFrame) -> DataFrame:
    return with_technical_metadata(events, "event_landing", lake.run_id).drop("payload")


def ingest_raw_events(lake: Lakehouse, inputs: Inputs) -> None:
    """Append every newly landed message to bronze, valid or not."""
    bronze = lake.log(BRONZE_EVENTS)
    events = parse_events(inputs.stream("streaming_landing"))
    run_available_now(
        lake, BRONZE_EVENTS.name, _prepare_for_bronze(lake, events), bronze.append
    )


def ingest_new_events(lake: Lakehouse, inputs: Inputs) -> None:
    """Append valid events with unseen ids to bronze and quarantine invalid events.

    Ids are checked against the bronze table rather than stream state, because a watermark would evict
    old ids and drop late events. Each batch logs its counts of valid, inserted and duplicate events.
    """
    bronze = lake.log(BRONZE_EVENTS)

    def ingest_batch(batch: DataFrame, batch_id: str) -> None:
        started_at = audit.now()
        messages = materialize(batch, lake.spark)
        valid_events = _prepare_for_bronze(lake, filter_valid_events(messages))
        deduplicated = least_per_key(
            valid_events, ["event_id"], ["_ingestion_timestamp", "message_id"]
        )
        new_events = deduplicated.join(
            lookup_stored_rows(bronze, valid_events, ["event_id"]).distinct(),
            "event_id",
            "anti",
        )
        write_metrics, valid_count, _ = run_concurrently(
            lake.spark,
            lambda: bronze.append(
                new_events, batch_id, newest=_max_event_time_micros()
            ),
            valid_events.count,
            lambda: quarantine_rejected_rows(lake, messages, _TASK, batch_id),
        )
        attempt = audit.Attempt(
            f"{DUPLICATES_TOPIC}:{batch_id}",
            started_at=started_at,
            rows_read=valid_count,
            rows_written=write_metrics["rows"],
            rows_rejected=valid_count - write_metrics["rows"],
            max_event_time=write_metrics["newest"],
        )
        audit.record_attempts(lake, attempt, batch_id=batch_id)

    run_available_now(
        lake, BRONZE_EVENTS.name, read_validated_stream(inputs), ingest_batch
    )


def bronze_stream_events(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest landed JSON messages into an append-only bronze table, exactly once across restarts.

    Nothing is validated, normalised or deduplicated. A payload that is not a JSON object yields nine null fields.
    """
    lake = lake or Lakehouse.scratch(spark)
    ingest_raw_events(lake, open_inputs(spark, data_dir))
    ingested = lake.log(BRONZE_EVENTS).read().where("message_id IS NOT NULL")
    return ingested.select(
        "message_id",
        *EVENT_SCHEMA.names,
        "_ingestion_timestamp",
        "_source_file",
        "_payload_hash",
    )


def stream_contract_split(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Validate incoming messages, routing valid ones to bronze and invalid ones to quarantine.

    Returns each message's destination and, if it was rejected, the first rule it failed.
    """
    lake = lake or Lakehouse.scratch(spark)
    bronze = lake.log(BRONZE_EVENTS)
    routes = lake.log(MESSAGE_ROUTES)

    def route_batch(batch: DataFrame, batch_id: str) -> None:
        messages = materialize(batch, spark)
        run_concurrently(
            spark,
            lambda: bronze.append(
                _prepare_for_bronze(lake, filter_valid_events(messages)), batch_id
            ),
            lambda: quarantine_rejected_rows(lake, messages, _TASK, batch_id),
            lambda: routes.append(messages, batch_id),
        )

    run_available_now(
        lake,
        BRONZE_EVENTS.name,
        read_validated_stream(open_inputs(spark, data_dir)),
        route_batch,
    )
    destination = "if(rejection_reason IS NULL, 'bronze', 'quarantine') AS destination"
    return routes.read().selectExpr(
        "message_id", "event_id", destination, "rejection_reason"
    )


def stream_dedup_events(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Append valid events to bronze, deduplicating by event id regardless of how late duplicates arrive.

    The first arrival is kept, and ids already in bronze are skipped. The number of dropped
    duplicates is logged per batch. Returns the rows ingested by the stream.
    """
    lake = lake or Lakehouse.scratch(spark)
    inputs = open_inputs(spark, data_dir)
    import_history(lake, inputs, BRONZE_EVENTS)
    ingest_new_events(lake, inputs)
    ingested = lake.log(BRONZE_EVENTS).read().where("message_id IS NOT NULL")
    return ingested.select(*EVENT_SCHEMA.names, "message_id", "_ingestion_timestamp")
