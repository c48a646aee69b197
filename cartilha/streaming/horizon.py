"""Streaming event deduplication with state bounded to a one-day horizon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.bronze.tables import BRONZE_EVENTS, with_technical_metadata
from cartilha.domain import CLOCK_SKEW_SECONDS
from cartilha.functions import rules
from cartilha.functions.json_text import to_lossless_json
from cartilha.operators.columns import union_by_name
from cartilha.operators.winners import least_per_key
from cartilha.quarantine.store import QUARANTINE, quarantine_rejected_rows
from cartilha.schemas import EVENTS, TEXT, TIMESTAMP, build_schema
from cartilha.session import run_concurrently
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec
from cartilha.streaming.events import WITHIN_CLOCK_SKEW
from cartilha.streaming.runner import run_available_now

_TASK = "horizon_dedup"
_DEDUP_STATE_SCHEMA = build_schema(event_id=TEXT, event_time=TIMESTAMP)
_HORIZON_MICROS = CLOCK_SKEW_SECONDS * 10**6
_HORIZON_RULES = {
    "incomplete": "event_id IS NOT NULL AND event_time IS NOT NULL",
    "late": f"unix_micros(_ingestion_timestamp) - unix_micros(event_time) <= {_HORIZON_MICROS}",
    "future": WITHIN_CLOCK_SKEW,
}

TIMELY_EVENTS = TableSpec(
    "silver.timely_events", "The first timely copy of each event.", BRONZE_EVENTS.schema
)
DEDUP_STATE = TableSpec(
    "observability.remembered_events", "Events of which a timely copy may still come."
)


def stream_dedup_bounded_state(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Deduplicate events ingested within a day of their event time, keeping the first arrival.

    Incomplete, late and future-dated rows are quarantined, so an id can be evicted once ingestion has advanced
    a day past its event time. Seen ids are stored in a table rather than watermarked state, which silently drops
    late rows, keeps an arbitrary duplicate, and must hold a whole backlog in executor memory.
    External events are written to bronze. Events read from the lakehouse's own bronze already feed silver,
    so they are written to a separate table. Returns every kept and quarantined row with its outcome.
    """
    lake, inputs = lake or Lakehouse.scratch(spark), open_inputs(spark, data_dir)
    output_table = lake.log(TIMELY_EVENTS if inputs.belong_to(lake) else BRONZE_EVENTS)
    state_table = lake.snapshot(DEDUP_STATE)
    state_table.create(_DEDUP_STATE_SCHEMA)

    def deduplicate_batch(events: DataFrame, batch_id: str) -> None:
        validated = events.withColumn(
            "rejection_reason", rules.first_failed_rule(_HORIZON_RULES)
        )
        on_time_events = validated.where("rejection_reason IS NULL").select(
            *events.columns
        )
        seen_keys = state_table.read()
        new_events = least_per_key(
            on_time_events, _DEDUP_STATE_SCHEMA.names, ["_ingestion_timestamp"]
        ).join(seen_keys, _DEDUP_STATE_SCHEMA.names, "anti")
        payload = to_lossless_json(*events.columns)
        events_with_metadata = with_technical_metadata(
            new_events.withColumn("payload", payload), _TASK, lake.run_id
        )
        write_metrics, _ = run_concurrently(
            spark,
            lambda: output_table.append(
                events_with_metadata,
                batch_id,
                clock=F.max(F.unix_micros("_ingestion_timestamp")),
            ),
            lambda: quarantine_rejected_rows(
                lake, validated.withColumn("payload", payload), _TASK, batch_id
            ),
        )
        # Update state last, so a retried batch cannot match its own ids before its rows have been written.
        if write_metrics["rows"]:
            updated_keys = union_by_name(
                seen_keys,
                output_table.read_batch(batch_id).select(*_DEDUP_STATE_SCHEMA.names),
            )
            state_table.replace(
                updated_keys.where(
                    F.unix_micros("event_time")
                    >= write_metrics["clock"] - _HORIZON_MICROS
                ).distinct()
            )

    run_available_now(
        lake, TIMELY_EVENTS.name, inputs.stream(EVENTS), deduplicate_batch
    )
    quarantined = lake.log(QUARANTINE).read().where(F.col("task_name") == _TASK)
    accepted = output_table.read().where(F.col("_source_system") == _TASK)
    return union_by_name(
        accepted.selectExpr(
            *_DEDUP_STATE_SCHEMA.names, "_ingestion_timestamp", "'kept' AS outcome"
        ),
        quarantined.withColumn(
            "event", F.from_json("payload", _DEDUP_STATE_SCHEMA)
        ).selectExpr(
            "event.*",
            "ingestion_timestamp AS _ingestion_timestamp",
            "rejection_reason AS outcome",
        ),
    )
