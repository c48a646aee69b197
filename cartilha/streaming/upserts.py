"""Streaming upserts into the silver table and the live indicator documents served to applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import BUSINESS_KEY
from cartilha.functions import rules
from cartilha.functions.keys import normalise_municipality_code
from cartilha.operators.columns import alias_columns, union_by_name
from cartilha.operators.joins import filter_by_groups, get_existing_keys
from cartilha.operators.key_index import lookup_stored_rows
from cartilha.operators.merge import merge
from cartilha.operators.winners import greatest_per_key, least_per_key
from cartilha.schemas import DOUBLE, EVENTS, INT, TEXT, TIMESTAMP, build_schema
from cartilha.serving.stores import (
    Collection,
    DocumentStore,
    LakehouseStore,
    read_collection,
)
from cartilha.session import run_concurrently, materialize, materialize_with_metric
from cartilha.silver.canonical import (
    MEASUREMENT_SCHEMA,
    SILVER,
    to_silver_records,
    normalise_events,
)
from cartilha.silver.upkeep import read_active_bronze, ensure_silver
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import AppendTable, SnapshotTable, TableSpec
from cartilha.streaming.events import (
    EVENT_RULES,
    filter_valid_events,
    read_validated_stream,
)
from cartilha.streaming.runner import run_available_now

SERVED_EVENTS = TableSpec(
    "silver.served_events",
    "The usable event rows behind the live indicators.",
    build_schema(
        ano=INT,
        id_municipio=TEXT,
        rede=INT,
        event_id=TEXT,
        _ingestion_timestamp=TIMESTAMP,
        event_time=TIMESTAMP,
        taxa_alfabetizacao=DOUBLE,
    ),
)
LIVE_SUMS = TableSpec(
    "silver.live_sums",
    "Running figures of those events. Grain: ano, id_municipio, rede.",
    partitions=lambda: {"ano": F.col("ano")},
)
LIVE_INDICATORS = Collection("live_indicator", BUSINESS_KEY, partition_by=["ano"])

_VALID_EVENT_RULES = {
    "event_id": "event_id IS NOT NULL",
    **{
        name: EVENT_RULES[name]
        for name in ("event_time", *BUSINESS_KEY, "taxa_alfabetizacao")
    },
}
_DEDUP_ORDER = ["_ingestion_timestamp", "event_time", "taxa_alfabetizacao"]
_EVENT_KEY = [*BUSINESS_KEY, "event_id"]


def _get_latest_records(records: DataFrame) -> DataFrame:
    return greatest_per_key(
        records, ["record_id"], ["_ingestion_timestamp", "message_id"]
    )


def _drop_stale_updates(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Resolve merge conflicts: a message replaces any record built from bronze, but not one from a later message."""
    return _get_latest_records(
        union_by_name(stored.where("message_id IS NOT NULL"), arriving)
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the earliest ingested row for each business key and event id."""
    return least_per_key(events, _EVENT_KEY, _DEDUP_ORDER)


def _merge_partial_sums(*partial_sums: DataFrame) -> DataFrame:
    aggregations = alias_columns(
        events="sum(events)", rate_sum="sum(rate_sum)", latest="max(latest)"
    )
    return union_by_name(*partial_sums).groupBy(*BUSINESS_KEY).agg(*aggregations)


def _to_partial_sums(events: DataFrame) -> DataFrame:
    latest_expr = "struct(event_time, event_id, taxa_alfabetizacao) AS latest"
    return events.selectExpr(
        *BUSINESS_KEY, "1L AS events", "taxa_alfabetizacao AS rate_sum", latest_expr
    )


def _compute_updated_sums(
    sums_table: SnapshotTable, events_table: AppendTable, arriving: DataFrame
) -> DataFrame:
    """Return updated sums for the business keys affected by a deduplicated batch.

    New event ids are added to the stored sums incrementally. A key is fully recomputed only when an
    incoming duplicate sorts before the stored event in deduplication order.
    """
    sort_key = f"struct({', '.join(_DEDUP_ORDER)})"
    stored_by_key = lookup_stored_rows(
        events_table, arriving, _EVENT_KEY, *_DEDUP_ORDER
    ).groupBy(*_EVENT_KEY)
    joined, out_of_order_count = materialize_with_metric(
        arriving.join(
            stored_by_key.agg(F.expr(f"min({sort_key}) AS original")),
            _EVENT_KEY,
            "left",
        ),
        F.expr(f"count_if({sort_key} < original)"),
    )
    new_events = joined.where("original IS NULL")
    affected_keys = new_events.select(*BUSINESS_KEY).distinct()
    updated_sums = _merge_partial_sums(
        filter_by_groups(
            sums_table.read(partitions=sums_table.partitions_of(affected_keys)),
            affected_keys,
        ),
        _to_partial_sums(new_events),
    )
    if not out_of_order_count:
        return updated_sums
    stale_keys = joined.where(f"{sort_key} < original").select(*BUSINESS_KEY).distinct()
    recomputed_sums = _merge_partial_sums(
        _to_partial_sums(
            deduplicate_events(
                filter_by_groups(
                    union_by_name(events_table.read(), arriving), stale_keys
                )
            )
        )
    )
    return union_by_name(
        filter_by_groups(updated_sums, stale_keys, "anti"), recomputed_sums
    )


def compute_live_indicators(sums: DataFrame) -> DataFrame:
    """Return the event count, mean rate and latest rate per business key."""
    latest_exprs = [
        "latest.event_time AS latest_event_time",
        "latest.taxa_alfabetizacao AS latest_rate",
    ]
    return sums.selectExpr(
        *BUSINESS_KEY, "events", "rate_sum / events AS mean_rate", *latest_exprs
    )


def serve_live_indicators(
    lake: Lakehouse, events: DataFrame, store: DocumentStore
) -> DataFrame:
    """Upsert documents for the keys affected by each batch of bronze events, and return all documents.

    The sums table records the last applied batch id, so a replayed batch is not double-counted.
    """
    valid_events = events.withColumn(
        "id_municipio", normalise_municipality_code()
    ).where(rules.all_rules_pass(_VALID_EVENT_RULES))
    events_table = lake.log(SERVED_EVENTS)
    sums_table = lake.snapshot(LIVE_SUMS)

    def refresh_indicators(batch: DataFrame, batch_id: str) -> None:
        arriving = materialize(deduplicate_events(batch), lake.spark)
        current_version = sums_table.current()
        batch_metadata = {"batch": batch_id}
        if current_version is None:
            sums_table.replace(
                _merge_partial_sums(_to_partial_sums(arriving)), batch_metadata
            )
        elif current_version.sources != batch_metadata:
            merge(
                sums_table,
                materialize(_compute_updated_sums(sums_table, events_table, arriving)),
                BUSINESS_KEY,
                sources=batch_metadata,
            )
        affected_keys = arriving.select(*BUSINESS_KEY).distinct()
        documents = compute_live_indicators(
            filter_by_groups(
                sums_table.read(partitions=sums_table.partitions_of(affected_keys)),
                affected_keys,
            )
        )
        run_concurrently(
            lake.spark,
            lambda: events_table.append(arriving, batch_id),
            lambda: store.upsert(LIVE_INDICATORS, documents, batch_id),
        )

    run_available_now(
        lake,
        SERVED_EVENTS.name,
        valid_events.select(*SERVED_EVENTS.schema.names),
        refresh_indicators,
    )
    return compute_live_indicators(
        sums_table.read()
        if sums_table.current()
        else _merge_partial_sums(_to_partial_sums(events_table.read()))
    )


def stream_silver_merge(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Upsert valid streamed events into the silver table by record id.

    Only the affected year and state partitions are read and rewritten. Arrival order does not matter.
    Returns the streamed records, each marked as updated or inserted relative to the last rebuild.
    """
    lake = lake or Lakehouse.scratch(spark)
    inputs = open_inputs(spark, data_dir)
    start_version = ensure_silver(lake, read_active_bronze(lake, inputs))
    silver = lake.snapshot(SILVER)

    def upsert_batch(records: DataFrame, _: str) -> None:
        updates = materialize(_get_latest_records(records), spark)
        merge(silver, updates, ["record_id"], resolve=_drop_stale_updates)

    run_available_now(
        lake,
        SILVER.name,
        to_silver_records(
            normalise_events(
                filter_valid_events(read_validated_stream(inputs)), "message_id"
            )
        ),
        upsert_batch,
    )
    streamed = materialize(
        silver.read()
        .where("message_id IS NOT NULL")
        .select(*MEASUREMENT_SCHEMA.names, "message_id")
    )
    baseline = silver.read(
        silver.version(start_version.base or start_version.number),
        silver.partitions_of(streamed),
    )
    existing_keys = get_existing_keys(streamed, baseline, ["record_id"]).withColumn(
        "action", F.lit("updated")
    )
    return (
        streamed.join(existing_keys, "record_id", "left")
        .select(*streamed.columns, "action")
        .fillna({"action": "inserted"})
    )


def stream_serving_indicator(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    store: DocumentStore | None = None,
) -> DataFrame:
    """Maintain a live document per year, municipality and network with the running mean and latest reported rate.

    Events are deduplicated by id within each key, keeping the first arrival. Writes the documents to `store`
    (the lakehouse store by default) and returns them.
    """
    lake = lake or Lakehouse.scratch(spark)
    store = store or LakehouseStore(lake)
    documents = serve_live_indicators(
        lake, open_inputs(spark, data_dir).stream(EVENTS), store
    )
    return read_collection(store, LIVE_INDICATORS, documents).select(*documents.columns)
