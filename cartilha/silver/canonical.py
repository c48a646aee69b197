"""Canonical measurements: batch and streaming rows in a common schema, deduplicated by record ID."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import BATCH_SOURCE, INDICATOR_KEY, LITERACY_CUT, SCHEMA_VERSION
from cartilha.functions.keys import finite_or_null, network_label, normalised_keys
from cartilha.operators.columns import conform_to_schema, union_by_name
from cartilha.operators.winners import greatest_by_partition, greatest_per_key
from cartilha.schemas import (
    ASSESSMENT_SCHEMA,
    ASSESSMENTS,
    BIGINT,
    BOOLEAN,
    DOUBLE,
    EVENT_SCHEMA,
    EVENTS,
    INT,
    LINEAGE_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from cartilha.sources.inputs import Bronze, Inputs
from cartilha.sources.layout import by_leading_year_and_state
from cartilha.sources.tables import TableSpec

MEASUREMENT_SCHEMA = build_schema(
    ano=INT,
    sigla_uf=TEXT,
    id_municipio=TEXT,
    rede=INT,
    rede_label=TEXT,
    media_portugues=DOUBLE,
    taxa_alfabetizacao=DOUBLE,
    alfabetizado=BOOLEAN,
    event_id=TEXT,
    event_time=TIMESTAMP,
    source=TEXT,
    schema_version=TEXT,
    record_id=TEXT,
)

# Partitions derive from the key string that is hashed into the record ID, so a changed record maps to
# one partition even when different keys containing nulls produce the same ID.
SILVER = TableSpec(
    "silver.medicoes_alfabetizacao",
    "One row per record_id: the latest version of each batch or streamed measurement, valid or not.",
    build_schema(
        MEASUREMENT_SCHEMA,
        LINEAGE_SCHEMA,
        _source_table=TEXT,
        message_id=BIGINT,
        processed_at=TIMESTAMP,
    ),
    partitions=lambda: by_leading_year_and_state(F.expr(_RECORD_KEY_SQL)),
)

# Deduplication keeps the bronze row that sorts highest by these columns for each record.
_DEDUP_ORDER = [
    "_ingestion_timestamp",
    "taxa_alfabetizacao",
    "media_portugues",
    "event_time",
    "schema_version",
    "_source_file",
]

# The record ID is the SHA-256 of this string: business key and origin, with null parts skipped.
_RECORD_KEY_SQL = (
    f"concat_ws('|', {', '.join(INDICATOR_KEY)}, source, coalesce(event_id, 'batch'))"
)


def in_silver_partitions(partitions: Collection[str]) -> Column:
    """Return a predicate for whether a valid `ano` and `sigla_uf` map to one of the given silver partitions."""
    year_state_spec = replace(
        SILVER,
        partitions=lambda: by_leading_year_and_state(
            F.concat_ws("|", "ano", "sigla_uf")
        ),
    )
    return F.array_contains(
        F.split(F.lit(" ".join(partitions)), " "), year_state_spec.partition_name()
    )


def _with_record_key(df: DataFrame) -> DataFrame:
    return df.withColumns(normalised_keys()).withColumn(
        "record_key", F.expr(_RECORD_KEY_SQL)
    )


def normalise_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Normalise event keys and add `record_key`."""
    constants = ["double(NULL) AS media_portugues", f"'{EVENTS}' AS _source_table"]
    return _with_record_key(
        events.selectExpr(
            *EVENT_SCHEMA.names, *LINEAGE_SCHEMA.names, *extra_columns, *constants
        )
    )


def normalise_assessments(assessments: DataFrame) -> DataFrame:
    """Normalise assessment keys and add `record_key`."""
    constants = [
        "string(NULL) AS event_id",
        f"'{BATCH_SOURCE}' AS source",
        f"'{SCHEMA_VERSION}' AS schema_version",
        f"'{ASSESSMENTS}' AS _source_table",
    ]
    return _with_record_key(assessments.selectExpr("*", *constants))


def union_bronze_sources(bronze: Bronze) -> DataFrame:
    """Union all assessments and events, with normalised keys and `record_key`."""
    assessments = bronze.assessments.select(
        *ASSESSMENT_SCHEMA.names, *LINEAGE_SCHEMA.names
    )
    return union_by_name(
        normalise_assessments(assessments), normalise_events(bronze.events)
    )


def to_silver_records(deduplicated_df: DataFrame) -> DataFrame:
    """Convert keyed rows to silver records. IDs and labels are derived last to keep them out of shuffles."""
    score = finite_or_null("media_portugues")
    derived_columns = {
        "record_id": F.sha2("record_key", 256),
        "rede_label": network_label(),
        "media_portugues": score,
        "alfabetizado": score >= LITERACY_CUT,
        "processed_at": F.current_timestamp(),
    }
    return conform_to_schema(
        deduplicated_df.withColumns(derived_columns), SILVER.schema
    )


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return one silver record per `record_key`, using the most recently ingested row."""
    return to_silver_records(greatest_per_key(df, ["record_key"], _DEDUP_ORDER))


def build_measurements(
    bronze: Bronze, key_part: str | int | None = None, *, arranged: bool = False
) -> DataFrame:
    """Build deduplicated silver records from both bronze sources.

    Pass a single network or source as `key_part` to drop records whose key does not contain it
    before the shuffle. This is only a pre-filter; the caller must still apply its own filter.

    With `arranged`, records are clustered by year and state, ready to write or aggregate. This triggers an eager
    scan to count rows, but greatly reduces shuffle volume.
    """
    df = union_bronze_sources(bronze)
    if key_part is not None:
        df = df.where(F.col("record_key").contains(f"|{key_part}|"))
    if not arranged:
        return get_latest_records(df)
    record_key = F.expr(_RECORD_KEY_SQL)
    deduplicated_df = greatest_by_partition(
        df.drop("record_key"), record_key, _DEDUP_ORDER, SILVER.partition_name()
    )
    return to_silver_records(deduplicated_df.withColumn("record_key", record_key))


def load_silver_records(
    inputs: Inputs, key_part: str | int | None = None, *, arranged: bool = False
) -> DataFrame:
    """Read the silver table stored with the inputs, or derive it from their bronze rows if there is none."""
    stored = inputs.derived(SILVER.name)
    return (
        build_measurements(inputs.bronze(), key_part, arranged=arranged)
        if stored is None
        else stored
    )


def later_records(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Deduplicate stored and incoming records by `record_id`, keeping the version a full rebuild would keep."""
    return greatest_per_key(
        union_by_name(stored, arriving), ["record_id"], _DEDUP_ORDER
    )
