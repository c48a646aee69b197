"""Definitions of the two bronze tables that feed silver, and the metadata columns common to all bronze rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import SCHEMA_VERSION
from cartilha.functions.keys import rate_scale
from cartilha.schemas import (
    ASSESSMENT_SCHEMA,
    ASSESSMENTS,
    BIGINT,
    EVENT_SCHEMA,
    EVENTS,
    TECHNICAL_METADATA_SCHEMA,
    TEXT,
    build_schema,
)
from cartilha.session import run_concurrently
from cartilha.sources.inputs import Inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.layout import by_month, by_year_and_state
from cartilha.sources.tables import TableSpec

BRONZE_ASSESSMENTS = TableSpec(
    f"bronze.{ASSESSMENTS}",
    "Assessment lines, each with the unit of its rate. One whose unit is unknown keeps its text as payload.",
    build_schema(
        ASSESSMENT_SCHEMA,
        TECHNICAL_METADATA_SCHEMA,
        rate_unit=TEXT,
        file_id=BIGINT,
        line_no=BIGINT,
        correction_id=BIGINT,
        payload=TEXT,
    ),
    partitions=by_year_and_state,
)
BRONZE_EVENTS = TableSpec(
    f"bronze.{EVENTS}",
    "Measurement events as they were sent. Replayed ones name the event that they correct.",
    build_schema(
        EVENT_SCHEMA,
        TECHNICAL_METADATA_SCHEMA,
        message_id=BIGINT,
        original_event_id=TEXT,
    ),
    partitions=lambda: by_month("_ingestion_timestamp"),
)


def with_technical_metadata(
    df: DataFrame, source_system: str, run_id: str
) -> DataFrame:
    """Add lineage metadata columns. Only `payload` is hashed, so duplicate records have the same hash."""
    return df.withColumns(
        {
            "_source_system": F.lit(source_system),
            "_pipeline_run_id": F.lit(run_id),
            "_schema_version": F.lit(SCHEMA_VERSION),
            "_payload_hash": F.sha2("payload", 256),
        }
    )


def mark_rates_as_fractions(assessments_df: DataFrame) -> DataFrame:
    """Set `rate_unit` to "fraction" for assessments whose rates are already converted."""
    return assessments_df.withColumn("rate_unit", F.lit("fraction"))


def to_bronze_assessments(
    lines_df: DataFrame, source_system: str, run_id: str
) -> DataFrame:
    """Add technical metadata to parsed lines, keeping `payload` only where the rate unit is unknown."""
    enriched_df = with_technical_metadata(lines_df, source_system, run_id)
    return enriched_df.withColumn(
        "payload", F.when(rate_scale().isNull(), F.col("payload"))
    )


def import_history(lake: Lakehouse, inputs: Inputs, *specs: TableSpec) -> None:
    """Backfill each append-only table once with the unchanged rows of the input of the same name.

    Nothing is copied when the inputs are this lakehouse's own tables.
    """

    def backfill_table(spec: TableSpec) -> None:
        table = lake.log(spec)
        if not inputs.belong_to(lake) and not table.has_batch("history"):
            table.append(
                mark_rates_as_fractions(inputs.or_empty(spec.name.partition(".")[2])),
                "history",
            )

    run_concurrently(lake.spark, *(partial(backfill_table, spec) for spec in specs))
