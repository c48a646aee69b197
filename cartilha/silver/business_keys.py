"""Cross-source views of silver by business key (year, municipality and network)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import BATCH_SOURCE, BUSINESS_KEY
from cartilha.operators.columns import alias_columns
from cartilha.silver.approval import get_published_records
from cartilha.sources.inputs import open_inputs

AGREEMENT_TOLERANCE = 0.05


def get_current_records(approved_df: DataFrame) -> DataFrame:
    """Return the current record for each business key, with the number of records it supersedes."""
    timestamped_df = approved_df.withColumn(
        "measured_at", F.least("event_time", "_ingestion_timestamp")
    )
    output_columns = [
        "record_id",
        "sigla_uf",
        "source",
        "taxa_alfabetizacao",
        "measured_at",
    ]
    sort_keys = alias_columns(
        lacks_rate="taxa_alfabetizacao IS NULL", age="-unix_micros(measured_at)"
    )
    return (
        timestamped_df.groupBy(*BUSINESS_KEY)
        .agg(
            *alias_columns(
                best=F.min(F.struct(*sort_keys, *output_columns)),
                superseded="count(1) - 1",
            )
        )
        .select(
            *BUSINESS_KEY, *(f"best.{name}" for name in output_columns), "superseded"
        )
    )


def compare_source_rates(
    approved_df: DataFrame, tolerance: float = AGREEMENT_TOLERANCE
) -> DataFrame:
    """Compute the mean batch and streaming rates per business key, and whether they agree within `tolerance`."""
    is_batch = f"source = '{BATCH_SOURCE}'"
    is_stream = f"source != '{BATCH_SOURCE}'"
    source_aggs = alias_columns(
        batch_records=f"count_if({is_batch})",
        stream_records=f"count_if({is_stream})",
        batch_rate=f"avg(taxa_alfabetizacao) FILTER (WHERE {is_batch})",
        stream_rate=f"avg(taxa_alfabetizacao) FILTER (WHERE {is_stream})",
    )
    status = f"""CASE
        WHEN stream_records = 0 THEN 'batch_only'
        WHEN batch_records = 0 THEN 'stream_only'
        WHEN abs(difference) <= {tolerance} THEN 'agree'
        ELSE 'disagree'
    END"""
    return (
        approved_df.where("taxa_alfabetizacao IS NOT NULL")
        .groupBy(*BUSINESS_KEY)
        .agg(*source_aggs)
        .withColumn("difference", F.expr("round(stream_rate - batch_rate, 10)"))
        .withColumn("status", F.expr(status))
    )


def silver_business_key_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate approved measurements to one current record per year, municipality and network.

    Records with a non-null rate take priority, then the most recent. Event time is capped at ingestion
    time, so a future-dated event cannot stay current indefinitely.
    """
    return get_current_records(get_published_records(open_inputs(spark, data_dir)))


def batch_stream_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the batch and streaming rates of each business key to find where the sources disagree."""
    return compare_source_rates(get_published_records(open_inputs(spark, data_dir)))
