"""Quarantine reports: rejection reasons, backlog and replay lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import PERIOD_END
from cartilha.functions import json_text
from cartilha.functions.times import non_negative_seconds_between, utc_date
from cartilha.operators.chains import with_roots
from cartilha.operators.columns import alias_columns, with_columns_evaluated_once
from cartilha.operators.joins import lookup
from cartilha.schemas import EVENTS
from cartilha.session import materialize
from cartilha.sources.inputs import open_inputs


def _deduplicate_records(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, replacing `payload` and `correction` with their SHA-256 hashes before the shuffle."""
    return df.withColumns(
        {name: F.unhex(F.sha2(name, 256)) for name in ("payload", "correction")}
    ).distinct()


def _with_payload_ids(df: DataFrame, *extra_id_fields: str) -> DataFrame:
    """Extract `event_id` and `extra_id_fields` from the payload, dropping rows without an `event_id`.

    Any id that is not a non-empty string becomes null.
    """
    id_fields = ["event_id", *extra_id_fields]
    parsed_df = with_columns_evaluated_once(
        df, members=json_text.extract_named_members("payload", id_fields)
    )
    id_cols = {
        name: F.nullif(json_text.string_value(f"members.{name}"), F.lit(""))
        for name in id_fields
    }
    return parsed_df.withColumns(id_cols).drop("members").where("event_id IS NOT NULL")


def summarize_rejection_reasons(quarantine_df: DataFrame) -> DataFrame:
    """Count distinct records per day, task and reason, with each reason's share of the task's daily total."""
    rejection_date = utc_date("ingestion_timestamp").alias("rejection_date")
    agg_exprs = alias_columns(
        records="count(1)",
        distinct_payloads="count(DISTINCT payload)",
        runs="count(DISTINCT run_id)",
        with_correction="count(correction)",
    )
    reasons_df = (
        _deduplicate_records(quarantine_df)
        .groupBy(rejection_date, "task_name", "rejection_reason")
        .agg(*agg_exprs)
    )
    daily_total = F.sum("records").over(
        Window.partitionBy("rejection_date", "task_name")
    )
    return reasons_df.withColumn("share", F.col("records") / daily_total)


def build_backlog(
    quarantine_df: DataFrame, events_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the rejection history and recovery status of each rejected event id.

    The recovery time is the earliest bronze ingestion at or after the first rejection, if any.
    """
    agg_exprs = alias_columns(
        rejections="count(1)",
        first_rejected_at="min(ingestion_timestamp)",
        last_reason="min(struct(-unix_micros(ingestion_timestamp), rejection_reason)).rejection_reason",
    )
    records_df = _deduplicate_records(
        _with_payload_ids(quarantine_df.where("task_name = 'bronze_streaming'"))
    )
    rejected_df = materialize(records_df.groupBy("event_id").agg(*agg_exprs))
    ingested_df = events_df.select("event_id", "_ingestion_timestamp")
    recovered_df = (
        lookup(
            ingested_df,
            rejected_df.select("event_id", "first_rejected_at"),
            ["event_id"],
            "inner",
        )
        .where("_ingestion_timestamp >= first_rejected_at")
        .groupBy("event_id")
        .agg(F.min("_ingestion_timestamp").alias("recovered_at"))
    )
    status_cols = alias_columns(
        status="if(recovered_at IS NULL, 'open', 'recovered')",
        waiting_seconds=non_negative_seconds_between(
            "first_rejected_at", F.coalesce("recovered_at", F.lit(as_of))
        ),
    )
    return rejected_df.join(recovered_df, "event_id", "left").select("*", *status_cols)


def resolve_replay_chains(quarantine_df: DataFrame) -> DataFrame:
    """Return each quarantined event id with its parent event and the root of its replay chain."""
    parent_id = F.expr("min(nullif(original_event_id, event_id)) AS parent_event_id")
    edges_df = materialize(
        _with_payload_ids(quarantine_df.select("payload"), "original_event_id")
        .groupBy("event_id")
        .agg(parent_id)
    )
    lineage_df = with_roots(edges_df, "event_id", "parent_event_id")
    return lineage_df.selectExpr(
        *edges_df.columns, "root AS root_event_id", "int(depth) AS depth", "in_loop"
    )


def quarantine_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejection reasons per day and task, including how many records have a pending correction."""
    return summarize_rejection_reasons(
        open_inputs(spark, data_dir)["quarantine_records"]
    )


def quarantine_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Report which quarantined events were later ingested into bronze under the same id, and each event's wait time."""
    inputs = open_inputs(spark, data_dir)
    return build_backlog(inputs["quarantine_records"], inputs[EVENTS], as_of)


def replay_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every quarantined event through its failed replays back to the originally rejected event.

    Chains may be of any length. Cyclic chains are flagged and have no root.
    """
    return resolve_replay_chains(open_inputs(spark, data_dir)["quarantine_records"])
