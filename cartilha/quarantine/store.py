"""The quarantine table, which stores invalid records with their rejection reason so they do not fail a load."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import lookup
from cartilha.schemas import QUARANTINE_RECORD_SCHEMA
from cartilha.session import materialize_with_metric
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.layout import by_month
from cartilha.sources.tables import TableSpec

QUARANTINE = TableSpec(
    "observability.quarantine_records",
    "One row per rejected record, as it was received.",
    QUARANTINE_RECORD_SCHEMA,
    partitions=lambda: by_month("ingestion_timestamp"),
)
REJECTION_COLUMNS = ["rejection_reason", "payload", "_ingestion_timestamp"]


def _to_quarantine_records(
    lake: Lakehouse, judged: DataFrame, task_name: str
) -> DataFrame:
    return (
        judged.where("rejection_reason IS NOT NULL")
        .select(
            F.lit(lake.run_id).alias("run_id"),
            F.lit(task_name).alias("task_name"),
            *REJECTION_COLUMNS,
        )
        .withColumnRenamed("_ingestion_timestamp", "ingestion_timestamp")
    )


def quarantine_rejected_rows(
    lake: Lakehouse, judged: DataFrame, task_name: str, batch_id: str
) -> int:
    """Quarantine rows that have a `rejection_reason` and return their count. Idempotent per task and batch id.

    `judged` must contain the `REJECTION_COLUMNS`.
    """
    return lake.log(QUARANTINE).append(
        _to_quarantine_records(lake, judged, task_name), f"{task_name}/{batch_id}"
    )["rows"]


def set_aside_new(lake: Lakehouse, judged: DataFrame, task_name: str) -> int:
    """Quarantine rejected rows, skipping those this task has already quarantined.

    Use instead of `quarantine_rejected_rows` for stored rows that are revalidated on every run. Returns the
    number of rejected rows, including skipped ones.
    """
    table = lake.log(QUARANTINE)
    rejected_df = _to_quarantine_records(lake, judged, task_name)
    dedup_keys = ["payload", "ingestion_timestamp"]
    batch_prefix = f"stored/{task_name}/"

    def append_batch(df: DataFrame) -> int:
        # Stored rows span many months, so without rebalancing every task would write a file to each partition.
        rebalanced_df = df.withColumns(QUARANTINE.partitions()).hint(
            "rebalance", *QUARANTINE.partitions()
        )
        return table.append(rebalanced_df, f"{batch_prefix}{uuid.uuid4()}")["rows"]

    if not table.has_batch_like(batch_prefix):
        return append_batch(rejected_df)
    rejected_df, rejected_count = materialize_with_metric(rejected_df, F.count("*"))
    if rejected_count:
        existing_df = table.read_partitions_of(rejected_df).where(
            F.col("task_name") == task_name
        )
        append_batch(
            lookup(
                rejected_df,
                existing_df.select(*dedup_keys).distinct(),
                dedup_keys,
                "anti",
            )
        )
    return rejected_count
