"""Maintain the latest status of each run and task from the audit log."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import PERIOD_START
from cartilha.monitoring.audit import MAX_ERROR_LENGTH
from cartilha.operators.columns import alias_columns, conform_to_schema, union_by_name
from cartilha.operators.joins import deduplicate_new_rows
from cartilha.operators.merge import merge
from cartilha.schemas import BIGINT, RUN_METRIC_SCHEMA, build_schema
from cartilha.session import materialize
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.layout import by_month
from cartilha.sources.tables import TableSpec

TASK_ATTEMPTS = TableSpec(
    "observability.task_attempts",
    "One row per attempt.",
    RUN_METRIC_SCHEMA,
    partitions=lambda: by_month("started_at"),
)
TASK_STATUS = TableSpec(
    "observability.task_status",
    "One row per run and task: its latest attempt.",
    build_schema(RUN_METRIC_SCHEMA, attempts=BIGINT),
    partitions=lambda: {"run_part": F.pmod(F.xxhash64("run_id"), F.lit(16))},
)
_TASK_KEY = ["run_id", "task_name"]


def _get_latest_attempts(*parts: DataFrame) -> DataFrame:
    value_columns = [
        name
        for name in RUN_METRIC_SCHEMA.names
        if name not in (*_TASK_KEY, "started_at")
    ]
    aggregates = alias_columns(
        latest=F.max(F.struct("started_at", *value_columns)), attempts="sum(attempts)"
    )
    return conform_to_schema(
        union_by_name(*parts)
        .groupBy(*_TASK_KEY)
        .agg(*aggregates)
        .select("*", "latest.*"),
        TASK_STATUS.schema,
    )


def upsert_attempts(lake: Lakehouse, incoming: DataFrame) -> None:
    """Upsert incoming attempts into the task status table.

    Attempts not already in their monthly partitions are appended to the attempts table. Its new batches are then
    merged into the status table and marked as processed in the same commit. Resubmitting rows is therefore
    idempotent, in any order and even after a failure between the two steps.
    """
    attempts_table = lake.log(TASK_ATTEMPTS)
    status_table = lake.snapshot(TASK_STATUS)
    attempts = incoming.withColumn(
        "error_message", F.substring("error_message", 1, MAX_ERROR_LENGTH)
    )
    existing = attempts_table.read_partitions_of(attempts)
    attempts_table.append(
        deduplicate_new_rows(
            attempts, existing, [*_TASK_KEY, "started_at"], ["finished_at"]
        ),
        str(uuid.uuid4()),
    )

    current_version = status_table.current()
    all_batches, new_batches = attempts_table.batches_after(
        current_version.sources["batches"] if current_version else ()
    )
    updates = _get_latest_attempts(
        attempts_table.read_batches(
            all_batches if new_batches is None else new_batches
        ).withColumn("attempts", F.lit(1))
    )
    if current_version is None or new_batches is None:
        status_table.replace(updates, {"batches": all_batches})
    else:
        merge(
            status_table,
            materialize(updates),
            _TASK_KEY,
            resolve=_get_latest_attempts,
            sources={"batches": all_batches},
        )


def audit_log_upsert(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    since: datetime = PERIOD_START,
) -> DataFrame:
    """Upsert the audit log into one row per run and task, so retries and reruns never create duplicates.

    If the status table does not exist, it is initialized with the attempts before `since`. The full log is
    then upserted. Returns the status table, including each task's distinct attempt count.
    """
    lake = lake or Lakehouse.scratch(spark)
    audit_log = open_inputs(spark, data_dir)["run_metrics"]
    status_table = lake.snapshot(TASK_STATUS)
    if status_table.current() is None:
        upsert_attempts(lake, audit_log.where(F.col("started_at") < since))
    upsert_attempts(lake, audit_log)
    return status_table.read()
