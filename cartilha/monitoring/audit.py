"""The audit log of task attempts and monitoring findings for each run."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import SCHEMA_VERSION
from cartilha.schemas import RUN_METRIC_SCHEMA
from cartilha.session import create_local_df
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.layout import by_month
from cartilha.sources.tables import TableSpec

AUDIT_LOG = TableSpec(
    "observability.run_metrics",
    "One row per attempt at a task of a run.",
    RUN_METRIC_SCHEMA,
    partitions=lambda: by_month("started_at"),
)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
NOT_AVAILABLE = "NOT_AVAILABLE"

# Task name prefix for entries about a table, file, batch or individual job. These are not pipeline
# tasks, so run reports exclude them.
FINDING_PREFIX = "monitor:"
MAX_ERROR_LENGTH = 1000


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


@dataclass
class Attempt:
    """One row of the audit log. `max_event_time` is in microseconds since the Unix epoch."""

    task_name: str
    status: str = SUCCESS
    started_at: datetime = field(default_factory=now)
    finished_at: datetime = field(default_factory=now)
    rows_read: int = 0
    rows_written: int = 0
    rows_rejected: int = 0
    max_event_time: int | None = None
    error_message: str | None = None


def _append_entries(lake: Lakehouse, entries_df: DataFrame, batch_id: str) -> None:
    enriched_df = entries_df.withColumns(
        {
            "run_id": F.lit(lake.run_id),
            "schema_version": F.lit(SCHEMA_VERSION),
            "error_message": F.substring("error_message", 1, MAX_ERROR_LENGTH),
        }
    )
    lake.log(AUDIT_LOG).append(enriched_df, batch_id)


def finding_task_name(*subject_parts: str) -> str:
    """Build the task name for an audit entry that is not a pipeline task."""
    return FINDING_PREFIX + ":".join(subject_parts)


def entry_batch_id(lake: Lakehouse, *subject_parts: str) -> str:
    """Build the batch id used as the idempotency key for this run and subject."""
    return "/".join([lake.run_id, *subject_parts])


def record_attempts(
    lake: Lakehouse, *attempts: Attempt, batch_id: str | None = None
) -> None:
    """Log task attempts. By default, a task's success and each distinct failure are logged once per run."""
    first_attempt = attempts[0]
    batch_id = batch_id or entry_batch_id(
        lake,
        first_attempt.task_name,
        first_attempt.status,
        first_attempt.error_message or "",
    )
    _append_entries(
        lake,
        create_local_df(lake.spark, map(asdict, attempts), RUN_METRIC_SCHEMA),
        batch_id,
    )


def record_findings(lake: Lakehouse, topic: str, findings_df: DataFrame) -> None:
    """Log findings as failures. Each row has a `subject`, an `error_message` and optional row counts.

    Repeated calls for the same run and topic append only the subjects not yet logged.
    """
    entries_df = findings_df.withColumns(
        {
            "task_name": F.concat(F.lit(finding_task_name(topic, "")), "subject"),
            "status": F.lit(FAILED),
            "started_at": F.current_timestamp(),
            "finished_at": F.current_timestamp(),
        }
    )
    log = lake.log(AUDIT_LOG)
    batch_id = entry_batch_id(lake, topic)
    if log.has_batch(batch_id):
        existing_df = log.read().where(F.col("run_id") == lake.run_id)
        entries_df = entries_df.join(existing_df, "task_name", "anti")
        batch_id = entry_batch_id(lake, topic, str(uuid.uuid4()))
    _append_entries(lake, entries_df, batch_id)


@contextmanager
def audited(lake: Lakehouse, task_name: str, once: bool = True) -> Iterator[Attempt]:
    """Yield an `Attempt` for the caller to populate, and log it on exit. Exceptions are logged and re-raised.

    Pass `once=False` for tasks that may execute several times per run on different rows.
    """
    attempt = Attempt(task_name)
    try:
        yield attempt
    except BaseException as error:
        attempt.status, attempt.error_message = FAILED, str(error) or repr(error)
        raise
    finally:
        attempt.finished_at = now()
        record_attempts(lake, attempt, batch_id=None if once else str(uuid.uuid4()))


def has_succeeded(lake: Lakehouse, task_name: str) -> bool:
    """Return whether this run has logged a successful attempt for the task."""
    return lake.log(AUDIT_LOG).has_batch(entry_batch_id(lake, task_name, SUCCESS, ""))
