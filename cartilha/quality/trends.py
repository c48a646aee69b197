"""Load statistics and alerts that compare a load with previously published loads."""

from datetime import datetime, timedelta, timezone
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartilha.domain import MAX_REJECTION_RATE, MAX_VOLUME_RATIO, MIN_VOLUME_RATIO
from cartilha.monitoring.audit import now
from cartilha.operators.columns import alias_columns
from cartilha.quality.checks import LoadMetrics
from cartilha.schemas import BIGINT, BOOLEAN, DOUBLE, TEXT, TIMESTAMP, build_schema
from cartilha.session import create_local_df
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec

MAX_AGE_SECONDS = 24 * 60 * 60

LOAD_STATS_SCHEMA = build_schema(
    bronze_rows=BIGINT,
    recent_mean=(DOUBLE, "Mean bronze rows of the loads published before"),
    rejection_rate=DOUBLE,
    age_seconds=(DOUBLE, "From the newest ingestion to the start of the run"),
    covered=(
        BIGINT,
        "Pairs of a registered municipality and a year with an approved record",
    ),
    previous_covered=BIGINT,
    alerts=ArrayType(TEXT),
    published=BOOLEAN,
)
LOAD_STATS = TableSpec(
    "observability.load_figures",
    "One row per verdict of the gate on stored silver.",
    build_schema(LOAD_STATS_SCHEMA, run_id=TEXT, judged_at=TIMESTAMP),
)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def get_load_context(
    lake: Lakehouse, ingestion_stats: dict[str, Any]
) -> dict[str, Any]:
    """Merge bronze `ingestion_stats` with a baseline from loads published by other runs, omitting null values."""
    stats_log, baseline = lake.log(LOAD_STATS), {"runs": 0}
    if stats_log.batches():
        history_df = stats_log.read().where(
            F.col("published") & (F.col("run_id") != lake.run_id)
        )
        agg_exprs = alias_columns(
            runs="count(1)",
            total="sum(bronze_rows)",
            covered="max_by(covered, judged_at)",
        )
        baseline = history_df.agg(*agg_exprs).first().asDict()
    return {
        name: value
        for name, value in (ingestion_stats | baseline).items()
        if value is not None
    }


def compute_load_stats(
    metrics: LoadMetrics, context: dict[str, Any], started_at: datetime
) -> dict[str, Any]:
    """Compute all `LOAD_STATS_SCHEMA` fields except `published`, using the `context` from `get_load_context`.

    Undefined statistics are null and trigger no alerts.
    """

    def safe_divide(numerator: int | None, denominator: int) -> Fraction | None:
        return (
            Fraction(numerator, denominator)
            if denominator and numerator is not None
            else None
        )

    mean_rows = safe_divide(context.get("total"), context["runs"])
    rejection_rate = safe_divide(metrics.rejected, metrics.records)
    start_micros = (started_at - _EPOCH) // timedelta(microseconds=1)
    age_seconds = safe_divide(
        start_micros - context["newest"] if "newest" in context else None, 10**6
    )
    alert_flags = {
        "volume_drop": mean_rows is not None
        and context["rows"] < Fraction(str(MIN_VOLUME_RATIO)) * mean_rows,
        "volume_rise": mean_rows is not None
        and context["rows"] > Fraction(str(MAX_VOLUME_RATIO)) * mean_rows,
        "high_rejection": rejection_rate is not None
        and rejection_rate > Fraction(str(MAX_REJECTION_RATE)),
        "stale": age_seconds is not None and age_seconds > MAX_AGE_SECONDS,
        "coverage_loss": metrics.covered_years < context.get("covered", 0),
    }
    exact_stats = {
        "recent_mean": mean_rows,
        "rejection_rate": rejection_rate,
        "age_seconds": age_seconds,
    }
    return {
        **{
            name: None if value is None else float(value)
            for name, value in exact_stats.items()
        },
        "bronze_rows": context["rows"],
        "covered": metrics.covered_years,
        "previous_covered": context.get("covered"),
        "alerts": [alert for alert, triggered in alert_flags.items() if triggered],
    }


def record_load_stats(
    lake: Lakehouse, silver_version: int, stats: dict[str, Any], published: bool
) -> None:
    """Idempotently append this run's load statistics and gate result for a silver version."""
    row = {**stats, "published": published, "run_id": lake.run_id, "judged_at": now()}
    batch_id = f"silver-{silver_version}/{lake.run_id}/{published}"
    lake.log(LOAD_STATS).append(
        create_local_df(lake.spark, [row], LOAD_STATS.schema), batch_id
    )


def has_gate_result(lake: Lakehouse, silver_version: int) -> bool:
    """Return whether any run has recorded a gate result for this silver version."""
    return lake.log(LOAD_STATS).has_batch_like(f"silver-{silver_version}/")


def read_run_load_stats(lake: Lakehouse) -> DataFrame:
    """Read the load statistics recorded by the current run, one row per gate result."""
    return (
        lake.log(LOAD_STATS)
        .read()
        .where(F.col("run_id") == lake.run_id)
        .select(*LOAD_STATS_SCHEMA.names)
    )
