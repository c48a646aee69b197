"""Run-level and task-level reports and alerts derived from the audit log."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import (
    DELAY_LIMIT_SECONDS,
    MAX_REJECTION_RATE,
    MIN_VOLUME_RATIO,
    RECENT_PERIODS,
)
from cartilha.functions.times import seconds_between, utc_month
from cartilha.monitoring.audit import FAILED, FINDING_PREFIX, SUCCESS
from cartilha.operators.columns import alias_columns, conform_to_schema
from cartilha.operators.ordered import (
    build_frequency_distribution,
    exact_percentile,
    with_range_slices,
    with_preceding_max,
    with_trailing_sum,
)
from cartilha.schemas import DOUBLE, TEXT, build_schema
from cartilha.session import materialize
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec

RUN_ALERTS = TableSpec(
    "observability.run_alerts",
    "One row per run and rule that fired.",
    build_schema(run_id=TEXT, rule=TEXT, value=DOUBLE),
)

_ROW_COUNT_COLUMNS = ["rows_read", "rows_written", "rows_rejected"]
_SUCCEEDED = f"status = '{SUCCESS}'"

# Rule name -> (SQL trigger condition, SQL expression for the reported value).
_ALERT_RULES = {
    "task_failed": ("failed_tasks > 0", "failed_tasks"),
    "silver_empty": ("silver_empty AND rows_written > 0", "rows_written"),
    "high_rejection": (
        f"rows_read > 0 AND rows_rejected > {MAX_REJECTION_RATE} * rows_read",
        "rejection_rate",
    ),
    "volume_drop": (
        f"trailing_sum > 0 AND {RECENT_PERIODS}.0 * rows_read < {MIN_VOLUME_RATIO} * trailing_sum",
        f"try_divide(rows_read, trailing_sum / {RECENT_PERIODS})",
    ),
    "event_delay": (f"event_delay > {DELAY_LIMIT_SECONDS}", "event_delay"),
    "gold_not_updated": ("NOT gold_updated", "NULL"),
}


def get_task_attempts(audit_log: DataFrame) -> DataFrame:
    """Return deduplicated task attempts with their duration in `seconds`, excluding table and file findings."""
    tasks = audit_log.where(~F.col("task_name").startswith(FINDING_PREFIX)).drop(
        "schema_version", "error_message"
    )
    return tasks.distinct().withColumn(
        "seconds", seconds_between("started_at", "finished_at")
    )


def aggregate_run_totals(audit_log: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate to one row per run. `extra_aggs` operate on one row per task, with its latest attempt's columns."""
    task_aggs = alias_columns(
        attempts="count(1)",
        first_start="min(started_at)",
        last_finish="max(finished_at)",
        seconds="sum(seconds)",
        latest=F.max(
            F.struct(
                "started_at",
                "status",
                "finished_at",
                "max_event_time",
                *_ROW_COUNT_COLUMNS,
            )
        ),
    )
    tasks = (
        get_task_attempts(audit_log)
        .groupBy("run_id", "task_name")
        .agg(*task_aggs)
        .select("*", "latest.*")
    )
    ingestion_aggs = {
        name: f"coalesce(sum({name}) FILTER (WHERE task_name IN ('bronze_batch', 'bronze_streaming')), 0)"
        for name in _ROW_COUNT_COLUMNS
    }
    run_aggs = alias_columns(
        status=f"""CASE
            WHEN any(status = '{FAILED}') THEN '{FAILED}'
            WHEN every({_SUCCEEDED}) AND any(task_name = 'monitoring') THEN '{SUCCESS}'
            ELSE 'INCOMPLETE'
        END""",
        started_at="min(first_start)",
        finished_at="max(last_finish)",
        duration_seconds=seconds_between(F.min("first_start"), F.max("last_finish")),
        task_seconds="coalesce(sum(seconds), 0)",
        tasks="count(1)",
        retries="sum(attempts - 1)",
        **ingestion_aggs,
        rejection_rate="if({rows_read} > 0, {rows_rejected} / {rows_read}, NULL)".format(
            **ingestion_aggs
        ),
        max_event_time="max(max_event_time)",
        **extra_aggs,
    )
    return tasks.groupBy("run_id").agg(*run_aggs)


def evaluate_alert_rules(audit_log: DataFrame) -> DataFrame:
    """Return one row per run and triggered alert rule, with the value that triggered it."""
    runs = aggregate_run_totals(
        audit_log,
        failed_tasks=f"count_if(status = '{FAILED}')",
        silver_empty=f"any(task_name = 'silver' AND {_SUCCEEDED} AND rows_written = 0)",
        gold_updated=f"any(task_name = 'gold' AND {_SUCCEEDED})",
        event_delay="""max(unix_micros(finished_at) - unix_micros(max_event_time))
                       FILTER (WHERE task_name = 'bronze_streaming') / 1e6""",
    )
    rule_structs_sql = ", ".join(
        f"struct('{rule}' AS rule, {condition} AS fires, double({value}) AS value)"
        for rule, (condition, value) in _ALERT_RULES.items()
    )
    runs_with_baseline = with_trailing_sum(
        runs, ["started_at", "run_id"], "rows_read", RECENT_PERIODS
    )
    return (
        runs_with_baseline.selectExpr("run_id", f"inline(array({rule_structs_sql}))")
        .where("fires")
        .drop("fires")
    )


def compute_task_statistics(audit_log: DataFrame) -> DataFrame:
    """Compute each task's monthly success rate over all attempts, and timing metrics over successful attempts."""
    group_keys = ["task_name", "month_start"]
    attempts = get_task_attempts(audit_log).withColumn(
        "month_start", utc_month("started_at")
    )
    outcomes = attempts.groupBy(*group_keys).agg(
        *alias_columns(attempts="count(1)", success_rate=f"avg(double({_SUCCEEDED}))")
    )
    timed_attempts = attempts.where(f"{_SUCCEEDED} AND seconds > 0")
    distribution = build_frequency_distribution(
        timed_attempts, group_keys, "seconds", F.sum("rows_read").alias("rows_read")
    )
    timing_aggs = alias_columns(
        p50_seconds=exact_percentile("seconds", 50),
        p95_seconds=exact_percentile("seconds", 95),
        total_seconds="sum(seconds * frequency)",
        rows_per_second="coalesce(sum(rows_read), 0) / sum(seconds * frequency)",
    )
    month_total = F.sum("total_seconds").over(Window.partitionBy("month_start"))
    statistics = outcomes.join(
        distribution.groupBy(*group_keys).agg(*timing_aggs), group_keys, "left"
    )
    return statistics.withColumn("time_share", F.col("total_seconds") / month_total)


def find_ungated_publications(audit_log: DataFrame) -> DataFrame:
    """Check each gold publication against the latest preceding quality gate in its run, and return violations."""
    timeline = get_task_attempts(
        audit_log.where(f"task_name = 'quality' OR task_name = 'gold' AND {_SUCCEEDED}")
    )
    timeline = timeline.withColumn("publishes", F.expr("task_name = 'gold'"))
    gate_attempt = F.expr(
        "if(publishes, NULL, struct(started_at, status, finished_at))"
    )
    order_by = ["started_at", "publishes"]
    with_prior_gate = with_preceding_max(
        with_range_slices(timeline, ["run_id", *order_by]),
        ["run_id"],
        order_by,
        "slice",
        gate_attempt,
    )
    violation_sql = f"""CASE
        WHEN preceding IS NULL THEN 'no_gate'
        WHEN preceding.status != '{SUCCESS}' THEN 'gate_not_passed'
        WHEN (preceding.finished_at <= started_at) IS NOT TRUE THEN 'gate_unfinished'
    END"""
    publications = with_prior_gate.where("publishes").selectExpr(
        "run_id",
        "started_at AS gold_started_at",
        f"{violation_sql} AS violation",
        "preceding.status AS gate_status",
        "preceding.started_at AS gate_started_at",
        "rows_written",
    )
    return publications.where("violation IS NOT NULL")


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run: status, rows ingested and rejected, duration, compute time and latest event time.

    Timings cover all attempts; statuses and row counts use only the latest attempt of each task.
    """
    return aggregate_run_totals(open_inputs(spark, data_dir)["run_metrics"])


def run_alerts(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Evaluate the six operational alert rules for every run, store new alerts, and return all triggered alerts.

    The rules detect a failed task, empty silver after a load, a rejection rate above 5%, volume more than 30%
    below the average of the previous seven runs, event delay above 15 minutes, and a missing gold update.
    Stored alerts are retained even after a retry resolves them.
    """
    alerts_table = (lake or Lakehouse.scratch(spark)).log(RUN_ALERTS)
    triggered = materialize(
        conform_to_schema(
            evaluate_alert_rules(open_inputs(spark, data_dir)["run_metrics"]),
            RUN_ALERTS.schema,
        )
    )
    alerts_table.append(
        triggered.join(alerts_table.read(), ["run_id", "rule"], "anti"),
        str(uuid.uuid4()),
    )
    return triggered


def task_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each task's monthly success rate, exact duration percentiles and share of compute time."""
    return compute_task_statistics(open_inputs(spark, data_dir)["run_metrics"])


def gate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gold publications that started without a preceding quality gate having finished and passed."""
    return find_ungated_publications(open_inputs(spark, data_dir)["run_metrics"])
