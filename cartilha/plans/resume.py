"""Task dependencies and resume planning for incomplete runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.monitoring.audit import SUCCESS
from cartilha.operators.winners import greatest_per_key
from cartilha.sources.inputs import open_inputs

# Each task depends on every task in the previous stage.
STAGES = (
    ("setup",),
    ("bronze_batch", "bronze_streaming"),
    ("silver",),
    ("quality",),
    ("gold",),
    ("serving", "ml"),
    ("monitoring",),
)
STAGE_BY_TASK = {task: index for index, stage in enumerate(STAGES) for task in stage}


def get_outstanding_tasks(audit_log: DataFrame) -> DataFrame:
    """Return each run's tasks that have not succeeded, plus all tasks downstream of them."""
    attempts = audit_log.where(F.col("task_name").isin(*STAGE_BY_TASK)).select(
        "run_id", "task_name", "started_at", "status"
    )
    run_statuses = (
        greatest_per_key(attempts, ["run_id", "task_name"], ["started_at"])
        .groupBy("run_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(task_name, status))) AS statuses"
            )
        )
    )
    tasks_sql = ", ".join(
        f"struct('{task}' AS task_name, {stage} AS stage, statuses['{task}'] AS last_status)"
        for task, stage in STAGE_BY_TASK.items()
    )
    restart_stage_sql = f"array_min(filter(tasks, it -> NOT it.last_status <=> '{SUCCESS}').stage) AS restart_stage"
    run_tasks = run_statuses.selectExpr(
        "run_id", f"array({tasks_sql}) AS tasks"
    ).selectExpr("run_id", restart_stage_sql, "inline(tasks)")
    reason_sql = f"""CASE
        WHEN last_status IS NULL THEN 'not_started'
        WHEN last_status = '{SUCCESS}' THEN 'upstream'
        ELSE 'unfinished'
    END"""
    return run_tasks.where(
        f"stage > restart_stage OR NOT last_status <=> '{SUCCESS}'"
    ).selectExpr(
        "run_id",
        "task_name",
        "last_status",
        f"{reason_sql} AS reason",
        "stage = restart_stage AS ready",
    )


def run_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the audit log to list the tasks each incomplete run must execute, flagging those ready to start."""
    return get_outstanding_tasks(open_inputs(spark, data_dir)["run_metrics"])
