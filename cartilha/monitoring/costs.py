"""Run cost estimates based on the task durations and row counts in the audit log."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.times import HOUR
from cartilha.monitoring.audit import SUCCESS
from cartilha.monitoring.runs import aggregate_run_totals
from cartilha.sources.inputs import open_inputs


def run_cost_estimate(
    spark: SparkSession, data_dir: str, hourly_price: float = 1.0
) -> DataFrame:
    """Estimate each run's total cost, wasted cost and cost per million rows.

    This is not actual billing data: every task is assumed to use compute at `hourly_price` while it runs.
    Time counts as wasted unless it belongs to a task's latest attempt and that attempt succeeded. Unfinished
    attempts have no known duration and add no cost.
    """
    useful_micros_expr = f"coalesce(sum(unix_micros(finished_at) - unix_micros(started_at)) FILTER (WHERE status = '{SUCCESS}'), 0)"
    runs_df = aggregate_run_totals(
        open_inputs(spark, data_dir)["run_metrics"],
        useful_seconds=f"{useful_micros_expr} / 1e6",
    )
    price_per_second = f"double({hourly_price}) / {HOUR}"
    return runs_df.selectExpr(
        "run_id",
        "status",
        "started_at",
        "rows_read",
        f"task_seconds * {price_per_second} AS cost",
        f"round(task_seconds - useful_seconds, 6) * {price_per_second} AS wasted_cost",
        f"if(rows_read > 0, task_seconds * {price_per_second} * 1e6 / rows_read, NULL) AS cost_per_million_rows",
    )
