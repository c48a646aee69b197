"""Roll back a faulty load after it has been published."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import INDICATOR_KEY
from cartilha.functions.rules import VALID_YEAR
from cartilha.gold.marts import MUNICIPALITY_INDICATOR
from cartilha.gold.releases import release_validated_silver, read_released_mart
from cartilha.monitoring.audit import audited, finding_task_name
from cartilha.operators.columns import alias_columns
from cartilha.operators.joins import broadcast_if_small, lookup, split_by_keys
from cartilha.operators.merge import stage_group_replacement
from cartilha.quality.checks import record_gate_result
from cartilha.quality.gates import run_silver_gate
from cartilha.session import create_local_df, materialize, materialize_with_metric
from cartilha.silver.canonical import (
    SILVER,
    to_silver_records,
    union_bronze_sources,
    get_latest_records,
)
from cartilha.silver.upkeep import (
    INGESTION_STATS_KEY,
    read_active_bronze,
    compute_ingestion_stats,
    list_withdrawal_batches,
)
from cartilha.sources.inputs import WITHDRAWALS, Bronze, Inputs
from cartilha.sources.lakehouse import Lakehouse


def _ingested_between(start: datetime, end: datetime) -> Column:
    return (F.col("_ingestion_timestamp") >= start) & (
        F.col("_ingestion_timestamp") < end
    )


def _filter_by_ids(records: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter records to the given ids. Ids are unique, so the join has no key skew."""
    return split_by_keys(records, ids)[0].join(
        broadcast_if_small(ids), "record_id", "semi"
    )


def _rebuild_from_remaining(
    remaining: Bronze, withdrawn: DataFrame, ids: DataFrame
) -> DataFrame:
    """Rebuild the records for `ids` from the remaining bronze rows, reading only years that can produce those ids."""
    years = withdrawn.select(F.collect_set(SILVER.partitions()["ano_part"])).first()[0]
    pruned_bronze = remaining.where(
        F.col("ano").isin(years) | F.isnull("ano") | ~F.expr(VALID_YEAR)
    )
    with_ids = union_bronze_sources(pruned_bronze).withColumn(
        "record_id", F.sha2("record_key", 256)
    )
    candidates = split_by_keys(with_ids, ids)[0].drop("record_id")
    return materialize(
        get_latest_records(candidates).join(
            broadcast_if_small(ids), "record_id", "semi"
        )
    )


def withdraw_load(
    lake: Lakehouse, inputs: Inputs, start: datetime, end: datetime, reason: str = ""
) -> DataFrame:
    """Withdraw the rows ingested from both sources in the interval [`start`, `end`), preserving later loads.

    The rows stay in bronze, and a withdrawal log entry excludes them from future rebuilds. Silver records derived
    from them are deleted or restored to their previous version. The marts are refreshed if the quality gate passes.
    The operation is idempotent.

    Returns each affected record with its withdrawn row count, the `action` taken, its stored rate before and after,
    and the resulting municipality mart metrics for its key.
    """
    silver = lake.snapshot(SILVER)
    period = f"{start.isoformat()}/{end.isoformat()}"
    old_version = silver.current()
    prior_withdrawals = list_withdrawal_batches(lake)
    with audited(lake, finding_task_name("withdrawal", period)) as attempt:
        withdrawn = materialize(
            to_silver_records(
                union_bronze_sources(inputs.all_bronze().since(start).before(end))
            )
        )
        affected, attempt.rows_read = materialize_with_metric(
            withdrawn.groupBy("record_id").agg(F.count("*").alias("withdrawn_rows")),
            F.sum("withdrawn_rows"),
        )
        partitions = silver.partitions_of(withdrawn)
        ids = affected.select("record_id")
        old_records = materialize(
            _filter_by_ids(silver.read(old_version, partitions), ids)
        )

        log_entry = {
            "start": start,
            "end": end,
            "reason": reason,
            "run_id": lake.run_id,
        }
        lake.log(WITHDRAWALS).append(
            create_local_df(lake.spark, [log_entry], WITHDRAWALS.schema), period
        )
        remaining = read_active_bronze(lake, inputs)
        faulty = old_records.where(_ingested_between(start, end))
        restored = _rebuild_from_remaining(
            remaining, withdrawn, faulty.select("record_id")
        )
        staged = stage_group_replacement(
            silver, faulty.select("record_id"), restored, silver.partitions_of(faulty)
        )
        sources = old_version.sources | {
            INGESTION_STATS_KEY: compute_ingestion_stats(remaining)
        }
        if sources.get(WITHDRAWALS.name, []) == prior_withdrawals:
            sources[WITHDRAWALS.name] = list_withdrawal_batches(lake)
        new_version = silver.publish(
            replace(staged, number=old_version.number + 1, sources=sources)
        )
        attempt.rows_written, attempt.rows_rejected = restored.count(), faulty.count()

    if record_gate_result(
        lake,
        f"blocking_gate:withdrawal:{period}",
        run_silver_gate(lake, inputs, inputs)[0],
    ):
        release_validated_silver(lake, inputs)

    old_rates = old_records.selectExpr(
        "record_id", *INDICATOR_KEY, "taxa_alfabetizacao AS old_rate"
    )
    new_rates = _filter_by_ids(silver.read(new_version, partitions), ids).select(
        "record_id",
        F.when(F.col("_ingestion_timestamp") >= end, "kept")
        .otherwise("restored")
        .alias("action"),
        F.col("taxa_alfabetizacao").alias("new_rate"),
    )
    metric_columns = alias_columns(
        indicator_rate="taxa_alfabetizacao_media",
        indicator_records="quantidade_registros",
    )
    mart = read_released_mart(lake, MUNICIPALITY_INDICATOR).select(
        *INDICATOR_KEY, *metric_columns
    )
    actions = (
        affected.join(old_rates, "record_id", "left")
        .join(new_rates, "record_id", "left")
        .fillna({"action": "removed"})
    )
    return lookup(actions, mart, INDICATOR_KEY, like=old_records).select(
        *affected.columns,
        "action",
        "old_rate",
        "new_rate",
        "indicator_rate",
        "indicator_records",
    )
