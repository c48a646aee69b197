"""Overwrite only the year/state partitions reissued by a new batch."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import MIN_VOLUME_RATIO, PERIOD_START
from cartilha.monitoring.audit import record_findings
from cartilha.operators.columns import alias_columns, union_by_name
from cartilha.operators.joins import filter_by_groups
from cartilha.operators.merge import replace_groups
from cartilha.schemas import ASSESSMENTS
from cartilha.session import run_concurrently, materialize
from cartilha.sources.inputs import WITHDRAWALS, assessment_slice_key, open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.layout import by_year_and_state
from cartilha.sources.tables import TableSpec

ASSESSMENT_EDITIONS = TableSpec(
    "bronze.assessment_editions",
    "The edition in force of each year and state.",
    partitions=lambda: by_year_and_state("state"),
)
_EDITION_KEY = ["ano", "state"]


def _with_state(df: DataFrame) -> DataFrame:
    return df.withColumn("state", assessment_slice_key().state)


def apply_reissue(lake: Lakehouse, batch_df: DataFrame) -> DataFrame:
    """Overwrite each year/state partition present in the batch, and return the updated table.

    A large drop in row count suggests a truncated file, so that partition is skipped and logged. Both overwritten
    and skipped rows are recorded as withdrawn, which keeps silver consistent with the current editions.
    """
    table, batch_df = lake.snapshot(ASSESSMENT_EDITIONS), _with_state(batch_df)
    if table.current() is None:
        return lake.publish(ASSESSMENT_EDITIONS, batch_df).drop("state")

    existing_df = table.read(partitions=table.partitions_of(batch_df))
    combined_df = union_by_name(
        existing_df.withColumn("new", F.lit(False)),
        batch_df.withColumn("new", F.lit(True)),
    )
    agg_exprs = alias_columns(
        stored="count_if(NOT new)",
        incoming="count_if(new)",
        first="min(_ingestion_timestamp) FILTER (WHERE new)",
        after_last="timestamp_micros(unix_micros(max(_ingestion_timestamp) FILTER (WHERE new)) + 1)",
    )
    partition_stats_df = materialize(
        combined_df.groupBy(*_EDITION_KEY).agg(*agg_exprs).where("incoming > 0")
    )
    meets_min_volume = f"incoming >= {MIN_VOLUME_RATIO} * stored"

    overwrite_keys_df = partition_stats_df.where(meets_min_volume).select(*_EDITION_KEY)
    skipped_df = partition_stats_df.where(f"NOT {meets_min_volume}").selectExpr(
        "format_string('%s/%s', ano, state) AS subject",
        "incoming AS rows_read",
        "incoming AS rows_rejected",
        "format_string('%s rows would replace %s', incoming, stored) AS error_message",
    )
    withdrawal_cols = alias_columns(
        start=f"if({meets_min_volume}, timestamp_seconds(0), first)",
        end=f"if({meets_min_volume}, first, after_last)",
        edition="struct(ano, state)",
        reason=f"if({meets_min_volume}, 'reissued', 'held back')",
        run_id=F.lit(lake.run_id),
    )
    lake.log(WITHDRAWALS).append(
        partition_stats_df.select(*withdrawal_cols), f"reissue/{uuid.uuid4()}"
    )
    run_concurrently(
        lake.spark,
        lambda: replace_groups(
            table, overwrite_keys_df, filter_by_groups(batch_df, overwrite_keys_df)
        ),
        lambda: record_findings(lake, "held_back_partition", skipped_df),
    )
    return table.read().drop("state")


def bronze_partition_overwrite(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    since: datetime = PERIOD_START,
) -> DataFrame:
    """Overwrite the year/state partitions reissued by assessments ingested at or after `since`.

    A partition that would shrink by more than 30% is left unchanged. If the table does not exist yet,
    it is initialised with the earlier rows. The next run propagates the changes to silver.
    """
    lake = lake or Lakehouse.scratch(spark)
    assessments_df = open_inputs(spark, data_dir)[ASSESSMENTS]
    is_new = F.col("_ingestion_timestamp") >= since
    if lake.snapshot(ASSESSMENT_EDITIONS).current() is None:
        apply_reissue(lake, assessments_df.where(~is_new))
    return apply_reissue(lake, assessments_df.where(is_new))
