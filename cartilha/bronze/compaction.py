"""Rewriting the many small files of an append-only table into a few large ones per month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.times import utc_month
from cartilha.operators.columns import alias_columns
from cartilha.quality.errors import reconcile
from cartilha.schemas import BIGINT, DATE, build_schema
from cartilha.session import create_local_df
from cartilha.sources.tables import AppendTable, Version

TARGET_FILE_BYTES = 256 * 1024 * 1024
_FILE_COUNTS = build_schema(
    ingestion_month=DATE, files_before=BIGINT, files_after=BIGINT
)


def _with_ingestion_month(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn("ingestion_month", utc_month(timestamp_col))


def _get_monthly_stats(df: DataFrame, timestamp_col: str) -> dict:
    """Return row and file counts keyed by month. Only one row per month is collected to the driver."""
    file_paths_df = _with_ingestion_month(
        df.select(timestamp_col, "_metadata.file_path"), timestamp_col
    )
    per_file_df = file_paths_df.groupBy("ingestion_month", "file_path").count()
    per_month_df = per_file_df.groupBy("ingestion_month").agg(
        *alias_columns(rows="sum(count)", files="count(1)")
    )
    return {row.ingestion_month: row for row in per_month_df.collect()}


def _repartition_by_month(
    table: AppendTable, version: Version, timestamp_col: str, target_file_counts: dict
) -> dict[str, DataFrame]:
    """Return a DataFrame for each monthly partition, repartitioned to one task per target file.

    Writing them together would trigger a sort by partition, with each task holding its entire file in memory.
    """
    # Hash the source file path and row index: deterministic, and avoids skew even when rows are identical.
    position_hash_expr = (
        "xxhash64(_metadata.file_path, _metadata.row_index) AS position_hash"
    )
    df = _with_ingestion_month(
        table.read(version, with_layout=True).selectExpr("*", position_hash_expr),
        timestamp_col,
    )
    partition_cols = table.spec.partitions()
    df = df.withColumns(
        {name: expr for name, expr in partition_cols.items() if name not in df.columns}
    )
    partition_path = F.concat_ws(
        "/",
        *(
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in partition_cols
        ),
    )

    partition_dfs = {}
    for path, months in (
        df.groupBy(partition_path).agg(F.collect_set("ingestion_month")).collect()
    ):
        when_clauses, num_files = [], 0
        for month in sorted(months):
            when_clauses.append(
                f"WHEN DATE '{month}' THEN {num_files} + pmod(position_hash, {target_file_counts[month]})"
            )
            num_files += target_file_counts[month]
        file_index = F.expr(f"int(CASE ingestion_month {' '.join(when_clauses)} END)")
        partition_dfs[path] = df.where(partition_path == path).repartitionById(
            num_files, file_index
        )
    return partition_dfs


def compact_by_month(
    table: AppendTable, timestamp_col: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each month of `timestamp_col` into files near the target size and return before/after file counts.

    Pause the table's writers first. The new version is published only if monthly row counts match and no batch
    was appended concurrently. Until then, or on failure, readers see the previous version.
    A table that is not partitioned by month keeps its partitioning and is rebalanced to Spark's advisory size.
    """
    batches = table.batches()
    version = table.current()
    df = table.read(version)
    stats_before = _get_monthly_stats(df, timestamp_col)
    if not stats_before:
        return create_local_df(table.spark, [], _FILE_COUNTS)

    bytes_per_row = table.folder.size_of(version.folders[0]) / sum(
        stats.rows for stats in stats_before.values()
    )
    target_file_counts = {
        month: min(
            stats.files, max(1, round(stats.rows * bytes_per_row / target_file_bytes))
        )
        for month, stats in stats_before.items()
    }
    if "month_part" in table.spec.partitions():
        staged_version = table.stage_compacted_partitions(
            _repartition_by_month(table, version, timestamp_col, target_file_counts),
            batches,
        )
    else:
        staged_version = table.stage_compaction(df, batches, rebalance=True)

    stats_after = _get_monthly_stats(table.read(staged_version), timestamp_col)
    reconcile(
        table.spec.name,
        *(
            {month: stats.rows for month, stats in monthly_stats.items()}
            for monthly_stats in (stats_before, stats_after)
        ),
    )
    reconcile(f"batches of {table.spec.name}", expected=table.batches(), found=batches)
    table.publish(staged_version)
    file_counts = [
        {
            "ingestion_month": month,
            "files_before": stats.files,
            "files_after": stats_after[month].files,
        }
        for month, stats in stats_before.items()
    ]
    return create_local_df(table.spark, file_counts, _FILE_COUNTS)


def compact_events(
    table: AppendTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact an event table and return monthly event statistics with before/after file counts."""
    file_counts_df = compact_by_month(table, "_ingestion_timestamp", target_file_bytes)
    agg_exprs = alias_columns(
        row_count="count(1)",
        distinct_events="count(DISTINCT event_id)",
        first_ingested_at="min(_ingestion_timestamp)",
        last_ingested_at="max(_ingestion_timestamp)",
    )
    events_by_month = _with_ingestion_month(
        table.read(), "_ingestion_timestamp"
    ).groupBy("ingestion_month")
    return events_by_month.agg(*agg_exprs).join(file_counts_df, "ingestion_month")
