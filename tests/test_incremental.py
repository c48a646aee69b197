"""Tests that streaming and incremental jobs match a full load, regardless of batch boundaries and interruptions."""

import random

import pytest

from cartilha import jobs
from cartilha.schemas import INPUT_TABLE_SCHEMAS
from cartilha.sources.lakehouse import Lakehouse
from tests.support import (
    STATEMENTS,
    add_rows,
    assert_matches_statement,
    next_run,
    read_rows,
)

# Maps each job to its incremental source table and, if it requires ordered input, the sort columns.
JOB_SOURCES = {
    "bronze_stream_events": ("streaming_landing", []),
    "stream_contract_split": ("streaming_landing", []),
    "stream_dedup_events": ("streaming_landing", ["arrived_at", "message_id"]),
    "stream_ingest_metrics": ("streaming_landing", []),
    "stream_enrich_targets": ("streaming_landing", []),
    "stream_silver_merge": ("streaming_landing", []),
    "stream_history_alerts": ("streaming_landing", []),
    "stream_dedup_bounded_state": ("eventos_streaming", ["_ingestion_timestamp"]),
    "stream_delay_windows": ("eventos_streaming", []),
    "stream_producer_silences": ("eventos_streaming", []),
    "stream_serving_indicator": ("eventos_streaming", []),
    "incremental_file_ingest": ("raw_files", ["delivered_at", "file_id"]),
    "source_file_registry": ("raw_files", []),
    "audit_log_upsert": ("run_metrics", []),
}


@pytest.mark.parametrize("name", JOB_SOURCES)
def test_batching_restarts_and_empty_runs_do_not_change_result(
    spark, awkward, tmp_path, outages, side_by_side, name
):
    def check_job(name):
        (source_table, sort_columns), job, lake = (
            JOB_SOURCES[name],
            getattr(jobs, name),
            Lakehouse.scratch(spark),
        )
        tables = {table: read_rows(awkward, table) for table in INPUT_TABLE_SCHEMAS}
        rows = tables.pop(source_table)
        random.Random(4).shuffle(rows)
        rows.sort(key=lambda row: [row[column] for column in sort_columns])
        midpoint = len(rows) // 2

        data_dir = add_rows(tmp_path / name, **tables)
        for batch in (rows[:midpoint], rows[midpoint:]):
            add_rows(data_dir, **{source_table: batch})
            outages.survive(lake, lambda: job(spark, data_dir, next_run(lake)))
        assert_matches_statement(
            job(spark, data_dir, next_run(lake)).toArrow(), STATEMENTS[name], data_dir
        )

    side_by_side(check_job)
