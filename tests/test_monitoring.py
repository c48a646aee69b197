"""Tests for audit logging, alerts and quarantine replay."""

import json
from pathlib import Path

import pytest

from cartilha import jobs
from cartilha.monitoring import audit
from cartilha.monitoring.volumes import record_table_volumes
from cartilha.sources.tables import TableSpec
from tests.rows import STATES, event, event_id, payload
from tests.support import at, next_run, stored, values


def test_task_logs_each_distinct_failure_and_success_once(lake):
    for error in ("x" * 5000, "disk full", "disk full"):
        with pytest.raises(OSError), audit.audited(lake, "silver"):
            raise OSError(error)
        assert not audit.has_succeeded(lake, "silver")
    for _ in range(2):
        with audit.audited(lake, "silver") as attempt:
            attempt.rows_written = 7
    assert audit.has_succeeded(lake, "silver") and not audit.has_succeeded(
        next_run(lake), "silver"
    )
    assert values(
        stored(lake, "observability.run_metrics"),
        "status",
        "rows_written",
        "error_message",
    ) == [
        ("FAILED", 0, "disk full"),
        ("FAILED", 0, "x" * 1000),
        ("SUCCESS", 7, None),
    ]


def test_volume_metrics_include_missing_corrupted_and_readable_tables(spark, lake):
    lake.publish(TableSpec("gold.sound", ""), spark.range(3))
    (corrupted_file,) = lake.publish(
        TableSpec("gold.damaged", ""), spark.range(3).coalesce(1)
    ).inputFiles()
    # Overwrite the data file to simulate corruption.
    Path(corrupted_file.removeprefix("file:")).write_text("not a Parquet file")
    for _ in range(2):
        record_table_volumes(lake, ["gold.sound", "gold.damaged", "gold.missing"])
    assert values(
        stored(lake, "observability.run_metrics"), "task_name", "status", "rows_read"
    ) == [
        ("monitor:gold.damaged", "NOT_AVAILABLE", 0),
        ("monitor:gold.missing", "NOT_AVAILABLE", 0),
        ("monitor:gold.sound", "SUCCESS", 3),
    ]


def test_reevaluating_runs_does_not_duplicate_alerts(spark, awkward, lake):
    initial_alerts = values(jobs.run_alerts(spark, awkward, lake), "run_id", "rule")
    assert len({rule for _, rule in initial_alerts}) == 6
    assert (
        values(jobs.run_alerts(spark, awkward, next_run(lake)), "run_id", "rule")
        == initial_alerts
    )


def test_corrected_event_is_replayed_once_with_new_id(spark, given, lake):
    def make_quarantine_row(number, **correction):
        metadata = {
            "run_id": "earlier",
            "task_name": "bronze_streaming",
            "ingestion_timestamp": at(6, 1),
        }
        rejection = {"rejection_reason": "rede", "payload": payload(number, rede=1)}
        return {**metadata, **rejection, "correction": json.dumps(correction)}

    pending = [
        make_quarantine_row(1, rede=3, event_id=event_id(11)),
        make_quarantine_row(2, rede=3),
        make_quarantine_row(3, rede=4),
    ]
    data_dir = given(
        quarantine_records=pending, eventos_streaming=[event(2)], uf=STATES
    )
    assert values(jobs.quarantine_replay(spark, data_dir, lake), "outcome") == [
        "duplicate",
        "rejected",
        "replayed",
    ]
    assert values(
        stored(lake, "observability.run_metrics"), "rows_read", "rows_written"
    ) == [(3, 1)]

    given(quarantine_records=[make_quarantine_row(4, rede=5)])
    assert (
        values(jobs.quarantine_replay(spark, data_dir, lake), "outcome").count(
            "replayed"
        )
        == 1
    )
    assert values(
        stored(lake, "bronze.eventos_streaming"),
        "original_event_id",
        "event_id",
        "_pipeline_run_id",
    ) == [
        (event_id(1), event_id(11), lake.run_id),
        (event_id(4), event_id(4), lake.run_id),
    ]


def test_recovered_run_clears_active_alerts_but_keeps_history(spark, given, lake):
    def make_attempt(status, minute):
        return {
            "run_id": "r",
            "task_name": "gold",
            "status": status,
            "started_at": at(6, 1, minutes=minute),
        }

    assert "task_failed" in values(
        jobs.run_alerts(spark, given(run_metrics=[make_attempt("FAILED", 0)]), lake),
        "rule",
    )
    assert jobs.run_alerts(
        spark, given(run_metrics=[make_attempt("SUCCESS", 1)]), lake
    ).isEmpty()
    assert "task_failed" in values(stored(lake, "observability.run_alerts"), "rule")
