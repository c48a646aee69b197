"""End-to-end workflow tests covering task ordering, audit logging, and failure recovery."""

import pytest

from cartilha import jobs
from cartilha.plans.resume import STAGE_BY_TASK
from cartilha.plans.workflow import Workflow
from cartilha.serving.stores import LakehouseStore
from cartilha.sources.lakehouse import Lakehouse
from tests.rows import (
    STATES,
    assessment,
    make_delivery,
    event,
    make_message,
    municipality,
    payload,
)
from tests.support import (
    add_rows,
    assert_same_rows,
    at,
    next_run,
    rows_of,
    stored,
    values,
)

RUN_TIME_COLUMNS = [
    "processed_at",
    "updated_at",
    "logged_at",
    "started_at",
    "finished_at",
    "judged_at",
    "age_seconds",
]
INPUT_ROWS = {
    "avaliacao_alfabetizacao": [
        assessment(),
        assessment(id_municipio=None),
        assessment(ano=1),
    ],
    "eventos_streaming": [event(1)],
    "raw_files": [
        make_delivery(1, "2025,SP,3500001,0,750,80", "2025,SP", rate_unit="percent")
    ],
    "streaming_landing": [
        make_message(1, payload(1)),
        make_message(2, payload(2, taxa_alfabetizacao=0.2)),
        make_message(3, ""),
    ],
    "municipio": [municipality()],
    "uf": STATES,
}


def read_all_tables(lake: Lakehouse) -> dict[str, list[dict]]:
    return {
        name: rows_of(lake.table(name).read().drop(*RUN_TIME_COLUMNS))
        for name in lake.table_names()
    }


def read_task_counts(lake: Lakehouse) -> dict[str, tuple]:
    metrics_df = stored(lake, "observability.run_metrics").where(
        "status = 'SUCCESS' AND task_name NOT LIKE 'monitor:%'"
    )
    return {
        row[0]: row[1:]
        for row in values(
            metrics_df, "task_name", "rows_read", "rows_written", "rows_rejected"
        )
    }


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("load"), **INPUT_ROWS)


@pytest.fixture(scope="module")
def finished(spark, data) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    assert values(
        jobs.workflow_full_run(spark, data, lake), "taxa_alfabetizacao_media"
    ) == [pytest.approx(0.5)]
    return lake


def test_every_task_logs_row_counts(finished):
    counts = read_task_counts(finished)
    assert counts.keys() == STAGE_BY_TASK.keys()
    assert [
        counts[task]
        for task in ("bronze_batch", "bronze_streaming", "silver", "quality")
    ] == [
        (2, 1, 1),
        (3, 1, 1),
        (6, 5, 0),
        (5, 4, 1),
    ]
    assert values(
        stored(finished, "observability.quarantine_records"),
        "task_name",
        "rejection_reason",
    ) == [
        ("bronze_batch", "field_count"),
        ("bronze_streaming", "malformed"),
        ("quality", "ano"),
    ]


def test_reports_reflect_logged_run(spark, finished):
    totals_df = jobs.run_totals(spark, finished.root.path)
    assert values(totals_df, "run_id", "status", "tasks", "max_event_time") == [
        (finished.run_id, "SUCCESS", 9, at(5, 1))
    ]
    assert jobs.gate_order_audit(spark, finished.root.path).isEmpty()
    assert jobs.run_resume_plan(spark, finished.root.path).isEmpty()
    assert values(
        jobs.experiment_leaderboard(spark, finished.root.path), "model", "is_champion"
    ) == [("mean", True)]


def test_rerun_is_idempotent(spark, data, finished):
    tables_before = read_all_tables(finished)
    jobs.workflow_full_run(spark, data, finished)
    for name, rows in read_all_tables(finished).items():
        assert_same_rows(rows, tables_before[name])


def test_repeatedly_interrupted_run_matches_uninterrupted_run(
    spark, data, finished, lake, outages
):
    lake.run_id = finished.run_id
    outages.survive(lake, lambda: jobs.workflow_full_run(spark, data, lake))
    actual = read_all_tables(lake)
    expected = read_all_tables(finished)
    assert actual.keys() == expected.keys()
    for name in expected.keys() - {"observability.run_metrics"}:
        assert_same_rows(actual[name], expected[name])
    assert read_task_counts(lake) == read_task_counts(finished)


def test_gold_cannot_run_before_quality_gate(data, lake):
    with pytest.raises(RuntimeError, match="quality before gold"):
        Workflow(lake, data, LakehouseStore(lake)).run_task("gold")


def test_quality_gate_failure_leaves_gold_and_serving_unchanged(spark, given, lake):
    data = given(**INPUT_ROWS)
    published_rows = rows_of(jobs.workflow_full_run(spark, data, lake))
    gold_before = {
        name: lake.table(name).current()
        for name in lake.table_names()
        if name.startswith("gold.")
    }

    given(
        streaming_landing=[
            make_message(4, payload(4, id_municipio="9999999", taxa_alfabetizacao=1.0))
        ]
    )
    assert_same_rows(
        jobs.workflow_full_run(spark, data, next_run(lake)), published_rows
    )
    assert {name: lake.table(name).current() for name in gold_before} == gold_before
    assert set(
        values(jobs.yearly_rate_change(spark, lake.root.path), "id_municipio")
    ) == {"3500001"}
    failures_df = stored(lake, "observability.run_metrics").where("status = 'FAILED'")
    assert values(failures_df, "task_name", "error_message") == [
        ("quality", "quality gate failed: integrity")
    ]
    assert values(
        jobs.run_resume_plan(spark, lake.root.path).where("ready"), "task_name"
    ) == ["quality"]
