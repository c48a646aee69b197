"""Test building and refreshing the canonical silver table and gold marts with worked examples."""

import hashlib
import re

import pytest

from cartilha import jobs
from cartilha.gold.marts import MUNICIPALITY_INDICATOR, STATE_SUMMARY
from cartilha.gold.releases import validate_and_publish_loads
from cartilha.plans.setup import set_up
from cartilha.quality.checks import enforce_checks
from cartilha.quality.errors import QualityGateError
from cartilha.sources import catalog
from cartilha.sources.inputs import open_inputs
from tests.rows import STATES, assessment, event, municipality
from tests.support import (
    assert_same_rows,
    at,
    next_run,
    rows_of,
    run_sql,
    stored,
    values,
)


def test_silver_builds_from_assessments_without_events(spark, given, lake):
    data_dir = given(
        avaliacao_alfabetizacao=[
            assessment(sigla_uf=" sp", id_municipio="42", rede=3, media_portugues=743.0)
        ]
    )
    (record,) = jobs.silver_measurements(spark, data_dir, lake).collect()
    assert (
        record.record_id
        == hashlib.sha256(b"2025|SP|0000042|3|batch_inep|batch").hexdigest()
    )
    assert (record.rede_label, record.alfabetizado, record.schema_version) == (
        "municipal",
        True,
        "1.0",
    )
    assert ("rows", "1") in spark.sql(
        f"SHOW TBLPROPERTIES {lake.prefix}silver.medicoes_alfabetizacao"
    ).collect()


def test_keys_differing_only_in_null_position_are_deduplicated(spark, given):
    events = [
        event(1, source=None, event_id="app|7"),
        event(1, event_id="7", _ingestion_timestamp=at(5, 2)),
    ]
    data_dir = given(avaliacao_alfabetizacao=[], eventos_streaming=events)
    assert values(jobs.silver_measurements(spark, data_dir), "source", "event_id") == [
        ("app", "7")
    ]


def test_invalid_revision_does_not_fall_back_to_older_valid_record(spark, given, lake):
    revision = assessment(taxa_alfabetizacao=80.0, _ingestion_timestamp=at(6, 1))
    data_dir = given(avaliacao_alfabetizacao=[assessment(), revision], uf=STATES)
    assert jobs.silver_approved(spark, data_dir, lake).isEmpty()
    for _ in range(2):
        jobs.silver_quarantine(spark, data_dir, lake)
    quarantine_df = stored(lake, "observability.quarantine_records")
    rate_expr = "get_json_object(payload, '$.taxa_alfabetizacao')"
    assert quarantine_df.selectExpr("rejection_reason", rate_expr).collect() == [
        ("taxa_alfabetizacao", "80.0")
    ]


def test_batch_and_streaming_records_are_weighted_equally(spark, given):
    events = [
        event(1, taxa_alfabetizacao=1.0),
        event(1, taxa_alfabetizacao=1.0),
        event(2, taxa_alfabetizacao=None),
    ]
    data_dir = given(
        avaliacao_alfabetizacao=[assessment()], eventos_streaming=events, uf=STATES
    )
    metric_cols = [
        "taxa_alfabetizacao_media",
        "media_portugues",
        "pct_registros_alfabetizados",
        "quantidade_registros",
    ]
    assert values(jobs.gold_municipality_indicator(spark, data_dir), *metric_cols) == [
        (0.75, 750.0, 1.0, 3)
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("gold_municipality_indicator", "gold.indicador_municipio"),
        ("gold_state_summary", "gold.resumo_uf"),
        ("gold_target_vs_result", "gold.meta_vs_resultado"),
        ("gold_temporal_evolution", "gold.evolucao_temporal"),
        ("census_enriched_indicator", "gold.enriched_indicator"),
        ("model_features", "gold.model_features"),
    ],
)
def test_mart_grain_matches_table_comment(
    spark, awkward, lake, side_by_side, name, table
):
    def check(name, table):
        row_count = getattr(jobs, name)(spark, awkward, lake).count()
        grain = spark.catalog.getTable(lake.catalog_name(table)).description.partition(
            "Grain: "
        )[2]
        assert (
            stored(lake, table).select(grain.rstrip(".").split(", ")).distinct().count()
            == row_count
            > 0
        )

    side_by_side(check)


def test_silver_merge_is_idempotent_and_matches_full_rebuild(spark, awkward, lake):
    jobs.silver_merge_upsert(spark, awkward, lake)
    rerun_df = jobs.silver_merge_upsert(spark, awkward, lake)
    assert set(values(rerun_df, "action")) == {"unchanged", "untouched"}
    assert_same_rows(rerun_df.drop("action"), run_sql(awkward, "silver_measurements"))


def test_gold_refresh_is_idempotent_and_matches_full_rebuild(
    spark, awkward, lake, outages
):
    outages.survive(lake, lambda: jobs.gold_incremental_refresh(spark, awkward, lake))
    rerun_df = jobs.gold_incremental_refresh(spark, awkward, lake)
    assert_same_rows(
        rerun_df.drop("refreshed"), run_sql(awkward, "gold_municipality_indicator")
    )


def test_quality_gate_error_lists_all_failed_checks(spark, given):
    data_dir = given(
        avaliacao_alfabetizacao=[
            assessment(sigla_uf="SP\n", rede=1),
            assessment(id_municipio=None),
        ]
    )
    with pytest.raises(QualityGateError) as exc_info:
        enforce_checks(jobs.quality_gate(spark, data_dir).collect())
    assert exc_info.value.failed == ["uf_format", "rede_domain"]


def test_blocking_gate_passes_at_thresholds_after_quarantining_invalid_records(
    spark, given, lake
):
    codes = [f"350000{digit}" for digit in range(10)]
    events = [event(i, id_municipio=codes[i % 9]) for i in range(49)]
    data_dir = given(
        avaliacao_alfabetizacao=[
            assessment(id_municipio="9999999"),
            assessment(ano=1999),
        ],
        eventos_streaming=events,
        municipio=map(municipality, codes),
        uf=STATES,
    )
    report = {
        row["check_name"]: row
        for row in rows_of(jobs.blocking_gate(spark, data_dir, lake))
    }
    assert (report["integrity"]["value"], report["coverage"]["value"]) == (0.98, 0.9)
    assert values(stored(lake, "observability.run_metrics"), "status", "rows_read") == [
        ("SUCCESS", 50)
    ]
    assert values(
        stored(lake, "observability.quarantine_records"), "rejection_reason"
    ) == ["ano"]


@pytest.fixture
def two_loads(spark, given):
    """Return the inputs, an initial load of one record, and a later load that revises its rate."""
    versions = [
        assessment(),
        assessment(taxa_alfabetizacao=0.7, _ingestion_timestamp=at(6, 2)),
    ]
    inputs = open_inputs(
        spark,
        given(avaliacao_alfabetizacao=versions, municipio=[municipality()], uf=STATES),
    )
    return inputs, inputs.bronze().before(at(6, 1)), inputs.bronze()


def test_readers_see_last_successful_load(lake, two_loads):
    inputs, initial_load, revised_load = two_loads
    empty_load = initial_load.before(at(1, 1))
    snapshots_df = validate_and_publish_loads(
        lake, inputs, [empty_load, initial_load, empty_load, revised_load]
    )
    assert values(
        snapshots_df, "after_load", "published_load", "taxa_alfabetizacao_media"
    ) == [
        (2, 2, 0.5),
        (3, 2, 0.5),
        (4, 4, 0.7),
    ]
    assert values(stored(lake, "observability.run_metrics"), "status") == [
        "FAILED",
        "FAILED",
        "SUCCESS",
        "SUCCESS",
    ]


def query_mart_rates(lake) -> set[float]:
    mart_dfs = (
        stored(lake, mart.name) for mart in (MUNICIPALITY_INDICATOR, STATE_SUMMARY)
    )
    return {rate for df in mart_dfs for rate in values(df, "taxa_alfabetizacao_media")}


def test_release_failure_before_pointer_update_leaves_marts_unchanged(
    lake, two_loads, outages
):
    inputs, initial_load, revised_load = two_loads
    validate_and_publish_loads(lake, inputs, [initial_load])
    outages.after(lake, commits=1)
    with pytest.raises(OSError):
        validate_and_publish_loads(next_run(lake), inputs, [revised_load])
    assert query_mart_rates(lake) == {0.5} and values(
        lake.rows_of(STATE_SUMMARY.name), "taxa_alfabetizacao_media"
    ) == [0.5]


def test_release_is_atomic_for_sql_readers(spark, lake, two_loads, monkeypatch):
    inputs, initial_load, revised_load = two_loads
    validate_and_publish_loads(lake, inputs, [initial_load])
    snapshots, original_sql = [], spark.sql

    def sql_spy(statement: str):
        result = original_sql(statement)
        if re.match(r"\s*(CREATE|ALTER|DROP) (TABLE|VIEW)", statement):
            snapshots.append(query_mart_rates(lake))
        return result

    monkeypatch.setattr(spark, "sql", sql_spy)
    validate_and_publish_loads(next_run(lake), inputs, [revised_load])
    cutover_index = snapshots.index({0.7})
    assert cutover_index > 0 and snapshots == [{0.5}] * cutover_index + [{0.7}] * (
        len(snapshots) - cutover_index
    )


def test_setup_completes_release_after_failed_catalog_update(
    lake, two_loads, monkeypatch
):
    inputs, initial_load, revised_load = two_loads
    validate_and_publish_loads(lake, inputs, [initial_load])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(catalog, "create_or_replace_view", None)
        validate_and_publish_loads(next_run(lake), inputs, [revised_load])
    assert query_mart_rates(lake) == {0.5}
    set_up(lake)
    assert query_mart_rates(lake) == {0.7}
    assert len(stored(lake, MUNICIPALITY_INDICATOR.name).inputFiles()) == 1
