"""Test jobs on a shared lakehouse: each reads upstream output, and none bypasses the quality gate."""

import pytest
from pyspark.sql import functions as F

from cartilha import jobs
from cartilha.bronze.tables import (
    BRONZE_ASSESSMENTS,
    BRONZE_EVENTS,
    mark_rates_as_fractions,
)
from cartilha.plans.workflow import POST_BRONZE_STAGES, Workflow
from cartilha.quality.errors import QualityGateError
from cartilha.quality.gates import SILVER_CHECKS
from cartilha.quality.trends import read_run_load_stats
from cartilha.schemas import ASSESSMENTS, DIMENSION_SCHEMAS, EVENTS, INPUT_TABLE_SCHEMAS
from cartilha.serving.changes import serve_release
from cartilha.session import create_local_df
from cartilha.silver.canonical import SILVER
from cartilha.silver.withdrawal import withdraw_load
from cartilha.sources.inputs import open_inputs
from cartilha.sources.tables import Table
from tests.rows import (
    STATES,
    assessment,
    make_delivery,
    event,
    make_message,
    municipality,
    payload,
)
from tests.support import assert_same_rows, at, next_run, rows_of, stored, values

MARTS = [
    "gold.indicador_municipio",
    "gold.resumo_uf",
    "gold.meta_vs_resultado",
    "gold.evolucao_temporal",
]
DIMENSION_DELIVERIES = [
    make_delivery(
        101,
        "SP,São Paulo,Sudeste",
        "BA,Bahia,Nordeste",
        dataset="uf",
        header="sigla_uf,nome,regiao",
    ),
    make_delivery(
        102,
        "3500001,SP,Vila,1000,,",
        dataset="municipio",
        header=",".join(DIMENSION_SCHEMAS["municipio"].names),
    ),
]


def append_bronze_rows(lake, assessments=(), events=()):
    """Append rows to bronze under a new run ID and return that run's lakehouse handle."""
    lake = next_run(lake)
    assessments_df = create_local_df(
        lake.spark, assessments, INPUT_TABLE_SCHEMAS[ASSESSMENTS]
    )
    lake.log(BRONZE_ASSESSMENTS).append(
        mark_rates_as_fractions(assessments_df), lake.run_id
    )
    lake.log(BRONZE_EVENTS).append(
        create_local_df(lake.spark, events, INPUT_TABLE_SCHEMAS[EVENTS]), lake.run_id
    )
    return lake


def run_incremental_workflow(lake, **options) -> bool:
    return Workflow(
        lake, lake.root.path, stages=POST_BRONZE_STAGES, incremental=True, **options
    ).publishes()


def rates(lake) -> list:
    return values(stored(lake, MARTS[0]), "ano", "taxa_alfabetizacao_media")


def read_marts(lake) -> list:
    return [values(stored(lake, name), *stored(lake, name).columns) for name in MARTS]


@pytest.fixture
def registered(spark, given, lake):
    jobs.setup_lakehouse(spark, given(raw_files=DIMENSION_DELIVERIES), lake)
    jobs.bronze_batch_dimensions(spark, given(), lake)
    return lake


@pytest.fixture
def published(registered):
    """Return a lakehouse with a published rate of 0.5 for both 2024 and 2025."""
    lake = append_bronze_rows(registered, [assessment(ano=2024), assessment()])
    assert run_incremental_workflow(lake)
    return lake


class MemoryStore:
    """In-memory store that records the rate per year and can simulate a failure after an upsert."""

    def __init__(self, address: str | None):
        self.address = address
        self.rates = {}
        self.fails = False

    def upsert(self, collection, documents, publication) -> int:
        rows, self.files = (
            values(documents, "ano", "taxa_alfabetizacao_media"),
            documents.inputFiles(),
        )
        self.rates.update(rows)
        if self.fails:
            raise ConnectionError
        return len(rows)


def test_serve_release_sends_only_changed_or_unconfirmed_documents(published):
    def publish_revision(rate: float, day: int) -> None:
        assert run_incremental_workflow(
            append_bronze_rows(
                lake,
                [assessment(taxa_alfabetizacao=rate, _ingestion_timestamp=at(6, day))],
            )
        )

    lake = published
    store = MemoryStore("first")
    untracked_store = MemoryStore(None)
    assert [
        serve_release(lake, target)
        for target in (store, store, untracked_store, untracked_store)
    ] == [2, 0, 2, 2]

    publish_revision(0.7, day=2)
    store.fails = True
    with pytest.raises(ConnectionError):
        serve_release(lake, store)
    publish_revision(0.5, day=3)
    store.fails = False
    assert serve_release(lake, store) == 1 and store.rates == {2024: 0.5, 2025: 0.5}
    assert store.files and all("ano=2025" in path for path in store.files)
    assert (
        serve_release(lake, MemoryStore("second"))
        == serve_release(lake, store, changes_only=False)
        == 2
    )


def test_serving_reads_only_current_mart_version(published):
    store = MemoryStore("first")
    serve_release(published, store)
    assert run_incremental_workflow(
        append_bronze_rows(
            published,
            [assessment(taxa_alfabetizacao=0.7, _ingestion_timestamp=at(6, 2))],
        )
    )
    assert serve_release(published, store) == 1 and store.rates == {
        2024: 0.5,
        2025: 0.7,
    }
    mart_files = {path for path in store.files if "/gold/indicador_municipio/" in path}
    assert mart_files and mart_files <= set(published.rows_of(MARTS[0]).inputFiles())


def test_added_by_run_returns_only_rows_from_that_run(lake):
    first_run = append_bronze_rows(lake, [assessment(ano=2023), assessment(ano=2024)])
    second_run = append_bronze_rows(lake, [assessment()])
    added_years = [
        values(run.log(BRONZE_ASSESSMENTS).added_by_run(), "ano")
        for run in (first_run, second_run, lake)
    ]
    assert added_years == [[2023, 2024], [2025], []]
    assert not lake.log(BRONZE_ASSESSMENTS).folder.glob("load=*/*/*.json")


def test_incremental_run_serves_only_changed_documents(published):
    def run_and_get_served_counts(lake) -> list:
        Workflow(
            lake,
            lake.root.path,
            stages=(*POST_BRONZE_STAGES, ("serving",)),
            incremental=True,
        ).run()
        run_metrics_df = stored(lake, "observability.run_metrics").where(
            F.col("run_id") == lake.run_id
        )
        return values(run_metrics_df.where("task_name = 'serving'"), "rows_written")

    assert run_and_get_served_counts(published) == [2]
    assert run_and_get_served_counts(
        append_bronze_rows(
            published, [assessment(ano=2023, _ingestion_timestamp=at(6, 2))]
        )
    ) == [1]
    assert values(stored(published, "gold.indicador_municipio_documents"), "ano") == [
        2023,
        2024,
        2025,
    ]


def test_core_jobs_run_end_to_end(spark, given, registered):
    lake, root = registered, registered.root.path
    files = [
        make_delivery(1, "2025,SP,3500001,0,,100", rate_unit="percent"),
        make_delivery(2, "2025,SP,1,0,,7", rate_unit="%"),
    ]
    data_dir = given(
        raw_files=files,
        streaming_landing=[make_message(1, payload(1)), make_message(2, "")],
    )
    jobs.bronze_batch_assessments(spark, data_dir, lake)
    jobs.bronze_stream_events(spark, data_dir, lake)
    jobs.silver_measurements(spark, root, lake)
    assert jobs.quality_gate(spark, root).first().gate_passed
    assert jobs.blocking_gate(spark, root, lake).first().gate_passed
    for job in (jobs.gold_municipality_indicator, jobs.gold_state_summary):
        assert values(job(spark, root, lake), "taxa_alfabetizacao_media") == [0.75]
    jobs.silver_measurements(spark, root, next_run(lake))
    assert values(
        stored(lake, "observability.quarantine_records"), "rejection_reason"
    ) == ["ano", "rate_unit"]


def test_incremental_files_and_partition_overwrites_propagate_to_silver(
    spark, given, registered
):
    def make_csv_lines(year, rate, *codes):
        return [f"{year},SP,{code},0,,{rate}" for code in codes]

    lake, root = registered, registered.root.path
    first_file = make_delivery(
        1,
        *make_csv_lines(2024, 0.1, 1, 2),
        *make_csv_lines(2025, 0.1, 1, 2),
        delivered_at=at(5, 1),
    )
    for file in (
        first_file,
        make_delivery(
            2, *make_csv_lines(2024, 0.2, 1), *make_csv_lines(2025, 0.2, 1, 3)
        ),
    ):
        jobs.incremental_file_ingest(spark, given(raw_files=[file]), lake)
    assert jobs.silver_measurements(spark, root, lake).count() == 5
    jobs.bronze_partition_overwrite(spark, root, lake)
    run_incremental_workflow(lake)
    assert values(
        stored(lake, SILVER.name), "ano", "id_municipio", "taxa_alfabetizacao"
    ) == [
        *[(2024, "0000001", 0.1), (2024, "0000002", 0.1)],
        *[(2025, "0000001", 0.2), (2025, "0000003", 0.2)],
    ]


def test_each_quality_check_detects_violations_in_stored_silver(spark, published):
    lake = published
    valid_df = published.rows_of(SILVER.name).where("ano = 2025")
    invalid_dfs = {
        "silver_not_empty": valid_df.limit(0),
        "record_id_not_null": valid_df.withColumn(
            "record_id", F.lit(None).cast("string")
        ),
        "uf_format": valid_df.withColumn("sigla_uf", F.lit("sp")),
        "municipio_format": valid_df.withColumn("id_municipio", F.lit("1")),
        "rede_domain": valid_df.withColumn("rede", F.lit(1)),
        "taxa_domain": valid_df.withColumn("taxa_alfabetizacao", F.lit(1.1)),
        "record_id_unique": valid_df.union(valid_df),
    }
    assert invalid_dfs.keys() == SILVER_CHECKS.keys()
    for check_name, df in invalid_dfs.items():
        lake.publish(SILVER, df)
        assert check_name in values(
            jobs.quality_gate(spark, lake.root.path).where("NOT passed"), "check_name"
        )
    report_df = jobs.blocking_gate(spark, lake.root.path, lake)
    assert values(report_df.where("NOT passed"), "check_name") == ["duplicate_ids"]


def test_failed_quality_gate_blocks_gold_writes(spark, published):
    marts_before = read_marts(published)
    root = published.root.path
    lake = append_bronze_rows(
        published, [assessment(id_municipio="9999999", _ingestion_timestamp=at(6, 2))]
    )
    assert not run_incremental_workflow(lake)
    assert jobs.silver_approved(spark, root, lake).count() == 3
    for job_name in (name for name in jobs.__all__ if name.startswith("gold_")):
        with pytest.raises(QualityGateError):
            getattr(jobs, job_name)(spark, root, lake)
    assert (
        read_marts(lake) == marts_before
        and jobs.serving_document_upsert(spark, root, lake).count() == 2
    )
    counts = values(
        jobs.layer_count_reconciliation(spark, root),
        "ano",
        "approved_rows",
        "gold_rows",
        "gold_records",
    )
    assert counts == [(2024, 1, 1, 1), (2025, 2, 1, 1)]


def test_failed_revalidation_revokes_silver_approval(spark, given, published):
    lake = next_run(published)
    empty_dimension_dir = given(uf=STATES, municipio=[], avaliacao_alfabetizacao=[])
    assert not jobs.blocking_gate(spark, empty_dimension_dir, lake).first().gate_passed
    with pytest.raises(QualityGateError):
        jobs.gold_state_summary(spark, lake.root.path, lake)


def test_incremental_load_reads_and_rewrites_only_affected_partition(
    published, monkeypatch
):
    def list_files(year: int) -> set[str]:
        dfs = map(published.rows_of, (SILVER.name, MARTS[0]))
        return {path for df in dfs for path in df.inputFiles() if f"={year}/" in path}

    def read_spy(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        scanned_files.update(df.inputFiles())
        return df

    files_2024 = list_files(2024)
    files_2025 = list_files(2025)
    scanned_files = set()
    original_read = Table.read
    lake = append_bronze_rows(published, events=[event(1, taxa_alfabetizacao=1.0)])
    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", read_spy)
        Workflow(
            lake, lake.root.path, stages=POST_BRONZE_STAGES, incremental=True
        ).run_task("silver")
    assert scanned_files and not [
        path for path in scanned_files if "=2024/" in path or ASSESSMENTS in path
    ]
    assert run_incremental_workflow(lake) and rates(lake) == [(2024, 0.5), (2025, 0.75)]
    assert list_files(2024) == files_2024 != set() and not list_files(2025) & files_2025


def test_incremental_loads_match_full_rebuild_after_outages_and_failed_run(
    spark, given, published, outages
):
    loads = [
        (
            [
                assessment(
                    ano=2024, taxa_alfabetizacao=9.0, _ingestion_timestamp=at(6, 1)
                )
            ],
            [event(1, sigla_uf="BA")],
        ),
        (
            [assessment(taxa_alfabetizacao=0.1, _ingestion_timestamp=at(4, 1))],
            [event(2, id_municipio="3500002")],
        ),
    ]
    for load, should_publish in zip(loads, (True, False)):
        lake = append_bronze_rows(published, *load)
        assert (
            outages.survive(lake, lambda: run_incremental_workflow(lake))
            == should_publish
        )
    targets = [{"ano": 2025, "id_municipio": "3500001", "meta": 0.4}]
    dimensions_dir = given(
        uf=STATES,
        municipio=map(municipality, ("3500001", "3500002")),
        meta_municipio=targets,
    )
    assert Workflow(
        next_run(lake), dimensions_dir, stages=POST_BRONZE_STAGES, incremental=True
    ).publishes()

    full_data_dir = given(
        avaliacao_alfabetizacao=[
            assessment(ano=2024),
            assessment(),
            *loads[0][0],
            *loads[1][0],
        ],
        eventos_streaming=loads[0][1] + loads[1][1],
    )
    gold_jobs = [
        "gold_municipality_indicator",
        "gold_state_summary",
        "gold_target_vs_result",
        "gold_temporal_evolution",
    ]
    for mart, job_name in zip(MARTS, gold_jobs):
        rebuilt_df = getattr(jobs, job_name)(spark, full_data_dir)
        assert_same_rows(
            stored(lake, mart).drop("updated_at"), rebuilt_df.drop("updated_at")
        )
    assert values(
        stored(lake, "observability.quarantine_records"), "rejection_reason"
    ) == ["taxa_alfabetizacao"]


def test_coverage_loss_blocks_publishing(spark, published):
    lake = append_bronze_rows(
        published, [assessment(taxa_alfabetizacao=9.0, _ingestion_timestamp=at(6, 1))]
    )
    for _ in range(2):
        assert not run_incremental_workflow(
            lake, protect_coverage=True, started_at=at(6, 2)
        )
    (load_stats,) = rows_of(read_run_load_stats(lake))
    assert load_stats["alerts"] == ["volume_rise", "high_rejection", "coverage_loss"]
    with pytest.raises(QualityGateError):
        jobs.gold_state_summary(spark, lake.root.path, lake)
    assert rates(lake) == [(2024, 0.5), (2025, 0.5)]


def test_load_rollback_persists_across_outages_reruns_and_rebuilds(
    spark, published, outages
):
    bad_rows = [
        assessment(ano=year, taxa_alfabetizacao=0.9, _ingestion_timestamp=at(6, 1))
        for year in (2023, 2024, 2025)
    ]
    lake = append_bronze_rows(
        published,
        [*bad_rows, assessment(taxa_alfabetizacao=0.6, _ingestion_timestamp=at(6, 2))],
    )
    assert run_incremental_workflow(lake)
    inputs = open_inputs(spark, lake.root.path)
    expected = [(2024, 0.5), (2025, 0.6)]
    outages.survive(lake, lambda: withdraw_load(lake, inputs, at(6, 1), at(6, 2)))
    assert values(withdraw_load(lake, inputs, at(6, 1), at(6, 2)), "action") == [
        "kept",
        "removed",
        "restored",
    ]
    assert (
        rates(lake) == expected and stored(lake, BRONZE_ASSESSMENTS.name).count() == 6
    )
    assert (
        values(
            jobs.silver_measurements(spark, lake.root.path, lake),
            "ano",
            "taxa_alfabetizacao",
        )
        == expected
    )


def test_corrected_line_is_replayed_to_bronze_and_silver_exactly_once(
    spark, given, lake, outages
):
    record = {"task_name": "bronze_batch", "payload": "2025,SP,3500001,1,,80"}
    fixes = [
        {"correction": f'{{"rede": {network}}}', "rate_unit": "percent"}
        for network in (3, 2)
    ]
    data_dir = given(
        avaliacao_alfabetizacao=[
            assessment(),
            assessment(rede=3, taxa_alfabetizacao=7.0),
        ],
        quarantine_records=[record],
        quarantine_corrections=[
            {**record, **fix, "correction_id": i} for i, fix in enumerate(fixes)
        ],
        uf=STATES,
    )
    outages.survive(lake, lambda: jobs.quarantine_line_replay(spark, data_dir, lake))
    assert values(
        jobs.quarantine_line_replay(spark, data_dir, next_run(lake)), "outcome"
    ) == ["duplicate", "duplicate"]
    assert values(
        stored(lake, BRONZE_ASSESSMENTS.name), "correction_id", "_pipeline_run_id"
    ) == [(0, lake.run_id)]
    assert values(stored(lake, SILVER.name), "rede", "taxa_alfabetizacao") == [
        (0, 0.5),
        (3, 0.8),
    ]


def test_catalog_and_parquet_inputs_produce_same_mart(spark, awkward, lake):
    spark.sql(f"CREATE NAMESPACE {lake.prefix}theirs_bronze")
    for name in (ASSESSMENTS, EVENTS, "uf"):
        source_df = open_inputs(spark, awkward)[name].withColumn(
            "their_column", F.lit(1)
        )
        source_df.write.saveAsTable(f"{lake.prefix}theirs_bronze.{name}", "orc")
    marts = (
        jobs.gold_municipality_indicator(spark, source)
        for source in (f"catalog:{lake.prefix}theirs_", awkward)
    )
    assert_same_rows(*(mart.drop("updated_at") for mart in marts))
