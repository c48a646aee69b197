"""Tests for bronze CSV ingestion: stored data, audit logging and rerun behavior."""

import pytest
from pyspark.sql import functions as F

from cartilha import jobs
from cartilha.bronze import loads
from cartilha.bronze.compaction import compact_events
from cartilha.bronze.tables import BRONZE_EVENTS
from cartilha.quality.errors import ReconciliationError
from cartilha.schemas import TECHNICAL_METADATA_SCHEMA
from cartilha.sources.inputs import open_inputs
from tests.rows import STATES, assessment, make_delivery, municipality
from tests.support import assert_same_rows, at, next_run, rows_of, stored, values

CSV_LINE = "2025,SP,0350308,3,750.5,0.8"


def read_findings(lake, status="FAILED") -> list[str]:
    return values(
        stored(lake, "observability.run_metrics").where(F.col("status") == status),
        "task_name",
    )


def test_assessment_load_partitions_rows_adds_metadata_and_logs_rejected_files(
    spark, given, lake
):
    data_dir = given(
        raw_files=[
            make_delivery(1, CSV_LINE, "1,a/b,,,,"),
            make_delivery(2, CSV_LINE, header="ano;sigla_uf"),
        ]
    )
    for _ in range(2):
        jobs.bronze_batch_assessments(spark, data_dir, lake)
    bronze_df = lake.table("bronze.avaliacao_alfabetizacao").read(with_layout=True)
    assert values(bronze_df, "id_municipio", "ano_part", "sigla_uf_part") == [
        ("0350308", 2025, "SP"),
        (None, 0, "other"),
    ]
    assert bronze_df.dropna(subset=TECHNICAL_METADATA_SCHEMA.names).count() == 2
    assert read_findings(lake) == ["monitor:refused_assessment_file:file2.csv"]


def test_load_is_not_published_when_reconciliation_fails(
    spark, given, lake, monkeypatch
):
    original_typed_lines = loads.typed_lines
    monkeypatch.setattr(
        loads,
        "typed_lines",
        lambda *args: original_typed_lines(*args).where("line_no > 2"),
    )
    with pytest.raises(ReconciliationError):
        jobs.bronze_batch_assessments(
            spark, given(raw_files=[make_delivery(1, CSV_LINE, CSV_LINE)]), lake
        )
    assert stored(lake, "bronze.avaliacao_alfabetizacao").isEmpty()


def test_missing_and_rejected_dimensions_do_not_block_other_dimensions(
    spark, given, lake
):
    targets_file = make_delivery(
        1, "2025,SP,0.7", "2025,BA,", dataset="meta_uf", header="ano,sigla_uf,meta"
    )
    jobs.bronze_batch_dimensions(
        spark, given(raw_files=[targets_file, make_delivery(2, dataset="uf")]), lake
    )
    assert values(stored(lake, "bronze.meta_uf"), "sigla_uf_part", "meta") == [
        ("BA", None),
        ("SP", 0.7),
    ]
    assert read_findings(lake) == ["monitor:refused_dimension_file:file2.csv"]
    assert len(read_findings(lake, "NOT_AVAILABLE")) == 4


def test_lines_reach_bronze_or_quarantine_exactly_once_across_failures_and_reruns(
    spark, given, lake, outages
):
    percent_file = make_delivery(
        1, "2025,sp,42,3,,80", "2025,XX,42,3,,80", rate_unit="percent"
    )
    data_dir = given(raw_files=[percent_file], uf=STATES)
    outages.survive(lake, lambda: jobs.batch_contract_split(spark, data_dir, lake))
    given(raw_files=[make_delivery(2, "2025,SP,42,0,,0.5", "cut")])
    assert jobs.batch_contract_split(spark, data_dir, next_run(lake)).count() == 2

    assert values(
        stored(lake, "bronze.avaliacao_alfabetizacao"), "taxa_alfabetizacao"
    ) == [0.5, 0.8]
    quarantine_df = stored(lake, "observability.quarantine_records")
    assert values(
        quarantine_df, "task_name", "rejection_reason", "payload", "ingestion_timestamp"
    ) == [
        ("bronze_batch", "field_count", "cut", at(7, 1, hours=2)),
        ("bronze_batch", "sigla_uf", "2025,XX,42,3,,80", at(7, 1, hours=1)),
    ]


def test_schema_drift_is_logged_once_per_file(spark, given, lake):
    data_dir = given(
        raw_files=[make_delivery(1, CSV_LINE), make_delivery(2, header="ano,extra")]
    )
    for _ in range(2):
        jobs.csv_schema_drift(spark, data_dir, lake)
    assert read_findings(lake) == ["monitor:schema_drift:file2.csv#2"]


def test_reload_overwrites_partitions_unless_row_count_drops_below_threshold(
    spark, given, lake
):
    def make_batch(year, row_count, ingestion_month):
        return [
            assessment(
                ano=year,
                _source_file=f"{year}/{ingestion_month}",
                _ingestion_timestamp=at(ingestion_month, 5),
            )
        ] * row_count

    data_dir = given(
        avaliacao_alfabetizacao=[
            row for year in (2023, 2024, 2025) for row in make_batch(year, 10, 5)
        ]
    )
    files_before = set(
        jobs.bronze_partition_overwrite(spark, data_dir, lake).inputFiles()
    )
    given(avaliacao_alfabetizacao=[*make_batch(2024, 6, 6), *make_batch(2025, 7, 6)])
    for _ in range(2):
        bronze_df = jobs.bronze_partition_overwrite(spark, data_dir, lake)
        counts_by_source = values(
            bronze_df.groupBy("_source_file").count(), "_source_file", "count"
        )
        assert counts_by_source == [("2023/5", 10), ("2024/5", 10), ("2025/6", 7)]
    assert len(files_before & set(bronze_df.inputFiles())) == 2
    assert read_findings(lake) == ["monitor:held_back_partition:2024/SP"]


@pytest.fixture
def fragmented(spark, awkward, lake):
    table = lake.log(BRONZE_EVENTS)
    table.append(
        open_inputs(spark, awkward)["eventos_streaming"].repartition(12),
        "many small files",
    )
    return table


def test_compaction_merges_files_and_preserves_rows(lake, fragmented):
    rows_before = rows_of(fragmented.read())
    assert (
        values(compact_events(fragmented), "files_before", "files_after")
        == [(12, 1)] * 3
    )
    fragmented.append(fragmented.read(), "many small files")
    assert_same_rows(stored(lake, BRONZE_EVENTS.name), rows_before)


def test_large_monthly_partition_is_compacted_into_multiple_files(fragmented):
    assert (
        1
        < max(
            values(compact_events(fragmented, target_file_bytes=20_000), "files_after")
        )
        < 12
    )


def test_failed_compaction_leaves_original_files_readable(lake, fragmented, outages):
    files_before = fragmented.read().inputFiles()
    outages.after(lake, commits=0)
    with pytest.raises(OSError):
        compact_events(fragmented)
    assert sorted(stored(lake, BRONZE_EVENTS.name).inputFiles()) == sorted(files_before)


def test_municipality_change_preview_lists_codes_to_be_removed(spark, given):
    header = "id_municipio,sigla_uf,nome,populacao,renda_per_capita,pct_rural"
    data_dir = given(municipio=map(municipality, ("3500001", "3500002")), raw_files=[])
    assert jobs.municipality_register_changes(spark, data_dir).isEmpty()
    given(
        raw_files=[
            make_delivery(
                1, "3500001,SP,Vila 3500001,1000,,", dataset="municipio", header=header
            )
        ]
    )
    assert values(
        jobs.municipality_register_changes(spark, data_dir), "id_municipio", "change"
    ) == [("3500002", "removed")]
