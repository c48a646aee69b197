"""Tests for ingestion completeness and large-file splitting, using synthetic files in the raw and landing folders."""

import bz2
import gzip
from hashlib import sha256
from itertools import product
from pathlib import Path

import pytest

from cartilha import jobs
from cartilha.bronze import registry
from cartilha.plans.setup import set_up
from cartilha.sources import delivered_files
from tests.rows import ASSESSMENT_HEADER, event_id, payload
from tests.support import stored, values

CSV_LINE = "2025,SP,3500001,0,750,0.5"


@pytest.fixture
def drop(lake):
    set_up(lake)

    def write_file(name: str, *lines: str) -> None:
        path = Path(lake.root.path.removeprefix("file:"), "bronze", name)
        path.parent.mkdir(exist_ok=True)
        path.write_bytes("\r\n".join(lines).encode())

    return write_file


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(delivered_files, "WHOLE_FILE_BYTES", 2000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_every_source_file_is_loaded_or_logged(spark, lake, drop):
    drop(
        "raw_files/fraction/AVALIACAO_ALFABETIZACAO [é 100%].CSV",
        ASSESSMENT_HEADER,
        CSV_LINE,
    )
    drop("raw_files/fraction/avaliacao_alfabetizacao empty.csv")
    drop("raw_files/results.csv", ASSESSMENT_HEADER, CSV_LINE)
    drop("raw_files/avaliacao_alfabetizacao.xlsx", "no CSV")
    assert jobs.bronze_batch_assessments(spark, lake.root.path, lake).count() == 1
    rejected_files = [
        name.rpartition("/")[2]
        for name in values(stored(lake, "observability.run_metrics"), "task_name")
    ]
    assert sorted(rejected_files) == [
        "avaliacao_alfabetizacao%20empty.csv",
        "avaliacao_alfabetizacao.xlsx",
        "results.csv",
    ]
    assert values(jobs.csv_schema_drift(spark, lake.root.path), "finding") == [
        "no_header"
    ]
    assert jobs.source_file_registry(spark, lake.root.path).count() == 4


def test_empty_landing_files_are_quarantined_once(spark, lake, drop):
    drop("raw_files/uf.csv", "sigla_uf,nome,regiao", "SP,São Paulo,Sudeste")
    jobs.bronze_batch_dimensions(spark, lake.root.path, lake)
    assert jobs.stream_contract_split(spark, lake.root.path, lake).isEmpty()
    drop("streaming_landing/empty.json")
    drop("streaming_landing/blank.json", "", "")
    drop("streaming_landing/good.json", payload(1), "", payload(2))
    for _ in range(2):
        routed_df = jobs.stream_contract_split(spark, lake.root.path, lake)
    assert values(routed_df, "destination") == [
        "bronze",
        "bronze",
        "quarantine",
        "quarantine",
    ]


def test_large_json_lines_file_is_split_across_tasks_in_line_order(
    spark, lake, drop, small_tasks
):
    drop("streaming_landing/large.json", *map(payload, range(100)))
    events = (
        jobs.bronze_stream_events(spark, lake.root.path, lake)
        .orderBy("message_id")
        .collect()
    )
    assert [event.event_id for event in events] == list(map(event_id, range(100)))
    assert events[-1].message_id - events[0].message_id == 99
    assert (
        len(
            set(
                values(
                    delivered_files.read_lines(spark, [events[0]._source_file]), "block"
                )
            )
        )
        > 3
    )


def test_large_csv_file_preserves_line_numbers_and_is_validated(
    spark, lake, drop, small_tasks
):
    drop("raw_files/uf.csv", "sigla_uf,nome,regiao", "SP,São Paulo,Sudeste")
    jobs.bronze_batch_dimensions(spark, lake.root.path, lake)
    lines = [f"2025,SP,{line_no},0,750,0.5" for line_no in range(3, 500)]
    drop(
        "raw_files/fraction/avaliacao_alfabetizacao.csv",
        "\ufeff" + ASSESSMENT_HEADER,
        "",
        *lines,
        f"{CSV_LINE},5",
    )
    drop("raw_files/fraction/avaliacao_alfabetizacao_2.csv", "another,header", *lines)

    loaded_df = jobs.bronze_batch_assessments(spark, lake.root.path, lake)
    assert loaded_df.count() == 498 and values(
        loaded_df.where("id_municipio != string(line_no)"), "line_no"
    ) == [500]
    report_df = jobs.source_count_reconciliation(spark, lake.root.path)
    assert values(report_df, "lines_found", "rows_rejected", "status") == [
        (497, 0, "refused"),
        (498, 1, "undeclared"),
    ]


def test_redelivered_large_file_is_deduplicated(
    spark, lake, drop, small_tasks, monkeypatch
):
    def register_and_ingest() -> tuple[list, int]:
        registry_rows = jobs.source_file_registry(spark, lake.root.path, lake).collect()
        return (
            registry_rows,
            jobs.incremental_file_ingest(spark, lake.root.path, lake).count(),
        )

    name = "raw_files/fraction/avaliacao_alfabetizacao"
    lines = [ASSESSMENT_HEADER, *[CSV_LINE] * 400]
    drop(f"{name}.csv", *lines)
    (original,), loaded_count = register_and_ingest()
    assert (
        loaded_count == 400 and original.size_bytes > delivered_files.WHOLE_FILE_BYTES
    )

    drop(f"{name}.csv", *lines)
    drop(f"{name}_copy.csv", *lines)
    drop(f"{name}_revised.csv", *lines[:-1], CSV_LINE.replace("0.5", "0.6"))
    registry_rows, loaded_count = register_and_ingest()
    actual = sorted(
        (row.status, row.version, row.first_file_id == original.file_id)
        for row in registry_rows
    )
    assert actual == [
        ("new", 1, False),
        ("new", 1, True),
        ("new", 1, True),
        ("unchanged", 1, True),
    ]
    assert loaded_count == 800

    monkeypatch.setattr(
        registry,
        "content_hashes",
        lambda files: pytest.fail("a known file is hashed again"),
    )
    assert register_and_ingest()[1] == 800


def test_large_file_hash_matches_exact_content(spark, lake, drop, small_tasks):
    # Synthetic lines spanning more than one Arrow batch, with mixed line endings and an invalid UTF-8 byte.
    body = b"a;b\r\n\n\xff\r" + b"\n".join(
        b"%d;\xc3\xa9" % index**3 for index in range(12_000)
    )
    compressors = {"csv": bytes, "csv.gz": gzip.compress, "csv.bz2": bz2.compress}
    cases = product(
        compressors, [b"", b"\xef\xbb\xbf"], [b"", b"\n", b"\r\n\n", b"1" * 9000]
    )
    expected = []
    for index, (suffix, bom, trailer) in enumerate(cases):
        path = Path(
            lake.root.path.removeprefix("file:"),
            "bronze/raw_files",
            f"{index:02d} [é].{suffix}",
        )
        path.write_bytes(compressors[suffix](bom + body + trailer))
        assert path.stat().st_size > delivered_files.WHOLE_FILE_BYTES
        expected.append(sha256(bom + body + trailer).hexdigest())
    registry_rows = (
        jobs.source_file_registry(spark, lake.root.path).orderBy("file_name").collect()
    )
    assert [row.content_hash for row in registry_rows] == expected
