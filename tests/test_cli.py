"""End-to-end CLI tests, from raw file ingestion to the published data mart."""

import gzip
import json
import uuid
from pathlib import Path

import pytest

from cartilha import jobs
from cartilha.cli import main
from tests.rows import ASSESSMENT_HEADER, assessment, event_id, payload
from tests.support import values


class CliDriver:
    """Runs CLI commands against a lakehouse and writes input files to its directories."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root
        self.prefix = f"cli_{uuid.uuid4().hex}_"

    def run(self, *args: str) -> int:
        return main([*args, "--lake", str(self.root), "--prefix", self.prefix])

    def drop(self, relative_path: str, *lines: str) -> str:
        path = self.root / relative_path
        content = "\n".join(lines).encode()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(content) if relative_path.endswith(".gz") else content
        )
        return str(path)

    def table(self, name: str):
        return self.spark.table(self.prefix + name)


@pytest.fixture
def operator(spark, tmp_path) -> CliDriver:
    return CliDriver(spark, tmp_path / "lake")


def test_pipeline_builds_mart_and_includes_corrected_event_on_next_run(operator):
    assert operator.run("setup") == 0
    operator.drop(
        "bronze/raw_files/uf.csv", "sigla_uf,nome,regiao", "SP,São Paulo,Sudeste"
    )
    municipality_header = (
        "id_municipio,sigla_uf,nome,populacao,renda_per_capita,pct_rural"
    )
    operator.drop(
        "bronze/raw_files/municipio.csv",
        municipality_header,
        '3500001,SP,"Vila, Nova",1000,900.5,0.2',
    )
    operator.drop(
        "bronze/raw_files/percent/avaliacao_alfabetizacao.csv.gz",
        ASSESSMENT_HEADER,
        "2025,SP,3500001,0,,80",
    )
    invalid_payload = payload(3, sigla_uf="XX", taxa_alfabetizacao=1.0)
    operator.drop(
        "bronze/streaming_landing/lines.json", payload(1), payload(1), invalid_payload
    )
    operator.drop(
        "bronze/streaming_landing/pretty.json",
        json.dumps(json.loads(payload(2)), indent=2),
    )
    metric_columns = ["taxa_alfabetizacao_media", "quantidade_registros"]

    assert operator.run("run") == 0
    assert values(operator.table("gold.indicador_municipio"), *metric_columns) == [
        (pytest.approx(0.6), 3)
    ]
    assert values(operator.table("observability.quarantine_records"), "payload") == [
        invalid_payload
    ]

    correction = {
        "payload": invalid_payload,
        "correction": {"sigla_uf": "SP", "event_id": event_id(4)},
    }
    operator.drop("observability/quarantine/fixes.json", json.dumps(correction))
    assert (
        operator.run(
            "job",
            "quarantine_replay",
            "--data",
            str(operator.root),
            "--as-of",
            "2026-08-01",
        )
        == 0
    )
    assert operator.run("compact", "events") == operator.run("compact", "audit") == 0
    assert (
        operator.run("compact", "assessments")
        == operator.run("run", "--incremental")
        == 0
    )
    assert values(operator.table("gold.indicador_municipio"), *metric_columns) == [
        (pytest.approx(0.7), 4)
    ]
    assert operator.table("gold.indicador_municipio_documents").count() == 1
    assert values(jobs.run_totals(operator.spark, str(operator.root)), "status") == [
        "SUCCESS",
        "SUCCESS",
    ]

    assert (
        operator.run("job", "stream_delay_windows", "--data", str(operator.root)) == 0
    )
    assert values(operator.table("observability.delay_windows"), "events") == [3]

    assert operator.run("withdraw", "2026-08-01", "2026-08-01T00:00:01") == 0
    assert values(operator.table("gold.indicador_municipio"), *metric_columns) == [
        (pytest.approx(0.6), 3)
    ]


def test_ingestion_requires_state_dimension(operator):
    with pytest.raises(ValueError, match="state register"):
        operator.run("run")


def test_import_preserves_leading_zeros_and_loads_each_file_once(operator):
    assert (
        operator.run(
            "import",
            "uf",
            operator.drop("all.csv", "sigla_uf,nome,regiao", "SP,São Paulo,Sudeste"),
        )
        == 0
    )
    operator.drop(
        "history/a.csv.gz",
        ASSESSMENT_HEADER,
        "2024,SP,0350308,3,,81.5",
        "2024,SP,0350308,2,alta,81.5",
    )
    command = [
        "import",
        "avaliacao_alfabetizacao",
        str(operator.root / "history"),
        "--rate-unit",
        "percent",
    ]
    assert operator.run(*command) == operator.run(*command) == 0
    operator.drop(
        "history/b.csv",
        ASSESSMENT_HEADER,
        "2023,SP,3500001,0,750,85",
        "2023,SP,3500001,0,750,0,85",
    )
    assert operator.run(*command) == 0

    bronze_rows = values(
        operator.table("bronze.avaliacao_alfabetizacao"),
        "id_municipio",
        "taxa_alfabetizacao",
    )
    assert bronze_rows == [("0350308", 0.815), ("3500001", 0.85)]
    assert values(
        operator.table("observability.quarantine_records"),
        "rejection_reason",
        "payload",
    ) == [
        ("field_count", "2023,SP,3500001,0,750,0,85"),
        ("media_portugues", "2024,SP,0350308,2,alta,81.5"),
    ]
    import_metrics_df = operator.table("observability.run_metrics").where(
        "task_name LIKE 'monitor:import:%history'"
    )
    assert values(import_metrics_df, "rows_written") == [0, 1, 1]


def test_import_overwrites_census_and_rejects_mismatched_headers(operator):
    header = "id_escola,ano,id_municipio,rede,matriculas,docentes,tem_biblioteca,tem_internet"
    census_path = operator.drop(
        "census.csv", header, "1,2023,42,3,80,4,true,", "2,2023"
    )
    assert operator.run("import", "censo_escolar", census_path) == 0
    assert values(
        operator.table("bronze.censo_escolar"), "tem_biblioteca", "tem_internet"
    ) == [(True, None)]
    assert values(operator.table("observability.quarantine_records"), "payload") == [
        "2,2023"
    ]
    with pytest.raises(ValueError, match="no file has the header"):
        operator.run(
            "import",
            "meta_brasil",
            operator.drop("swapped.csv", "meta,ano", "0.6,2025"),
        )


def test_failed_quality_gate_writes_report_and_exits_nonzero(
    spark, given, tmp_path, capsys
):
    assert (
        main(
            [
                "job",
                "quality_gate",
                "--data",
                given(avaliacao_alfabetizacao=[assessment()]),
            ]
        )
        == 0
    )
    data_dir = given(
        avaliacao_alfabetizacao=[assessment(rede=1, taxa_alfabetizacao=2.0)]
    )
    report_path = str(tmp_path / "report")
    assert (
        main(["job", "quality_gate", "--data", data_dir, "--output", report_path]) == 1
    )
    assert "quality gate failed: rede_domain, taxa_domain" in capsys.readouterr().err
    assert spark.read.parquet(report_path).count() == 7


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())
