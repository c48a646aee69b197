"""Import CSV exports from outside the delivery folder, such as historical backfills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.bronze.deliveries import (
    has_expected_header,
    log_rejected_files,
    typed_lines,
)
from cartilha.bronze.loads import DIMENSION_TABLES
from cartilha.bronze.tables import with_technical_metadata
from cartilha.bronze.validation import ingest_validated_lines
from cartilha.monitoring import audit
from cartilha.quarantine.store import set_aside_new
from cartilha.schemas import ASSESSMENTS, TECHNICAL_METADATA_SCHEMA, get_csv_schema
from cartilha.sources.delivered_files import read_deliveries
from cartilha.sources.inputs import LakehouseInputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec

SCHOOL_CENSUS = TableSpec(
    "bronze.censo_escolar", "One row per school and census year, as delivered."
)

_SOURCE_SYSTEM = "csv_import"
_REPLACED_TABLES = {**DIMENSION_TABLES, "censo_escolar": SCHOOL_CENSUS}
IMPORTABLE_DATASETS = (ASSESSMENTS, *_REPLACED_TABLES)


def _append_assessments(lake: Lakehouse, files_df: DataFrame) -> tuple[int, int]:
    states_df = LakehouseInputs(lake).or_empty("uf")
    if states_df.isEmpty():
        raise ValueError(
            "import the state register first; without it every line would be quarantined"
        )
    lines_df = ingest_validated_lines(lake, files_df, states_df, _SOURCE_SYSTEM)
    return lines_df.selectExpr(
        "count_if(rejection_reason IS NULL)", "count(rejection_reason)"
    ).first()


def _replace_table(
    lake: Lakehouse, files_df: DataFrame, dataset: str
) -> tuple[int, int]:
    if files_df.where(has_expected_header([dataset])).isEmpty():
        raise ValueError(
            f"no file has the header of {dataset}, so the table stays as it is"
        )
    lines_df = typed_lines(files_df, dataset)
    columns = get_csv_schema(dataset).names
    has_valid_field_count = F.size("fields") == len(columns)
    rejected_count = set_aside_new(
        lake,
        lines_df.withColumn(
            "rejection_reason", F.when(~has_valid_field_count, "field_count")
        ),
        "import",
    )
    valid_df = with_technical_metadata(
        lines_df.where(has_valid_field_count), _SOURCE_SYSTEM, lake.run_id
    )
    version = lake.snapshot(_REPLACED_TABLES[dataset]).replace(
        valid_df.select(*columns, *TECHNICAL_METADATA_SCHEMA.names)
    )
    return version.facts["rows"], rejected_count


def import_csv(
    lake: Lakehouse, dataset: str, path: str, rate_unit: str = "fraction"
) -> int:
    """Load the CSV files at `path` into the dataset's bronze table, and return the number of rows written.

    Assessments are validated like regular deliveries and appended once per file, so re-importing a folder loads only
    new files. Other datasets overwrite their tables. Invalid lines are quarantined and rejected files are logged.
    """
    with audit.audited(
        lake, audit.finding_task_name("import", path), once=False
    ) as attempt:
        files_df = read_deliveries(lake.spark, path, dataset).withColumn(
            "rate_unit", F.lit(rate_unit)
        )
        if dataset == ASSESSMENTS:
            attempt.rows_written, attempt.rows_rejected = _append_assessments(
                lake, files_df
            )
        else:
            log_rejected_files(lake, files_df, "refused_import", [dataset])
            attempt.rows_written, attempt.rows_rejected = _replace_table(
                lake, files_df, dataset
            )
        attempt.rows_read = attempt.rows_written + attempt.rows_rejected
    return attempt.rows_written
