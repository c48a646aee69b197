"""Full loads of the delivered CSV files into typed bronze tables."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.bronze.deliveries import (
    CSV_SOURCE_SYSTEM,
    has_expected_header,
    filter_by_file_ids,
    get_latest_deliveries,
    log_rejected_files,
    typed_lines,
    with_line_counts,
)
from cartilha.bronze.tables import (
    BRONZE_ASSESSMENTS,
    to_bronze_assessments,
    with_technical_metadata,
)
from cartilha.monitoring import audit
from cartilha.operators.columns import alias_columns, union_by_name
from cartilha.quality.errors import reconcile
from cartilha.schemas import (
    ASSESSMENT_SCHEMA,
    ASSESSMENTS,
    DIMENSION_SCHEMAS,
    TECHNICAL_METADATA_SCHEMA,
)
from cartilha.session import run_concurrently, materialize
from cartilha.sources.delivered_files import UNRECOGNISED_DATASET
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.layout import by_state
from cartilha.sources.tables import TableSpec

DIMENSION_TABLES = {
    "uf": TableSpec("bronze.uf", "States, as delivered."),
    "municipio": TableSpec("bronze.municipio", "Municipalities, as delivered."),
    "meta_brasil": TableSpec(
        "bronze.meta_brasil", "National targets per year, as delivered."
    ),
    "meta_uf": TableSpec(
        "bronze.meta_uf", "State targets per year, as delivered.", partitions=by_state
    ),
    "meta_municipio": TableSpec(
        "bronze.meta_municipio",
        "Municipal targets per year, as delivered.",
        partitions=by_state,
    ),
}


def load_assessments(lake: Lakehouse, deliveries: DataFrame) -> int:
    """Overwrite the delivered assessments in bronze if row counts reconcile, and return the number loaded.

    Rows from other sources, such as imports and replays, are preserved because the files cannot reproduce them.
    """
    files_df = get_latest_deliveries(deliveries, ASSESSMENTS, UNRECOGNISED_DATASET)
    table = lake.log(BRONZE_ASSESSMENTS)
    is_delivered = F.col("_source_system").eqNullSafe(CSV_SOURCE_SYSTEM)
    delivered_df = to_bronze_assessments(
        typed_lines(files_df, ASSESSMENTS), CSV_SOURCE_SYSTEM, lake.run_id
    )
    combined_df = union_by_name(delivered_df, table.read().where(~is_delivered))
    staged_version, (source_line_count,), _ = run_concurrently(
        lake.spark,
        lambda: table.stage_overwrite(combined_df, lines=F.count_if(is_delivered)),
        lambda: with_line_counts(files_df.where(has_expected_header()))
        .agg(F.sum("lines_found"))
        .first(),
        lambda: log_rejected_files(lake, files_df, "refused_assessment_file"),
    )
    reconcile(
        BRONZE_ASSESSMENTS.name,
        expected=source_line_count or 0,
        found=staged_version.facts["lines"],
    )
    return table.publish(staged_version).facts["lines"]


def _load_dimension(
    lake: Lakehouse, files: DataFrame, dataset: str, available: bool
) -> None:
    table = lake.snapshot(DIMENSION_TABLES[dataset])
    lines_df = with_technical_metadata(
        typed_lines(files, dataset), CSV_SOURCE_SYSTEM, lake.run_id
    )
    dimension_df = lines_df.select(
        *DIMENSION_SCHEMAS[dataset].names, *TECHNICAL_METADATA_SCHEMA.names
    )
    with audit.audited(
        lake, audit.finding_task_name("load", table.spec.name)
    ) as attempt:
        if available:
            attempt.rows_read = attempt.rows_written = table.replace(
                dimension_df
            ).facts["rows"]
        else:
            table.create(dimension_df.schema)
            attempt.status, attempt.error_message = (
                audit.NOT_AVAILABLE,
                "no loadable file was delivered",
            )


def load_dimensions(
    lake: Lakehouse, deliveries: DataFrame
) -> Counter[tuple[str, bool]]:
    """Overwrite each dimension table that has a loadable file, and log unavailable datasets and rejected files.

    Returns file counts keyed by `(dataset, was_loaded)`.
    """
    latest_df = get_latest_deliveries(
        deliveries, *DIMENSION_SCHEMAS, UNRECOGNISED_DATASET
    )
    header_checks_df = materialize(
        latest_df.select("file_id", "dataset", has_expected_header().alias("ok"))
    )
    file_counts = Counter(
        {
            (dataset, is_valid): count
            for dataset, is_valid, count in header_checks_df.groupBy("dataset", "ok")
            .count()
            .collect()
        }
    )
    files_df = filter_by_file_ids(deliveries, header_checks_df)
    load_tasks = [
        partial(
            _load_dimension, lake, files_df, dataset, file_counts[dataset, True] > 0
        )
        for dataset in DIMENSION_SCHEMAS
    ]
    run_concurrently(
        lake.spark,
        *load_tasks,
        lambda: log_rejected_files(lake, files_df, "refused_dimension_file"),
    )
    return file_counts


def bronze_batch_assessments(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Load the latest assessment files into bronze, typed and partitioned by year and state.

    No business rules are applied: strings are unchanged, unparseable numbers become null, and rates keep
    their source unit until silver converts them. Rejected files are logged. If `data_dir` is a
    lakehouse, plain and gzipped files are read from its delivery folder.
    """
    lake = lake or Lakehouse.scratch(spark)
    load_assessments(lake, open_inputs(spark, data_dir)["raw_files"])
    bronze_df = (
        lake.log(BRONZE_ASSESSMENTS)
        .read()
        .where(F.col("_source_system") == CSV_SOURCE_SYSTEM)
    )
    return bronze_df.select(
        *ASSESSMENT_SCHEMA.names,
        "rate_unit",
        "_source_file",
        "line_no",
        "_ingestion_timestamp",
    )


def bronze_batch_dimensions(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Load the state and municipality dimensions and the three target tables, and return load statistics.

    A dataset without a loadable file is reported as not available and does not block the others.
    """
    lake = lake or Lakehouse.scratch(spark)
    file_counts = load_dimensions(lake, open_inputs(spark, data_dir)["raw_files"])

    def build_load_summary(dataset: str) -> DataFrame:
        agg_exprs = alias_columns(
            table_name=f"'{dataset}'",
            status=f"'{audit.SUCCESS if file_counts[dataset, True] else audit.NOT_AVAILABLE}'",
            files_loaded=f"{file_counts[dataset, True]}L",
            files_refused=f"{file_counts[dataset, False]}L",
            rows_loaded="count(1)",
            null_cells=" + ".join(
                f"count_if({column} IS NULL)"
                for column in DIMENSION_SCHEMAS[dataset].names
            ),
        )
        return lake.snapshot(DIMENSION_TABLES[dataset]).read().agg(*agg_exprs)

    return union_by_name(*map(build_load_summary, DIMENSION_SCHEMAS))
