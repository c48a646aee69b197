"""Row-level validation and file-level data quality reports for delivered assessments."""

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
    mark_rates_as_fractions,
    to_bronze_assessments,
)
from cartilha.domain import MUNICIPALITY_CODE_DIGITS, RATE_SCALES
from cartilha.functions import rules
from cartilha.functions.keys import rate_scale, normalise_state_code
from cartilha.operators.columns import alias_columns, union_by_name
from cartilha.operators.joins import with_membership_flag
from cartilha.quarantine.store import quarantine_rejected_rows
from cartilha.schemas import ASSESSMENT_SCHEMA, ASSESSMENTS
from cartilha.session import run_concurrently, materialize
from cartilha.sources.claims import Claim, claim_new_files
from cartilha.sources.delivered_files import UNRECOGNISED_DATASET
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec

VALIDATED_FILES = TableSpec(
    "observability.validated_files", "Assessment deliveries taken up for validation."
)


def _empty_or(column: str, rule: str) -> str:
    return f"get(fields, {ASSESSMENT_SCHEMA.names.index(column)}) = '' OR {rule}"


LINE_RULES = {
    "field_count": f"size(fields) = {len(ASSESSMENT_SCHEMA)}",
    "ano": rules.VALID_YEAR,
    "sigla_uf": "known_state",
    "id_municipio": _empty_or(
        "id_municipio",
        rules.matches("id_municipio", f"[0-9]{{1,{MUNICIPALITY_CODE_DIGITS}}}"),
    ),
    "rede": rules.KNOWN_NETWORK,
    "media_portugues": _empty_or("media_portugues", "media_portugues IS NOT NULL"),
    "rate_unit": f"rate_unit IN {tuple(RATE_SCALES)}",
    "taxa_alfabetizacao": _empty_or("taxa_alfabetizacao", rules.VALID_RATE),
}


def validate_lines(lines_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Convert rates from their declared unit to fractions and set `rejection_reason` on invalid lines."""
    lines_df = lines_df.withColumn(
        "taxa_alfabetizacao", F.col("taxa_alfabetizacao") / rate_scale()
    )
    lines_df = with_membership_flag(
        lines_df, "known_state", normalise_state_code(), states_df.select("sigla_uf")
    )
    return lines_df.withColumn(
        "rejection_reason", rules.first_failed_rule(LINE_RULES)
    ).drop("fields", "known_state")


def parse_and_validate_files(files_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Parse assessment files and return each line with its validation result."""
    return validate_lines(typed_lines(files_df, ASSESSMENTS), states_df)


def ingest_validated_lines(
    lake: Lakehouse,
    deliveries: DataFrame,
    states_df: DataFrame,
    source_system: str = CSV_SOURCE_SYSTEM,
) -> DataFrame:
    """Route each line of the new assessment files to bronze or quarantine, and return all processed lines."""
    ingestion_log = lake.log(VALIDATED_FILES)
    bronze_table = lake.log(BRONZE_ASSESSMENTS)

    def ingest_claim(claim: Claim) -> DataFrame:
        files_df = filter_by_file_ids(deliveries, claim.files)
        lines_df, _ = run_concurrently(
            lake.spark,
            lambda: materialize(parse_and_validate_files(files_df, states_df)),
            lambda: log_rejected_files(
                lake, files_df, f"refused_in_claim-{claim.number}"
            ),
        )
        quarantine_rejected_rows(lake, lines_df, "bronze_batch", claim.batch_id)
        valid_df = mark_rates_as_fractions(lines_df.where("rejection_reason IS NULL"))
        bronze_table.append(
            to_bronze_assessments(valid_df, source_system, lake.run_id), claim.batch_id
        )
        return lines_df

    latest_df = get_latest_deliveries(
        deliveries, ASSESSMENTS, UNRECOGNISED_DATASET
    ).select("file_id", "file_name", "delivered_at")
    return union_by_name(
        *map(ingest_claim, claim_new_files(ingestion_log, latest_df, bronze_table))
    )


def batch_contract_split(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Validate newly delivered assessment lines, writing valid ones to bronze and invalid ones to quarantine.

    Returns each line with its first failed rule or, if valid, its rate as a fraction. The rate
    unit is declared by the file and is never inferred from the values.
    """
    inputs = open_inputs(spark, data_dir)
    lines_df = ingest_validated_lines(
        lake or Lakehouse.scratch(spark), inputs["raw_files"], inputs["uf"]
    )
    return lines_df.selectExpr(
        "_source_file AS file_name",
        "line_no",
        "payload",
        "rejection_reason",
        "if(rejection_reason IS NULL, taxa_alfabetizacao, NULL) AS taxa_alfabetizacao",
    )


def rate_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each assessment file's rates against its declared unit, to catch mislabelled scales.

    A file is flagged as suspect if its unit is unknown, if it declares fractions and most rates exceed 1,
    or if it declares percentages and no rate exceeds 1.
    """
    files_df = get_latest_deliveries(
        open_inputs(spark, data_dir)["raw_files"], ASSESSMENTS
    )
    rates_df = typed_lines(files_df, ASSESSMENTS).select(
        "rate_unit",
        *alias_columns(
            file_name="_source_file", rate="taxa_alfabetizacao", scale=rate_scale()
        ),
    )
    in_range = "if(scale IS NULL, NULL, rate >= 0 AND rate <= scale)"
    per_file_df = rates_df.groupBy("file_name", "rate_unit").agg(
        *alias_columns(
            rates="count(rate)",
            above_one="count_if(rate > 1)",
            out_of_range=f"sum(int(NOT {in_range}))",
            mean_fraction=f"avg(rate / scale) FILTER (WHERE {in_range})",
        )
    )
    is_suspect = """CASE rate_unit
        WHEN 'fraction' THEN above_one * 2 > rates
        WHEN 'percent' THEN above_one = 0
        ELSE true
    END"""
    return per_file_df.where("rates > 0").withColumn("suspect", F.expr(is_suspect))


def source_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each assessment file's declared row count with the lines found, accepted and rejected.

    Lines are counted independently of parsing, so the report also exposes rows dropped by the loader.
    """
    inputs = open_inputs(spark, data_dir)
    files_df = get_latest_deliveries(inputs["raw_files"], ASSESSMENTS)
    source_counts_df = with_line_counts(files_df).select(
        "file_id",
        "file_name",
        "declared_rows",
        "lines_found",
        has_expected_header().alias("loadable"),
    )
    validation_counts_df = (
        parse_and_validate_files(files_df, inputs["uf"])
        .groupBy("file_id")
        .agg(*alias_columns(judged="count(1)", rejected="count(rejection_reason)"))
    )
    return source_counts_df.join(validation_counts_df, "file_id", "left").selectExpr(
        "file_name",
        "declared_rows",
        "lines_found",
        "coalesce(judged - rejected, 0) AS rows_accepted",
        "coalesce(rejected, 0) AS rows_rejected",
        "lines_found - declared_rows AS difference",
        """CASE
            WHEN NOT loadable THEN 'refused'
            WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN lines_found != declared_rows THEN 'mismatch'
            ELSE 'ok'
        END AS status""",
    )
