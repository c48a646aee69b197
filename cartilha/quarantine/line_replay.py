"""Apply manual corrections to quarantined CSV lines and silver records."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.bronze.tables import (
    BRONZE_ASSESSMENTS,
    mark_rates_as_fractions,
    to_bronze_assessments,
)
from cartilha.bronze.validation import validate_lines
from cartilha.functions import csv_text, json_text
from cartilha.monitoring.audit import audited, finding_task_name
from cartilha.operators.columns import with_columns_evaluated_once
from cartilha.operators.joins import lookup, get_existing_keys
from cartilha.operators.merge import merge
from cartilha.quarantine.replay import REPLAY_TIME
from cartilha.schemas import ASSESSMENT_SCHEMA
from cartilha.session import run_concurrently, materialize, materialize_with_metric
from cartilha.silver.approval import approved
from cartilha.silver.canonical import SILVER, to_silver_records, normalise_assessments
from cartilha.silver.upkeep import read_active_bronze, ensure_silver
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse

_IS_CSV_LINE = "task_name = 'bronze_batch'"
_RECORD_KEY = ["task_name", "payload"]


def _corrected_field(position: int, name: str) -> Column:
    """Return a field's corrected text, falling back to the original. An explicit null in the correction clears it."""
    original_value = F.when(
        F.size("line") == len(ASSESSMENT_SCHEMA), F.get("line", position)
    ).otherwise(json_text.typed_value(f"record['{name}']", "string"))
    patched_value = F.when(
        F.map_contains_key("patch", name),
        json_text.typed_value(f"patch['{name}']", "string"),
    )
    return F.coalesce(patched_value.otherwise(original_value), F.lit(""))


def apply_line_corrections(
    corrections_df: DataFrame, quarantine_df: DataFrame, states_df: DataFrame
) -> DataFrame:
    """Apply each correction to its quarantined record, then parse and validate it like an incoming CSV line.

    The `outcome` is "unmatched", "bad_correction" or "rejected", or null for a valid row.
    """
    replayable_df = quarantine_df.where(f"{_IS_CSV_LINE} OR task_name = 'quality'")
    matched_keys_df = get_existing_keys(
        corrections_df, replayable_df, _RECORD_KEY
    ).withColumn("is_known", F.lit(True))
    parsed_df = with_columns_evaluated_once(
        lookup(corrections_df, matched_keys_df, _RECORD_KEY),
        line=F.when(F.expr(_IS_CSV_LINE), csv_text.split_fields("payload")),
        record=F.when(~F.expr(_IS_CSV_LINE), json_text.extract_all_members("payload")),
        patch=json_text.extract_all_members("correction"),
    )
    fields = F.array(
        *(
            _corrected_field(position, name)
            for position, name in enumerate(ASSESSMENT_SCHEMA.names)
        )
    )
    rate_unit = F.expr(f"if({_IS_CSV_LINE}, rate_unit, 'fraction')")
    typed_cols = {
        "rate_unit": rate_unit,
        **csv_text.parse_fields("fields", ASSESSMENT_SCHEMA),
    }
    outcome_sql = """CASE
        WHEN is_known IS NULL THEN 'unmatched'
        WHEN patch IS NULL THEN 'bad_correction'
        WHEN rejection_reason IS NOT NULL THEN 'rejected'
    END AS outcome"""
    validated_df = validate_lines(
        with_columns_evaluated_once(parsed_df, fields=fields).withColumns(typed_cols),
        states_df,
    )
    return validated_df.selectExpr(
        "correction_id",
        "payload",
        *ASSESSMENT_SCHEMA.names,
        "rejection_reason",
        outcome_sql,
    )


def with_outcomes(corrected_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Set the `outcome` of valid rows to "replayed" or "duplicate".

    A row is replayed if its `record_id` is unpublished and it has the lowest `correction_id` among the valid
    rows for both its `record_id` and its `payload`.
    """
    valid_df = corrected_df.where("outcome IS NULL")
    first_per_id_df, first_per_payload_df = (
        valid_df.groupBy(key).agg(F.min("correction_id").alias("correction_id"))
        for key in ("record_id", "payload")
    )
    unpublished_df = first_per_id_df.join(
        get_existing_keys(valid_df, published_df, ["record_id"]), "record_id", "anti"
    )
    to_replay_df = unpublished_df.join(
        first_per_payload_df, "correction_id"
    ).selectExpr("correction_id", "'replayed' AS chosen")
    outcome = F.coalesce("outcome", "chosen", F.lit("duplicate"))
    return (
        corrected_df.join(to_replay_df, "correction_id", "left")
        .withColumn("outcome", outcome)
        .drop("chosen")
    )


def quarantine_line_replay(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    as_of: datetime = REPLAY_TIME,
) -> DataFrame:
    """Apply corrections to quarantined CSV lines and silver records, and publish the valid rows idempotently.

    Replayed rows are appended to bronze as assessments ingested at `as_of` and merged into silver, where they
    never overwrite an approved record. The quarantined originals are not modified. Returns each correction's outcome.
    """
    lake, inputs = lake or Lakehouse.scratch(spark), open_inputs(spark, data_dir)
    bronze_table = lake.log(BRONZE_ASSESSMENTS)
    silver_table = lake.snapshot(SILVER)
    with audited(
        lake, finding_task_name("quarantine_line_replay"), once=False
    ) as attempt:
        lines_df = apply_line_corrections(
            inputs["quarantine_corrections"], inputs["quarantine_records"], inputs["uf"]
        )
        incoming_df = lines_df.withColumns(
            {"_source_file": F.lit("quarantine"), "_ingestion_timestamp": F.lit(as_of)}
        )
        corrected_df, _ = run_concurrently(
            spark,
            lambda: materialize(
                normalise_assessments(incoming_df).withColumn(
                    "record_id", F.sha2("record_key", 256)
                )
            ),
            lambda: ensure_silver(lake, read_active_bronze(lake, inputs)),
        )
        existing_df = silver_table.read(
            partitions=silver_table.partitions_of(corrected_df.where("outcome IS NULL"))
        )
        results_df, (attempt.rows_read, attempt.rows_rejected) = (
            materialize_with_metric(
                with_outcomes(corrected_df, approved(existing_df, inputs["uf"])),
                F.expr("struct(count(1), count_if(outcome = 'rejected'))"),
            )
        )
        replayed_df = results_df.where("outcome = 'replayed'")
        # Skip rows already in bronze: a failure between the two writes leaves them there but not in silver.
        new_df = replayed_df.join(
            bronze_table.read().where("correction_id IS NOT NULL"),
            "correction_id",
            "anti",
        )
        to_append_df = to_bronze_assessments(
            mark_rates_as_fractions(new_df), "quarantine_replay", lake.run_id
        )
        attempt.rows_written = bronze_table.append(
            to_append_df, f"replay/{uuid.uuid4()}"
        )["rows"]
        merge(silver_table, to_silver_records(replayed_df), ["record_id"])
    is_valid = "outcome IN ('replayed', 'duplicate')"
    value_exprs = [
        f"if({is_valid}, {name}, NULL) AS {name}"
        for name in ("record_id", *ASSESSMENT_SCHEMA.names)
    ]
    reason_sql = "if(outcome = 'rejected', rejection_reason, NULL) AS rejection_reason"
    return results_df.selectExpr("correction_id", "outcome", reason_sql, *value_exprs)
