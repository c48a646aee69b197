"""Parse delivered CSV files into typed rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions import csv_text
from cartilha.monitoring.audit import record_findings
from cartilha.operators.columns import alias_columns, with_columns_evaluated_once
from cartilha.operators.joins import is_broadcastable, lookup, materialize_with_size
from cartilha.operators.winners import greatest_per_key
from cartilha.schemas import CSV_DATASET_SCHEMAS, get_csv_schema
from cartilha.sources.delivered_files import (
    UNRECOGNISED_DATASET,
    collect_bulk_file_names,
    is_bulk,
    read_numbered_lines,
    read_lines,
)
from cartilha.sources.lakehouse import Lakehouse

CSV_SOURCE_SYSTEM = "csv_delivery"
DELIVERY_ORDER = ["delivered_at", "file_id"]


def filter_by_file_ids(deliveries: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return deliveries whose `file_id` is in `selected_df`. Filtering by ID keeps file contents out of aggregations."""
    ids_df = selected_df.select("file_id")
    return deliveries.join(
        F.broadcast(ids_df) if is_broadcastable(selected_df) else ids_df,
        "file_id",
        "semi",
    )


def get_latest_deliveries(deliveries: DataFrame, *datasets: str) -> DataFrame:
    """Return the latest delivery for each file name, if it belongs to one of `datasets`."""
    latest_df = greatest_per_key(
        deliveries.select("file_name", *DELIVERY_ORDER), ["file_name"], DELIVERY_ORDER
    )
    return filter_by_file_ids(
        deliveries.where(F.col("dataset").isin(*datasets)),
        materialize_with_size(latest_df.select("file_id")),
    )


def expected_header(datasets: Iterable[str] = CSV_DATASET_SCHEMAS) -> Column:
    """Return the expected CSV header for the delivery's dataset, or null if it is not in `datasets`."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{','.join(get_csv_schema(name).names)}'"
        for name in datasets
    )
    return F.expr(f"CASE dataset {when_clauses} END")


def has_expected_header(datasets: Iterable[str] = CSV_DATASET_SCHEMAS) -> Column:
    """Check whether the file has the expected header. Loading requires a match; the schema is never inferred."""
    return csv_text.header_line("content").eqNullSafe(expected_header(datasets))


def typed_lines(deliveries: DataFrame, dataset: str) -> DataFrame:
    """Parse the dataset's files into one row per non-empty data line, skipping files with an unexpected header.

    Each row has the dataset's columns, the line number, `payload`, raw `fields`, and the file's ID,
    rate unit and source metadata. No business rules are applied.
    """
    files_df = deliveries.where(
        (F.col("dataset") == dataset) & has_expected_header([dataset])
    )
    metadata_cols = ["file_id", "rate_unit", "file_name", "delivered_at"]
    explode_expr = F.posexplode(F.split("content", csv_text.LINE_END)).alias(
        "position", "payload"
    )
    lines_df = files_df.select(*metadata_cols, explode_expr).selectExpr(
        *metadata_cols, "position + 1L AS line_no", "payload"
    )
    if bulk_file_names := collect_bulk_file_names(files_df):
        bulk_metadata_df = files_df.where(is_bulk(files_df)).select(*metadata_cols)
        lines_df = lines_df.unionByName(
            lookup(
                read_numbered_lines(files_df.sparkSession, bulk_file_names),
                bulk_metadata_df,
                ["file_name"],
            )
        )
    data_lines_df = lines_df.where("line_no > 1 AND payload != ''")
    renamed_df = data_lines_df.withColumnsRenamed(
        {"file_name": "_source_file", "delivered_at": "_ingestion_timestamp"}
    )
    fields_df = with_columns_evaluated_once(
        renamed_df, fields=csv_text.split_fields("payload")
    )
    return fields_df.withColumns(
        csv_text.parse_fields("fields", get_csv_schema(dataset))
    )


def with_line_counts(deliveries: DataFrame) -> DataFrame:
    """Add `lines_found`, the number of non-empty lines after the header, counted independently of parsing."""
    inline_line_count = csv_text.data_line_count("content")
    if not (bulk_file_names := collect_bulk_file_names(deliveries)):
        return deliveries.withColumn("lines_found", inline_line_count)
    bulk_counts_df = (
        read_lines(deliveries.sparkSession, bulk_file_names)
        .where("payload != ''")
        .groupBy("file_name")
        .count()
    )
    bulk_line_count = F.expr("count - int(content != '')")
    return lookup(deliveries, bulk_counts_df, ["file_name"]).withColumn(
        "lines_found", F.coalesce(bulk_line_count, inline_line_count)
    )


def log_rejected_files(
    lake: Lakehouse,
    deliveries: DataFrame,
    topic: str,
    datasets: Iterable[str] = CSV_DATASET_SCHEMAS,
) -> None:
    """Log every delivery with an unexpected header or an unrecognised dataset."""
    expected = expected_header(datasets)
    actual = csv_text.header_line("content")
    message = F.when(
        F.col("dataset") == UNRECOGNISED_DATASET,
        "not a CSV file whose name mentions a dataset",
    ).otherwise(F.concat(F.lit("expected "), expected, F.lit(" but found "), actual))
    rejected_df = deliveries.where(~has_expected_header(datasets))
    record_findings(
        lake,
        topic,
        rejected_df.select(*alias_columns(subject="file_name", error_message=message)),
    )
