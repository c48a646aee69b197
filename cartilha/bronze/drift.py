"""Detect schema drift in the headers of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.bronze.deliveries import expected_header
from cartilha.functions.csv_text import header_line
from cartilha.monitoring.audit import record_findings
from cartilha.operators.columns import alias_columns
from cartilha.session import materialize
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse


def find_drifted_headers(deliveries: DataFrame) -> DataFrame:
    """Return deliveries of known datasets whose `header` differs from the expected header (`agreed`)."""
    header_cols = alias_columns(header=header_line("content"), agreed=expected_header())
    return deliveries.select("file_id", "file_name", "dataset", *header_cols).where(
        "header != agreed"
    )


def classify_header_drift(drifted_df: DataFrame) -> DataFrame:
    """Return one row per finding: an unparseable header, or an extra, missing, repeated or moved column."""
    headers_df = drifted_df.selectExpr(
        "file_id",
        "dataset",
        "split(header, ',') AS observed",
        "split(agreed, ',') AS expected",
        """CASE
            WHEN header = '' THEN 'no_header'
            WHEN contains(header, ';') AND NOT contains(header, ',') THEN 'delimiter'
        END AS unreadable""",
    )
    column_names = F.explode_outer(
        F.expr("if(unreadable IS NULL, array_union(expected, observed), NULL)")
    )
    positions_df = headers_df.withColumn("column_name", column_names).selectExpr(
        "*",
        "int(nullif(array_position(expected, column_name), 0)) AS expected_position",
        "int(nullif(array_position(observed, column_name), 0)) AS observed_position",
    )
    finding_expr = """CASE
        WHEN unreadable IS NOT NULL THEN unreadable
        WHEN expected_position IS NULL THEN 'extra'
        WHEN observed_position IS NULL THEN 'missing'
        WHEN size(filter(observed, name -> name = column_name)) > 1 THEN 'repeated'
        WHEN observed_position != expected_position THEN 'moved'
    END AS finding"""
    findings_df = positions_df.selectExpr(
        "file_id",
        "dataset",
        finding_expr,
        "column_name",
        "expected_position",
        "observed_position",
    )
    return findings_df.where("finding IS NOT NULL")


def csv_schema_drift(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Report missing, extra, repeated and moved columns, or a wrong delimiter, in every delivered header.

    Superseded deliveries are checked too, and each drifted file is logged in the audit table.
    """
    drifted_df = materialize(
        find_drifted_headers(open_inputs(spark, data_dir)["raw_files"])
    )
    findings_df = drifted_df.selectExpr(
        "concat(file_name, '#', string(file_id)) AS subject",
        "concat('expected ', agreed, ' but found ', header) AS error_message",
    )
    record_findings(lake or Lakehouse.scratch(spark), "schema_drift", findings_df)
    return classify_header_drift(drifted_df)
