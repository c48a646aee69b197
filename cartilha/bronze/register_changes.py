"""Preview changes to the municipality dimension before loading a new delivery."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.bronze.deliveries import (
    has_expected_header,
    get_latest_deliveries,
    typed_lines,
)
from cartilha.operators.winners import greatest_per_key
from cartilha.schemas import DIMENSION_SCHEMAS
from cartilha.sources.inputs import open_inputs

_ATTRIBUTES = [
    name for name in DIMENSION_SCHEMAS["municipio"].names if name != "id_municipio"
]


def diff_municipality_register(
    lines_df: DataFrame, dimension_df: DataFrame
) -> DataFrame:
    """Diff the latest delivered line per code against the dimension and return added, removed and changed codes."""
    keyed_df = lines_df.where("id_municipio IS NOT NULL").drop("payload", "fields")
    latest_df = greatest_per_key(
        keyed_df, ["id_municipio"], ["_ingestion_timestamp", "file_id", "line_no"]
    )
    existing_df = dimension_df.selectExpr(
        "id_municipio", f"struct({', '.join(_ATTRIBUTES)}) AS stored"
    )
    column_diff_exprs = ", ".join(
        f"if({name} <=> stored.{name}, NULL, '{name}')" for name in _ATTRIBUTES
    )
    change_type_expr = """CASE
        WHEN stored IS NULL THEN 'added'
        WHEN line_no IS NULL THEN 'removed'
        WHEN NOT sigla_uf <=> stored.sigla_uf THEN 'moved'
        ELSE 'revised'
    END"""
    diff_df = latest_df.join(existing_df, "id_municipio", "full").selectExpr(
        "id_municipio",
        f"{change_type_expr} AS change",
        f"array_compact(array({column_diff_exprs})) AS changed_columns",
        "stored.sigla_uf AS old_sigla_uf",
        "sigla_uf AS new_sigla_uf",
        "_source_file AS source_file",
        "line_no",
    )
    return diff_df.where("change IN ('added', 'removed') OR size(changed_columns) > 0")


def municipality_register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the municipality codes that the delivered files would add, remove, move to another state or revise.

    Coverage, rankings and state results all depend on this dimension, so a bad delivery affects them even if
    no measurement changes. Loading overwrites the dimension, unless no file is loadable.
    """
    inputs = open_inputs(spark, data_dir)
    files_df = get_latest_deliveries(inputs["raw_files"], "municipio")
    dimension_df = inputs["municipio"]
    baseline_df = (
        dimension_df.limit(0)
        if files_df.where(has_expected_header()).isEmpty()
        else dimension_df
    )
    return diff_municipality_register(typed_lines(files_df, "municipio"), baseline_df)
