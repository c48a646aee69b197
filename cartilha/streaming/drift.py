"""Detect schema drift between producer payloads and the event contract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cartilha.functions import json_text
from cartilha.operators.columns import alias_columns, with_columns_evaluated_once
from cartilha.schemas import EVENT_SCHEMA
from cartilha.sources.inputs import open_inputs

_EXPECTED_TYPES = {
    field.name: "number" if isinstance(field.dataType, NumericType) else "string"
    for field in EVENT_SCHEMA
}


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Profile well-formed payloads, returning one row per schema version, top-level field and JSON type."""
    parsed_df = with_columns_evaluated_once(
        messages, members=json_text.extract_all_members("payload")
    ).where("members IS NOT NULL")
    field_names_sql = f"array_union(map_keys(members), array{tuple(_EXPECTED_TYPES)})"
    fields_df = parsed_df.withColumn(
        "schema_version", json_text.string_value("members['schema_version']")
    ).selectExpr(
        "schema_version",
        "arrived_at",
        f"explode({field_names_sql}) AS field_name",
        "members",
    )
    is_present = F.expr("map_contains_key(members, field_name)")
    json_type = F.when(
        is_present, json_text.json_type("members[field_name]")
    ).otherwise("absent")
    expected_type_cases = " ".join(
        f"WHEN '{name}' THEN '{expected_type}'"
        for name, expected_type in _EXPECTED_TYPES.items()
    )
    aggregations = alias_columns(
        status=f"""CASE
            WHEN field_name NOT IN {tuple(_EXPECTED_TYPES)} THEN 'extra'
            WHEN json_type IN ('absent', 'null') THEN 'missing'
            WHEN json_type = CASE field_name {expected_type_cases} END THEN 'expected'
            ELSE 'wrong_type'
        END""",
        messages="count(1)",
        first_seen="min(arrived_at)",
        last_seen="max(arrived_at)",
    )
    return (
        fields_df.withColumn("json_type", json_type)
        .groupBy("schema_version", "field_name", "json_type")
        .agg(*aggregations)
    )


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types sent under each schema version as expected, missing, mistyped or extra."""
    return profile_json_fields(open_inputs(spark, data_dir)["streaming_landing"])
