"""Column profiling for the large raw sources: exact statistics, frequent values and low-cost approximations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import INDICATOR_KEY
from cartilha.functions.keys import finite_or_null, normalise_state_code
from cartilha.functions.rules import VALID_RATE
from cartilha.operators.columns import alias_columns, union_by_name
from cartilha.operators.winners import top_per_key
from cartilha.schemas import ASSESSMENTS, EVENTS, INT, TEXT, build_schema
from cartilha.session import create_local_df
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec

SOURCE_PROFILE = TableSpec(
    "observability.source_profile", "One row per column of the large sources."
)

LARGE_SOURCES = (ASSESSMENTS, EVENTS, "municipio", "meta_municipio", "censo_escolar")
KEY_COLUMNS = {
    ASSESSMENTS: INDICATOR_KEY,
    EVENTS: [*INDICATOR_KEY, "source", "schema_version"],
}
NUM_TOP_VALUES = 10

# HyperLogLog with 2^14 registers has a standard error of 0.8%; the quantile sketch's rank error is 1/accuracy.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 1000

_COLUMN_METADATA_SCHEMA = build_schema(
    column_id=INT, table_name=TEXT, column_name=TEXT, data_type=TEXT
)

# Encode each value as a (text, whole, real) tuple so that all columns share one exact aggregation.
_CELL_SQL_BY_TYPE = {
    "string": "{}, bigint(NULL), double(NULL)",
    "int": "string(NULL), bigint({}), double(NULL)",
    "bigint": "string(NULL), {}, double(NULL)",
    "boolean": "string(NULL), bigint({}), double(NULL)",
    "timestamp": "string(NULL), unix_micros({}), double(NULL)",
    "double": "string(NULL), bigint(NULL), {}",
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each non-metadata column's type, null count, exact distinct count and range, in one scan per table."""
    column_metadata, unpivoted_dfs = [], []
    for table, df in tables.items():
        columns = [
            (table, name, data_type)
            for name, data_type in df.dtypes
            if not name.startswith("_")
        ]
        indexed_columns = [
            (column_id, *column)
            for column_id, column in enumerate(columns, len(column_metadata))
        ]
        stack_args = ", ".join(
            f"{column_id}, {_CELL_SQL_BY_TYPE[data_type].format(name)}"
            for column_id, _, name, data_type in indexed_columns
        )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(indexed_columns)}, {stack_args}) AS (column_id, text, whole, real)"
            )
        )
        column_metadata += indexed_columns

    value_counts = (
        union_by_name(*unpivoted_dfs)
        .groupBy("column_id", "text", "whole", "real")
        .count()
    )
    is_null = "text IS NULL AND whole IS NULL AND real IS NULL"
    aggregations = alias_columns(
        row_count="sum(count)",
        null_count=f"sum(if({is_null}, count, 0))",
        distinct_count=f"count_if(NOT ({is_null}))",
        min_text="min(text)",
        max_text="max(text)",
        min_number="min(number)",
        max_number="max(number)",
    )
    profiles = (
        value_counts.withColumn("number", F.coalesce("whole", finite_or_null("real")))
        .groupBy("column_id")
        .agg(*aggregations)
    )
    metadata_df = create_local_df(
        value_counts.sparkSession,
        (dict(zip(_COLUMN_METADATA_SCHEMA.names, entry)) for entry in column_metadata),
        _COLUMN_METADATA_SCHEMA,
    )
    unit_divisor = F.expr("if(data_type = 'timestamp', 1e6, 1)")
    return (
        metadata_df.join(profiles, "column_id", "left")
        .withColumns(
            {name: F.col(name) / unit_divisor for name in ("min_number", "max_number")}
        )
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .drop("column_id")
    )


def get_frequent_values(
    df: DataFrame, columns: Sequence[str], k: int = NUM_TOP_VALUES
) -> DataFrame:
    """Return the `k` most frequent values of each column as strings, with their share of all rows."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in columns)
    unpivoted_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
    value_counts = unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("occurrences")
    )
    top_values = top_per_key(
        value_counts, ["column_name"], ["occurrences DESC", "value NULLS FIRST"], k
    )
    share = F.col("occurrences") / df.agg(F.count("*")).scalar()
    return top_values.select(
        "column_name", "position", "value", "occurrences", share.alias("share")
    )


def source_profile(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Compute exact column profiles for the large sources and publish the report.

    Values are not normalised. Ranges cover finite values, with booleans as 0 and 1 and timestamps in seconds.
    """
    inputs = open_inputs(spark, data_dir)
    report = profile_columns({name: inputs[name] for name in LARGE_SOURCES})
    return (lake or Lakehouse.scratch(spark)).publish(SOURCE_PROFILE, report)


def source_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent raw values of each key column to detect skew and misspelt codes."""
    inputs = open_inputs(spark, data_dir)
    reports = {
        table: get_frequent_values(inputs[table], columns)
        for table, columns in KEY_COLUMNS.items()
    }
    return union_by_name(
        *(
            report.selectExpr(f"'{table}' AS table_name", "*")
            for table, report in reports.items()
        )
    )


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile assessments and events by state, using sketches to avoid shuffling raw rows.

    Row counts are exact. Distinct counts are within 5%, and rate quartiles have a rank error of at most 0.01.
    """

    def build_approx_distinct_sql(column: str) -> str:
        # Hash the value first, because the sketch ignores empty strings.
        hash_sql = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return (
            f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {DISTINCT_SKETCH_BITS}))"
        )

    rate_sql = f"if({VALID_RATE}, taxa_alfabetizacao, NULL)"
    aggregations = alias_columns(
        row_count="count(1)",
        rate_count=f"count({rate_sql})",
        distinct_municipalities=build_approx_distinct_sql("id_municipio"),
        distinct_files=build_approx_distinct_sql("_source_file"),
        quartiles=f"percentile_approx({rate_sql}, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY})",
    )
    df = open_inputs(spark, data_dir).labelled(ASSESSMENTS, EVENTS)
    state_profiles = df.groupBy(
        "table_name", normalise_state_code().alias("sigla_uf")
    ).agg(*aggregations)
    quartiles = alias_columns(
        rate_p25="quartiles[0]", rate_p50="quartiles[1]", rate_p75="quartiles[2]"
    )
    return state_profiles.select("*", *quartiles).drop("quartiles")
