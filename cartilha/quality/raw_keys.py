"""Raw source quality reports, split by who can fix the issue: missing fields, orphan keys and invalid state codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import BATCH_SOURCE, INDICATOR_KEY
from cartilha.functions import rules
from cartilha.functions.keys import normalise_municipality_code, normalise_state_code
from cartilha.operators.columns import alias_columns, union_by_name
from cartilha.operators.joins import with_membership_flag
from cartilha.schemas import ASSESSMENTS, EVENT_SCHEMA, EVENTS
from cartilha.sources.inputs import open_inputs

_BLANK_PREDICATE_BY_TYPE = {"string": "trim({}) = ''", "double": "isnan({})"}


def compute_field_completeness(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count null and blank values per `source` and field. All fields are counted in a single scan."""
    dtypes = dict(df.dtypes)
    counts_sql = ", ".join(
        f"""struct('{name}' AS field_name, count(1) AS row_count, count_if({name} IS NULL) AS null_count,
                   count_if({_BLANK_PREDICATE_BY_TYPE.get(dtypes[name], "false").format(name)}) AS blank_count)"""
        for name in fields
    )
    field_counts_df = (
        df.groupBy("source")
        .agg(F.expr(f"array({counts_sql}) AS fields"))
        .selectExpr("source", "inline(fields)")
    )
    return field_counts_df.selectExpr(
        "*",
        "(row_count - null_count - blank_count) / row_count AS completeness",
        "null_count + blank_count = 0 AS passed",
    )


def critical_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each critical field per source. A field fails if any value is null or blank."""
    bronze = open_inputs(spark, data_dir).bronze()
    reports = {
        ASSESSMENTS: compute_field_completeness(
            bronze.assessments.withColumn("source", F.lit(BATCH_SOURCE)), INDICATOR_KEY
        ),
        EVENTS: compute_field_completeness(bronze.events, EVENT_SCHEMA.names),
    }
    return union_by_name(
        *(
            report_df.selectExpr(f"'{name}' AS table_name", "*")
            for name, report_df in reports.items()
        )
    )


def referential_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List municipality codes used in measurements, targets or the census but missing from the dimension table."""
    inputs = open_inputs(spark, data_dir)
    references_df = inputs.labelled(
        ASSESSMENTS, EVENTS, "meta_municipio", "censo_escolar"
    ).where("id_municipio IS NOT NULL")
    codes_df = references_df.groupBy(
        "table_name", normalise_municipality_code().alias("id_municipio")
    ).agg(
        *alias_columns(row_count="count(1)", first_ano="min(ano)", last_ano="max(ano)")
    )
    totals_df = references_df.groupBy("table_name").agg(
        F.count("*").alias("coded_rows")
    )
    orphans_df = codes_df.join(inputs["municipio"], "id_municipio", "anti")
    # Safe to broadcast: the totals have one row for each of the four tables.
    return orphans_df.join(F.broadcast(totals_df), "table_name").selectExpr(
        "table_name",
        "id_municipio",
        f"{rules.MUNICIPALITY_FORMAT} AS well_formed",
        "row_count",
        "row_count / coded_rows AS share",
        "first_ano",
        "last_ano",
    )


def state_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements whose state code is missing, unknown, or inconsistent with their municipality."""
    inputs = open_inputs(spark, data_dir)
    keys = alias_columns(
        sigla_uf=normalise_state_code(), id_municipio=normalise_municipality_code()
    )
    key_counts_df = (
        inputs.labelled(ASSESSMENTS, EVENTS).groupBy("table_name", *keys).count()
    )
    municipalities_df = inputs["municipio"].selectExpr(
        "id_municipio", "sigla_uf AS registered_uf"
    )
    flagged_df = with_membership_flag(
        key_counts_df.join(municipalities_df, "id_municipio", "left"),
        "known_state",
        F.col("sigla_uf"),
        inputs["uf"].select("sigla_uf"),
    )
    problem_sql = """CASE
        WHEN coalesce(sigla_uf, '') = '' THEN 'missing'
        WHEN NOT known_state THEN 'unknown'
        WHEN registered_uf != sigla_uf THEN 'mismatch'
    END"""
    return (
        flagged_df.withColumn("problem", F.expr(problem_sql))
        .where("problem IS NOT NULL")
        .groupBy("table_name", "sigla_uf", "registered_uf", "problem")
        .agg(
            *alias_columns(row_count="sum(count)", municipalities="count(id_municipio)")
        )
    )
