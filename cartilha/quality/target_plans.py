"""Audit municipal targets for gaps and inconsistencies, which the marts would otherwise show only as nulls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.functions.rules import VALID_YEAR
from cartilha.operators.columns import alias_columns
from cartilha.silver.enrichment import IS_VALID_TARGET, get_yearly_targets
from cartilha.sources.inputs import open_inputs


def summarize_target_issues(
    targets_df: DataFrame, municipalities_df: DataFrame, state_targets_df: DataFrame
) -> DataFrame:
    """Count target issues for each state in `municipalities_df` and each valid year in `targets_df`."""
    # Deduplicated before windowing, so a municipality's window has at most one row per valid year.
    cleaned_df = targets_df.where(VALID_YEAR).selectExpr(
        "int(ano) AS ano", "id_municipio", f"if({IS_VALID_TARGET}, meta, NULL) AS meta"
    )
    prior_years_window = (
        Window.partitionBy("id_municipio")
        .orderBy("ano")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_exprs = alias_columns(
        listed="count(1)",
        usable="count(meta)",
        lowered="count_if(meta < earlier)",
        mean_target="avg(meta)",
    )
    actual_df = (
        cleaned_df.distinct()
        .withColumn(
            "earlier", F.last("meta", ignorenulls=True).over(prior_years_window)
        )
        .join(municipalities_df, "id_municipio")
        .groupBy("ano", "sigla_uf")
        .agg(*agg_exprs)
    )
    expected_df = (
        municipalities_df.groupBy("sigla_uf")
        .agg(F.count("*").alias("registered"))
        .withColumn("years", cleaned_df.agg(F.collect_set("ano")).scalar())
        .selectExpr("explode(years) AS ano", "sigla_uf", "registered")
    )
    joined_df = expected_df.join(actual_df, ["ano", "sigla_uf"], "left").join(
        state_targets_df, ["ano", "sigla_uf"], "left"
    )
    return joined_df.fillna(0, ["listed", "usable", "lowered"]).selectExpr(
        *expected_df.columns,
        "usable",
        "listed - usable AS unusable",
        "registered - listed AS absent",
        "lowered",
        "mean_target",
        "meta AS state_target",
    )


def target_plan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count municipalities whose target is usable, unusable, absent or lowered, per year and state.

    A target is unusable if it is null or outside 0..1, and lowered if it is below the municipality's previous
    usable target. The mean of the usable targets is reported alongside the state target.
    """
    inputs = open_inputs(spark, data_dir)
    return summarize_target_issues(
        inputs["meta_municipio"], inputs["municipio"], get_yearly_targets(inputs, "uf")
    )
