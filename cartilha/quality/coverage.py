"""Yearly coverage of the municipality reference table by approved records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.operators.columns import alias_columns
from cartilha.quality.checks import MIN_COVERAGE, MIN_INTEGRITY
from cartilha.session import materialize
from cartilha.silver.approval import build_approved_records
from cartilha.sources.inputs import open_inputs


def compute_yearly_coverage(
    approved_records: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Compute referential integrity and coverage per year and compare them with the quality gate thresholds."""
    municipality_lookup = municipalities.selectExpr(
        "id_municipio", "true AS is_registered"
    )
    counts_by_municipality = (
        approved_records.groupBy("ano", "id_municipio")
        .count()
        .join(municipality_lookup, "id_municipio", "left")
    )
    aggregations = alias_columns(
        approved_rows="sum(count)",
        orphan_rows="sum(if(is_registered, 0, count))",
        covered="count(is_registered)",
    )
    total_municipalities = municipalities.agg(F.count("*")).scalar()
    ratios = {
        "integrity": F.expr("(approved_rows - orphan_rows) / approved_rows"),
        "coverage": F.coalesce(
            F.try_divide("covered", total_municipalities), F.lit(0.0)
        ),
    }
    yearly_metrics = (
        counts_by_municipality.groupBy("ano").agg(*aggregations).withColumns(ratios)
    )
    return yearly_metrics.selectExpr(
        "ano",
        "approved_rows",
        "orphan_rows",
        "integrity",
        f"integrity >= {MIN_INTEGRITY} AS integrity_ok",
        "covered",
        "coverage",
        f"coverage >= {MIN_COVERAGE} AS coverage_ok",
    )


def compute_coverage_changes(
    approved_records: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Count covered municipalities by state and year, with year-over-year losses and gains."""
    # Each municipality's `collect_set` result is bounded by the number of valid years.
    years_by_municipality = materialize(
        approved_records.groupBy("id_municipio").agg(
            F.collect_set("ano").alias("years")
        )
    )
    state_coverage = (
        years_by_municipality.join(municipalities, "id_municipio")
        .selectExpr("sigla_uf", "years", "explode(years) AS ano")
        .groupBy("sigla_uf", "ano")
        .agg(
            *alias_columns(
                covered="count(1)", retained="count_if(array_contains(years, ano - 1))"
            )
        )
    )
    all_years = years_by_municipality.agg(
        F.expr("sequence(min(array_min(years)), max(array_max(years)))")
    ).scalar()
    state_totals = municipalities.groupBy("sigla_uf").agg(
        F.count("*").alias("registered")
    )
    state_year_spine = state_totals.withColumn("years", all_years).selectExpr(
        "sigla_uf", "registered", "explode(years) AS ano"
    )
    filled_coverage = state_year_spine.join(
        state_coverage, ["sigla_uf", "ano"], "left"
    ).fillna(0, ["covered", "retained"])
    previous_covered = F.lag("covered").over(
        Window.partitionBy("sigla_uf").orderBy("ano")
    )
    return filled_coverage.withColumn("previous_covered", previous_covered).selectExpr(
        "sigla_uf",
        "ano",
        "registered",
        "covered",
        "covered / registered AS coverage",
        "previous_covered",
        "previous_covered - retained AS lost",
        "if(previous_covered IS NULL, NULL, covered - retained) AS gained",
        "covered < previous_covered AS regressed",
    )


def yearly_coverage_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the gate's coverage and integrity thresholds per year to detect failures masked by overall totals."""
    inputs = open_inputs(spark, data_dir)
    return compute_yearly_coverage(build_approved_records(inputs), inputs["municipio"])


def coverage_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track municipality coverage by state and flag year-over-year decreases.

    Each municipality's state comes from the reference table. Years with no records are included.
    """
    inputs = open_inputs(spark, data_dir)
    return compute_coverage_changes(build_approved_records(inputs), inputs["municipio"])
