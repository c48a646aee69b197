"""School census attributes per municipality, and the mart enriched with them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import INDICATOR_KEY, LAST_YEAR
from cartilha.gold.marts import build_municipality_indicator
from cartilha.operators.columns import alias_columns
from cartilha.operators.joins import lookup
from cartilha.silver.approval import get_published_records
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec

ENRICHED_INDICATOR = TableSpec(
    "gold.enriched_indicator",
    "Mean rate with territorial and school attributes. Grain: ano, sigla_uf, id_municipio, rede.",
)
TERRITORY_ATTRIBUTES = ["populacao", "renda_per_capita", "pct_rural"]
CENSUS_ATTRIBUTES = [
    "census_ano",
    "schools",
    "pupils_per_teacher",
    "library_share",
    "internet_share",
]


def build_census_profiles(census: DataFrame) -> DataFrame:
    """Aggregate the census by municipality and year. Duplicate rows for a school and year count once."""
    staffed_filter = "FILTER (WHERE matriculas > 0 AND docentes > 0)"
    measures = alias_columns(
        schools="count(1)",
        pupils="sum(greatest(matriculas, 0))",
        pupils_per_teacher=f"sum(matriculas) {staffed_filter} / sum(docentes) {staffed_filter}",
        library_share="avg(double(tem_biblioteca))",
        internet_share="avg(double(tem_internet))",
    )
    schools = census.where("id_municipio IS NOT NULL").drop("rede").distinct()
    return schools.groupBy("id_municipio", F.col("ano").alias("census_ano")).agg(
        *measures
    )


def enrich_with_census(
    yearly_aggregates: DataFrame, municipalities: DataFrame, census: DataFrame
) -> DataFrame:
    """Enrich yearly aggregates with municipality attributes and the latest census as of each year.

    Each municipality's profiles are collected into an array with one element per census, so the as-of
    join is a plain equi-join with no row fan-out.
    """
    census_history = (
        build_census_profiles(census.where(f"ano <= {LAST_YEAR}"))
        .groupBy("id_municipio")
        .agg(F.collect_list(F.struct(*CENSUS_ATTRIBUTES)).alias("censuses"))
    )
    return (
        yearly_aggregates.join(
            municipalities.select("id_municipio", *TERRITORY_ATTRIBUTES),
            "id_municipio",
            "left",
        )
        .join(census_history, "id_municipio", "left")
        .withColumn(
            "census", F.expr("array_max(filter(censuses, it -> it.census_ano <= ano))")
        )
        .select(*yearly_aggregates.columns, *TERRITORY_ATTRIBUTES, "census.*")
    )


def census_municipality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate school, pupil and resource metrics by municipality and census year."""
    return build_census_profiles(open_inputs(spark, data_dir)["censo_escolar"])


def census_enriched_indicator(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the municipality mart with territorial attributes and the latest census as of each year.

    A later census is never used, which preserves point-in-time correctness.
    """
    inputs = open_inputs(spark, data_dir)
    rates = build_municipality_indicator(get_published_records(inputs, lake)).select(
        *INDICATOR_KEY, "taxa_alfabetizacao_media"
    )
    rates_with_region = lookup(rates, inputs["uf"], ["sigla_uf"]).select(
        *rates.columns, "regiao"
    )
    mart = enrich_with_census(
        rates_with_region, inputs["municipio"], inputs["censo_escolar"]
    )
    return (lake or Lakehouse.scratch(spark)).publish(ENRICHED_INDICATOR, mart)
