"""Enrichment of measurements with dimension tables and municipal, state and national targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions import rules
from cartilha.operators.joins import lookup
from cartilha.schemas import DIMENSION_KEYS
from cartilha.silver.approval import get_published_records
from cartilha.silver.canonical import union_bronze_sources
from cartilha.sources.inputs import Inputs, open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec

ENRICHED_MEASUREMENTS = TableSpec(
    "silver.enriched_measurements",
    "One row per approved record_id, with names and targets.",
)

# Ordered from most specific to most general. Each level's targets are in the table `meta_<level>`.
TARGET_LEVELS = ("municipio", "uf", "brasil")
IS_VALID_TARGET = rules.is_fraction("meta")


def get_yearly_targets(inputs: Inputs, level: str) -> DataFrame:
    """Return one valid `meta` per key of a level's targets, limited to valid measurement years."""
    table = f"meta_{level}"
    geo_keys = [key for key in DIMENSION_KEYS[table] if key != "ano"]
    valid_targets = inputs.or_empty(table).where(
        f"{IS_VALID_TARGET} AND {rules.VALID_YEAR}"
    )
    return valid_targets.selectExpr("int(ano) AS ano", *geo_keys, "meta").distinct()


def join_dimensions_and_targets(
    df: DataFrame, inputs: Inputs, like: DataFrame
) -> DataFrame:
    """Add names, region, population and each level's `meta_<level>`, without dropping or duplicating rows.

    Skewed municipality keys are detected from `like`, which has roughly the same keys and is cheap to scan.
    """
    dimensions = {
        "municipio": inputs["municipio"].selectExpr(
            "id_municipio",
            "nome AS nome_municipio",
            "populacao",
            "sigla_uf AS registered_uf",
        ),
        "uf": inputs["uf"].withColumnRenamed("nome", "nome_uf"),
        **{
            f"meta_{level}": get_yearly_targets(inputs, level).withColumnRenamed(
                "meta", f"meta_{level}"
            )
            for level in TARGET_LEVELS
        },
    }
    for name, dimension in dimensions.items():
        df = lookup(df, dimension, DIMENSION_KEYS[name], like=like)
    return df


def silver_enriched(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write approved records enriched with municipality and state attributes and targets at all three levels.

    An unmatched key or invalid target yields null; there is no fallback to another level or year.
    """
    inputs = open_inputs(spark, data_dir)
    columns = ["ano", "sigla_uf", "id_municipio", "rede", "taxa_alfabetizacao"]
    # Large dimensions use shuffle joins, so pack the ID into 32 bytes to reduce shuffle size.
    records = get_published_records(inputs, lake, arranged=True).select(
        F.unhex("record_id").alias("record_id"), *columns
    )
    enriched = join_dimensions_and_targets(
        records, inputs, like=union_bronze_sources(inputs.bronze())
    ).selectExpr(
        "lower(hex(record_id)) AS record_id",
        *columns,
        "nome_municipio",
        "populacao",
        "registered_uf = sigla_uf AS uf_matches",
        "nome_uf",
        "regiao",
        *(f"meta_{level}" for level in TARGET_LEVELS),
    )
    return (lake or Lakehouse.scratch(spark)).publish(ENRICHED_MEASUREMENTS, enriched)
