"""The two main marts: municipality indicators and the state summary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import INDICATOR_KEY
from cartilha.functions.fingerprint import row_hash
from cartilha.operators.columns import alias_columns
from cartilha.sources.tables import TableSpec

MUNICIPALITY_INDICATOR = TableSpec(
    "gold.indicador_municipio",
    "Literacy indicators. Grain: ano, sigla_uf, id_municipio, rede.",
    partitions=lambda: {"ano": F.col("ano")},
)
STATE_SUMMARY = TableSpec(
    "gold.resumo_uf",
    "Mean rate and municipalities covered. Grain: ano, sigla_uf, rede.",
)
INDICATOR_SUMS = TableSpec(
    "gold.indicator_sums",
    "What all marts are refreshed from. Grain: ano, sigla_uf, id_municipio, rede.",
    partitions=MUNICIPALITY_INDICATOR.partitions,
)

STATE_KEY = ["ano", "sigla_uf", "rede"]
MEAN_RATE = "try_divide(sum(rate_sum), sum(rated))"
INDICATOR_MEANS = {
    "taxa_alfabetizacao_media": "avg(taxa_alfabetizacao)",
    "media_portugues": "avg(media_portugues)",
    "pct_registros_alfabetizados": "avg(double(alfabetizado))",
}


def build_municipality_indicator(
    approved: DataFrame, *extra_measures: Column
) -> DataFrame:
    """Compute mean rate, mean score, literate share and record count by year, state, municipality and network."""
    measures = alias_columns(
        **INDICATOR_MEANS,
        quantidade_registros="count(1)",
        updated_at="max(processed_at)",
    )
    return approved.groupBy(*INDICATOR_KEY, "rede_label").agg(
        *measures, *extra_measures
    )


def build_indicator_sums(approved: DataFrame) -> DataFrame:
    """Build the municipality mart with additive measures for rollups and a `checksum` of each key's records."""
    record_hash = row_hash(
        ["record_id", "taxa_alfabetizacao", "media_portugues", "alfabetizado"]
    )
    sums = alias_columns(
        rate_sum="sum(taxa_alfabetizacao)",
        rated="count(taxa_alfabetizacao)",
        checksum=f"bit_xor({record_hash})",
    )
    return build_municipality_indicator(approved, *sums)


def to_indicator_sums(df: DataFrame) -> DataFrame:
    """Convert approved records to single-record sums. Output of `build_indicator_sums` is returned unchanged."""
    if "rate_sum" in df.columns:
        return df
    rate_column = "taxa_alfabetizacao"
    measures = alias_columns(
        rate_sum=rate_column,
        rated=f"int({rate_column} IS NOT NULL)",
        quantidade_registros="1L",
    )
    return df.select("*", *measures).withColumnRenamed("processed_at", "updated_at")


def state_summary(approved: DataFrame) -> DataFrame:
    """Compute mean rate and distinct municipality count by year, state and network, from records or their sums."""
    measures = alias_columns(
        taxa_alfabetizacao_media=MEAN_RATE,
        municipios_cobertos="count(DISTINCT id_municipio)",
        updated_at="max(updated_at)",
    )
    return to_indicator_sums(approved).groupBy(*STATE_KEY, "rede_label").agg(*measures)
