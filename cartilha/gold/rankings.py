"""Territorial comparisons: rankings, top and bottom municipalities per state, and the dashboard rollup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import INDICATOR_KEY
from cartilha.gold.marts import build_municipality_indicator
from cartilha.gold.series import compute_yearly_rates
from cartilha.operators.columns import alias_columns
from cartilha.operators.joins import lookup
from cartilha.operators.ordered import (
    build_frequency_distribution,
    exact_median,
    fixed_width_slice,
    with_ranks,
)
from cartilha.operators.winners import top_per_key
from cartilha.session import materialize
from cartilha.silver.approval import get_published_records
from cartilha.sources.inputs import open_inputs

TOP_N = 10


def rank_municipalities(mart: DataFrame) -> DataFrame:
    """Rank the municipality mart's rates nationally and within each state."""
    non_null_rates = mart.where("taxa_alfabetizacao_media IS NOT NULL")
    rates = materialize(
        non_null_rates.selectExpr(
            *INDICATOR_KEY, "round(taxa_alfabetizacao_media, 10) AS rate"
        )
    )
    ranked = with_ranks(
        rates,
        "rate",
        fixed_width_slice("rate"),
        national=["ano", "rede"],
        state=["ano", "rede", "sigla_uf"],
    )
    return ranked.select(
        *rates.columns, "national_rank", "state_rank", "national_count", "state_count"
    )


def get_state_top_and_bottom(
    rates: DataFrame, municipalities: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return each state's registered municipalities with the highest and lowest yearly rates."""
    group_keys = ["ano", "sigla_uf", "rede", "side"]
    candidates = rates.join(
        municipalities.select("id_municipio", "sigla_uf", "nome"), "id_municipio"
    )
    candidates = candidates.withColumn("rate", F.round("rate", 10)).selectExpr(
        "*", "explode(array('top', 'bottom')) AS side"
    )
    ranked = top_per_key(
        candidates, group_keys, ["if(side = 'top', -rate, rate)", "id_municipio"], top_n
    )
    return ranked.select(*group_keys, "position", "id_municipio", "nome", "rate")


def build_territorial_rollup(
    rates: DataFrame, municipalities: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute summary statistics of yearly municipal rates at state, regional and national level."""
    weights = municipalities.selectExpr(
        "id_municipio", "sigla_uf", "if(populacao > 0, populacao, NULL) AS weight"
    )
    weights_with_region = lookup(
        weights, states.select("sigla_uf", "regiao"), ["sigla_uf"], "inner"
    )
    levels = (
        "stack(3, 'uf', regiao, sigla_uf, 'regiao', regiao, NULL, 'brasil', NULL, NULL)"
    )
    rates_by_level = materialize(
        rates.join(weights_with_region, "id_municipio")
    ).selectExpr(
        "ano", "rede", "rate", "weight", f"{levels} AS (level, regiao, sigla_uf)"
    )
    group_keys = ["ano", "rede", "level", "regiao", "sigla_uf"]
    distribution = build_frequency_distribution(
        rates_by_level,
        group_keys,
        "rate",
        F.sum("weight").alias("weight"),
        slices=fixed_width_slice("rate"),
    )
    measures = alias_columns(
        municipios="sum(frequency)",
        mean_rate="sum(rate * frequency) / sum(frequency)",
        weighted_rate="sum(rate * weight) / sum(weight)",
        median_rate=exact_median("rate"),
        min_rate="min(rate)",
        max_rate="max(rate)",
    )
    return distribution.groupBy(*group_keys).agg(*measures)


def municipality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities by literacy rate nationally and within their state, per year and network.

    Rates are rounded to ten decimal places, so summation order cannot break a tie.
    """
    return rank_municipalities(
        build_municipality_indicator(
            get_published_records(open_inputs(spark, data_dir))
        )
    )


def state_top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten and bottom ten municipalities of each state, per year and network."""
    inputs = open_inputs(spark, data_dir)
    return get_state_top_and_bottom(
        compute_yearly_rates(get_published_records(inputs)), inputs["municipio"]
    )


def executive_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise municipal rates for the executive dashboard: mean, population-weighted mean, exact median and range."""
    inputs = open_inputs(spark, data_dir)
    return build_territorial_rollup(
        compute_yearly_rates(get_published_records(inputs)),
        inputs["municipio"],
        inputs["uf"],
    )
