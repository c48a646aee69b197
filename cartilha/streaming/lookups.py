"""Streaming lookups that enrich valid events with targets and detect anomalies against historical rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import BUSINESS_KEY, INDICATOR_KEY, SERIES_KEY
from cartilha.functions.keys import normalise_state_code
from cartilha.gold.series import compute_yearly_rates
from cartilha.models.anomalies import (
    IS_ANOMALY,
    MIN_HISTORY_YEARS,
    with_history_stats,
    z_score,
)
from cartilha.operators.columns import alias_columns
from cartilha.operators.joins import lookup
from cartilha.schemas import BIGINT, BOOLEAN, DOUBLE, INT, TEXT, build_schema
from cartilha.session import materialize
from cartilha.silver.approval import get_published_records
from cartilha.silver.enrichment import TARGET_LEVELS, join_dimensions_and_targets
from cartilha.sources.inputs import Inputs, open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec
from cartilha.streaming.events import filter_valid_events, read_validated_stream
from cartilha.streaming.runner import append_stream_to_table

ENRICHED_EVENTS = TableSpec(
    "silver.enriched_events",
    "One row per valid message, with its place and the most specific usable target.",
    build_schema(
        message_id=BIGINT,
        ano=INT,
        sigla_uf=TEXT,
        id_municipio=TEXT,
        rede=INT,
        taxa_alfabetizacao=DOUBLE,
        nome_municipio=TEXT,
        regiao=TEXT,
        meta=DOUBLE,
        meta_level=TEXT,
        below_target=BOOLEAN,
    ),
)
HISTORY_ALERTS = TableSpec(
    "observability.history_alerts",
    "One row per valid message whose rate is incompatible with earlier years.",
    build_schema(
        message_id=BIGINT,
        ano=INT,
        id_municipio=TEXT,
        rede=INT,
        taxa_alfabetizacao=DOUBLE,
        history_years=BIGINT,
        history_mean=DOUBLE,
        history_spread=DOUBLE,
        z_score=DOUBLE,
    ),
)


def with_applicable_target(events: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the most specific usable target (municipality, state, then country) and flag rates below it."""
    target_expr = f"coalesce({', '.join(f'meta_{level}' for level in TARGET_LEVELS)})"
    level_cases = " ".join(
        f"WHEN meta_{level} IS NOT NULL THEN '{level}'" for level in TARGET_LEVELS
    )
    target_cols = alias_columns(
        meta=target_expr,
        meta_level=f"CASE {level_cases} END",
        below_target=f"taxa_alfabetizacao < {target_expr}",
    )
    return join_dimensions_and_targets(events, inputs, like=events).select(
        "*", *target_cols
    )


def build_series_histories(rates: DataFrame) -> DataFrame:
    """Return one row per series with an array of its historical statistics as of each year."""
    history_stats = with_history_stats(rates, include_own_year=True).where(
        f"history_years >= {MIN_HISTORY_YEARS}"
    )
    stats_struct = F.struct(
        F.col("ano").alias("through_ano"),
        "history_years",
        "history_mean",
        "history_spread",
    )
    return history_stats.groupBy(*SERIES_KEY).agg(
        F.collect_list(stats_struct).alias("histories")
    )


def find_anomalous_events(events: DataFrame, histories: DataFrame) -> DataFrame:
    """Return events whose rate is a z-score outlier relative to the prior years of their series."""
    prior_stats = F.expr("array_max(filter(histories, it -> it.through_ano < ano))")
    joined = lookup(events, histories, SERIES_KEY, "inner").withColumn(
        "history", prior_stats
    )
    scored = joined.select(*events.columns, "history.*").withColumn(
        "z_score", z_score("taxa_alfabetizacao")
    )
    return scored.where(IS_ANOMALY)


def stream_enrich_targets(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Enrich valid events with municipality, region and applicable target, flagging rates below target."""
    inputs = open_inputs(spark, data_dir)
    events = filter_valid_events(read_validated_stream(inputs)).withColumn(
        "sigla_uf", normalise_state_code()
    )
    return append_stream_to_table(
        lake or Lakehouse.scratch(spark),
        ENRICHED_EVENTS,
        events.select("message_id", *INDICATOR_KEY, "taxa_alfabetizacao"),
        lambda batch: with_applicable_target(batch, inputs),
    )


def stream_history_alerts(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Emit an alert for each valid event whose rate is anomalous relative to its municipality's prior years.

    The history is computed once from approved records; incoming events do not update it.
    """
    inputs = open_inputs(spark, data_dir)
    histories = materialize(
        build_series_histories(compute_yearly_rates(get_published_records(inputs)))
    )
    return append_stream_to_table(
        lake or Lakehouse.scratch(spark),
        HISTORY_ALERTS,
        filter_valid_events(read_validated_stream(inputs)).select(
            "message_id", *BUSINESS_KEY, "taxa_alfabetizacao"
        ),
        lambda batch: find_anomalous_events(batch, histories),
    )
