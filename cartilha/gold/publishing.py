"""Jobs that publish individual marts.

In a lakehouse that stores silver, marts are only updated together and after the quality gate passes, so each job runs
a full release. With plain input tables and a lakehouse without silver, each job publishes only its own mart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartilha.gold.marts import (
    MUNICIPALITY_INDICATOR,
    STATE_SUMMARY,
    build_municipality_indicator,
    state_summary,
)
from cartilha.gold.releases import release_validated_silver, read_released_mart
from cartilha.gold.series import (
    TEMPORAL_EVOLUTION,
    build_temporal_evolution,
    compute_yearly_rates,
)
from cartilha.gold.targets import TARGET_VS_RESULT, build_target_vs_result
from cartilha.quality.gates import run_gate_if_unchecked
from cartilha.silver.approval import get_published_records, get_published_totals
from cartilha.silver.canonical import SILVER
from cartilha.silver.enrichment import get_yearly_targets
from cartilha.silver.upkeep import rebuild_silver
from cartilha.sources.inputs import Inputs, open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec


def requires_quality_gate(lake: Lakehouse, inputs: Inputs) -> bool:
    """Return whether the lakehouse's marts must be built from its own validated silver table."""
    return bool(
        inputs.belong_to(lake)
        or lake.table(SILVER.name).current()
        or lake.releases.current()
    )


def validate_and_release(lake: Lakehouse, inputs: Inputs) -> None:
    """Release the marts from stored silver, building and validating it first if needed. Raises if the gate fails."""
    if lake.table(SILVER.name).current() is None:
        rebuild_silver(lake, inputs)
    run_gate_if_unchecked(lake, inputs)
    release_validated_silver(lake, inputs)


def _publish(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None,
    spec: TableSpec,
    build_mart: Callable[[Inputs], DataFrame],
) -> DataFrame:
    lake = lake or Lakehouse.scratch(spark)
    inputs = open_inputs(spark, data_dir)
    if not requires_quality_gate(lake, inputs):
        return lake.publish(spec, build_mart(inputs))
    validate_and_release(lake, inputs)
    return read_released_mart(lake, spec)


def gold_municipality_indicator(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the main mart: literacy indicators per year, municipality and school network.

    Batch and streaming records are weighted equally and counted once. A mean with no input values is null.
    """

    def build_mart(inputs: Inputs) -> DataFrame:
        return build_municipality_indicator(get_published_records(inputs))

    return _publish(spark, data_dir, lake, MUNICIPALITY_INDICATOR, build_mart)


def gold_state_summary(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the executive mart: mean rate and municipalities covered per year, state and network.

    The mean is computed over records, so municipalities with more events have more weight.
    """
    return _publish(
        spark,
        data_dir,
        lake,
        STATE_SUMMARY,
        lambda inputs: state_summary(get_published_records(inputs)),
    )


def gold_target_vs_result(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the mart that compares each municipality's observed rate with its target for the year."""

    def build_mart(inputs: Inputs) -> DataFrame:
        return build_target_vs_result(
            get_published_totals(inputs), get_yearly_targets(inputs, "municipio")
        )

    return _publish(spark, data_dir, lake, TARGET_VS_RESULT, build_mart)


def gold_temporal_evolution(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the mart that summarises the history and trend of each municipality and network."""

    def build_mart(inputs: Inputs) -> DataFrame:
        return build_temporal_evolution(
            compute_yearly_rates(get_published_records(inputs))
        )

    return _publish(spark, data_dir, lake, TEMPORAL_EVOLUTION, build_mart)
