"""Incremental refresh of the municipality mart, and diffs between its versions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import INDICATOR_KEY, PERIOD_START
from cartilha.functions.rules import VALID_YEAR
from cartilha.gold.marts import (
    INDICATOR_MEANS,
    MUNICIPALITY_INDICATOR,
    build_municipality_indicator,
)
from cartilha.gold.publishing import requires_quality_gate, validate_and_release
from cartilha.operators.joins import (
    broadcast_if_small,
    materialize_with_size,
    split_by_keys,
)
from cartilha.operators.merge import merge, replace_groups
from cartilha.session import run_concurrently, materialize
from cartilha.silver.approval import approved, build_approved_records
from cartilha.silver.canonical import (
    SILVER,
    union_bronze_sources,
    later_records,
    get_latest_records,
    build_measurements,
)
from cartilha.silver.upkeep import read_active_bronze, ensure_silver, merge_new_batches
from cartilha.sources.inputs import Bronze, Inputs, open_inputs
from cartilha.sources.lakehouse import Lakehouse

CHANGE_TOLERANCE = 1e-9


def get_affected_indicator_keys(new_bronze: Bronze) -> DataFrame:
    """Return the mart keys that new bronze rows, valid or not, may affect."""
    return union_bronze_sources(new_bronze).select(*INDICATOR_KEY).dropna().distinct()


def recompute_indicators(
    bronze: Bronze, states: DataFrame, keys: DataFrame
) -> DataFrame:
    """Recompute the mart rows for the given keys, reading only their years and deduplicating only their rows."""
    years = keys.where(VALID_YEAR).select(F.collect_set("ano")).first()[0]
    # A row with a null year can still produce the same record ID as a row with a year.
    bronze_rows = union_bronze_sources(
        bronze.where(F.col("ano").isin(years) | F.isnull("ano"))
    )
    candidates, _ = split_by_keys(bronze_rows.dropna(subset=INDICATOR_KEY), keys)
    indicators = build_municipality_indicator(
        approved(get_latest_records(candidates), states)
    )
    return indicators.join(broadcast_if_small(keys), INDICATOR_KEY, "semi")


def diff_indicators(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return the indicators added, removed or changed between two versions of the mart."""
    measures = F.struct(*INDICATOR_MEANS, "quantidade_registros")
    joined = old_mart.select(*INDICATOR_KEY, measures.alias("old")).join(
        new_mart.select(*INDICATOR_KEY, measures.alias("new")), INDICATOR_KEY, "full"
    )
    change_conditions = [
        f"(old.{name} IS NULL) != (new.{name} IS NULL) OR abs(old.{name} - new.{name}) > {CHANGE_TOLERANCE}"
        for name in (*INDICATOR_MEANS, "quantidade_registros")
    ]
    return joined.where(" OR ".join(change_conditions)).selectExpr(
        *INDICATOR_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old.taxa_alfabetizacao_media AS old_rate",
        "new.taxa_alfabetizacao_media AS new_rate",
        "old.media_portugues AS old_score",
        "new.media_portugues AS new_score",
        "old.quantidade_registros AS old_records",
        "new.quantidade_registros AS new_records",
    )


def _refresh_from_bronze(
    lake: Lakehouse, inputs: Inputs, since: datetime, affected_keys: DataFrame
) -> None:
    mart = lake.snapshot(MUNICIPALITY_INDICATOR)
    bronze = read_active_bronze(lake, inputs)

    def ensure_mart() -> None:
        if mart.current() is None:
            mart.replace(
                build_municipality_indicator(
                    build_approved_records(inputs, bronze.before(since), arranged=True)
                )
            )

    recomputed = recompute_indicators(bronze, inputs["uf"], affected_keys)
    replace_groups(
        mart,
        affected_keys,
        run_concurrently(lake.spark, lambda: materialize(recomputed), ensure_mart)[0],
    )


def _refresh_with_quality_gate(
    lake: Lakehouse, inputs: Inputs, since: datetime
) -> None:
    if inputs.belong_to(lake):
        merge_new_batches(lake)
    else:
        bronze = read_active_bronze(lake, inputs)
        ensure_silver(lake, bronze.before(since))
        updates = materialize(build_measurements(bronze.since(since)))
        merge(lake.snapshot(SILVER), updates, ["record_id"], resolve=later_records)
    validate_and_release(lake, inputs)


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    since: datetime = PERIOD_START,
) -> DataFrame:
    """Refresh only the indicators affected by rows ingested at or after `since`, matching a full rebuild.

    Affected keys are recomputed from both old and new rows; keys left with no approved records are removed.
    If the mart does not exist yet, it is initialised from the earlier rows. In a lakehouse that stores silver,
    new rows are merged into silver and checked by the quality gate, which raises on failure. Returns the full mart.
    """
    lake = lake or Lakehouse.scratch(spark)
    inputs = open_inputs(spark, data_dir)
    affected_keys = materialize_with_size(
        get_affected_indicator_keys(read_active_bronze(lake, inputs).since(since))
    )
    if requires_quality_gate(lake, inputs):
        _refresh_with_quality_gate(lake, inputs, since)
    else:
        _refresh_from_bronze(lake, inputs, since, affected_keys)
    refresh_flags = broadcast_if_small(
        affected_keys.selectExpr("*", "true AS refreshed")
    )
    mart = lake.rows_of(MUNICIPALITY_INDICATOR.name).drop("updated_at")
    return mart.join(refresh_flags, INDICATOR_KEY, "left").fillna({"refreshed": False})


def indicator_regression_diff(
    spark: SparkSession, data_dir: str, since: datetime = PERIOD_START
) -> DataFrame:
    """List the indicators added, removed or changed by rows ingested at or after `since`."""
    inputs = open_inputs(spark, data_dir)
    old_mart = build_municipality_indicator(
        build_approved_records(inputs, inputs.bronze().before(since))
    )
    return diff_indicators(
        old_mart, build_municipality_indicator(build_approved_records(inputs))
    )
