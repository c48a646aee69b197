"""Compare observed rates with municipal, state and national targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import LAST_YEAR, TOTAL_NETWORK
from cartilha.gold.marts import MEAN_RATE, to_indicator_sums
from cartilha.gold.series import compute_yearly_rates
from cartilha.operators.columns import alias_columns, union_by_name
from cartilha.operators.joins import join_null_safe
from cartilha.silver.approval import get_published_totals
from cartilha.silver.enrichment import IS_VALID_TARGET, get_yearly_targets
from cartilha.sources.inputs import open_inputs
from cartilha.sources.tables import TableSpec

TARGET_VS_RESULT = TableSpec(
    "gold.meta_vs_resultado", "Observed rate against target. Grain: ano, id_municipio."
)
MIN_TREND_YEARS = 3


def _with_gap(results: DataFrame) -> DataFrame:
    gap = F.expr("round(taxa_observada - meta, 10)")
    return results.withColumns({"gap": gap, "meta_atingida": gap >= 0})


def build_target_vs_result(approved: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare each municipality's yearly rate for the all-networks total with its target, if it has one."""
    join_keys = ["ano", "id_municipio"]
    aggregations = alias_columns(
        taxa_observada=MEAN_RATE, quantidade_registros="sum(quantidade_registros)"
    )
    results = (
        to_indicator_sums(approved)
        .where(f"rede = {TOTAL_NETWORK}")
        .groupBy(*join_keys)
        .agg(*aggregations)
    )
    return _with_gap(results.join(targets, join_keys, "left"))


def project_trends(rates: DataFrame, municipal_targets: DataFrame) -> DataFrame:
    """Extrapolate each least-squares trend to the final target year. Expects one series per municipality."""
    aggregations = alias_columns(
        years="count(1)",
        last_ano="max(ano)",
        last_rate="max_by(rate, ano)",
        mean_ano="avg(ano)",
        mean_rate="avg(rate)",
        slope="regr_slope(rate, ano)",
    )
    trends = (
        rates.groupBy("id_municipio")
        .agg(*aggregations)
        .where(f"years >= {MIN_TREND_YEARS}")
    )
    final_targets = (
        municipal_targets.where(f"{IS_VALID_TARGET} AND ano <= {LAST_YEAR}")
        .groupBy("id_municipio")
        .agg(*alias_columns(target_ano="max(ano)", meta="max_by(meta, ano)"))
    )
    projection = F.expr(
        "least(greatest(mean_rate + slope * (target_ano - mean_ano), 0), 1)"
    )
    trends_with_future_target = trends.join(final_targets, "id_municipio").where(
        "target_ano > last_ano"
    )
    return trends_with_future_target.withColumn("projection", projection).selectExpr(
        "id_municipio",
        "last_ano",
        "last_rate",
        "int(target_ano) AS target_ano",
        "meta",
        "round(projection, 10) AS projected_rate",
        "round(projection - meta, 10) AS gap",
        "round((meta - last_rate) / (target_ano - last_ano), 10) AS required_yearly_gain",
        "round(projection - meta, 10) >= 0 AS on_track",
    )


def state_national_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly state and national results with their targets.

    Both levels average the rates of registered municipalities and count those that met their own target.
    """
    inputs = open_inputs(spark, data_dir)
    municipal_results = (
        build_target_vs_result(
            get_published_totals(inputs), get_yearly_targets(inputs, "municipio")
        )
        .where("taxa_observada IS NOT NULL")
        .join(inputs["municipio"].select("id_municipio", "sigla_uf"), "id_municipio")
    )
    measures = {
        "municipios": "count(1)",
        "municipios_com_meta": "count(meta)",
        "municipios_na_meta": "count_if(meta_atingida)",
        "taxa_observada": "avg(taxa_observada)",
    }
    results = municipal_results.groupingSets(
        [["ano", "sigla_uf"], ["ano"]], "ano", "sigla_uf"
    ).agg(
        *alias_columns(level="if(grouping(sigla_uf) = 1, 'brasil', 'uf')", **measures)
    )
    join_keys = ["ano", "level", "sigla_uf"]
    targets = union_by_name(
        *(
            get_yearly_targets(inputs, level).withColumn("level", F.lit(level))
            for level in ("uf", "brasil")
        )
    )
    return _with_gap(
        join_null_safe(
            results.select(*join_keys, *measures), targets, join_keys, "left"
        )
    )


def target_trend_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each municipality's trend to its final target year and flag whether it is on track."""
    inputs = open_inputs(spark, data_dir)
    return project_trends(
        compute_yearly_rates(get_published_totals(inputs)), inputs["meta_municipio"]
    )
