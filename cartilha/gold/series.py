"""Yearly rate series per municipality and network.

Records are averaged per year first. Each series then has at most one row per valid year, so window
partitions stay small regardless of how many records a municipality has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import SERIES_KEY
from cartilha.gold.marts import MEAN_RATE, to_indicator_sums
from cartilha.operators.columns import alias_columns
from cartilha.silver.approval import get_published_records
from cartilha.sources.inputs import open_inputs
from cartilha.sources.tables import TableSpec

TEMPORAL_EVOLUTION = TableSpec(
    "gold.evolucao_temporal",
    "History and trend of the rate. Grain: id_municipio, rede.",
)


def compute_yearly_rates(approved: DataFrame) -> DataFrame:
    """Compute the mean `rate` per municipality, network and year from records or sums, omitting years with no rate."""
    sums_with_rate = to_indicator_sums(approved).where("rate_sum IS NOT NULL")
    return sums_with_rate.groupBy(*SERIES_KEY, "ano").agg(
        F.expr(MEAN_RATE).alias("rate")
    )


def with_previous_year(rates: DataFrame) -> DataFrame:
    """Add the previous available year in the series, its rate, and the change since that year."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("ano")
    lag_columns = {
        "previous_ano": F.lag("ano").over(series_window),
        "previous_rate": F.lag("rate").over(series_window),
    }
    return rates.withColumns(lag_columns).selectExpr(
        "*",
        "round(rate - previous_rate, 10) AS change",
        "round((rate - previous_rate) / (ano - previous_ano), 10) AS change_per_year",
    )


def build_temporal_evolution(rates: DataFrame) -> DataFrame:
    """Summarize each series with its first and last values, mean rate and least-squares trend."""
    aggregations = alias_columns(
        years="count(1)",
        first_ano="min(ano)",
        last_ano="max(ano)",
        first_rate="min_by(rate, ano)",
        last_rate="max_by(rate, ano)",
        mean_rate="avg(rate)",
        total_change="round(max_by(rate, ano) - min_by(rate, ano), 10)",
        slope="round(regr_slope(rate, ano), 10)",
    )
    trend = "CASE WHEN slope > 0 THEN 'rising' WHEN slope < 0 THEN 'falling' WHEN slope = 0 THEN 'flat' END"
    return (
        rates.groupBy(*SERIES_KEY).agg(*aggregations).withColumn("trend", F.expr(trend))
    )


def yearly_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly rates per municipality and network, with the previous value and the change.

    Missing years are skipped, not filled, so the change is also reported per elapsed year.
    """
    return with_previous_year(
        compute_yearly_rates(get_published_records(open_inputs(spark, data_dir)))
    )
