"""Detect anomalous rates relative to their series' history or to other measurements with the same business key."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import BUSINESS_KEY, SERIES_KEY
from cartilha.gold.series import compute_yearly_rates
from cartilha.operators.clipping import sigma_clip
from cartilha.silver.approval import get_published_records
from cartilha.sources.inputs import open_inputs

MIN_HISTORY_YEARS = 3
# Lower bound on the standard deviation, so that small changes in a low-variance series do not get extreme z-scores.
MIN_STDDEV = 0.01
Z_SCORE_THRESHOLD = 3
OUTLIER_TOLERANCE = 1e-9

IS_ANOMALY = f"abs(z_score) > {Z_SCORE_THRESHOLD}"


def with_history_stats(rates: DataFrame, include_own_year: bool = False) -> DataFrame:
    """Add the count, mean and standard deviation of the preceding yearly rates in each row's series."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("ano")
    history_window = series_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_own_year else -1
    )
    return rates.withColumns(
        {
            "history_years": F.count("rate").over(history_window),
            "history_mean": F.avg("rate").over(history_window),
            "history_spread": F.greatest(
                F.stddev("rate").over(history_window), F.lit(MIN_STDDEV)
            ),
        }
    )


def z_score(rate_expr: str) -> Column:
    """Return the rate's z-score against its history, rounded so that floating-point error cannot flip a flag."""
    return F.expr(f"round(({rate_expr} - history_mean) / history_spread, 8)")


def history_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag yearly rates more than three standard deviations from the mean of their series' earlier years.

    Only rates with at least three years of history are scored.
    """
    rates = with_history_stats(
        compute_yearly_rates(get_published_records(open_inputs(spark, data_dir)))
    )
    scored = rates.where(f"history_years >= {MIN_HISTORY_YEARS}").withColumn(
        "z_score", z_score("rate")
    )
    return scored.withColumn("is_anomaly", F.expr(IS_ANOMALY))


def measurement_outlier_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much outliers distort each indicator, applying sigma clipping until no outliers remain.

    An outlier is more than three standard deviations from the remaining measurements with the same business key.
    """
    measurements = get_published_records(open_inputs(spark, data_dir)).where(
        "taxa_alfabetizacao IS NOT NULL"
    )
    return sigma_clip(
        measurements,
        BUSINESS_KEY,
        "taxa_alfabetizacao",
        Z_SCORE_THRESHOLD,
        OUTLIER_TOLERANCE,
    )
