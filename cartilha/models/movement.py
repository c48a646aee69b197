"""Model-based anomaly detection for year-over-year rate changes."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import SERIES_KEY
from cartilha.gold.series import with_previous_year, compute_yearly_rates
from cartilha.models.anomalies import MIN_STDDEV, with_history_stats
from cartilha.models.experiments import Experiment, artifact_path, log_experiments
from cartilha.models.expressions import mae
from cartilha.models.features import (
    CONTEXT_FEATURES,
    store_features,
    with_context_features,
)
from cartilha.models.regression import train
from cartilha.operators.columns import alias_columns
from cartilha.operators.joins import lookup
from cartilha.session import run_concurrently, materialize
from cartilha.silver.approval import get_published_records
from cartilha.sources.inputs import Inputs, open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec

MOVEMENTS = TableSpec(
    "gold.rate_movements",
    "Yearly changes with their context. Grain: id_municipio, rede, ano.",
)
ANOMALY_SCORES = TableSpec(
    "gold.anomaly_scores",
    "How unexpected each rate is. Grain: id_municipio, rede, ano.",
)

PREDICTORS = [
    "previous_rate",
    "history_mean",
    "history_years",
    "years_elapsed",
    "peer_change",
    *CONTEXT_FEATURES,
]
REVIEW_THRESHOLD = 3.5

_PEER_GROUP_KEYS = ["ano", "rede", "sigla_uf"]
# Ratio of the standard deviation to the mean absolute error, assuming normally distributed errors.
_MAE_TO_STDDEV = math.sqrt(math.pi / 2)


def build_rate_movements(inputs: Inputs) -> DataFrame:
    """Return the yearly rates that have a prior observation, with history and municipality features."""
    series_df = with_history_stats(
        with_previous_year(compute_yearly_rates(get_published_records(inputs)))
    ).where("previous_ano IS NOT NULL")
    history_exprs = [
        "previous_rate",
        "history_mean",
        "history_years",
        "ano - previous_ano AS years_elapsed",
    ]
    rates_df = series_df.selectExpr(*SERIES_KEY, "ano", "rate", *history_exprs)
    with_state_df = rates_df.join(
        inputs["municipio"].select("id_municipio", "sigla_uf"), "id_municipio", "left"
    )
    return with_context_features(
        with_state_df.fillna({"sigla_uf": "unregistered"}), inputs
    )


def with_peer_change(movements_df: DataFrame) -> DataFrame:
    """Add the mean change of the state's other municipalities, so statewide shifts are not flagged as anomalies."""
    peer_totals_df = movements_df.groupBy(*_PEER_GROUP_KEYS).agg(
        *alias_columns(peers="count(1) - 1", all_changes="sum(rate - previous_rate)")
    )
    peer_change = F.expr("try_divide(all_changes - (rate - previous_rate), peers)")
    return lookup(movements_df, materialize(peer_totals_df), _PEER_GROUP_KEYS).select(
        *movements_df.columns, peer_change.alias("peer_change")
    )


def compute_anomaly_scores(expected_df: DataFrame) -> DataFrame:
    """Score rates against their `expected_rate` and `expected_spread`.

    An anomaly may be a level shift or a one-off outlier. The following year is scored against the closer of
    its own prediction and the pre-anomaly trend, so a return to normal is not flagged as a second anomaly.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("ano")
    abs_error = F.abs(F.col("rate") - F.col("expected_rate"))
    score = abs_error / F.col("expected_spread")
    prior_trend = F.lag("expected_rate").over(series_window) + F.zeroifnull(
        "peer_change"
    )
    is_rebound = (F.lag(score).over(series_window) > REVIEW_THRESHOLD) & (
        F.abs(F.col("rate") - prior_trend) < abs_error
    )
    score_cols = alias_columns(
        anomaly_score=score,
        direction="if(rate < expected_rate, 'below', 'above')",
        needs_review=score > REVIEW_THRESHOLD,
    )
    adjusted_df = expected_df.withColumn(
        "expected_rate",
        F.when(is_rebound, prior_trend).otherwise(F.col("expected_rate")),
    )
    return adjusted_df.select(
        *SERIES_KEY,
        "ano",
        "rate",
        "previous_rate",
        "expected_rate",
        "expected_spread",
        *score_cols
    )


def learned_anomaly_scores(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Score each yearly rate by its deviation from the predicted rate.

    One model predicts the rate from the series' history, peer change and census attributes. A second
    predicts the first model's absolute error, since short histories and small municipalities are more
    volatile. The score is the absolute residual in predicted standard deviations; high scores need review.
    """
    lake = lake or Lakehouse.scratch(spark)
    features = store_features(
        lake, MOVEMENTS, build_rate_movements(open_inputs(spark, data_dir))
    )
    features_df = with_peer_change(features.rows)

    rate_model = train(features_df.withColumn("label", F.col("rate")), PREDICTORS).model
    expected_df = rate_model.transform(features_df).selectExpr(
        *features_df.columns, "prediction AS expected_rate"
    )
    error_model = train(
        expected_df.selectExpr("*", "abs(rate - expected_rate) AS label"), PREDICTORS
    ).model
    stddev = F.greatest(F.col("prediction") * _MAE_TO_STDDEV, F.lit(MIN_STDDEV))
    scores_df = compute_anomaly_scores(
        error_model.transform(expected_df).withColumn("expected_spread", stddev)
    )

    table = lake.snapshot(ANOMALY_SCORES)
    model_paths = {
        name: artifact_path(lake, name)
        for name in ("expected_rate_model", "expected_error_model")
    }
    version, *_ = run_concurrently(
        spark,
        lambda: table.replace(
            scores_df,
            mae=mae("expected_rate", "rate"),
            naive_mae=mae("previous_rate", "rate"),
            flagged=F.count_if("needs_review"),
        ),
        lambda: rate_model.save(model_paths["expected_rate_model"]),
        lambda: error_model.save(model_paths["expected_error_model"]),
    )
    experiment = Experiment(
        "learned_anomaly_scores",
        features.data_version,
        [*PREDICTORS, "rede"],
        parameters={
            "model": "linear rate and linear spread",
            "review_score": REVIEW_THRESHOLD,
        },
        metrics=version.facts,
        artifacts=model_paths,
        limitations="Unsupervised: a high score marks a surprise, which may be an error or a real change.",
    )
    log_experiments(lake, experiment.run_name, [experiment])
    return table.read(version)
