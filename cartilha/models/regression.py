"""The deployable rate model: a Spark ML pipeline with built-in feature preprocessing."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import NETWORK_LABELS, PERIOD_END, SERIES_KEY, TOTAL_NETWORK
from cartilha.models.experiments import Experiment, artifact_path, log_experiments
from cartilha.models.expressions import (
    build_add_columns_stage,
    mae,
    number,
    rmse,
    has_variance,
)
from cartilha.models.features import FEATURES, NUMERIC_FEATURES, build_rate_features
from cartilha.operators.columns import alias_columns
from cartilha.session import run_concurrently
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec

RATE_FORECASTS = TableSpec(
    "gold.rate_forecasts", "Forecast rates of one year. Grain: id_municipio, rede."
)

# Minimal regularisation to keep constant or collinear features from making the fit singular.
RIDGE_PENALTY = 1e-7

# Approximate number of both first-year and later-year rows (30 per coefficient) needed to estimate how they differ.
FIRST_YEAR_SHRINKAGE_ROWS = 300

_PARAMETERS = {
    "model": "linear regression, with a shrunken linear correction for the first year of a series",
    "ridge": RIDGE_PENALTY,
    "separating_rows": FIRST_YEAR_SHRINKAGE_ROWS,
    "missing_values": "training mean",
}
_LIMITATIONS = "Leans on the previous rate, so it follows a sudden change a year late."


class Trained(NamedTuple):
    """A fitted model, its baseline (the mean training label) and the weight of its first-year correction (0 to 1)."""

    model: PipelineModel
    mean_label: float | None
    separation: float


def _fit_residual_sql(estimates_df: DataFrame, terms: Sequence[str]) -> str:
    """Fit a ridge regression of the residuals of `estimate` on `terms` in a single scan, and return it as SQL."""
    sums_sql = ", ".join(
        f"coalesce(sum({left} * {right}), 0)"
        for left in terms
        for right in (*terms, "(label - estimate)")
    )
    products = np.reshape(
        estimates_df.selectExpr(f"array({sums_sql})").first()[0], (len(terms), -1)
    )
    weights = np.linalg.solve(products[:, :-1] + np.eye(len(terms)), products[:, -1])
    return " + ".join(
        f"{number(weight)} * {term}" for weight, term in zip(weights, terms)
    )


def train(
    train_df: DataFrame, numeric_features: Sequence[str] = tuple(NUMERIC_FEATURES)
) -> Trained:
    """Regress `label` on the numeric features and the network. The model adds a `prediction` clipped to [0, 1].

    The model imputes missing values with the training means. The first year of a series has no previous
    rate, so its estimate gets a residual correction. The model structure is the same for any sample size:
    with fewer rows, the correction shrinks smoothly to zero and first-year rows gain weight in the main fit.
    A model trained on an empty DataFrame predicts null.
    """
    stat_cols = [F.struct(F.avg(name), F.stddev_pop(name)) for name in numeric_features]
    minority_count_col = F.least(
        F.count_if(F.isnull("previous_rate")), F.count("previous_rate")
    )
    minority_count, mean_label, *feature_stats = train_df.agg(
        minority_count_col, F.avg("label"), *stat_cols
    ).first()
    separation = 1 - math.exp(-((minority_count / FIRST_YEAR_SHRINKAGE_ROWS) ** 2))
    if mean_label is None:
        return Trained(
            PipelineModel([build_add_columns_stage(prediction=number(None))]),
            None,
            separation,
        )

    feature_exprs = {
        name: (
            f"coalesce(({name} - {number(mean)}) / {number(stddev)}, 0)"
            if has_variance(mean, stddev)
            else "0D"
        )
        for name, (mean, stddev) in zip(numeric_features, feature_stats)
    }
    feature_exprs |= {
        f"network_{code}": f"double(rede = {code})"
        for code in NETWORK_LABELS
        if code != TOTAL_NETWORK
    }
    input_cols = {f"standard_{name}": expr for name, expr in feature_exprs.items()}
    stages = [
        build_add_columns_stage(
            **input_cols,
            weight=f"if(previous_rate IS NULL, {number(1 - separation)}, 1)",
        ),
        VectorAssembler(inputCols=list(input_cols), outputCol="features"),
        LinearRegression(
            solver="normal",
            regParam=RIDGE_PENALTY,
            weightCol="weight",
            predictionCol="estimate",
        ),
    ]
    base_model = Pipeline(stages=stages).fit(train_df)
    correction_expr = _fit_residual_sql(
        base_model.transform(train_df.where("previous_rate IS NULL")),
        ["1D", *input_cols],
    )
    prediction_expr = f"least(greatest(estimate + if(previous_rate IS NULL, {number(separation)} * ({correction_expr}), 0), 0), 1)"
    return Trained(
        PipelineModel(
            [*base_model.stages, build_add_columns_stage(prediction=prediction_expr)]
        ),
        mean_label,
        separation,
    )


def _compute_error_metrics(
    predictions_df: DataFrame, *columns: str
) -> dict[str, float | None]:
    aggregations = {
        f"{column}_{metric.__name__}": metric(column)
        for column in columns
        for metric in (rmse, mae)
    }
    return predictions_df.agg(*alias_columns(**aggregations)).first().asDict()


def rate_regression(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Train and save a literacy rate model, and evaluate it against the training-mean baseline.

    Fits on the training split only, logs the test errors and returns predictions for all rows.
    """
    lake = lake or Lakehouse.scratch(spark)
    features = build_rate_features(lake, open_inputs(spark, data_dir))
    model, baseline, separation = train(features.rows.where("split = 'train'"))
    predictions_df = model.transform(features.rows).selectExpr(
        *SERIES_KEY,
        "ano",
        "split",
        "label",
        f"{number(baseline)} AS baseline",
        "prediction",
    )
    model_path = artifact_path(lake, "rate_model")
    test_metrics, _ = run_concurrently(
        spark,
        lambda: _compute_error_metrics(
            predictions_df.where("split = 'test'"), "prediction", "baseline"
        ),
        lambda: model.save(model_path),
    )
    experiment = Experiment(
        "rate_regression",
        features.data_version,
        FEATURES,
        parameters={**_PARAMETERS, "separation": separation},
        metrics=test_metrics,
        artifacts={"model": model_path},
        limitations=_LIMITATIONS,
    )
    log_experiments(lake, experiment.run_name, [experiment])
    return predictions_df


def model_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    year: int = PERIOD_END.year,
) -> DataFrame:
    """Train on the years before `year`, then save and reload the model to forecast that year.

    Forecasts are stored with the model's run id and a naive forecast based on the previous rate.
    """
    lake = lake or Lakehouse.scratch(spark)
    features = build_rate_features(lake, open_inputs(spark, data_dir))
    model, mean_label, separation = train(features.rows.where(f"ano < {year}"))
    model_path = artifact_path(lake, "forecast_model")
    model.save(model_path)

    scored_df = PipelineModel.load(model_path).transform(
        features.rows.where(f"ano = {year}")
    )
    naive_expr = f"coalesce(previous_rate, {number(mean_label)}) AS naive"
    forecasts_df = scored_df.selectExpr(
        *SERIES_KEY, "ano", "label", naive_expr, "prediction"
    )
    published_df = lake.publish(
        RATE_FORECASTS, forecasts_df.withColumn("model_run_id", F.lit(lake.run_id))
    )
    experiment = Experiment(
        "model_batch_scoring",
        features.data_version,
        FEATURES,
        parameters={**_PARAMETERS, "separation": separation, "scoring_year": year},
        metrics=_compute_error_metrics(published_df, "prediction", "naive"),
        artifacts={"model": model_path},
        limitations=_LIMITATIONS,
    )
    log_experiments(lake, experiment.run_name, [experiment])
    return published_df.drop("model_run_id")
