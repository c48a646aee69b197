"""Evaluation of the linear rate model: baseline comparison, feature importance and error analysis by slice."""

from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.models.experiments import Experiment, log_experiments, save_table_artifact
from cartilha.models.expressions import mae, number, rmse
from cartilha.models.features import FEATURES, NUM_FOLDS, TEST_FOLD, build_rate_features
from cartilha.models.least_squares import Moments
from cartilha.operators.columns import alias_columns
from cartilha.operators.joins import lookup
from cartilha.schemas import BIGINT, DOUBLE, INT, TEXT, build_schema
from cartilha.session import create_local_df
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse

SMALL_POPULATION_THRESHOLD = 20_000
LARGE_POPULATION_THRESHOLD = 100_000

_MODEL_FEATURES = {"mean": [], "previous": ["previous_rate"], "linear": FEATURES}
_LINEAR_PARAMETERS = {
    "model": "least squares",
    "missing_values": "training mean",
    "test_fold": TEST_FOLD,
}
_FOLD_SCORE_SCHEMA = build_schema(
    model=TEXT, fold=INT, train_rows=BIGINT, test_rows=BIGINT, rmse=DOUBLE, mae=DOUBLE
)
_IMPORTANCE_SCHEMA = build_schema(
    feature=TEXT, rmse_full=DOUBLE, rmse_without=DOUBLE, position=INT
)


def _train_test_split(moments: Moments, test_fold: int) -> tuple[Moments, Moments]:
    return moments.in_folds(lambda fold: fold != test_fold), moments.in_folds(
        lambda fold: fold == test_fold
    )


def cross_validate(features: DataFrame) -> list[dict]:
    """Compute RMSE and MAE per model and fold in two scans: one to fit all models and one to evaluate them."""
    moments = Moments.of(features)
    train_rows = {}
    case_branches = []
    for fold in range(NUM_FOLDS):
        train, test = _train_test_split(moments, fold)
        if train.rows and test.rows:
            mean, train_rows[fold] = number(train.mean_label), train.rows
            predictions_sql = f"'mean', {mean}, 'previous', coalesce(previous_rate, {mean}), 'linear', {train.fit()}"
            case_branches.append(f"WHEN {fold} THEN map({predictions_sql})")
    if not case_branches:
        return []
    predictions = features.selectExpr(
        "*", f"explode(CASE fold {' '.join(case_branches)} END) AS (model, prediction)"
    )
    metric_exprs = alias_columns(
        test_rows="count(1)", rmse=rmse("prediction"), mae=mae("prediction")
    )
    scores = predictions.groupBy("model", "fold").agg(*metric_exprs).collect()
    return [
        {**score.asDict(), "train_rows": train_rows[score.fold]} for score in scores
    ]


def feature_importance(features: DataFrame) -> list[dict]:
    """Compute drop-column importance: test RMSE with all features and without each one, most important first."""
    train, test = _train_test_split(Moments.of(features), TEST_FOLD)
    if not (train.rows and test.rows):
        return []
    rmse_exprs = [rmse(train.fit(without=name)) for name in (None, *FEATURES)]
    rmse_full, *ablation_rmses = (
        features.where(f"fold = {TEST_FOLD}").agg(*rmse_exprs).first()
    )
    ranked = sorted(zip(FEATURES, ablation_rmses), key=lambda pair: (-pair[1], pair[0]))
    return [
        {
            "feature": feature,
            "rmse_full": rmse_full,
            "rmse_without": rmse_without,
            "position": rank,
        }
        for rank, (feature, rmse_without) in enumerate(ranked, 1)
    ]


def compute_error_slices(
    features: DataFrame, municipalities: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute test RMSE for the model and the training-mean baseline by year, network, region and population size."""
    train, _ = _train_test_split(Moments.of(features), TEST_FOLD)
    test = features.where(f"fold = {TEST_FOLD}" if train.rows else "false")
    prediction_sql, baseline_sql = (
        (train.fit(), number(train.mean_label))
        if train.rows
        else (number(None), number(None))
    )
    municipality_regions = lookup(
        municipalities, states.select("sigla_uf", "regiao"), ["sigla_uf"]
    )
    slices_sql = f"""stack(4,
        'ano', string(ano),
        'rede', string(rede),
        'regiao', coalesce(regiao, 'unknown'),
        'size', CASE
            WHEN populacao IS NULL THEN 'unknown'
            WHEN populacao < {SMALL_POPULATION_THRESHOLD} THEN 'small'
            WHEN populacao < {LARGE_POPULATION_THRESHOLD} THEN 'medium'
            ELSE 'large'
        END) AS (dimension, slice)"""
    metric_exprs = alias_columns(
        test_rows="count(1)",
        mean_label="avg(label)",
        mean_prediction="avg(prediction)",
        rmse=rmse("prediction"),
        baseline_rmse=rmse(baseline_sql),
    )
    return (
        test.withColumn("prediction", F.expr(prediction_sql))
        .join(
            municipality_regions.select("id_municipio", "populacao", "regiao"),
            "id_municipio",
            "left",
        )
        .selectExpr("label", "prediction", slices_sql)
        .groupBy("dimension", "slice")
        .agg(*metric_exprs)
    )


def model_comparison(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Cross-validate a mean baseline, a previous-year baseline and a linear model on the same folds.

    Each is logged as an experiment, with a flag indicating whether it has the lowest mean RMSE.
    """
    lake = lake or Lakehouse.scratch(spark)
    features = build_rate_features(lake, open_inputs(spark, data_dir))
    scores = cross_validate(features.rows)
    mean_metrics = {
        model: {
            metric: fmean(score[metric] for score in scores if score["model"] == model)
            for metric in ("rmse", "mae")
        }
        for model in sorted({score["model"] for score in scores})
    }
    best_model = min(
        mean_metrics, key=lambda model: mean_metrics[model]["rmse"], default=None
    )
    experiments = [
        Experiment(
            f"model_comparison:{model}",
            features.data_version,
            _MODEL_FEATURES[model],
            parameters={
                "model": model,
                "folds": NUM_FOLDS,
                "lowest_error": model == best_model,
            },
            metrics=metrics,
            limitations="Folds separate municipalities, not years, so this is no test of forecasting.",
        )
        for model, metrics in mean_metrics.items()
    ]
    log_experiments(lake, "model_comparison", experiments)
    return create_local_df(spark, scores, _FOLD_SCORE_SCHEMA)


def model_feature_importance(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rank the linear rate model's features by the increase in test RMSE when it is refitted without each one."""
    lake = lake or Lakehouse.scratch(spark)
    features = build_rate_features(lake, open_inputs(spark, data_dir))
    importances = feature_importance(features.rows)
    path, saved_importances = save_table_artifact(
        lake,
        "feature_importance",
        create_local_df(spark, importances, _IMPORTANCE_SCHEMA),
    )
    experiment = Experiment(
        "model_feature_importance",
        features.data_version,
        FEATURES,
        _LINEAR_PARAMETERS,
        metrics={"rmse": importances[0]["rmse_full"] if importances else None},
        artifacts={"feature_importance": path},
        limitations="Correlated features stand in for each other, so each of them can look unimportant.",
    )
    log_experiments(lake, experiment.run_name, [experiment])
    return saved_importances


def model_error_slices(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Report the linear rate model's error and bias by region, network, year and municipality size."""
    lake = lake or Lakehouse.scratch(spark)
    inputs = open_inputs(spark, data_dir)
    features = build_rate_features(lake, inputs)
    path, saved_slices = save_table_artifact(
        lake,
        "error_slices",
        compute_error_slices(features.rows, inputs["municipio"], inputs["uf"]),
    )
    experiment = Experiment(
        "model_error_slices",
        features.data_version,
        FEATURES,
        _LINEAR_PARAMETERS,
        metrics={},
        artifacts={"error_slices": path},
        limitations="The error of a slice with few test rows is mostly noise.",
    )
    log_experiments(lake, experiment.run_name, [experiment])
    return saved_slices
