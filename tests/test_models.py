"""Tests comparing models with NumPy references on synthetic rates driven by income, rural share and school network."""

import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from cartilha import jobs
from cartilha.models import clusters
from cartilha.models.clusters import FEATURE_COLUMNS
from cartilha.models.features import FEATURES
from cartilha.models.regression import train
from tests.brute_force import clipped, predict_least_squares, lowest_kmeans_cost, rmse
from tests.rows import STATES, assessment, event, municipality
from tests.support import (
    add_rows,
    assert_same_rows,
    read_rows,
    rows_of,
    run_sql,
    stored,
    values,
)

KEY = ["id_municipio", "rede", "ano"]
ANOMALY_KEYS = [(str(3500000 + index), 0, 2026) for index in (7, 150, 333)]


def make_country_tables() -> dict[str, list[dict]]:
    """Generate 450 municipalities with missing or invalid attributes, a statewide rate decline and three anomalies."""
    rng = random.Random(5)
    tables = defaultdict(list, uf=STATES)
    for index in range(450):
        code = str(3500000 + index)
        state = "BA" if index % 3 == 2 else "SP"
        income = rng.uniform(500, 3000)
        rural = rng.random()
        attributes = {
            "populacao": rng.choice([5000, 20_000, 100_000]),
            "renda_per_capita": income,
            "pct_rural": rural,
        }
        overrides = {
            0: {"populacao": 0},
            1: {"renda_per_capita": math.nan},
            2: {"pct_rural": None},
        }.get(index % 40, {})
        if index % 100 != 99:
            tables["municipio"].append(
                municipality(code, sigla_uf=state, **attributes | overrides)
            )
        school = {
            "id_escola": index,
            "ano": 2022,
            "id_municipio": code,
            "matriculas": rng.randrange(50, 400),
        }
        resources = {
            "docentes": index % 12,
            "tem_biblioteca": rural < rng.random(),
            "tem_internet": income > 1200,
        }
        tables["censo_escolar"].append(school | resources)
        base_rate = 0.4 + income / 10_000 - rural / 10 + rng.gauss(0, 0.03)
        for network, year in (
            (network, year) for network in (0, 3) for year in range(2021, 2027)
        ):
            rate = base_rate + network / 100 + (year - 2021) / 100 + rng.gauss(0, 0.01)
            rate -= 0.1 * (state == "BA" and year == 2026) + 0.25 * (
                (code, network, year) in ANOMALY_KEYS
            )
            keys = {
                "ano": year,
                "sigla_uf": state,
                "id_municipio": code,
                "rede": network,
            }
            tables["avaliacao_alfabetizacao"].append(
                assessment(**keys, taxa_alfabetizacao=round(rate, 4))
            )
    return {
        **tables,
        "eventos_streaming": [
            event(1, taxa_alfabetizacao=math.nan),
            event(2, ano=None),
        ],
    }


@pytest.fixture(scope="module")
def country(tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("country"), **make_country_tables())


@pytest.fixture(params=["country", "awkward"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def load_features(data_dir: str) -> pd.DataFrame:
    return (
        run_sql(data_dir, "model_features")
        .to_pandas()
        .sort_values(KEY, ignore_index=True)
    )


def load_train_test_split(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    features = load_features(data_dir)
    return features[features.split == "train"], features[features.split == "test"]


def to_sorted_pandas(df, sort_by=KEY) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(sort_by, ignore_index=True)


def experiments(lake) -> dict[str, dict]:
    return {
        run.run_name: run
        for run in stored(lake, "observability.experiment_runs").collect()
    }


def with_modified_labels(given, predicate) -> str:
    """Write the synthetic dataset with a rate of 0.99 for assessments matching `predicate` and return its path."""
    tables = make_country_tables()
    for row in filter(predicate, tables["avaliacao_alfabetizacao"]):
        row["taxa_alfabetizacao"] = 0.99
    return given(**tables)


def test_cross_validation_matches_per_fold_fits(spark, data, lake):
    features, expected = load_features(data), []
    for fold, test in features.groupby("fold"):
        train = features[features.fold != fold]
        predictions = {
            "mean": train.label.mean(),
            "previous": test.previous_rate.fillna(train.label.mean()),
            "linear": predict_least_squares(train, test, FEATURES),
        }
        for model, predicted in predictions.items():
            errors = {
                "rmse": rmse(predicted, test.label),
                "mae": float(abs(predicted - test.label).mean()),
            }
            expected.append(
                {
                    "model": model,
                    "fold": fold,
                    "train_rows": len(train),
                    "test_rows": len(test),
                    **errors,
                }
            )
    assert_same_rows(jobs.model_comparison(spark, data, lake), expected)

    best_model = pd.DataFrame(expected).groupby("model").rmse.mean().idxmin()
    lowest_error_flags = {
        run.parameters["model"]: run.parameters["lowest_error"]
        for run in experiments(lake).values()
    }
    assert lowest_error_flags == {
        model: str(model == best_model) for model in ("mean", "previous", "linear")
    }


def test_feature_importance_matches_drop_column_refits(spark, data, lake):
    train, test = load_train_test_split(data)

    def compute_rmse_without(feature):
        return rmse(
            predict_least_squares(
                train, test, [name for name in FEATURES if name != feature]
            ),
            test.label,
        )

    actual = to_sorted_pandas(
        jobs.model_feature_importance(spark, data, lake), "position"
    )
    assert (
        sorted(actual.feature) == sorted(FEATURES)
        and actual.rmse_without.is_monotonic_decreasing
    )
    assert list(actual.rmse_without) == pytest.approx(
        [compute_rmse_without(name) for name in actual.feature]
    )
    assert list(actual.rmse_full) == pytest.approx(
        [compute_rmse_without(None)] * len(FEATURES)
    )
    artifact_path = experiments(lake)["model_feature_importance"].artifacts[
        "feature_importance"
    ]
    assert to_sorted_pandas(spark.read.parquet(artifact_path), "position").equals(
        actual
    )


def test_error_slices_match_grouped_residuals(spark, data):
    train, test = load_train_test_split(data)
    municipalities = run_sql(
        data,
        "SELECT id_municipio, populacao, regiao FROM municipio LEFT JOIN uf USING (sigla_uf)",
    )
    test = test.assign(prediction=predict_least_squares(train, test, FEATURES)).merge(
        municipalities.to_pandas(), how="left"
    )
    sizes = pd.cut(
        test.populacao,
        [-np.inf, 19_999, 99_999, np.inf],
        labels=["small", "medium", "large"],
    )
    dimensions = {
        "ano": test.ano,
        "rede": test.rede,
        "regiao": test.regiao,
        "size": sizes.astype(object),
    }
    expected = [
        {
            "dimension": dimension,
            "slice": str(name),
            "test_rows": len(group),
            "mean_label": float(group.label.mean()),
            "mean_prediction": float(group.prediction.mean()),
            "rmse": rmse(group.prediction, group.label),
            "baseline_rmse": rmse(train.label.mean(), group.label),
        }
        for dimension, slices in dimensions.items()
        for name, group in test.groupby(slices.fillna("unknown"))
    ]
    assert_same_rows(jobs.model_error_slices(spark, data), expected)


def test_saved_rate_model_matches_least_squares_on_holdout_rmse(spark, data, lake):
    train, test = load_train_test_split(data)
    actual = to_sorted_pandas(jobs.rate_regression(spark, data, lake))
    holdout_rmse = rmse(actual.prediction[test.index], test.label)
    assert actual.prediction.between(0, 1).all() and list(
        actual.baseline.unique()
    ) == pytest.approx([train.label.mean()])
    assert holdout_rmse <= 1.01 * rmse(
        predict_least_squares(train, test, FEATURES), test.label
    )

    run = experiments(lake)["rate_regression"]
    assert (
        run.metrics["prediction_rmse"] == pytest.approx(holdout_rmse)
        and run.features == FEATURES
        and run.limitations
    )
    rescored_df = PipelineModel.load(run.artifacts["model"]).transform(
        stored(lake, "gold.model_features")
    )
    assert list(
        to_sorted_pandas(rescored_df.select(*KEY, "prediction")).prediction
    ) == pytest.approx(list(actual.prediction))


def test_holdout_labels_do_not_leak_into_rate_model(spark, country, given):
    train, test = load_train_test_split(country)
    holdout_ids = set(test.id_municipio)
    modified_dir = with_modified_labels(
        given, lambda row: row["id_municipio"] in holdout_ids
    )
    original, modified = (
        to_sorted_pandas(jobs.rate_regression(spark, path)).prediction[train.index]
        for path in (country, modified_dir)
    )
    assert list(original) == pytest.approx(list(modified))


def test_forecasts_match_least_squares_without_target_year_leakage(
    spark, country, given, lake
):
    features = load_features(country)
    # Every series has a previous rate by 2026, so the first-year coefficients do not affect the forecasts.
    past = features[features.ano.between(2022, 2025)]
    current = features[features.ano == 2026]
    forecasts = to_sorted_pandas(
        jobs.model_batch_scoring(
            spark, with_modified_labels(given, lambda row: row["ano"] == 2026), lake
        )
    )
    assert list(forecasts.prediction) == pytest.approx(
        list(predict_least_squares(past, current, FEATURES)), abs=1e-4
    )
    assert list(forecasts.naive) == pytest.approx(list(current.previous_rate))
    assert set(values(stored(lake, "gold.rate_forecasts"), "model_run_id")) == {
        lake.run_id
    }


def test_forecasts_outperform_naive_baseline(spark, larger_sample):
    forecasts = to_sorted_pandas(jobs.model_batch_scoring(spark, larger_sample))
    assert rmse(forecasts.prediction, forecasts.label) < rmse(
        forecasts.naive, forecasts.label
    )


def test_forecasts_are_null_without_history(spark, country):
    assert set(
        values(
            jobs.model_batch_scoring(spark, country, year=2021), "naive", "prediction"
        )
    ) == {(None, None)}


def load_standardised_features(data_dir: str) -> pd.DataFrame:
    features = load_features(data_dir).rename(columns={"label": "rate"})
    latest = (
        features[features.rede == 0]
        .drop_duplicates("id_municipio", keep="last")
        .reset_index()[FEATURE_COLUMNS]
    )
    return ((latest - latest.mean()) / latest.std()).fillna(0)


def test_clusters_are_compact_ordered_reproducible_and_saved(spark, country, lake):
    points = load_standardised_features(country)
    assignments = to_sorted_pandas(
        jobs.vulnerability_clusters(spark, country, lake), "id_municipio"
    )
    centroid_offsets = points - points.groupby(assignments.cluster).transform("mean")
    assert list(assignments.distance) == pytest.approx(
        list(np.linalg.norm(centroid_offsets, axis=1))
    )
    assert (assignments.distance**2).sum() <= 1.1 * lowest_kmeans_cost(
        points.to_numpy(), 4
    )
    assert assignments.groupby("cluster").rate.mean().is_monotonic_increasing
    assert values(
        stored(lake, "gold.vulnerability_profiles"), "cluster", "municipalities"
    ) == [(cluster, sum(assignments.cluster == cluster)) for cluster in range(4)]

    saved_model = PipelineModel.load(
        experiments(lake)["vulnerability_clusters"].artifacts["model"]
    )
    for rerun_df in (
        saved_model.transform(stored(lake, "gold.cluster_features")),
        jobs.vulnerability_clusters(spark, country),
    ):
        assert values(rerun_df, "id_municipio", "cluster") == list(
            zip(assignments.id_municipio, assignments.cluster)
        )


def test_cluster_count_is_capped_by_distinct_points(spark, given):
    assessments = [
        assessment(id_municipio=str(i), taxa_alfabetizacao=[0.9, 0.1, 0.5][i % 3])
        for i in range(12)
    ]
    data_dir = given(
        avaliacao_alfabetizacao=assessments, uf=STATES, municipio=[], censo_escolar=[]
    )
    assert set(
        values(jobs.vulnerability_clusters(spark, data_dir), "rate", "cluster")
    ) == {(0.1, 0), (0.5, 1), (0.9, 2)}
    assert values(jobs.cluster_count_selection(spark, data_dir), "k", "chosen") == [
        (1, False),
        (2, True),
        (3, False),
    ]


def test_kmeans_cost_is_near_best_of_ten_runs_for_each_k(spark, country, lake):
    points = load_standardised_features(country).to_numpy()
    actual = to_sorted_pandas(jobs.cluster_count_selection(spark, country, lake), "k")
    assert list(actual.k) == list(range(1, 9)) and len(experiments(lake)) == 8
    assert list(actual.total_ss) == pytest.approx([(points**2).sum()] * 8)
    assert all(
        row.within_ss <= 1.15 * lowest_kmeans_cost(points, row.k)
        for row in actual.itertuples()
    )
    between_var = (actual.total_ss - actual.within_ss) / (actual.k - 1)
    within_var = actual.within_ss / (len(points) - actual.k)
    assert list(actual.score) == pytest.approx(
        list(between_var / within_var), nan_ok=True
    )
    assert list(actual.index[actual.chosen]) == [actual.score.idxmax()]


def test_sudden_drops_score_highest_and_statewide_decline_is_not_flagged(
    spark, country
):
    scores = to_sorted_pandas(jobs.learned_anomaly_scores(spark, country))
    top_scores = scores.nlargest(len(ANOMALY_KEYS), "anomaly_score")
    assert (
        sorted(zip(top_scores.id_municipio, top_scores.rede, top_scores.ano))
        == ANOMALY_KEYS
    )
    assert top_scores.needs_review.all() and set(top_scores.direction) == {"below"}
    state_decline_scores = scores[
        (scores.ano == 2026) & ((scores.id_municipio.astype(int) - 3500000) % 3 == 2)
    ]
    assert (
        scores.needs_review.mean() < 0.01
        and state_decline_scores.needs_review.mean() < 0.03
    )


def test_reversion_after_spike_is_not_flagged_as_anomaly(spark, given):
    data_dir = with_modified_labels(
        given, lambda row: [row[name] for name in KEY] == ["3500009", 3, 2024]
    )
    series_df = jobs.learned_anomaly_scores(spark, data_dir).where(
        "id_municipio = '3500009' AND rede = 3"
    )
    assert values(
        series_df.where("needs_review AND ano <= 2025"), "ano", "direction"
    ) == [(2024, "above")]


def test_every_edge_case_rate_change_has_finite_score(spark, awkward):
    scores = to_sorted_pandas(jobs.learned_anomaly_scores(spark, awkward))
    changes = run_sql(awkward, "yearly_rate_change")
    assert (
        len(scores) == len(changes["previous_ano"].drop_null())
        and np.isfinite(scores.anomaly_score).all()
    )


def test_outlier_screening_matches_iterative_clipping(spark, awkward, sample, given):
    for source_dir in (awkward, sample):
        given(
            **{
                name: read_rows(source_dir, name)
                for name in ("avaliacao_alfabetizacao", "eventos_streaming")
            }
        )
    data_dir = given(uf=read_rows(sample, "uf"))
    rates_by_key = defaultdict(list)
    for row in rows_of(run_sql(data_dir, "silver_approved")):
        if row["taxa_alfabetizacao"] is not None:
            rates_by_key[tuple(row[name] for name in KEY)].append(
                row["taxa_alfabetizacao"]
            )
    expected = [
        dict(zip(KEY, key)) | clipped(rates) for key, rates in rates_by_key.items()
    ]
    assert any(row["outliers"] for row in expected)
    assert_same_rows(jobs.measurement_outlier_screening(spark, data_dir), expected)


def test_model_is_stable_when_adding_one_first_year_row(spark):
    rng = random.Random(1)
    later_year_rows = [
        (rng.random(), rate, 0, rate) for rate in (rng.random() for _ in range(400))
    ]
    first_year_rows = [
        (rural, None, 0, rural) for rural in (rng.random() for _ in range(330))
    ]
    schema = "pct_rural double, previous_rate double, rede int, label double"
    feature_counts = set()
    predictions = {}
    for count in (2, 149, 150, 329, 330):
        model = train(
            spark.createDataFrame(later_year_rows + first_year_rows[:count], schema),
            ["pct_rural", "previous_rate"],
        ).model
        feature_counts.add(model.stages[2].numFeatures)
        predictions[count] = (
            model.transform(spark.createDataFrame([(1.0, None, 0, 0.0)], schema))
            .first()
            .prediction
        )
    assert len(feature_counts) == 1 and predictions[2] < 0.6 and predictions[330] > 0.85
    assert (
        abs(predictions[150] - predictions[149]) < 0.005
        and abs(predictions[330] - predictions[329]) < 0.005
    )


def test_clustering_converges_or_raises(spark, larger_sample, lake, monkeypatch):
    jobs.vulnerability_clusters(spark, larger_sample, lake)
    (run,) = stored(lake, "observability.experiment_runs").collect()
    assert (
        2 < int(run.parameters["iterations"]) < clusters.MAX_ITERATIONS
        and "tolerance" in run.parameters
    )
    monkeypatch.setattr(clusters, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        jobs.vulnerability_clusters(spark, larger_sample)


def test_champion_runs_are_stored_with_all_columns(spark, sample, lake):
    champion_ids = values(
        jobs.experiment_leaderboard(spark, sample, lake).where("is_champion"),
        "experiment_run_id",
    )
    champion_runs = [
        run
        for run in read_rows(sample, "experiment_runs")
        if run["experiment_run_id"] in champion_ids
    ]
    assert_same_rows(
        stored(lake, "observability.experiment_champions").drop("score", "gain"),
        champion_runs,
    )
    assert len({run["study_id"] for run in champion_runs}) == len(champion_runs) > 0
