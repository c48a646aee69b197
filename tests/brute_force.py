"""Slow, straightforward reference implementations of calculations that cannot be expressed in SQL."""

import statistics

import numpy as np
import pandas as pd


def clipped(rates: list[float]) -> dict:
    """Apply three-sigma clipping until no outliers remain and return summary statistics."""
    remaining, iterations = rates, 0
    while len(remaining) > 1:
        mean, threshold = (
            statistics.fmean(remaining),
            3 * statistics.stdev(remaining) + 1e-9,
        )
        inliers = [rate for rate in remaining if abs(rate - mean) <= threshold]
        if len(inliers) == len(remaining):
            break
        remaining, iterations = inliers, iterations + 1
    return {
        "records": len(rates),
        "outliers": len(rates) - len(remaining),
        "rounds": iterations,
        "raw_mean": statistics.fmean(rates),
        "screened_mean": statistics.fmean(remaining),
    }


def predict_least_squares(
    train_df: pd.DataFrame, test_df: pd.DataFrame, features: list[str]
) -> np.ndarray:
    """Predict using OLS with an intercept, one-hot encoding `rede` and imputing nulls with the training mean."""
    numeric_cols = [name for name in features if name != "rede"]
    means = train_df[numeric_cols].mean().fillna(0)

    def build_matrix(df: pd.DataFrame) -> np.ndarray:
        dummies = [df.rede == code for code in (0, 2, 3, 5) if "rede" in features]
        return np.column_stack(
            [np.ones(len(df)), df[numeric_cols].fillna(means) - means, *dummies]
        ).astype(float)

    return (
        build_matrix(test_df)
        @ np.linalg.lstsq(build_matrix(train_df), train_df.label, rcond=None)[0]
    )


def rmse(predictions, labels) -> float:
    return float(np.sqrt(np.mean((np.asarray(predictions) - np.asarray(labels)) ** 2)))


def lowest_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia over ten randomly initialized runs of Lloyd's algorithm, each run to convergence."""
    costs = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(points, k, replace=False)
        previous_centroids = None
        while not np.array_equal(centroids, previous_centroids):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments, previous_centroids = (
                squared_distances.argmin(axis=1),
                centroids,
            )
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)
