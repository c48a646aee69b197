"""Multiple exact least-squares fits of the rate from a single scan of the features.

Cross-validation and leave-one-feature-out need a dozen fits, each imputing missing values with its own
training means. All can be derived from sums of cross products grouped by fold, network and missingness
pattern, because imputed values and network indicators are constant within each group. Regardless of the
row count, at most 4 x 4 x 2^8 groups of 55 sums each are collected to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import FIRST_YEAR, NETWORK_LABELS
from cartilha.models.expressions import number
from cartilha.models.features import NUMERIC_FEATURES

# Offset years from the first valid year so their variance is not lost to rounding error.
_FEATURE_EXPRS = [
    f"double(ano - {FIRST_YEAR})" if name == "ano" else name
    for name in NUMERIC_FEATURES
]
_TERMS = ["1D", *(f"coalesce({expr}, 0)" for expr in _FEATURE_EXPRS), "label"]
_TERM_PAIR_INDICES = np.triu_indices(len(_TERMS))
_FEATURE_OF_COLUMN = np.array([*NUMERIC_FEATURES, *["rede"] * len(NETWORK_LABELS)])
_EPSILON = 1e-11


@dataclass(frozen=True)
class _GroupMoments:
    fold: int
    network: int
    missing: np.ndarray
    products: np.ndarray

    def design_products(self, fill_values: np.ndarray) -> np.ndarray:
        """Return the Gram matrix of the intercept, imputed features, network indicators and label."""
        basis = np.eye(len(_TERMS))
        imputed = basis[1:-1] + np.outer(self.missing * fill_values, basis[0])
        network_indicators = np.outer(
            [code == self.network for code in NETWORK_LABELS], basis[0]
        )
        design = np.vstack([basis[0], imputed, network_indicators, basis[-1]])
        return design @ self.products @ design.T


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for fitting a linear model to a set of feature rows."""

    cells: list[_GroupMoments]

    @classmethod
    def of(cls, features_df: DataFrame) -> "Moments":
        """Compute the moments of all feature rows in a single scan."""
        null_flags = [F.isnull(name) for name in NUMERIC_FEATURES]
        sums_sql = ", ".join(
            f"sum({_TERMS[row]} * {_TERMS[column]})"
            for row, column in zip(*_TERM_PAIR_INDICES)
        )
        groups = (
            features_df.groupBy("fold", "rede", *null_flags)
            .agg(F.expr(f"array({sums_sql})"))
            .collect()
        )
        cells = []
        for fold, network, *null_pattern, upper_triangle in sorted(groups):
            products = np.zeros((len(_TERMS), len(_TERMS)))
            products[_TERM_PAIR_INDICES] = products.T[_TERM_PAIR_INDICES] = (
                upper_triangle
            )
            cells.append(_GroupMoments(fold, network, np.array(null_pattern), products))
        return cls(cells)

    def in_folds(self, predicate: Callable[[int], bool]) -> "Moments":
        """Return the moments of the folds that match `predicate`."""
        return Moments([cell for cell in self.cells if predicate(cell.fold)])

    @property
    def rows(self) -> int:
        """The number of feature rows."""
        return round(sum(cell.products[0, 0] for cell in self.cells))

    @property
    def mean_label(self) -> float:
        """The mean label. Requires at least one row."""
        return sum(cell.products[0, -1] for cell in self.cells) / self.rows

    def _feature_means(self) -> np.ndarray:
        totals = sum(cell.products[0, 1:-1] for cell in self.cells)
        non_null_counts = sum(
            cell.products[0, 0] * ~cell.missing for cell in self.cells
        )
        return totals / np.maximum(non_null_counts, 1)

    def fit(self, without: str | None = None) -> str:
        """Fit an ordinary least squares model and return it as a SQL expression over the feature columns.

        The network is one-hot encoded and missing values are mean-imputed. Constant features and the
        feature named by `without` are excluded; collinear features share their weight.
        """
        fill_values = self._feature_means()
        moments = (
            sum(cell.design_products(fill_values) for cell in self.cells) / self.rows
        )
        means = moments[0, 1:]
        covariance = moments[1:, 1:] - np.outer(means, means)
        variances = np.diag(covariance)[:-1]
        selected = np.flatnonzero(
            (variances > _EPSILON * np.diag(moments)[1:-1])
            & (_FEATURE_OF_COLUMN != without)
        )

        stddevs = np.sqrt(variances[selected])
        weights = np.zeros(len(variances))
        correlation = covariance[np.ix_(selected, selected)] / np.outer(
            stddevs, stddevs
        )
        weights[selected] = (
            np.linalg.lstsq(
                correlation, covariance[selected, -1] / stddevs, rcond=_EPSILON
            )[0]
            / stddevs
        )

        columns = [
            f"coalesce({expr}, {number(mean)})"
            for expr, mean in zip(_FEATURE_EXPRS, fill_values)
        ]
        columns += [f"double(rede = {code})" for code in NETWORK_LABELS]
        intercept = means[-1] - weights @ means[:-1]
        return " + ".join(
            [
                number(intercept),
                *(f"{number(weights[i])} * {columns[i]}" for i in selected),
            ]
        )
