"""SQL helpers for fitted values, error metrics and ML pipeline stages."""

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column
from pyspark.sql import functions as F


def number(value: float | None) -> str:
    """Format a fitted value as a SQL double literal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def has_variance(mean: float | None, stddev: float | None) -> bool:
    """Return whether the standard deviation exceeds rounding error, so the variable can be standardised."""
    return bool(stddev) and stddev > 1e-12 * abs(mean)


def build_add_columns_stage(**columns: str) -> SQLTransformer:
    """Build a pipeline stage that adds columns and can be saved and loaded with the model."""
    select_list = ", ".join(
        f"{expression} AS `{name}`" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def rmse(prediction: str, label: str = "label") -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.expr(f"sqrt(avg(pow(({prediction}) - {label}, 2)))")


def mae(prediction: str, label: str = "label") -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return F.expr(f"avg(abs(({prediction}) - {label}))")
