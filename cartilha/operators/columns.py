"""Helpers for selecting, aliasing and aligning DataFrame columns."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating them once per row regardless of how often they are referenced.

    Catalyst inlines a plain projection into every filter that references it, which would parse a payload
    once per rule. Wrapping the columns in a generator blocks this predicate pushdown.
    """
    return rows.select("*", F.inline(F.array(F.struct(*alias_columns(**columns)))))


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword argument name."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in columns.items()
    ]


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with nulls."""
    existing_columns = set(rows.columns)
    casts = [
        f"cast({field.name if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return rows.selectExpr(*casts)


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df
