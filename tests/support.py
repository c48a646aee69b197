"""Test helpers for writing input tables, querying them with SQL and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cartilha.schemas import INPUT_TABLE_SCHEMAS
from cartilha.sources.lakehouse import Lakehouse
from cartilha.statements import Statement, load_sql_statements

STATEMENTS = load_sql_statements()


def at(month: int, day: int, **offset: float) -> datetime:
    """Return the UTC timestamp for a date in 2026, plus an optional offset."""
    return datetime(2026, month, day, tzinfo=timezone.utc) + timedelta(**offset)


def add_rows(folder: Path | str, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named input table in the folder and return the folder path."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                list(rows), to_arrow_schema(INPUT_TABLE_SCHEMAS[name])
            ),
            part_path,
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL query or named statement in DuckDB against the folder's input tables."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            # Use tables instead of views: Parquet statistics omit NaN, and DuckDB would drop range filters based on them.
            connection.sql(f"CREATE TABLE {path.stem} AS FROM '{files}'")
        return connection.sql(
            STATEMENTS[sql].text if sql in STATEMENTS else sql
        ).to_arrow_table()


def rows_of(result: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return (
        table.to_pylist()
        if isinstance(table, pa.Table)
        else [dict(row) for row in table]
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns, sorted by repr: scalars for a single column, tuples for multiple columns."""
    rows = sorted(
        (tuple(row.values()) for row in rows_of(df.select(*columns))), key=repr
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def stored(lake: Lakehouse, table_name: str) -> DataFrame:
    """Read a table through the Spark catalog, as SQL users would."""
    return lake.spark.table(lake.catalog_name(table_name))


def next_run(lake: Lakehouse) -> Lakehouse:
    """Return the same lakehouse with a new run ID."""
    return lake.for_run()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-8) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _sort_key(row: dict) -> tuple:
    """Build a sort key with exact values first, so floating-point error does not affect row order."""
    row_values = [row[name] for name in sorted(row)]
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row_values
        if not isinstance(value, float | list)
    ]
    return repr(exact_values), [
        f"{value + 0.0:.6g}" for value in row_values if isinstance(value, float)
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match within floating-point tolerance, including duplicates and ignoring order."""
    actual, expected = (
        sorted(rows_of(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{len(actual)} rows against {len(expected)}:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_statement(
    result: pa.Table, statement: Statement, folder: str
) -> None:
    actual = result.drop_columns(statement.omits)
    expected = run_sql(folder, statement.text)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
