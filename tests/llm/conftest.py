"""Fixtures for the text operator tests."""

import pytest
from pyspark.sql import DataFrameWriter

from cartilha.llm.vocabulary import read_ranks


@pytest.fixture(scope="session")
def ranks(spark) -> dict[bytes, int]:
    return read_ranks(spark)


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every intermediate result written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
