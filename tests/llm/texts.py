"""Synthetic test texts and helpers for building small DataFrames from them."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00\x1c\x85\xa0\u2028",
    "İK😀 ÉCOLE école",
    "123 456 !!!",
    "a " * 40,
]

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = [
    "a.b",
    "x`y",
    "value",
    "name",
    "row",
    "node",
    "document",
    "digest",
    "count",
    "word",
    "index",
    "position",
]


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct).coalesce(2)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its doc_id."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS}).withColumn(
        "tags", F.expr("map('k', 1)")
    )


def keeps_clashing_columns(df: DataFrame) -> bool:
    rows = df.collect()
    return bool(rows) and all(
        row[name] == name and row.tags == {"k": 1}
        for row in rows
        for name in CLASHING_COLUMNS
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return (
        df.toArrow()
        .sort_by("doc_id" if "doc_id" in df.columns else "page_id")
        .to_pylist()
    )


def words(seed: int, count: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_prose(seed: int, word_count: int) -> str:
    return " ".join(words(seed, word_count))
