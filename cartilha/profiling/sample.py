"""Deterministic sampling by municipality, for small test datasets that preserve referential integrity."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.keys import hash_digit, normalise_municipality_code
from cartilha.profiling.columns import LARGE_SOURCES
from cartilha.session import run_concurrently
from cartilha.sources.files import Folder
from cartilha.sources.inputs import Inputs, open_inputs
from cartilha.sources.lakehouse import Lakehouse

SAMPLES_FOLDER = "observability.samples"


def sample_by_municipality(df: DataFrame) -> DataFrame:
    """Return all rows for about 1 in 16 municipalities. Hashing the code selects the same ones in every table."""
    return df.where(hash_digit(normalise_municipality_code()) == 0)


def versioned_test_sample(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Sample the large sources by municipality and write the result to a new versioned folder.

    Rows are written unchanged, including invalid ones, in the input layout that jobs expect. Returns the
    manifest stored with the sample, which lists row counts by table and municipality.
    """
    inputs = open_inputs(spark, data_dir)
    samples_dir = Folder(spark, (lake or Lakehouse.scratch(spark)).path(SAMPLES_FOLDER))
    staging_name = f"draft-{uuid.uuid4()}"
    writers = {
        name: sample_by_municipality(inputs[name]).write for name in LARGE_SOURCES
    }
    run_concurrently(
        spark,
        *(
            partial(writer.parquet, samples_dir / f"{staging_name}/{name}.parquet")
            for name, writer in writers.items()
        ),
    )

    sample_df = Inputs(spark, samples_dir / staging_name).labelled(*LARGE_SOURCES)
    by_municipality = sample_df.groupBy(
        "table_name", normalise_municipality_code().alias("id_municipio")
    )
    manifest = by_municipality.agg(F.count("*").alias("row_count"))
    manifest.write.parquet(samples_dir / f"{staging_name}/manifest.parquet")

    version = f"v{samples_dir.count('v*') + 1:04d}"
    samples_dir.rename(staging_name, version)
    return spark.read.schema(manifest.schema).parquet(
        samples_dir / f"{version}/manifest.parquet"
    )
