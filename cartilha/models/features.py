"""The labelled feature table used to train all rate models."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import SERIES_KEY
from cartilha.functions.fingerprint import fingerprint
from cartilha.functions.keys import finite_or_null, hash_digit
from cartilha.gold.census import enrich_with_census
from cartilha.gold.series import with_previous_year, compute_yearly_rates
from cartilha.operators.columns import alias_columns
from cartilha.silver.approval import get_published_records
from cartilha.sources.inputs import Inputs, open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec

MODEL_FEATURES = TableSpec(
    "gold.model_features", "Labels and features. Grain: id_municipio, rede, ano."
)

CONTEXT_FEATURES = [
    "log_population",
    "renda_per_capita",
    "pct_rural",
    "pupils_per_teacher",
    "library_share",
    "internet_share",
]
FEATURES = ["ano", "rede", "previous_rate", *CONTEXT_FEATURES]
NUMERIC_FEATURES = [name for name in FEATURES if name != "rede"]
NUM_FOLDS = 4
TEST_FOLD = 0


class FeatureTable(NamedTuple):
    """Stored feature rows and the fingerprint that experiments log as their data version."""

    rows: DataFrame
    data_version: str


def with_context_features(yearly_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the territorial and school features as of each row's year. Missing or non-finite values are null."""
    enriched_df = enrich_with_census(
        yearly_df, inputs["municipio"], inputs["censo_escolar"]
    )
    enriched_df = enriched_df.withColumn(
        "log_population", F.expr("if(populacao > 0, ln(populacao), NULL)")
    )
    return enriched_df.select(
        *yearly_df.columns,
        *alias_columns(**{name: finite_or_null(name) for name in CONTEXT_FEATURES}),
    )


def build_feature_rows(approved_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Build labelled feature rows, assigning folds by municipality to prevent train/test leakage."""
    series_df = with_previous_year(compute_yearly_rates(approved_df)).selectExpr(
        *SERIES_KEY, "ano", "rate AS label", "previous_rate"
    )
    features_df = with_context_features(series_df, inputs).withColumn(
        "fold", hash_digit("id_municipio") % NUM_FOLDS
    )
    return features_df.withColumn(
        "split", F.expr(f"if(fold = {TEST_FOLD}, 'test', 'train')")
    )


def store_features(
    lake: Lakehouse, spec: TableSpec, features_df: DataFrame
) -> FeatureTable:
    """Write a feature snapshot, computing its data version during the write."""
    table = lake.snapshot(spec)
    version = table.replace(features_df, data_version=fingerprint(features_df.schema))
    return FeatureTable(table.read(version), version.facts["data_version"])


def build_rate_features(lake: Lakehouse, inputs: Inputs) -> FeatureTable:
    """Build and store the features for the rate models."""
    return store_features(
        lake,
        MODEL_FEATURES,
        build_feature_rows(get_published_records(inputs, lake), inputs),
    )


def model_features(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Build the feature table for rate models, with a deterministic train/test split by municipality.

    Features only use rates from earlier years. Missing values are left null for the models to impute.
    """
    return build_rate_features(
        lake or Lakehouse.scratch(spark), open_inputs(spark, data_dir)
    ).rows
