"""Experiment tracking: the data version, features, parameters, metrics and artifacts of each run."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from cartilha.functions.fingerprint import fingerprint
from cartilha.gold.marts import build_municipality_indicator
from cartilha.models.expressions import mae, number, rmse
from cartilha.monitoring.audit import now
from cartilha.schemas import DOUBLE, TEXT, TIMESTAMP, build_schema
from cartilha.session import create_local_df, materialize
from cartilha.silver.approval import get_published_records
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec

EXPERIMENT_RUNS = TableSpec(
    "observability.experiment_runs",
    "One row per run and experiment.",
    build_schema(
        run_name=TEXT,
        run_id=TEXT,
        logged_at=TIMESTAMP,
        data_version=TEXT,
        features=ArrayType(TEXT),
        parameters=MapType(TEXT, TEXT),
        metrics=MapType(TEXT, DOUBLE),
        artifacts=MapType(TEXT, TEXT),
        limitations=TEXT,
    ),
)
ARTIFACTS_FOLDER = "observability.artifacts"

GENERAL_LIMITATIONS = (
    "Exploratory. Describes municipalities, not schools or children, and must not decide about either. "
    "Shows associations, not causes, and only where the sources have coverage."
)


@dataclass(frozen=True)
class Experiment:
    """The metadata needed to reproduce and evaluate an experiment."""

    run_name: str
    data_version: str
    features: Sequence[str]
    parameters: Mapping[str, object]
    metrics: Mapping[str, float | None]
    artifacts: Mapping[str, str] = field(default_factory=dict)
    limitations: str = ""


def log_experiments(
    lake: Lakehouse, study: str, experiments: Sequence[Experiment]
) -> DataFrame:
    """Log a study's experiments and return the stored records. Idempotent per run id and study."""
    records = [
        {
            **vars(experiment),
            "run_id": lake.run_id,
            "logged_at": now(),
            "parameters": {
                name: str(value) for name, value in experiment.parameters.items()
            },
            "limitations": f"{GENERAL_LIMITATIONS} {experiment.limitations}".strip(),
        }
        for experiment in experiments
    ]
    log = lake.log(EXPERIMENT_RUNS)
    batch_id = f"{lake.run_id}/{study}"
    log.append(create_local_df(lake.spark, records, EXPERIMENT_RUNS.schema), batch_id)
    return log.read_batch(batch_id)


def artifact_path(lake: Lakehouse, name: str) -> str:
    """Return a unique path for a model or table artifact."""
    return f"{lake.path(ARTIFACTS_FOLDER)}/{name}-{uuid.uuid4()}"


def save_table_artifact(
    lake: Lakehouse, name: str, df: DataFrame
) -> tuple[str, DataFrame]:
    """Write a DataFrame as a Parquet artifact, and return its path and the data read back from it."""
    path = artifact_path(lake, name)
    df.write.parquet(path)
    return path, lake.spark.read.schema(df.schema).parquet(path)


def log_baseline(lake: Lakehouse, mart_df: DataFrame) -> DataFrame:
    """Log the errors of the mean-rate baseline on the materialized mart. Any model should outperform it."""
    label_col = "taxa_alfabetizacao_media"
    data_version, row_count, labelled_count, mean_rate = mart_df.agg(
        fingerprint(mart_df.drop("updated_at").schema),
        F.count("*"),
        F.count(label_col),
        F.avg(label_col),
    ).first()
    errors = mart_df.agg(
        rmse(number(mean_rate), label_col), mae(number(mean_rate), label_col)
    ).first()
    metrics = {
        "n_registros": row_count,
        "n_labelled": labelled_count,
        "baseline_rate": mean_rate,
        "baseline_rmse": errors[0],
        "baseline_mae": errors[1],
    }
    baseline = Experiment(
        "baseline_alfabetizacao",
        data_version,
        features=[],
        parameters={"model": "mean", "label": label_col},
        metrics=metrics,
        limitations="Errors are measured on the rows that the mean was taken from.",
    )
    return log_experiments(lake, baseline.run_name, [baseline])


def experiment_run_log(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Log the baseline experiment for the municipality mart and return the stored record.

    The data version depends only on the mart's rows, so experiments with the same version are comparable.
    """
    mart_df = materialize(
        build_municipality_indicator(
            get_published_records(open_inputs(spark, data_dir))
        )
    )
    return log_baseline(lake or Lakehouse.scratch(spark), mart_df).selectExpr(
        "run_name",
        "run_id",
        "data_version",
        *(
            f"bigint(metrics.{name}) AS {name}"
            for name in ("n_registros", "n_labelled")
        ),
        *(
            f"metrics.{name} AS {name}"
            for name in ("baseline_rate", "baseline_rmse", "baseline_mae")
        ),
    )
