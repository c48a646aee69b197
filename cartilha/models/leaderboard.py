"""Ranking of logged experiments within each study and data version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.keys import finite_or_null
from cartilha.models.experiments import EXPERIMENT_RUNS
from cartilha.monitoring.audit import SUCCESS
from cartilha.operators.columns import alias_columns, conform_to_schema
from cartilha.operators.joins import lookup, materialize_with_size
from cartilha.operators.ordered import build_frequency_distribution
from cartilha.operators.winners import greatest_per_key
from cartilha.schemas import INPUT_TABLE_SCHEMAS
from cartilha.session import run_concurrently, materialize
from cartilha.sources.inputs import Inputs, open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec

LEADERBOARD = TableSpec(
    "observability.experiment_leaderboard",
    "Ranked experiments. Grain: experiment_run_id.",
)
CHAMPIONS = TableSpec(
    "observability.experiment_champions", "The run to beat, in full. Grain: study_id."
)

_RANKING_KEYS = ["study_id", "data_version"]

# Studies logged by this library's own jobs, mapped to (objective metric, whether to maximize it).
_BUILTIN_OBJECTIVES = {
    "baseline_alfabetizacao": ("baseline_rmse", False),
    "rate_regression": ("prediction_rmse", False),
    "model_batch_scoring": ("prediction_rmse", False),
    "model_comparison": ("rmse", False),
    "cluster_count_selection": ("score", True),
}


def load_runs_and_studies(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Load `experiment_runs` and `experiment_studies`, preferring the lakehouse's experiment log if it exists."""
    log_df = inputs.lake.rows_of(EXPERIMENT_RUNS.name) if inputs.lake else None
    if log_df is None:
        return inputs.or_empty("experiment_runs"), inputs.or_empty("experiment_studies")
    run_cols = alias_columns(
        experiment_run_id="xxhash64(run_id, run_name)",
        study_id="xxhash64(substring_index(run_name, ':', 1))",
        model="parameters.model",
        is_baseline="parameters.model = 'mean'",
        status=F.lit(SUCCESS),
        started_at="logged_at",
        params="map_entries(parameters)",
        metrics="map_entries(metrics)",
    )
    values_sql = ", ".join(
        f"(xxhash64('{name}'), '{name}', '{objective[0]}', {objective[1]})"
        for name, objective in _BUILTIN_OBJECTIVES.items()
    )
    studies_df = inputs.spark.sql(f"VALUES {values_sql}").toDF(
        *INPUT_TABLE_SCHEMAS["experiment_studies"].names
    )
    return (
        conform_to_schema(
            log_df.select("data_version", "features", *run_cols),
            INPUT_TABLE_SCHEMAS["experiment_runs"],
        ),
        studies_df,
    )


def score_runs(runs_df: DataFrame, studies_df: DataFrame) -> DataFrame:
    """Score successful runs by their last objective value, dropping non-finite scores. A lower `loss` is better."""
    last_value = F.expr(
        "try_element_at(filter(metrics, it -> it.name = objective), -1).value"
    )
    successful_df = runs_df.where(
        f"status = '{SUCCESS}' AND data_version IS NOT NULL"
    ).drop("features", "params")
    scored_df = lookup(
        successful_df, studies_df.drop("name"), ["study_id"], "inner"
    ).withColumn("score", last_value)
    valid_df = scored_df.where(finite_or_null("score").isNotNull())
    loss_expr = "if(maximize, -score, score) + 0 AS loss"
    return valid_df.selectExpr(
        "experiment_run_id",
        *_RANKING_KEYS,
        "model",
        "score",
        loss_expr,
        "is_baseline",
        "started_at",
    )


def build_leaderboard(scored_df: DataFrame) -> DataFrame:
    """Rank runs within each study and data version, and compute their gain over the group's best baseline.

    Avoids sorting a whole group in a single task. `scored_df` is read several times, so materialize it first.
    """
    aggregations = alias_columns(
        best_run="min(struct(loss, started_at, experiment_run_id)).experiment_run_id",
        baseline="min(struct(loss, score)) FILTER (WHERE is_baseline)",
        opened_at="min(started_at)",
    )
    groups_df, ranks = run_concurrently(
        scored_df.sparkSession,
        lambda: materialize(scored_df.groupBy(*_RANKING_KEYS).agg(*aggregations)),
        lambda: materialize_with_size(
            build_frequency_distribution(scored_df, _RANKING_KEYS, "loss").select(
                *_RANKING_KEYS, "loss", "preceding"
            )
        ),
    )
    latest_versions_df = greatest_per_key(
        groups_df.select(*_RANKING_KEYS, "opened_at"),
        ["study_id"],
        ["opened_at", "data_version"],
    )
    flagged_groups_df = groups_df.join(
        latest_versions_df.selectExpr(*_RANKING_KEYS, "true AS is_newest"),
        _RANKING_KEYS,
        "left",
    )
    return lookup(
        lookup(scored_df, ranks, [*_RANKING_KEYS, "loss"]),
        flagged_groups_df,
        _RANKING_KEYS,
        like=scored_df,
    ).selectExpr(
        "experiment_run_id",
        *_RANKING_KEYS,
        "model",
        "score",
        "preceding + 1 AS rank",
        "experiment_run_id = best_run AS is_best",
        "baseline.score AS baseline_score",
        "baseline.loss - loss AS gain",
        "experiment_run_id = best_run AND is_newest IS NOT NULL AS is_champion",
    )


def experiment_leaderboard(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rank logged experiments within their study and data version, and select each study's champion.

    Scores are not comparable across data versions, so the champion is the best run on the version most recently
    introduced to the study. It is stored with its features, parameters and metrics.
    """
    lake = lake or Lakehouse.scratch(spark)
    runs_df, studies_df = load_runs_and_studies(open_inputs(spark, data_dir))
    leaderboard_df = lake.publish(
        LEADERBOARD, build_leaderboard(materialize(score_runs(runs_df, studies_df)))
    )
    champions_df = leaderboard_df.where("is_champion").select(
        "experiment_run_id", "score", "gain"
    )
    lake.publish(
        CHAMPIONS, lookup(runs_df, champions_df, ["experiment_run_id"], "inner")
    )
    return leaderboard_df
