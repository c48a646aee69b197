"""Vulnerability profiles: k-means over literacy, income, rurality and school resources."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartilha.gold.series import compute_yearly_rates
from cartilha.models.experiments import Experiment, artifact_path, log_experiments
from cartilha.models.expressions import build_add_columns_stage, number, has_variance
from cartilha.models.features import FeatureTable, store_features, with_context_features
from cartilha.operators.columns import alias_columns
from cartilha.schemas import BIGINT, BOOLEAN, DOUBLE, INT, build_schema
from cartilha.session import run_concurrently, create_local_df
from cartilha.silver.approval import get_published_totals
from cartilha.sources.inputs import Inputs, open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec

CLUSTER_FEATURES = TableSpec(
    "gold.cluster_features", "Latest rate and attributes. Grain: id_municipio."
)
CLUSTER_PROFILES = TableSpec(
    "gold.vulnerability_profiles", "Size and mean attributes. Grain: cluster."
)

FEATURE_COLUMNS = [
    "rate",
    "renda_per_capita",
    "pct_rural",
    "pupils_per_teacher",
    "library_share",
    "internet_share",
]
NUM_CLUSTERS = 4
MAX_CLUSTERS = 8
RESTARTS = 3
POINTS_PER_TASK = 20_000

# A fit converges when no centroid moves more than this many standard deviations. The job fails if a fit has not
# converged before MAX_ITERATIONS.
CENTRE_TOLERANCE = 1e-4
MAX_ITERATIONS = 5_000

_SCALED_COLUMNS = [f"z_{name}" for name in FEATURE_COLUMNS]
_SUM_OF_SQUARES = (
    f"count(1) * ({' + '.join(f'var_pop({name})' for name in _SCALED_COLUMNS)})"
)
_PARAMETERS = {
    "model": "k-means",
    "restarts": RESTARTS,
    "tolerance": CENTRE_TOLERANCE,
    "scaling": "z-score, missing values at the mean",
}
_LIMITATIONS = (
    "The data need not fall into groups; profiles are a summary, not a classification."
)
_PROFILE_SCHEMA = build_schema(
    cluster=INT, municipalities=BIGINT, **dict.fromkeys(FEATURE_COLUMNS, DOUBLE)
)
_CANDIDATE_SCHEMA = build_schema(
    k=INT,
    municipalities=BIGINT,
    total_ss=DOUBLE,
    within_ss=DOUBLE,
    smallest_cluster=BIGINT,
    score=DOUBLE,
    chosen=BOOLEAN,
)


@dataclass(frozen=True)
class ScaledFeatures:
    """Standardised municipality features and the `scaling` stages that produced them."""

    rows: DataFrame
    scaling: list[Transformer]
    count: int
    most_groups: int
    total_ss: float


@dataclass(frozen=True)
class ClusteringResult:
    """A fitted clustering model that adds a `group` column, with its evaluation metrics."""

    model: Transformer
    sizes: list[int]
    within_ss: float
    iterations: int


def build_cluster_features(lake: Lakehouse, inputs: Inputs) -> FeatureTable:
    """Build and store each municipality's latest rate across all networks, with the attributes known in that year."""
    rates = compute_yearly_rates(get_published_totals(inputs, lake))
    latest_rates = rates.groupBy("id_municipio").agg(
        *alias_columns(ano="max(ano)", rate="max_by(rate, ano)")
    )
    return store_features(
        lake,
        CLUSTER_FEATURES,
        with_context_features(latest_rates, inputs).drop("log_population"),
    )


@contextmanager
def standardised(municipalities: DataFrame) -> Iterator[ScaledFeatures]:
    """Yield cached, standardised feature vectors. Missing values and zero-variance features become 0.

    Seeded k-means is sensitive to partitioning and row order, so both are derived deterministically from the data.
    """
    stats_sql = ", ".join(
        f"struct(avg({name}) AS mean, stddev({name}) AS spread)"
        for name in FEATURE_COLUMNS
    )
    count, feature_stats = municipalities.agg(
        F.count("*"), F.expr(f"array({stats_sql})")
    ).first()
    z_score_exprs = [
        (
            f"coalesce(({name} - {number(mean)}) / {number(stddev)}, 0)"
            if has_variance(mean, stddev)
            else "0D"
        )
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
    ]
    scaling_stages = [
        build_add_columns_stage(
            **{
                name: f"round({expr}, 12)"
                for name, expr in zip(_SCALED_COLUMNS, z_score_exprs)
            }
        ),
        VectorAssembler(inputCols=_SCALED_COLUMNS, outputCol="features"),
    ]
    repartitioned = municipalities.repartition(
        count // POINTS_PER_TASK + 1, "id_municipio"
    )
    scaled = (
        PipelineModel(scaling_stages)
        .transform(repartitioned.sortWithinPartitions("id_municipio"))
        .persist()
    )
    try:
        distinct_count, total_ss = scaled.agg(
            F.count_distinct(*_SCALED_COLUMNS), F.expr(_SUM_OF_SQUARES)
        ).first()
        yield ScaledFeatures(scaled, scaling_stages, count, distinct_count, total_ss)
    finally:
        scaled.unpersist()


def _fit_kmeans(
    points: ScaledFeatures, k: int, seed: int, seeding_steps: int
) -> tuple[Transformer, int]:
    if k == 1:
        return build_add_columns_stage(group="0"), 0
    kmeans = KMeans(
        k=k,
        seed=seed,
        initSteps=seeding_steps,
        maxIter=MAX_ITERATIONS,
        tol=CENTRE_TOLERANCE,
        predictionCol="group",
    )
    model = kmeans.fit(points.rows)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"k-means with {k} groups has not converged after {MAX_ITERATIONS} iterations"
        )
    return model, model.summary.numIter


def _fit_and_evaluate(
    points: ScaledFeatures, k: int, seed: int, seeding_steps: int = 2
) -> ClusteringResult:
    model, iterations = _fit_kmeans(points, k, seed, seeding_steps)
    cluster_stats = (
        model.transform(points.rows)
        .groupBy("group")
        .agg(F.count("*"), F.expr(_SUM_OF_SQUARES))
        .collect()
    )
    return ClusteringResult(
        model,
        [size for _, size, _ in cluster_stats],
        sum(within_ss for *_, within_ss in cluster_stats),
        iterations,
    )


def _fit_nonempty_clusters(points: ScaledFeatures, k: int) -> ClusteringResult:
    """Retry k-means with new seeds and more initialisation steps until all k clusters are non-empty.

    With few distinct points or extreme outliers, a short initialisation can sample too few candidate centroids.
    """
    for seed in range(RESTARTS, 10 * RESTARTS):
        run = _fit_and_evaluate(points, k, seed, seeding_steps=2 * k)
        if len(run.sizes) == k:
            return run
    raise RuntimeError(f"k-means found no division into {k} non-empty groups")


def fit_best_clusterings(
    points: ScaledFeatures, k_values: Sequence[int]
) -> dict[int, ClusteringResult]:
    """For each k, return the k-means restart with the lowest within-cluster sum of squares and no empty clusters."""
    run_params = [
        (k, seed) for k in k_values for seed in range(RESTARTS if k > 1 else 1)
    ]
    runs = run_concurrently(
        points.rows.sparkSession,
        *(partial(_fit_and_evaluate, points, k, seed) for k, seed in run_params),
    )
    valid_runs_by_k = {k: [] for k in k_values}
    for (k, _), run in zip(run_params, runs):
        if len(run.sizes) == min(k, points.count):
            valid_runs_by_k[k].append(run)
    return {
        k: min(
            valid_runs or [_fit_nonempty_clusters(points, k)],
            key=lambda run: round(run.within_ss, 6),
        )
        for k, valid_runs in valid_runs_by_k.items()
    }


def _build_relabel_stage(cluster_stats: Sequence[Row]) -> Transformer:
    """Build a stage that relabels clusters in the given order and adds each point's distance to its centroid."""

    def build_case_expr(values: Iterable[object]) -> str:
        branches = " ".join(
            f"WHEN {row.group} THEN {value}"
            for row, value in zip(cluster_stats, values)
        )
        return f"CASE `group` {branches} END" if cluster_stats else "NULL"

    squared_diffs = [
        f"pow({name} - {build_case_expr(number(row[name]) for row in cluster_stats)}, 2)"
        for name in _SCALED_COLUMNS
    ]
    return build_add_columns_stage(
        cluster=f"int({build_case_expr(range(len(cluster_stats)))})",
        distance=f"sqrt({' + '.join(squared_diffs)})",
    )


def vulnerability_clusters(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Cluster municipalities into four vulnerability profiles, numbered by ascending mean rate.

    Saves the model with its scaling and relabelling stages, and publishes each profile's size and feature means.
    Returns each municipality with its cluster and its distance to the cluster centroid.
    """
    lake = lake or Lakehouse.scratch(spark)
    features = build_cluster_features(lake, open_inputs(spark, data_dir))
    with standardised(features.rows) as points:
        k = max(1, min(NUM_CLUSTERS, points.most_groups))
        clustering = fit_best_clusterings(points, [k])[k]
        agg_exprs = alias_columns(
            municipalities="count(1)",
            **{name: f"avg({name})" for name in (*FEATURE_COLUMNS, *_SCALED_COLUMNS)},
        )
        cluster_stats = (
            clustering.model.transform(points.rows)
            .groupBy("group")
            .agg(*agg_exprs)
            .collect()
        )
    cluster_stats.sort(key=lambda row: (round(row.rate, 12), row.group))

    model = PipelineModel(
        [*points.scaling, clustering.model, _build_relabel_stage(cluster_stats)]
    )
    path = artifact_path(lake, "cluster_model")
    profiles = create_local_df(
        spark,
        (
            {**row.asDict(), "cluster": cluster}
            for cluster, row in enumerate(cluster_stats)
        ),
        _PROFILE_SCHEMA,
    )
    run_concurrently(
        spark,
        lambda: model.save(path),
        lambda: lake.publish(CLUSTER_PROFILES, profiles),
    )
    experiment = Experiment(
        "vulnerability_clusters",
        features.data_version,
        FEATURE_COLUMNS,
        parameters={**_PARAMETERS, "k": k, "iterations": clustering.iterations},
        metrics={
            "municipalities": points.count,
            "total_ss": points.total_ss,
            "within_ss": clustering.within_ss,
        },
        artifacts={"model": path, "profiles": CLUSTER_PROFILES.name},
        limitations=_LIMITATIONS,
    )
    log_experiments(lake, experiment.run_name, [experiment])
    return model.transform(features.rows).select(
        "id_municipio", "ano", "rate", "cluster", "distance"
    )


def calinski_harabasz_score(
    points: ScaledFeatures, k: int, within_ss: float
) -> float | None:
    """Compute the Calinski-Harabasz score: the ratio of between-cluster to within-cluster variance."""
    if k == 1 or k == points.count or within_ss <= 0:
        return None
    return ((points.total_ss - within_ss) / (k - 1)) / (within_ss / (points.count - k))


def cluster_count_selection(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Compare clusterings for k = 1 to 8 by Calinski-Harabasz score, logging each as an experiment."""
    lake = lake or Lakehouse.scratch(spark)
    features = build_cluster_features(lake, open_inputs(spark, data_dir))
    with standardised(features.rows) as points:
        clusterings = fit_best_clusterings(
            points, range(1, min(MAX_CLUSTERS, points.most_groups) + 1)
        )
    metrics_by_k = {
        k: {
            "municipalities": points.count,
            "total_ss": points.total_ss,
            "within_ss": clustering.within_ss if k > 1 else points.total_ss,
            "smallest_cluster": min(clustering.sizes),
            "score": calinski_harabasz_score(points, k, clustering.within_ss),
        }
        for k, clustering in clusterings.items()
    }
    scores = {
        k: metrics["score"]
        for k, metrics in metrics_by_k.items()
        if metrics["score"] is not None
    }
    best_k = max(scores, key=scores.get, default=None)
    experiments = [
        Experiment(
            f"cluster_count_selection:{k}",
            features.data_version,
            FEATURE_COLUMNS,
            parameters={
                **_PARAMETERS,
                "k": k,
                "iterations": clusterings[k].iterations,
                "chosen": k == best_k,
            },
            metrics=metrics,
            limitations=_LIMITATIONS,
        )
        for k, metrics in metrics_by_k.items()
    ]
    log_experiments(lake, "cluster_count_selection", experiments)
    return create_local_df(
        spark,
        (
            {"k": k, "chosen": k == best_k, **metrics}
            for k, metrics in metrics_by_k.items()
        ),
        _CANDIDATE_SCHEMA,
    )
