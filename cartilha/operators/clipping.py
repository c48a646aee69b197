"""Exact iterative sigma clipping of values in [0, 1], for groups of any size.

Each group is aggregated into a histogram with a bounded number of bins, each holding its count, mean,
sum of squared deviations, min and max. Clipping runs on the histogram, within a single row, as long as
the bounds fall between bins. If a bound splits a bin, the group's values are filtered exactly by the
current bounds and rebinned. No task ever collects a group's values, and one pass is usually enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.columns import (
    alias_columns,
    with_columns_evaluated_once,
    union_by_name,
)
from cartilha.operators.joins import lookup
from cartilha.session import materialize, materialize_with_metric

BINS = 16_384

_EMPTY_STATS_SQL = "struct(0L AS n, 0D AS mean, 0D AS squares, 1D AS least, 0D AS most)"
_MERGE_STATS_SQL = """(a, b) -> struct(
    a.n + b.n AS n,
    a.mean + (b.mean - a.mean) * (b.n / (a.n + b.n)) AS mean,
    a.squares + b.squares + pow(b.mean - a.mean, 2) * a.n * b.n / (a.n + b.n) AS squares,
    least(a.least, b.least) AS least,
    greatest(a.most, b.most) AS most)"""


def _sigma_clip_sql(sigmas: float, tolerance: float) -> str:
    """Build SQL that clips `bins` until convergence (`settled`) or until a bound splits a bin (`blurred`)."""
    max_deviation = (
        f"({sigmas}D * sqrt(left.squares / greatest(left.n - 1, 1)) + {tolerance}D)"
    )
    lower_bound = f"greatest(state.low, left.mean - {max_deviation})"
    upper_bound = f"least(state.high, left.mean + {max_deviation})"
    converged = f"(left.least >= {lower_bound} AND left.most <= {upper_bound})"
    splits_bin = f"bin.least < {lower_bound} AND {lower_bound} <= bin.most OR bin.least <= {upper_bound} AND {upper_bound} < bin.most"
    next_state = f"""aggregate(
        filter(bins, bin -> bin.least >= state.low AND bin.most <= state.high), {_EMPTY_STATS_SQL}, {_MERGE_STATS_SQL},
        left -> struct(
            {lower_bound} AS low, {upper_bound} AS high, state.rounds + int(NOT {converged}) AS rounds,
            left.n AS kept, left.mean AS screened_mean,
            {converged} AS settled, NOT {converged} AND exists(bins, bin -> {splits_bin}) AS blurred))"""
    # Among n values, the z-score cannot exceed (n - 1) / sqrt(n), so small groups start out converged.
    initial_state = f"""struct(0D AS low, 1D AS high, 0 AS rounds, records AS kept, raw_mean AS screened_mean,
                       (records - 1) / sqrt(records) < {sigmas} AS settled, false AS blurred)"""
    # Every iteration except the last removes at least one bin, so one iteration per bin is enough.
    return f"aggregate(bins, {initial_state}, (state, unused) -> if(state.settled OR state.blurred, state, {next_state}))"


def _run_clipping_pass(
    values: DataFrame, keys: Sequence[str], value: str, clip_sql: str
) -> DataFrame:
    bin_aggs = {
        "n": "count(1)",
        "mean": f"avg({value})",
        "squares": f"var_pop({value}) * count(1)",
        "least": f"min({value})",
        "most": f"max({value})",
    }
    bins = values.groupBy(*keys, F.expr(f"floor({value} * {BINS})")).agg(
        *alias_columns(**bin_aggs)
    )
    histogram_aggs = alias_columns(
        records="sum(n)",
        raw_mean="sum(n * mean) / sum(n)",
        bins=F.collect_list(F.struct(*bin_aggs)),
    )
    clipped = with_columns_evaluated_once(
        bins.groupBy(*keys).agg(*histogram_aggs), outcome=F.expr(clip_sql)
    )
    return clipped.select(*keys, "records", "raw_mean", "outcome.*")


def sigma_clip(
    rows: DataFrame, keys: Sequence[str], value: str, sigmas: float, tolerance: float
) -> DataFrame:
    """Sigma-clip each group and return `records`, `outliers`, `rounds` and the mean before and after clipping.

    Values must be non-null and in [0, 1]. Each iteration removes all values more than `sigmas` sample
    standard deviations plus `tolerance` from the mean of the remaining values, until none are removed.
    """
    clip_sql = _sigma_clip_sql(sigmas, tolerance)
    unconverged_metric = F.expr("count_if(NOT settled)")
    values = rows.select(*keys, value)
    results, unconverged_count = materialize_with_metric(
        _run_clipping_pass(values, keys, value, clip_sql), unconverged_metric
    )
    pass_results = [results]
    while unconverged_count:
        unconverged = results.where("NOT settled")
        with_bounds = lookup(
            values, unconverged.select(*keys, "low", "high"), keys, "inner"
        )
        values = materialize(
            with_bounds.where(f"{value} >= low AND {value} <= high").select(
                *keys, value
            )
        )
        previous_stats = unconverged.selectExpr(
            *keys, "records", "raw_mean", "rounds AS earlier"
        )
        next_results = (
            _run_clipping_pass(values, keys, value, clip_sql)
            .drop("records", "raw_mean")
            .join(previous_stats, list(keys))
        )
        next_results = next_results.withColumn(
            "rounds", F.expr("earlier + rounds")
        ).drop("earlier")
        results, unconverged_count = materialize_with_metric(
            next_results, unconverged_metric
        )
        pass_results.append(results)
    converged = union_by_name(*pass_results).where("settled")
    return converged.selectExpr(
        *keys,
        "records",
        "records - kept AS outliers",
        "rounds",
        "raw_mean",
        "screened_mean",
    )
