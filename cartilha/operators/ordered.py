"""Running totals, ranks and exact quantiles for groups too large for a single task.

A standard window sorts an entire group in one task. These operators split each group into consecutive
*slices* using an expression that is non-decreasing in the sort order. Each slice is sorted independently,
and the contribution of earlier slices comes from a table of per-slice aggregates. The input is therefore
read twice and must be deterministic: materialize floating-point aggregates first.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.operators.joins import lookup, materialize_with_size
from cartilha.session import run_concurrently, materialize

_SLICES_PER_UNIT = 1024
_ROWS_PER_BLOCK = 65_536


def fixed_width_slice(column: str) -> Column:
    """Assign values in [0, 1] to fixed-width slices. Needs no scan, and suits groups with one row per municipality."""
    return F.expr(f"floor({column} * {_SLICES_PER_UNIT})")


def with_range_slices(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `slice` by range-partitioning on `order_by`, giving roughly equal-sized slices for any distribution.

    Range boundaries are sampled, so the result is materialized to give every reader the same slices.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )


def _aggregate_preceding(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[str],
    slices: Column | str,
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
) -> DataFrame:
    """Aggregate `value` over earlier rows in the slice (`_near`), earlier slices (`_far`) and the group (`_whole`)."""
    preceding_frame = (Window.unboundedPreceding, -1)
    slice_key = F.named_struct(F.lit("keys"), F.struct(*keys), F.lit("slice"), slices)
    keyed_rows = rows.withColumn("_place", slice_key)
    group_window = Window.partitionBy("_place.keys")
    slice_aggregates = (
        keyed_rows.groupBy("_place")
        .agg(agg_func(value).alias("value"))
        .select(
            "_place",
            agg_func("value")
            .over(group_window.orderBy("_place.slice").rowsBetween(*preceding_frame))
            .alias("_far"),
            agg_func("value").over(group_window).alias("_whole"),
        )
    )
    preceding_in_slice = agg_func(value).over(
        Window.partitionBy("_place").orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    return (
        keyed_rows.withColumn("_near", preceding_in_slice)
        .join(slice_aggregates, "_place")
        .drop("_place")
    )


def with_preceding_sum(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[str],
    slices: Column | str,
    value: Column | str,
) -> DataFrame:
    """Add `preceding`, the sum of `value` over the group's earlier rows, and the group's `total`.

    `order_by` must be unique within a group. Null keys are grouped like any other value.
    """
    partial_aggregates = _aggregate_preceding(
        rows, keys, order_by, slices, F.sum, value
    )
    return partial_aggregates.selectExpr(
        *rows.columns,
        "coalesce(_near, 0) + coalesce(_far, 0) AS preceding",
        "_whole AS total",
    )


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slices: Column | str,
    value: Column | str,
) -> DataFrame:
    """Add `preceding`, the maximum `value` over the group's earlier rows, or null if there are none.

    If `value` is a struct that starts with the `order_by` columns, this gives the previous row, like `lag`.
    """
    partial_aggregates = _aggregate_preceding(
        rows, keys, order_by, slices, F.max, value
    )
    return partial_aggregates.selectExpr(
        *rows.columns, "greatest(_near, _far) AS preceding"
    )


def with_trailing_sum(
    rows: DataFrame, order_by: Sequence[str], value: str, window_size: int
) -> DataFrame:
    """Add `trailing_sum`, the sum of `value` over the previous `window_size` rows in global sort order.

    The sum is null until the window is full. Rows are numbered and split into blocks, and the last rows
    of each block are replicated into the next so that windows can span block boundaries.
    """
    block_size = max(_ROWS_PER_BLOCK, window_size)
    numbered = with_preceding_sum(
        with_range_slices(rows, order_by), [F.lit(0)], order_by, "slice", F.lit(1)
    )
    primary_block = f"preceding div {block_size}"
    overlap_block = f"(preceding + {window_size}) div {block_size}"
    trailing_sum = F.sum(value).over(
        Window.partitionBy("block").orderBy("preceding").rowsBetween(-window_size, -1)
    )
    return (
        numbered.selectExpr(
            "*", f"explode(sequence({primary_block}, {overlap_block})) AS block"
        )
        .withColumn(
            "trailing_sum", F.when(F.col("preceding") >= window_size, trailing_sum)
        )
        .where(f"block = {primary_block}")
        .select(*rows.columns, "trailing_sum")
    )


def build_frequency_distribution(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    *aggregates: Column,
    slices: Column | None = None,
) -> DataFrame:
    """Return one row per group and distinct non-null `value`, for computing ranks and exact quantiles.

    `frequency` counts the rows with that value, `preceding` counts the group's rows with a smaller value,
    and `total` is the group's row count. Additional `aggregates` are computed per value. If `slices` is
    omitted, range partitioning is used, which stays balanced even when values are tightly clustered.
    """
    frequencies = rows.groupBy(*keys, value).agg(
        F.count("*").alias("frequency"), *aggregates
    )
    if slices is None:
        frequencies = with_range_slices(frequencies, [*keys, value])
        slices = F.col("slice")
    return with_preceding_sum(frequencies, keys, [value], slices, "frequency")


def exact_percentile(value: str, percent: int) -> Column:
    """Compute the nearest-rank percentile over the output of `build_frequency_distribution`."""
    return F.expr(
        f"min({value}) FILTER (WHERE (preceding + frequency) * 100 >= total * {percent})"
    )


def exact_median(value: str) -> Column:
    """Compute the median over `build_frequency_distribution` output, averaging the middle values for even counts."""
    upper_middle = F.expr(
        f"min({value}) FILTER (WHERE (preceding + frequency) * 2 > total)"
    )
    return (exact_percentile(value, 50) + upper_middle) / 2


def with_ranks(
    rows: DataFrame, value: str, slices: Column, **scopes: Sequence[str]
) -> DataFrame:
    """Add `<scope>_rank` by descending `value`, and `<scope>_count`, for each scope's group keys.

    Ties share a rank and leave a gap, as in SQL `RANK`. `rows` is read several times, so materialize it first.
    """

    def compute_ranks(scope: str) -> DataFrame:
        rank_sql = f"total - preceding - frequency + 1 AS {scope}_rank"
        count_sql = f"total AS {scope}_count"
        distribution = build_frequency_distribution(
            rows, scopes[scope], value, slices=slices
        )
        return materialize_with_size(
            distribution.selectExpr(*scopes[scope], value, rank_sql, count_sql)
        )

    ranked = rows
    for keys, rank_lookup in zip(
        scopes.values(),
        run_concurrently(
            rows.sparkSession, *(partial(compute_ranks, scope) for scope in scopes)
        ),
    ):
        ranked = lookup(ranked, rank_lookup, [*keys, value], like=rows)
    return ranked
