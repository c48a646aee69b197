"""Deterministic top-k selection and deduplication by key, independent of input order.

Spark plans a filter on `row_number` as a `WindowGroupLimit` on both sides of the shuffle. Each task
therefore applies the limit locally first: a hot key with millions of rows shuffles only `k` rows per task,
which avoids skew. Unlike an aggregate over a struct, this prunes unused columns before the shuffle.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.fingerprint import row_hash
from cartilha.operators.columns import alias_columns
from cartilha.schemas import BIGINT, TEXT, build_schema
from cartilha.session import create_local_df

ROWS_PER_TASK = 500_000

_KEY_BUCKETS = 64
_ROW_RANGE_SCHEMA = build_schema(_partition=TEXT, _start=BIGINT, _rows=BIGINT)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the top `k` rows per key by the SQL sort expressions in `order_by`, with a 1-based `position`."""
    # Lead with a hash so that the sorts rarely have to compare full keys.
    keys_sql = ", ".join(keys)
    position_sql = f"row_number() OVER (PARTITION BY xxhash64({keys_sql}), {keys_sql} ORDER BY {', '.join(order_by)}) AS position"
    return rows.selectExpr("*", position_sql).where(f"position <= {k}")


def _first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], direction: str
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    tie_breaker = [row_hash(other_columns)] if other_columns else []
    return top_per_key(
        rows, keys, [f"{name} {direction}" for name in order_by] + tie_breaker, 1
    ).drop("position")


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by` (null lowest, NaN highest). A hash of the other columns breaks ties."""
    return _first_per_key(rows, keys, order_by, "DESC NULLS LAST")


def least_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by` (null lowest, NaN highest). A hash of the other columns breaks ties."""
    return _first_per_key(rows, keys, order_by, "ASC NULLS FIRST")


def greatest_by_partition(
    rows: DataFrame, key: Column, order_by: Sequence[str], partition: Column
) -> DataFrame:
    """Apply `greatest_per_key` to a computed key, in a single shuffle that also co-locates each partition's rows.

    `partition` is a low-cardinality name determined by the key. Partitions are counted, assigned contiguous row
    ranges and split into tasks of at most about `ROWS_PER_TASK` rows, so a large partition spans many tasks.
    The key itself is not shuffled. Partitions where a hot key could overload a task are deduplicated first.
    """

    def deduplicate(df: DataFrame, *extra_keys: str) -> DataFrame:
        return greatest_per_key(
            df.withColumn("_key", key), [*extra_keys, "_key"], order_by
        ).select(*rows.columns)

    spark = rows.sparkSession
    key_hash = F.xxhash64(key)
    bucket_counts = rows.groupBy(
        partition.alias("name"), F.pmod(key_hash, F.lit(_KEY_BUCKETS))
    ).count()
    partition_sizes = sorted(
        bucket_counts.groupBy("name")
        .agg(*alias_columns(rows="sum(count)", fullest="max(count)"))
        .collect()
    )
    if skewed_partitions := [
        size.name for size in partition_sizes if size.fullest > ROWS_PER_TASK
    ]:
        rows = rows.where(~partition.isin(skewed_partitions)).union(
            deduplicate(rows.where(partition.isin(skewed_partitions)))
        )

    *offsets, total_rows = accumulate(
        (size.rows for size in partition_sizes), initial=0
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_rows / ROWS_PER_TASK)
    )
    row_ranges = (
        {"_partition": size.name, "_start": offset, "_rows": size.rows}
        for size, offset in zip(partition_sizes, offsets)
    )
    with_ranges = rows.withColumn("_partition", partition).join(
        F.broadcast(create_local_df(spark, row_ranges, _ROW_RANGE_SCHEMA)),
        "_partition",
        "left",
    )
    row_offset = F.coalesce(
        F.col("_start") + F.pmod(key_hash, F.col("_rows")), F.lit(0)
    )
    with_task_ids = with_ranges.select(
        *rows.columns,
        (row_offset * num_tasks / max(1, total_rows)).cast("int").alias("_task"),
    )
    return deduplicate(with_task_ids.repartitionById(num_tasks, "_task"), "_task")
