"""Joins that broadcast when the measured size allows it, and otherwise salt hot keys.

Measuring a DataFrame costs an extra scan, unless it comes from `materialize_with_size`.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cartilha.operators.columns import column, temp_column_name
from cartilha.operators.winners import least_per_key
from cartilha.session import materialize, materialize_with_metric

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
MAX_INLINE_VALUES = 1000
ROWS_PER_SLICE = 250_000
MAX_SALTED_KEYS = 100_000
STREAM_SLICES = 16
MAX_FILTER_BLOCKS = 800_000

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8
_KEYS_PER_BLOCK = 16
_WORDS_PER_BLOCK = 4
_SIZE_CACHE: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def _value_size_sql(value: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in bytes."""
    if isinstance(data_type, StructType):
        content_size = " + ".join(
            _value_size_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        content_size = f"aggregate({value}, 0, (total, it) -> total + {_value_size_sql('it', data_type.elementType)})"
    elif isinstance(data_type, StringType | BinaryType | MapType):
        content_size = f"octet_length(string({value}))"
    else:
        content_size = "0"
    return f"{_BYTES_PER_FIELD} + coalesce({content_size}, 0)"


def _total_size_expr(rows: DataFrame) -> Column:
    field_sizes = " + ".join(
        _value_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return F.expr(f"coalesce(sum({_BYTES_PER_ROW} + {field_sizes}), 0)")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of `rows` in a hash table, in bytes, using at most one scan.

    File sizes are unreliable for this, since Parquet can compress repetitive values by a factor of 1,000.
    """
    return (
        _SIZE_CACHE[rows]
        if rows in _SIZE_CACHE
        else rows.select(_total_size_expr(rows)).collect()[0][0]
    )


def materialize_with_size(rows: DataFrame) -> DataFrame:
    """Materialize `rows`, measuring their size during the write and caching it for later joins."""
    materialized, size_bytes = materialize_with_metric(rows, _total_size_expr(rows))
    _SIZE_CACHE[materialized] = size_bytes
    return materialized


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the broadcast limit."""
    return estimate_size_bytes(rows) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` fits within the broadcast limit; otherwise the join shuffles as usual."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def _split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows with a blocked Bloom filter, where a key's hash selects a block and one bit in each of its words."""
    hash_col = temp_column_name("hash")
    block_col = temp_column_name("block")
    key_hash = F.xxhash64(*map(column, keys_df.columns)).alias(hash_col)
    block_count = min(MAX_FILTER_BLOCKS, keys_df.count() // _KEYS_PER_BLOCK + 1)
    block_index = F.pmod(
        F.shiftright(hash_col, 6 * _WORDS_PER_BLOCK), F.lit(block_count)
    )
    bit_masks = {
        temp_column_name("word"): F.expr(
            f"shiftleft(1L, int(shiftright({hash_col}, {6 * word_index}) & 63))"
        )
        for word_index in range(_WORDS_PER_BLOCK)
    }
    by_block = (
        keys_df.select(key_hash)
        .repartition(block_index)
        .groupBy(block_index.alias(block_col))
    )
    bloom_filter = materialize(
        by_block.agg(
            *(F.bit_or(mask).alias(word_col) for word_col, mask in bit_masks.items())
        )
    )

    # Without `coalesce`, Catalyst makes this an inner join and moves later semi joins, with their shuffles, before it.
    might_match = reduce(
        and_,
        (
            F.coalesce(word_col, F.lit(0)).bitwiseAND(mask) != 0
            for word_col, mask in bit_masks.items()
        ),
    )
    probed = (
        rows.select("*", key_hash)
        .withColumn(block_col, block_index)
        .join(F.broadcast(bloom_filter), block_col, "left")
    )
    return probed.where(might_match).drop(
        hash_col, block_col, *bit_masks
    ), probed.where(~might_match).drop(hash_col, block_col, *bit_masks)


def split_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidate matches for `keys_df` and definite non-matches, without shuffling either.

    Matching is null-safe. A small key set is broadcast and gives an exact split. For a large one, only a
    size-bounded Bloom filter is broadcast, so candidates may include false positives; join them to confirm.
    """
    keys = keys_df.columns
    if is_broadcastable(keys_df):
        return tuple(
            join_null_safe(rows, F.broadcast(keys_df), keys, how)
            for how in ("semi", "anti")
        )
    # Equal values are only guaranteed the same hash if their data types match.
    if rows.select(*keys).dtypes != keys_df.dtypes:
        return rows, rows.limit(0)
    return _split_by_bloom_filter(rows, keys_df)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join with salting, like `lookup`, without measuring or broadcasting a dimension that grows with the facts."""
    hash_col, salt_count_col, salt_col = (
        temp_column_name(prefix) for prefix in ("hash", "slices", "salt")
    )
    if facts.isStreaming:
        sides = [
            side.withColumn(salt_count_col, F.lit(STREAM_SLICES))
            for side in (facts, dimension)
        ]
    else:
        # Equal values are only guaranteed the same hash if their data types match.
        dimension_types = dict(dimension.dtypes)
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(dimension_types[key]) for key in keys)
        ).alias(hash_col)
        key_source = facts if like is None else like
        salts_per_key = key_source.groupBy(key_hash).agg(
            F.expr(f"ceil(count(1) / {ROWS_PER_SLICE}) AS {salt_count_col}")
        )
        # The limit bounds the broadcast below. Any excluded key accounts for less than 1 / MAX_SALTED_KEYS
        # of the facts and is joined without salting.
        top_keys = (
            salts_per_key.where(f"{salt_count_col} > 1")
            .orderBy(F.desc(salt_count_col), hash_col)
            .limit(MAX_SALTED_KEYS)
        )
        hot_keys, hot_key_count = materialize_with_metric(top_keys, F.count("*"))
        if not hot_key_count:
            return facts.join(dimension, list(keys), how)
        sides = [
            side.select("*", key_hash).join(F.broadcast(hot_keys), hash_col, "left")
            for side in (facts, dimension)
        ]

    # The partition ID spreads duplicate rows across salts. Like the row hash, it is stable across task retries.
    hashable_columns = [
        column(name)
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt_count = F.coalesce(salt_count_col, F.lit(1))
    salted_facts = sides[0].withColumn(
        salt_col,
        F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_columns), salt_count),
    )
    salted_dimension = sides[1].withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted_facts.drop(hash_col, salt_count_col)
        .join(salted_dimension.drop(hash_col, salt_count_col), [*keys, salt_col], how)
        .drop(salt_col)
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed facts to a dimension with one row per join key.

    `how` can be left, inner, semi or anti. A small dimension is broadcast. Otherwise, facts are counted
    per key, each hot key is salted in proportion to its row count, and only the dimension rows for those
    keys are replicated. A semi join first filters the facts with `split_by_keys`.

    If the facts are expensive to compute, pass a cheaper DataFrame with a similar key distribution as
    `like` to be counted instead. It affects only how the join is balanced, never its result. A streaming
    DataFrame cannot be counted, so all its keys are salted uniformly.
    """
    if is_broadcastable(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    if how == "semi" and not facts.isStreaming:
        facts, _ = split_by_keys(facts, dimension.select(*keys))
    return salted_join(facts, dimension, keys, how, like=like)


def filter_by_groups(
    rows: DataFrame, groups: DataFrame, how: str = "semi"
) -> DataFrame:
    """Return rows that match one of the distinct `groups`, or rows that match none if `how="anti"`."""
    # Wrap the key in a struct so it matches even when some of its fields are null.
    group_key = F.struct(*groups.columns).alias("_group")
    return lookup(
        rows.select("*", group_key), groups.select(group_key), ["_group"], how
    ).drop("_group")


def with_membership_flag(
    facts: DataFrame, flag_col: str, value: Column, domain: DataFrame
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether `value` is in `domain`, a single column of unique values.

    A small domain, such as the list of states, is inlined as an IN predicate to avoid a join.
    """
    domain_values = [member for (member,) in domain.take(MAX_INLINE_VALUES + 1)]
    if len(domain_values) <= MAX_INLINE_VALUES:
        return facts.withColumn(flag_col, value.isin(domain_values).eqNullSafe(True))
    domain_lookup = domain.toDF("_value").selectExpr("_value", f"true AS {flag_col}")
    flagged = lookup(facts.withColumn("_value", value), domain_lookup, ["_value"])
    return flagged.selectExpr(*facts.columns, f"{flag_col} IS NOT NULL AS {flag_col}")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def get_existing_keys(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of `stored` that match `incoming`, possibly including false positives.

    The incoming keys filter the scan of the stored table to avoid shuffling it.
    """
    return split_by_keys(stored.select(*keys), incoming.select(*keys))[0].distinct()


def deduplicate_new_rows(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first incoming row per key according to `order_by`, excluding keys already in `stored`."""
    return least_per_key(incoming, keys, order_by).join(
        get_existing_keys(incoming, stored, keys), list(keys), "anti"
    )
