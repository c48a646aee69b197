"""DataFrame helpers shared by the text operators."""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cartilha.operators.columns import column, temp_column_name
from cartilha.operators.joins import salted_join
from cartilha.session import materialize

# Size of each Arrow batch sent to a Python worker, and of the slices the worker processes it in.
BATCH_BYTES = 4 * 1024 * 1024
SLICE_BYTES = 1024 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def sha256_digest(text: Column) -> Column:
    """Return the text's 32-byte SHA-256 digest, to shuffle in place of the full text."""
    return F.unhex(F.sha2(text, 256))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since text processing uses far more memory than its input."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any existing columns with the same names."""
    # Wrapping the expression in a generator stops Catalyst from inlining it into a later filter and running it twice.
    temp_col = temp_column_name("fields")
    result = df.withColumn(temp_col, F.explode(F.array(fields)))
    return result.withColumns(
        {name: F.col(temp_col)[name] for name in result.schema[temp_col].dataType.names}
    ).drop(temp_col)


def _slice_arrays(
    arrays: Sequence[pa.Array], slice_bytes: int
) -> Iterator[list[pa.Array]]:
    """Yield copies of row-aligned slices of the arrays, totalling about `slice_bytes` at a time."""
    rows_per_slice = math.ceil(
        len(arrays[0]) * slice_bytes / max(1, sum(array.nbytes for array in arrays))
    )
    for start in range(0, len(arrays[0]), rows_per_slice):
        yield [
            pa.concat_arrays([array[start : start + rows_per_slice]])
            for array in arrays
        ]


def with_batch_results(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Add the columns in `schema`. `compute` takes one Arrow array per input and returns each column's values."""
    _limit_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_slice(arrays: Sequence[pa.Array]) -> pa.Array:
        results = [
            (
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
            for values, field in zip(compute(*arrays), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(results, fields=fields)

    @F.arrow_udf(return_type)
    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            list(map(process_slice, _slice_arrays(arrays, slice_bytes)))
        )
        # Python workers are reused across tasks and would otherwise each hold on to their peak memory.
        pa.default_memory_pool().release_unused()
        return results

    return with_fields(df, process_batch(*inputs))


def with_row_results(
    df: DataFrame, compute: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Like `with_batch_results`, but `compute` takes the values of one row and returns one value per column."""

    def process_batch(*arrays: pa.Array) -> list:
        return list(zip(*map(compute, *(array.to_pylist() for array in arrays))))

    return with_batch_results(df, process_batch, schema, *inputs)


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a bounded batch size."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(compute, schema)


def with_row_id(df: DataFrame, name: str) -> DataFrame:
    """Add a unique row id and materialize the result so that task retries cannot reassign ids."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def join_lookup(
    df: DataFrame, key: Column, table: DataFrame, how: str = "left", join=salted_join
) -> DataFrame:
    """Join `df` on `key` to the first column of `table`, which must be unique, and add the table's other columns."""
    join_key = temp_column_name("key")
    lookup_key, *value_cols = table.columns
    keyed = df.withColumn(join_key, key).drop(*value_cols)
    return join(
        keyed, table.withColumnRenamed(lookup_key, join_key), [join_key], how
    ).drop(join_key)


def deduplicate_by_key(
    df: DataFrame, key: str, order: Column | None = None
) -> DataFrame:
    """Keep the first row per key by `order`, which can be omitted if rows with the same key are identical.

    Each task deduplicates its own rows before the shuffle.
    """
    rank_col = temp_column_name("position")
    window = Window.partitionBy(key).orderBy(key if order is None else order)
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of `id`, `length` and `checksum` that identifies documents despite null or reused ids."""
    text = sanitized_text(text_col)
    return F.struct(
        column(id_col).alias("id"),
        F.length(text).alias("length"),
        F.xxhash64(text).alias("checksum"),
    )


def join_documents(
    documents: DataFrame, decisions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Deduplicate the documents by `document_key` and inner-join them to `decisions` on its first column.

    Among rows with the same id and text, the one whose other columns sort first as JSON is kept.
    """
    key = temp_column_name("document")
    order = temp_column_name("order")
    lookup_key, *value_cols = decisions.columns
    tiebreaker = F.to_json(F.struct(*map(column, documents.drop(text_col).columns)))
    keyed = documents.withColumns(
        {key: document_key(id_col, text_col), order: tiebreaker}
    ).drop(*value_cols)
    return (
        deduplicate_by_key(keyed, key, F.col(order))
        .join(decisions.withColumnRenamed(lookup_key, key), key)
        .drop(key, order)
    )
