"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972), in built-in Spark SQL.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer id (`name`). Pairs
of adjacent ids are encoded the same way, level by level, until each text is reduced to a single id. Two texts are
equal if and only if they end with the same id at the same level. Hashes are used only for partitioning, so a collision
cannot merge different texts.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cartilha.llm.frames import document_key, join_documents, sanitized_text
from cartilha.operators.joins import salted_join
from cartilha.session import materialize, materialize_with_metric

BLOCK_BYTES = 1024

# Maximum number of hot values broadcast with their ids per level. Each value is at most one block in size.
MAX_HOT_VALUES = 10_000
MIN_HOT_ROWS = 200

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_BUCKET_BITS = 24


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing ASCII whitespace."""
    for character in _WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def _find_hot_hashes(blocks: DataFrame) -> list[int]:
    """Return the hashes of hot values, each of which has more rows than an average shuffle partition."""
    num_partitions = min(
        MAX_HOT_VALUES,
        int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    observation = Observation()
    counts = (
        blocks.groupBy(F.xxhash64("value"))
        .count()
        .observe(observation, F.sum("count").alias("rows"))
    )
    top_counts = (
        counts.where(F.col("count") >= MIN_HOT_ROWS)
        .orderBy(F.desc("count"))
        .limit(num_partitions)
        .collect()
    )
    return [
        value_hash
        for value_hash, count in top_counts
        if count * num_partitions > observation.get["rows"]
    ]


def _assign_ids_by_rank(rows: DataFrame) -> DataFrame:
    """Add a positive id as `name`: the value's rank within its bucket in the high bits, the bucket in the low bits."""
    bucket = F.pmod(F.xxhash64("value"), F.lit(1 << _BUCKET_BITS))
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("bucket").orderBy("value"))
        .cast("bigint")
    )
    value_id = F.shiftleft(rank, _BUCKET_BITS) + F.col("bucket")
    return rows.withColumn("bucket", bucket).withColumn("name", value_id).drop("bucket")


def _dictionary_encode(blocks: DataFrame) -> DataFrame:
    """Replace `value` with an integer id, `name`, that is unique to each distinct value.

    To avoid skew, rows with a hot value are not shuffled to one partition. Each hot value is assigned a negative id
    once, which is attached to its rows with a broadcast join.
    """
    hot_hashes = _find_hot_hashes(blocks)
    if not hot_hashes:
        return _assign_ids_by_rank(blocks).drop("value")
    is_hot = F.xxhash64("value").isin(hot_hashes)
    hot_ids = _assign_ids_by_rank(
        blocks.where(is_hot).select("value").distinct()
    ).withColumn("name", -F.col("name"))
    hot_blocks = blocks.where(is_hot).join(F.broadcast(hot_ids), "value")
    return (
        _assign_ids_by_rank(blocks.where(~is_hot)).unionByName(hot_blocks).drop("value")
    )


def _split_into_blocks(contents: DataFrame, block_bytes: int) -> DataFrame:
    """Split documents into blocks with their `position` and the `last` position. Empty text yields one empty block."""
    with_last = contents.withColumn(
        "last", F.expr(f"int(greatest(length(content) - 1, 0) div {block_bytes})")
    )
    exploded = with_last.withColumn("position", F.explode(F.sequence(F.lit(0), "last")))
    block = F.substring("content", F.col("position") * block_bytes + 1, block_bytes)
    return exploded.select("document", "last", "position", block.alias("value"))


def _pairs(names: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's blocks. An unpaired last id is padded with 0, which is never an id."""
    parent_positions = [
        F.shiftright(name, 1).alias(name) for name in ("last", "position")
    ]
    child_ids = [
        F.coalesce(
            F.max(F.when(F.col("position") % 2 == side, F.col("name"))), F.lit(0)
        )
        for side in (0, 1)
    ]
    return names.groupBy("document", *parent_positions).agg(
        F.struct(*child_ids).alias("value")
    )


def _compute_content_ids(contents: DataFrame, block_bytes: int) -> DataFrame:
    """Return the content id of each distinct `document`: its final `level` and `name`."""
    ids, last = materialize_with_metric(
        _dictionary_encode(_split_into_blocks(contents, block_bytes)), F.max("last")
    )
    content_ids = (
        ids.where("last = 0")
        .select("document", F.lit(0).alias("level"), "name")
        .distinct()
    )
    for level in range(1, (last or 0).bit_length() + 1):
        ids = materialize(_dictionary_encode(_pairs(ids.where("last > 0"))))
        content_ids = content_ids.union(
            ids.where("last = 0").select("document", F.lit(level), "name")
        )
    return materialize(content_ids)


def _group_duplicates(
    documents: DataFrame, id_col: str, text_col: str, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's content id, and the canonical document (`stays`) and `group_size` per content id."""
    content = remove_whitespace(sanitized_text(text_col)).cast("binary")
    contents = documents.select(
        document_key(id_col, text_col).alias("document"), content.alias("content")
    )
    content_ids = _compute_content_ids(contents, block_bytes)
    document = F.col("document")
    sort_key = F.struct(
        -document.length, document.id.isNull(), document.id, document.checksum
    )
    canonical = F.min_by(document, sort_key).alias("stays")
    return content_ids, content_ids.groupBy("level", "name").agg(
        canonical, F.count("*").alias("group_size")
    )


def find_exact_duplicates(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document, with its duplicate group's `keep_id` and `group_size`, and a `kept` flag.

    Texts are compared with ASCII whitespace removed, so null, empty and blank texts form one group. The document with
    the most code points is kept, with ties broken by smallest id (nulls last). Rows with the same id and text count
    as one document; rows that share only an id are separate documents.
    """
    content_ids, groups = _group_duplicates(documents, id_col, text_col, block_bytes)
    joined = salted_join(
        content_ids, materialize(groups.where("group_size > 1")), ["level", "name"]
    )
    canonical = F.coalesce("stays", "document")
    decisions = joined.select(
        "document",
        canonical.id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical == F.col("document")).alias("kept"),
    )
    return join_documents(documents, decisions, id_col, text_col)


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one unchanged row for each document that `find_exact_duplicates` marks as kept."""
    _, groups = _group_duplicates(documents, id_col, text_col, block_bytes)
    return join_documents(documents, groups.select("stays"), id_col, text_col)
