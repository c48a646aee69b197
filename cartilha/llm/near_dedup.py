"""Near-duplicate detection with MinHash LSH and connected components.

LSH bands generate candidate pairs, which are verified by signature agreement and exact Jaccard similarity. A single
bucket may hold a third of the corpus, so these steps cover all of its pairs without enumerating them:

1. Collapse documents with identical shingle sets into one node.
2. Compare each bucket member with the most central one (the pivot). This connects a duplicate cluster in linear time.
3. Resolve members that share a bucket but are still in different components. Prune those with too many unique shingles
   to possibly meet the threshold. Compare the rest in bounded-size tiles (pairs of blocks), skipping pairs within the
   bucket's largest component and returning only edges that merge two components.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.components import connected_components
from cartilha.llm.frames import (
    document_key,
    join_documents,
    with_row_id,
    deduplicate_by_key,
    sanitized_text,
    with_row_results,
)
from cartilha.llm.minhash import MinHash
from cartilha.operators.joins import is_broadcastable, salted_join
from cartilha.session import materialize, materialize_with_metric

# Approximate text size per block. A tile holds two blocks.
BLOCK_BYTES = 1024 * 1024

# Shorter texts count as this many bytes, which also bounds the number of pairs per tile.
_MIN_BYTES = 2048


def _assign_bucket_pivots(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each non-pivot `node` in a shared `bucket`, with its `band` and the bucket's `pivot`.

    The pivot is the member whose shared buckets have the largest total size.
    """
    band_bytes = 2 * minhash.band_size
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    bucketed = banded.select(bucket.alias("bucket"), "band", "node")
    shared_buckets = materialize(
        bucketed.groupBy("bucket", "band").count().where("count > 1")
    )
    members = materialize(
        salted_join(bucketed, shared_buckets, ["bucket", "band"], "inner")
    )

    centrality = members.groupBy("node").agg(F.sum("count").alias("centrality"))
    pivot = F.max_by("node", F.struct("centrality", "node")).alias("pivot")
    pivots = materialize(
        members.join(centrality, "node").groupBy("bucket", "band").agg(pivot)
    )
    return materialize(
        salted_join(members.drop("count"), pivots, ["bucket", "band"]).where(
            "node <> pivot"
        )
    )


def _get_candidates(
    texts: DataFrame, nodes: DataFrame, pivot_pairs: DataFrame
) -> DataFrame:
    """Return the `signature`, `n_shingles` and `text` of every `node` that shares a bucket."""
    candidate_ids = pivot_pairs.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    candidate_nodes = materialize(nodes.join(candidate_ids, "node", "semi"))
    if is_broadcastable(candidate_nodes.select("document")):
        texts = texts.join(
            F.broadcast(candidate_nodes.select("document")), "document", "semi"
        )
    candidates = deduplicate_by_key(texts, "document").join(candidate_nodes, "document")
    return materialize(candidates.select("node", "signature", "n_shingles", "text"))


def _find_pivot_edges(
    pivot_pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the verified edges between bucket members and their pivots."""

    def verify_pair(
        signature: bytes, text: str, pivot_signature: bytes, pivot_text: str
    ) -> tuple[bool]:
        is_plausible = minhash.plausible(minhash.agreement(signature, pivot_signature))[
            0
        ]
        return (
            bool(is_plausible)
            and minhash.similar(minhash.shingles(text), minhash.shingles(pivot_text)),
        )

    pairs = materialize(pivot_pairs.select("node", "pivot").distinct())
    node_data = candidates.drop("n_shingles")
    pivot_data = node_data.toDF("pivot", "pivot_signature", "pivot_text")
    pair_data = salted_join(
        pairs.join(node_data, "node"), pivot_data, ["pivot"], like=pairs
    )
    input_cols = map(F.col, ("signature", "text", "pivot_signature", "pivot_text"))
    return (
        with_row_results(pair_data, verify_pair, "linked boolean", *input_cols)
        .where("linked")
        .select("node", "pivot")
    )


def _prune_candidates(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep candidates that share enough shingles with all other candidates combined to meet the threshold."""

    def hash_shingles(text: str) -> tuple[np.ndarray]:
        return (minhash.hashes(text).view(np.int64),)

    hashed = with_row_results(
        candidates, hash_shingles, "hashes array<bigint>", F.col("text")
    )
    by_hash = hashed.select("node", F.explode("hashes").alias("hash")).groupBy("hash")
    unique_shingles = by_hash.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).where("holders = 1")
    n_shared = F.col("n_shingles") - F.coalesce("count", F.lit(0))
    can_match = (
        n_shared * minhash.threshold.denominator
        >= F.col("n_shingles") * minhash.threshold.numerator
    )
    sizes = candidates.selectExpr(
        "node", "n_shingles", f"greatest(octet_length(text), {_MIN_BYTES}) AS bytes"
    )
    return (
        sizes.join(unique_shingles.groupBy("node").count(), "node", "left")
        .where(can_match)
        .select("node", "bytes")
    )


def _find_unresolved_members(
    pivot_pairs: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return members of buckets that still span multiple components, excluding those that cannot gain an edge."""
    labelled = pivot_pairs.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    members = materialize(labelled.drop("pivot"))
    buckets = members.groupBy("bucket", "band").agg(
        F.expr("min(component) <> max(component) AS mixed")
    )
    unresolved = materialize(
        salted_join(
            members, materialize(buckets.where("mixed")), ["bucket", "band"], "semi"
        )
    )
    unresolved_candidates = candidates.join(
        unresolved.select("node").distinct(), "node", "semi"
    )
    return materialize(
        unresolved.join(_prune_candidates(unresolved_candidates, minhash), "node")
    )


def _assign_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each member a `block` and replicate it to every tile (`first`, `second`) that includes that block.

    If a bucket's largest component exceeds one block, it gets dedicated blocks that are never paired with each other.
    """
    sizes = members.groupBy("bucket", "band", "component").agg(
        F.sum("bytes").alias("bytes")
    )
    core_bytes = f"if(max(bytes) > {block_bytes}, max(bytes), 0)"
    layouts = sizes.groupBy("bucket", "band").agg(
        F.expr("count(1) > 1 AS mixed"),
        F.expr("max_by(component, struct(bytes, component)) AS core"),
        F.expr(f"ceil({core_bytes} / {block_bytes}) AS core_blocks"),
        F.expr(f"ceil((sum(bytes) - {core_bytes}) / {block_bytes}) AS blocks"),
    )
    in_core = "component = core AND core_blocks > 0"
    replicated = salted_join(
        members, materialize(layouts.where("mixed")), ["bucket", "band"], "inner"
    ).selectExpr(
        "*",
        f"if({in_core}, blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), blocks)) AS block",
        f"explode(sequence(0, blocks + if({in_core}, 0, core_blocks) - 1)) AS other",
    )
    tile_key = ["least(block, other) AS first", "greatest(block, other) AS second"]
    return replicated.selectExpr(
        "bucket", "band", *tile_key, "block", "node", "component"
    )


def _tile_links(tiles: DataFrame, candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges between components that form a spanning forest of each tile's verified matches."""

    def find_edges(key: tuple, tile: pa.Table) -> pa.Table:
        _, band, first, second = (value.as_py() for value in key)
        blocks, components, texts = (
            tile[name].to_numpy() for name in ("block", "component", "text")
        )
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), np.uint16
        ).reshape(len(tile), -1)
        get_shingles = cache(lambda row: minhash.shingles(texts[row]))
        labels = components.copy()
        right_rows = np.flatnonzero(blocks == second)
        edges = []
        for left in np.flatnonzero(blocks == first):
            to_compare = right_rows[
                (labels[right_rows] != labels[left])
                & ((right_rows > left) | (first != second))
            ]
            match_mask = minhash.agreement(signatures[left], signatures[to_compare])
            matches_earlier_band = match_mask[:, :band].all(axis=2).any(axis=1)
            for right in to_compare[
                minhash.plausible(match_mask) & ~matches_earlier_band
            ]:
                if labels[right] != labels[left] and minhash.similar(
                    get_shingles(left), get_shingles(right)
                ):
                    labels[labels == labels[right]] = labels[left]
                    edges.append((left, right))
        return pa.table(
            list(components[np.array(edges, int).reshape(-1, 2).T]), names=["a", "b"]
        )

    tile_data = tiles.join(candidates.drop("n_shingles"), "node")
    return tile_data.groupBy("bucket", "band", "first", "second").applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Return the `component` of every `node` that is connected to a node with a smaller id."""
    pivot_pairs = _assign_bucket_pivots(nodes, minhash)
    candidates = _get_candidates(texts, nodes, pivot_pairs)
    components = connected_components(
        _find_pivot_edges(pivot_pairs, candidates, minhash)
    )
    tiles = _assign_tiles(
        _find_unresolved_members(pivot_pairs, components, candidates, minhash),
        block_bytes,
    )
    tile_edges, n_edges = materialize_with_metric(
        _tile_links(tiles, candidates, minhash), F.count("*")
    )
    return connected_components(components.union(tile_edges)) if n_edges else components


def _group_duplicates(
    documents: DataFrame, minhash: MinHash, id_col: str, text_col: str, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster near duplicates and return the membership and group DataFrames.

    The first has each `document` with its `n_shingles` and `component`. The second has each component's `size` and
    canonical document (`stays`).
    """
    texts = documents.select(
        document_key(id_col, text_col).alias("document"),
        sanitized_text(text_col).alias("text"),
    )
    schema = "n_shingles bigint, digest binary, signature binary"
    sketches = with_row_id(
        with_row_results(texts, minhash.sketch, schema, F.col("text")).drop("text"),
        "node",
    )
    nodes = materialize(
        deduplicate_by_key(sketches.where("n_shingles > 0"), "digest", F.col("node"))
    )

    labelled = nodes.join(
        _find_components(texts, nodes, minhash, block_bytes), "node", "left"
    )
    component_by_digest = materialize(
        labelled.select("digest", F.coalesce("component", "node").alias("component"))
    )
    distinct_docs = sketches.groupBy("document", "n_shingles", "digest").agg(
        F.min("node").alias("node")
    )
    joined = salted_join(distinct_docs, component_by_digest, ["digest"], like=sketches)
    members = materialize(
        joined.select(
            "document", "n_shingles", F.coalesce("component", "node").alias("component")
        )
    )
    canonical = F.min_by(
        "document", F.struct(F.col("document").id.isNull(), "document")
    ).alias("stays")
    return members, members.groupBy("component").agg(
        canonical, F.count("*").alias("size")
    )


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document, with `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    The document with that id is kept; null ids sort last, and ties go to the shorter text. Null texts and texts with
    no words never match. Rows with the same id and text count as one document; rows that share only an id are
    separate documents.
    """
    members, groups = _group_duplicates(
        documents, minhash, id_col, text_col, block_bytes
    )
    canonical = F.coalesce("stays", "document")
    decisions = salted_join(
        members, materialize(groups.where("size > 1")), ["component"]
    ).select(
        "document",
        "n_shingles",
        canonical.id.alias("component_id"),
        (canonical == F.col("document")).alias("kept"),
    )
    return join_documents(documents, decisions, id_col, text_col)


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one unchanged row for each document that `find_near_duplicates` keeps."""
    _, groups = _group_duplicates(documents, minhash, id_col, text_col, block_bytes)
    return join_documents(documents, groups.select("stays"), id_col, text_col)
