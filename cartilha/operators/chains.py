"""Resolve the root of each node in parent-child hierarchies of any depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import lookup
from cartilha.session import materialize_with_metric


def _pointer_jump(paths: DataFrame) -> tuple[DataFrame, int]:
    """Extend each unresolved path with its end node's path, and return all paths and the unresolved count."""
    ancestor_paths = paths.selectExpr(
        "node AS reached",
        "reached AS next",
        "depth AS further",
        "at_root AS next_is_root",
    )
    extended = lookup(
        paths.where("NOT at_root"), ancestor_paths, ["reached"]
    ).selectExpr(
        "node",
        "coalesce(next, reached) AS reached",
        "depth + coalesce(further, 0) AS depth",
        "coalesce(next_is_root, true) AS at_root",
    )
    return materialize_with_metric(
        paths.where("at_root").unionByName(extended), F.expr("count_if(NOT at_root)")
    )


def with_roots(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Add each node's `root` and `depth`, and an `in_loop` flag for nodes whose path leads into a cycle.

    `edges` must be materialized, with one row per node and a null parent for roots. A parent with no row
    of its own is also a root. `root` and `depth` are null when `in_loop` is true.

    Pointer jumping doubles the path length on each iteration, so a chain of n edges takes about log2(n)
    iterations. Each iteration resolves at least one path while any acyclic path remains unresolved. Once
    an iteration resolves none, the remaining paths are exactly those that lead into a cycle.
    """
    initial_paths = edges.where(f"{parent_col} IS NOT NULL").selectExpr(
        f"{node_col} AS node",
        f"{parent_col} AS reached",
        "1L AS depth",
        "false AS at_root",
    )
    paths, unresolved_count = _pointer_jump(initial_paths)
    previous_unresolved_count = None
    while unresolved_count not in (0, previous_unresolved_count):
        previous_unresolved_count = unresolved_count
        paths, unresolved_count = _pointer_jump(paths)

    return edges.join(
        paths.withColumnRenamed("node", node_col), node_col, "left"
    ).selectExpr(
        *edges.columns,
        f"if(at_root IS FALSE, NULL, coalesce(reached, {node_col})) AS root",
        "if(at_root IS FALSE, NULL, coalesce(depth, 0)) AS depth",
        "at_root IS FALSE AS in_loop",
    )
